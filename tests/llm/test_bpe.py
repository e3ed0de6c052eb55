from __future__ import annotations

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from celeiro.llm.bpe import merge_encoded_chunks, decode, encode, split_into_chunks
from celeiro.llm.jobs import BYTE_TOKENIZER, WORD_TOKENIZER, token_report
from celeiro.llm.tokenizer import Codec, get_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    random_text,
    sha256,
    to_row_multiset,
)

FRAGMENTS = [
    *"ab é,.'1<Σ\n\t\r\x1c\x85  　̣́İ日\U0001f600",
    *(
        "  ",
        "'ll",
        "'s",
        "the",
        "<|endoftext|>",
        "<|startoftext|>",
        "각",
        "!!!",
        "­",
        "я",
    ),
]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def path(request) -> str:
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codec(path) -> Codec:
    return Codec(Path(path).read_text("utf-8"))


def make_edge_case_text(seed: int, n_fragments: int, max_repeats: int = 1) -> str:
    rng = Random(seed)
    return "".join(
        rng.choice(FRAGMENTS) * rng.randint(1, max_repeats) for _ in range(n_fragments)
    )


def test_per_word_encoding_matches_reference_tokenizer(path, codec):
    texts = [make_edge_case_text(seed, seed % 40) for seed in range(3000)] + [
        f"a{chr(codepoint)} {chr(codepoint)}" for codepoint in range(0x500)
    ]
    expected = [
        encoding.ids
        for encoding in Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    for _ in ("unknown words", "remembered words"):
        assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_merged_chunks_match_full_encoding_at_any_boundary(codec):
    texts = [make_edge_case_text(seed, 900) for seed in range(15)] + [
        make_edge_case_text(seed, 12, 400) for seed in range(40)
    ]
    texts += [
        "a" * 3001,
        "ab" * 1500,
        " " * 3000 + "x",
        "e" + "́" * 2000 + "̣",
        random_text(1, 600).replace(" ", ""),
    ]
    for text in texts:
        chunks = [
            (chunk, codec.encode_one(chunk)) for chunk in split_into_chunks(text, 500)
        ]
        assert (
            merge_encoded_chunks(chunks, codec.encode_one)[1].tolist()
            == codec.encode_one(text).tolist()
        )


def test_typical_chunk_merge_reencodes_only_a_small_window(codec):
    chunks = [
        (chunk, codec.encode_one(chunk))
        for chunk in split_into_chunks(random_text(2, 4000), 15_000)
    ]
    window_sizes = []
    merge_encoded_chunks(
        chunks, lambda text: window_sizes.append(len(text)) or codec.encode_one(text)
    )
    assert 0 < max(window_sizes) < 1000


def test_encode_and_decode_match_reference_on_long_and_edge_case_rows(corpus, path):
    rows = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_ROWS,
        *((n, make_edge_case_text(n, 300)) for n in range(5)),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected_ids = [
        (doc_id, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids))
        for doc_id, text in rows
    ]
    encoded_df = encode(corpus(rows), path, leaf_chars=300)
    assert to_row_multiset(encoded_df) == Counter(expected_ids)
    expected_texts = Counter(
        (doc_id, tokenizer.decode(token_ids, skip_special_tokens=False))
        for doc_id, token_ids in expected_ids
    )
    assert to_row_multiset(decode(encoded_df, path)) == expected_texts
    if path.endswith(BYTE_TOKENIZER):
        assert expected_texts == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decode_skips_null_and_unknown_token_ids(frame, path):
    encoded_df = frame(
        [(1, None), (2, []), (3, [None, 0, -1, 10**6])], "doc_id long, ids array<int>"
    )
    assert to_row_multiset(decode(encoded_df, path)) == Counter(
        [(1, ""), (2, ""), (3, "!")]
    )


def test_report_hashes_token_ids_and_decoded_text(spark, folder_of):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = Counter()
    for doc_id, text in EDGE_CASE_TEXTS:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected[
            doc_id,
            len(token_ids),
            sha256(" ".join(map(str, token_ids))),
            sha256(tokenizer.decode(token_ids, False)),
        ] += 1
    assert to_row_multiset(token_report(spark, folder_of(EDGE_CASE_TEXTS))) == expected
    assert token_report(spark, folder_of([])).isEmpty()
