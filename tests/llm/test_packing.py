from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from celeiro.llm.jobs import BYTE_TOKENIZER, packing_report
from celeiro.llm.packing import assemble_sequences, pack
from celeiro.llm.packing_plan import (
    find_exact_fit_combinations,
    plan_packing,
    solve_repeat_counts,
)
from celeiro.llm.tokenizer import get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, random_text


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def check_sequence_lengths(chunks: list) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous from 0, and return each sequence's token count."""
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert chunk.offset == sequence_lengths[chunk.sequence_id] and chunk.length > 0
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def random_histogram(seed: int, window: int, scale: float) -> np.ndarray:
    rng = np.random.default_rng(seed)
    counts = rng.exponential(scale, window) * (rng.random(window) < 0.2 + seed % 5 / 5)
    return np.append(0, counts[1:] * np.linspace(1, seed % 3, window - 1)).astype(
        np.int64
    )


@pytest.mark.parametrize(
    ("seed", "window", "scale"), [*((seed, 48, 30) for seed in range(8)), (9, 256, 1e9)]
)
def test_repeat_counts_satisfy_least_squares_optimality_conditions(seed, window, scale):
    histogram = random_histogram(seed, window, scale)
    combinations = find_exact_fit_combinations(histogram)
    assert (combinations.sum(axis=1) == window).all()
    repeat_counts = solve_repeat_counts(combinations, histogram, tolerance=0)
    residual = np.append(
        0,
        (
            histogram
            - np.bincount(combinations.ravel(), repeat_counts.repeat(3), window)
        )[1:],
    )
    neg_gradient = residual[combinations].sum(axis=1) / histogram.max()
    assert (
        (repeat_counts >= 0).all()
        and (neg_gradient < 1e-6).all()
        and np.allclose(neg_gradient[repeat_counts > 0], 0, atol=1e-6)
    )


@pytest.mark.parametrize("max_padding", [0, 3, 48])
@pytest.mark.parametrize("seed", range(6))
def test_plan_assigns_each_chunk_exactly_once(seed, max_padding):
    histogram = random_histogram(seed, 48, 10)
    rank_counts = Counter()
    position_counts = Counter()
    for length, first_rank, count, position, per_sequence in plan_packing(
        histogram, max_padding
    ):
        for rank in range(count):
            start = position + rank // per_sequence * 48 + rank % per_sequence * length
            rank_counts[length, first_rank + rank] += 1
            position_counts.update(range(start, start + length))
            assert max_padding < 48 or start % 48 + length <= 48
    assert rank_counts == Counter(
        (length, rank)
        for length, count in enumerate(histogram)
        for rank in range(count)
    )
    assert set(position_counts.values()) == {1}
    sequence_lengths = np.bincount(
        [token_position // 48 for token_position in position_counts]
    )
    assert (sequence_lengths[:-1] >= 48 - max_padding).all()


def test_least_squares_finds_a_perfect_packing_that_best_fit_misses():
    histogram = np.bincount([4, 3, 3] * 1000, minlength=10)
    assert (
        max(
            run.position + run.count // run.per_sequence * 10
            for run in plan_packing(histogram, 10)
        )
        < 10_010
    )


def test_sequences_contain_each_input_token_exactly_once(corpus, ids_of):
    rows = [
        *((n, random_text(n, n % 40)) for n in range(300)),
        *((n, random_text(0, 13)) for n in range(300, 500)),
    ]
    rows += EDGE_CASE_TEXTS + EDGE_CASE_ROWS
    packed_df = pack(corpus(rows), get_tokenizer_path(BYTE_TOKENIZER), window=48)
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 48, 7).collect()
    }
    assert set(check_sequence_lengths(chunks)[:-1]) == {48}
    actual = Counter(
        (chunk.doc_id, chunk.doc_tokens, chunk.start + position, token)
        for chunk in chunks
        for ids in [np.frombuffer(sequences[chunk.sequence_id].ids, "<u4")]
        for position, token in enumerate(
            ids[chunk.offset : chunk.offset + chunk.length]
        )
    )
    expected = (
        (doc_id, len(ids), *indexed_token)
        for doc_id, text in rows
        for ids in [ids_of(text)]
        for indexed_token in enumerate(ids)
    )
    assert actual == Counter(expected)


def test_sequences_are_padded_unless_length_is_power_of_two(frame):
    schema = "sequence_id long, offset long, length long, ids binary"
    sequences_df = assemble_sequences(
        frame([(0, 0, 3, bytes(12)), (1, 0, 4, bytes(16))], schema), window=6, pad_id=7
    )
    padded, unpadded = (
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(sequences_df.collect())
    )
    assert (padded, unpadded) == ([0, 0, 0, 7, 7, 7], [0, 0, 0, 0])


def test_report_covers_each_document_with_little_padding(
    spark, sample_landing, sample_documents, ids_of
):
    chunks = packing_report(spark, sample_landing).collect()
    tokens_seen = defaultdict(int)
    ids_by_doc = {
        doc_id: ids_of(row["text"]) for doc_id, row in sample_documents.items()
    }
    for chunk in sorted(chunks):
        assert (chunk.start, chunk.doc_tokens) == (
            tokens_seen[chunk.doc_id],
            len(ids_by_doc[chunk.doc_id]),
        )
        tokens_seen[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            ids_by_doc[chunk.doc_id][chunk.start : tokens_seen[chunk.doc_id]]
        )
    assert tokens_seen == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    sequence_lengths = check_sequence_lengths(chunks)
    assert max(sequence_lengths) == 1024 and np.mean(sequence_lengths) > 0.995 * 1024
