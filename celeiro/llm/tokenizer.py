"""Vectorised tokenization using a public tokenizer file that is loaded once per worker."""

from __future__ import annotations

import functools
import json
import os
import re
from array import array
from pathlib import Path
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from celeiro.llm.words import Words, sizes_to_offsets

MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 32
WORDS_PER_CALL = 512

# The pre-tokenization regex that byte-level tokenizers apply before BPE merges.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Short words of Latin, Greek or Cyrillic characters, whose character classes are stable across Unicode versions.
_PLAIN_WORD = re.compile("[\t\n -;=-~\u00a1-\u017f\u03a3-\u03ce\u0400-\u045f]{1,64}")

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = sorted(
    {chr(code).encode()[-2] for code in range(0x80, 0x3001) if chr(code).isspace()}
)
# Sample text, split where whitespace begins, used to detect whether tokens can span word boundaries.
_PROBE_TEXTS = [
    "It's",
    " of",
    " the",
    " 12",
    " 345,",
    "  a.",
    "\nB:",
    "\n\n\tc)",
    " \n ",
]

_codecs: WeakKeyDictionary[Broadcast, Codec] = WeakKeyDictionary()


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a ``tokenizers`` JSON file to the executors. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))


def load_codec(broadcast: Broadcast) -> Codec:
    """Return the cached codec for a broadcast tokenizer. It is freed when the worker releases the broadcast."""
    if broadcast not in _codecs:
        _codecs[broadcast] = Codec(broadcast.value)
    return _codecs[broadcast]


class Codec:
    """Encoder and decoder that matches ``tokenizers`` output without added special tokens, truncation or padding.

    Most tokenizers never produce a token that spans a word and the whitespace after it. For those, each distinct
    word is encoded once, and the first ``MAX_CACHED_WORDS`` are cached for later batches.
    """

    def __init__(self, tokenizer_json: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}
        self._by_word = self._stops_at_word_ends()
        self._by_rank = _build_tiktoken_encoding(json.loads(tokenizer_json))

    def encode_one(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return pa.array(
                [self.encode_one(text) for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )
        segments, text_offsets = _split_at_whitespace(texts)
        segments = segments.dictionary_encode()
        encoded = self._encode_distinct(
            segments.dictionary.to_numpy(zero_copy_only=False)
        ).take(segments.indices)
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode ids, keeping special tokens and skipping unknown ids. Without a decoder, join tokens with spaces."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        if (
            self._tokenizer.decoder is not None
            or self._tokens.null_count
            or in_vocab.false_count
        ):
            rows = ([token for token in row.as_py() if token >= 0] for row in ids)
            return pa.array(
                [
                    self._tokenizer.decode(row, skip_special_tokens=False)
                    for row in rows
                ],
                pa.string(),
            )
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(flat_ids)), " "
        )

    @functools.cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _stops_at_word_ends(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if self._tokenizer.pre_tokenizer is None or any(
            t.rstrip or t.content.split() != [t.content] for t in added_tokens
        ):
            return False
        segment_ids = np.concatenate(
            [self.encode_one(segment) for segment in _PROBE_TEXTS]
        )
        return np.array_equal(segment_ids, self.encode_one("".join(_PROBE_TEXTS)))

    def _encode_distinct(self, words: np.ndarray) -> pa.ListArray:
        packed = list(map(self._known.get, words))
        cache_misses = [index for index, ids in enumerate(packed) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indexes = cache_misses[start : start + WORDS_PER_CALL]
            for index, ids in zip(
                indexes, self._encode_new(words[indexes]), strict=True
            ):
                packed[index] = ids
                if (
                    len(self._known) < MAX_CACHED_WORDS
                    and len(words[index]) <= MAX_CACHED_WORD_BYTES
                ):
                    self._known[words[index]] = ids
        offsets = (
            sizes_to_offsets(np.fromiter(map(len, packed), np.int64, len(packed))) // 4
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed), np.int32)
        )

    def _encode_new(self, word_bytes: np.ndarray) -> list[bytes]:
        words = [word.decode() for word in word_bytes]
        if self._by_rank is None:
            return self._encode_apart(words)
        fast_encode = self._by_rank.encode_ordinary
        is_plain = _PLAIN_WORD.fullmatch
        packed = [
            array("i", fast_encode(word)).tobytes() if is_plain(word) else None
            for word in words
        ]
        fallback_ids = iter(
            self._encode_apart(
                [word for word, ids in zip(words, packed, strict=True) if ids is None]
            )
        )
        return [ids or next(fallback_ids) for ids in packed]

    def _encode_apart(self, words: list[str]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.int32).tobytes()
        offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        ).tolist()
        return [ids[start:end] for start, end in zip(offsets, offsets[1:])]


def _build_tiktoken_encoding(config: dict) -> tiktoken.Encoding | None:
    """Build a faster tiktoken equivalent of plain byte-level BPE with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    if (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex")) != (
        "BPE",
        "ByteLevel",
        True,
    ):
        return None
    if any([*options, config["normalizer"], pre_tokenizer["add_prefix_space"]]):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    added_tokens = (token["content"] for token in config["added_tokens"])
    if merge_ids != sorted(set(merge_ids)) or any(
        map(_PLAIN_WORD.fullmatch, added_tokens)
    ):
        return None
    # The vocabulary stores printable bytes as themselves and remaps the rest to code points starting at 256.
    remapped_bytes = [
        code for code in range(256) if not chr(code).isprintable() or code == 0x20
    ]
    byte_decoder, merge_ids = dict(enumerate(remapped_bytes, 256)), set(merge_ids)
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in model["vocab"].items()
        if len(token) == 1 or rank in merge_ids
    }
    if len(ranks) != 256 + len(merge_ids):
        return None
    return tiktoken.Encoding(
        "byte-level",
        pat_str=BYTE_LEVEL_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )


def _split_at_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts where whitespace begins. Return the segments and the index of each text's first segment."""
    words = Words(texts)
    ends = words.ends
    may_be_space = (words.bytes[ends - 1] >= 0x80) & np.isin(
        words.bytes[ends - 2], _WIDE_SPACE_BYTES
    )
    is_boundary = np.zeros(len(words.bytes) + 1, bool)
    is_boundary[ends[~may_be_space]] = is_boundary[words.byte_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.bytes)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, words.byte_bounds)
