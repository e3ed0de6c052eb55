"""Parallel BPE encoding by tree concatenation, and decoding.

Long texts are recursively split in half, ignoring word boundaries. The resulting chunks (the leaves of the tree) are
repartitioned across the cluster and encoded in parallel, then merged bottom-up: a window around each boundary is
re-encoded, doubling in size until its tokens align with those of both halves.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.runtime import (
    ROW_KEY,
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    row_key,
    slice_text_batches,
)
from celeiro.llm.tokenizer import Codec, load_codec, broadcast_tokenizer

EncodedText = tuple[str, np.ndarray]

INITIAL_WINDOW_CHARS = 128
# One matching token is enough for BPE itself. Requiring more also covers special tokens and split patterns.
MIN_MATCHING_TOKENS = 24
_COMBINING_MARK_PATTERN = regex.compile(r"\p{M}")


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document and return ``doc_id`` and ``ids``. Empty texts produce no tokens.

    The ids are identical to those from encoding each text without chunking. Texts of up to ``leaf_chars`` characters
    are encoded as one chunk, with no shuffle. ``round_trip`` also decodes the ids into ``decoded`` in the same pass.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            doc_chunks = [
                split_into_chunks(text, leaf_chars)
                for text in batch["text"].to_pylist()
            ]
            doc_keys = batch.drop_columns("text").take(
                np.repeat(
                    np.arange(len(doc_chunks)), [len(chunks) for chunks in doc_chunks]
                )
            )
            positions = [
                position for chunks in doc_chunks for position in range(len(chunks))
            ]
            yield [
                *doc_keys.columns,
                positions,
                [chunk for chunks in doc_chunks for chunk in chunks],
            ]

    def encode_chunks(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            yield [*batch.columns, load_codec(tokenizer_bc).encode(batch["text"])]

    def build_output(codec: Codec, doc_ids: object, ids: pa.ListArray) -> Columns:
        return [doc_ids, ids, codec.decode(ids)] if round_trip else [doc_ids, ids]

    def encode_short_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            codec = load_codec(tokenizer_bc)
            yield build_output(codec, batch["doc_id"], codec.encode(batch["text"]))

    def merge_chunks(batches: Batches) -> Iterator[Columns]:
        for doc_id, chunks, num_copies in _group_chunks_by_document(batches):
            codec = load_codec(tokenizer_bc)
            _, ids = merge_encoded_chunks(chunks, codec.encode_one)
            yield from [
                build_output(
                    codec, [doc_id], pa.ListArray.from_arrays([0, len(ids)], ids)
                )
            ] * num_copies

    texts = select_id_and_text(docs)
    is_long = F.length("text") > leaf_chars
    chunk_schema = "doc_id long, doc long, variant long, place int, text string"
    output_schema = "doc_id long, ids array<int>" + (
        ", decoded string" if round_trip else ""
    )
    chunked = map_batches(
        texts.filter(is_long).select("doc_id", *row_key(), "text"),
        split_documents,
        chunk_schema,
    )
    encoded = map_batches(
        chunked.repartition(*ROW_KEY, "place"),
        encode_chunks,
        f"{chunk_schema}, ids array<int>",
    )
    merged = map_batches(
        encoded.repartition(*ROW_KEY).sortWithinPartitions(*ROW_KEY, "place"),
        merge_chunks,
        output_schema,
    )
    return map_batches(
        texts.filter(~is_long), encode_short_documents, output_schema
    ).unionByName(merged)


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``text`` decoded from ``ids``, keeping special tokens and skipping null or unknown ids."""
    tokenizer_bc = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)
    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<int>")), F.array())
    return map_batches(
        encoded.select(F.col("doc_id").cast("long"), ids.alias("ids")),
        lambda batches: (
            [batch[0], load_codec(tokenizer_bc).decode(batch["ids"])]
            for batch in batches
        ),
        "doc_id long, text string",
    )


def split_into_chunks(text: str, leaf_chars: int) -> list[str]:
    if len(text) <= leaf_chars:
        return [text]
    middle = len(text) // 2
    return split_into_chunks(text[:middle], leaf_chars) + split_into_chunks(
        text[middle:], leaf_chars
    )


def merge_encoded_chunks(
    chunks: Sequence[EncodedText], encode_text: Callable[[str], np.ndarray]
) -> EncodedText:
    """Merge consecutive, independently encoded chunks and return the combined text and token ids."""
    if len(chunks) == 1:
        return chunks[0]
    left_text, left_ids = merge_encoded_chunks(chunks[: len(chunks) // 2], encode_text)
    right_text, right_ids = merge_encoded_chunks(
        chunks[len(chunks) // 2 :], encode_text
    )
    window_chars = INITIAL_WINDOW_CHARS
    while True:
        left_context = left_text[-window_chars:]
        right_context = right_text[:window_chars]
        window_ids = encode_text(left_context + right_context)
        covers_left = window_chars >= len(left_text)
        covers_right = window_chars >= len(right_text)
        left_offsets = (
            (0, 0)
            if covers_left
            else _find_token_alignment(left_ids, encode_text(left_context), window_ids)
        )
        right_offsets = (
            (0, 0)
            if covers_right
            else _find_token_alignment(
                right_ids[::-1], encode_text(right_context)[::-1], window_ids[::-1]
            )
        )
        # Unicode normalisation reorders runs of combining marks of any length, so the window must not split a run.
        splits_marks = (
            _COMBINING_MARK_PATTERN.match(right_text, window_chars)
            or not covers_left
            and _COMBINING_MARK_PATTERN.match(left_context)
        )
        if left_offsets and right_offsets and not splits_marks:
            middle_ids = window_ids[
                left_offsets[1] : len(window_ids) - right_offsets[1]
            ]
            ids = np.concatenate(
                [
                    left_ids[: left_offsets[0]],
                    middle_ids,
                    right_ids[len(right_ids) - right_offsets[0] :],
                ]
            )
            return left_text + right_text, ids
        window_chars = 2 * window_chars + 1


def _find_token_alignment(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> tuple[int, int] | None:
    """Return the offsets at which ``chunk_ids`` and ``window_ids`` start to match, or None if the match is too short.

    ``overlap_ids`` encodes the text common to both. It shares a suffix with the chunk and a prefix with the window.
    Where that suffix and prefix intersect, all three arrays have the same tokens for the same characters.
    """
    suffix_length = _common_prefix_length(chunk_ids[::-1], overlap_ids[::-1])
    suffix_start = len(overlap_ids) - suffix_length
    return (
        (len(chunk_ids) - suffix_length, suffix_start)
        if _common_prefix_length(overlap_ids, window_ids) - suffix_start
        >= MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    size = min(len(left), len(right))
    return int(np.append(left[:size] != right[:size], True).argmax())


def _group_chunks_by_document(
    batches: Batches,
) -> Iterator[tuple[int | None, list[EncodedText], int]]:
    """Yield each document's id, encoded chunks and number of identical input rows."""
    rows = (
        row
        for batch in slice_text_batches(batches)
        for row in zip(
            *(column.to_pylist() for column in batch.columns[:-1]),
            batch["ids"],
            strict=True,
        )
    )
    for (doc_id, *_), doc_rows in itertools.groupby(rows, key=lambda row: row[:3]):
        chunks, num_copies = {}, 0
        for *_, position, text, ids in doc_rows:
            chunks[position] = text, ids.values.to_numpy()
            num_copies += position == 0
        yield doc_id, list(chunks.values()), num_copies
