"""Pack tokenised documents into training sequences with minimal padding and few document splits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.packing_plan import plan_packing
from celeiro.llm.runtime import (
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    checkpoint_and_cleanup,
    slice_text_batches,
)
from celeiro.llm.tokenizer import load_codec, broadcast_tokenizer
from celeiro.llm.words import sizes_to_offsets
from celeiro.operators.frames import small_table
from celeiro.operators.ranking import (
    ROW_COUNTER_BITS,
    make_ids_consecutive,
    add_row_numbers,
)

# Token ids are stored as little-endian unsigned 32-bit integers so they can be memory-mapped.
TOKEN_ID_BYTES = 4
_CHUNK_COLUMNS = ["doc_id", "doc_tokens", "start", "length", "ids"]


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    eos_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """Tokenise each document, append ``eos_id``, split it into chunks and assign each chunk to a sequence.

    Returns one row per chunk: ``doc_id``, ``doc_tokens``, ``start`` (within the document), ``length``, ``ids``
    (binary), ``sequence_id`` and ``offset``. The last two start at 0 and have no gaps. An empty text produces one
    chunk containing ``eos_id``. Duplicate rows are packed once per occurrence.

    Each document fills as many full sequences as possible. The remainders are packed according to ``plan_packing``
    and are only split again if no sequence with a padding ratio of at most ``max_padding`` is found for them.
    """
    chunks = checkpoint_and_cleanup(
        _chunk_documents(docs, tokenizer_path, window, eos_id), "pieces"
    )
    full_chunks, n_full = make_ids_consecutive(
        chunks.filter(F.col("length") == window).withColumnRenamed("whole_ids", "ids"),
        "number",
    )
    full_sequences = full_chunks.select(
        *_CHUNK_COLUMNS,
        (F.col("number") - 1).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )

    remainders = (
        chunks.filter(F.col("length") < window)
        .withColumnRenamed("remaining_ids", "ids")
        .select(*_CHUNK_COLUMNS)
    )
    histogram = np.zeros(window, np.int64)
    for length, count in remainders.groupBy("length").count().collect():
        histogram[length] = count
    row_offsets = sizes_to_offsets(histogram).tolist()
    runs = [
        run._replace(
            first=row_offsets[run.length] + run.first + 1,
            position=n_full * window + run.position,
        )
        for run in plan_packing(histogram, int(max_padding * window))
    ]
    # Safe to broadcast: the plan has a few rows per length below the window, regardless of the document count.
    plan = small_table(
        docs.sparkSession,
        runs,
        "length long, first long, count long, position long, per_sequence long",
    )
    numbered, _ = add_row_numbers(
        remainders, ["length", "doc_id", "doc_tokens"], "number"
    )
    return full_sequences.unionByName(
        _assign_remainders(numbered, F.broadcast(plan), window)
    )


def assemble_sequences(
    chunks: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the chunks from ``pack`` into one row per sequence.

    Returns ``sequence_id``, ``n_tokens``, ``ids`` and the chunk ``offsets``. The ids are padded to ``window`` unless
    the token count is already a power of two.
    """
    grouped = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"),
    )
    pad_length = (
        F.when(F.bit_count("n_tokens") == 1, 0)
        .otherwise(window - F.col("n_tokens"))
        .cast("int")
    )
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(TOKEN_ID_BYTES, "little").hex()), pad_length)
    )
    ids = F.concat(
        F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)), padding
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        ids.alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def _chunk_documents(
    docs: DataFrame, tokenizer_path: str, window: int, eos_id: int
) -> DataFrame:
    """Tokenise documents and split them into full-window chunks (numbered per partition) and remainders.

    The two chunk types store their token ids in separate columns so that each can be read independently.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def chunk_batches(batches: Batches) -> Iterator[Columns]:
        next_chunk_id = TaskContext.get().partitionId() << ROW_COUNTER_BITS
        for batch in slice_text_batches(batches):
            encoded = load_codec(tokenizer_broadcast).encode(batch["text"])
            sizes = encoded.value_lengths().to_numpy().astype(np.int64)
            token_bytes = np.insert(
                encoded.flatten().to_numpy().astype("<u4"), np.cumsum(sizes), eos_id
            ).tobytes()
            sizes, n_chunks = sizes + 1, sizes // window + 1
            doc_indices = np.repeat(np.arange(len(sizes)), n_chunks)
            starts = (
                np.arange(len(doc_indices)) - sizes_to_offsets(n_chunks)[doc_indices]
            ) * window
            lengths = np.minimum(sizes[doc_indices] - starts, window)
            bounds = (TOKEN_ID_BYTES * sizes_to_offsets(lengths)).tolist()
            ids, is_full = [
                token_bytes[a:b] for a, b in itertools.pairwise(bounds)
            ], lengths == window
            chunk_ids = next_chunk_id + np.cumsum(is_full) - 1
            next_chunk_id += int(is_full.sum())
            token_columns = [
                pa.array(ids, pa.binary(), mask=null_mask)
                for null_mask in (~is_full, is_full)
            ]
            yield [
                batch["doc_id"].take(doc_indices),
                sizes[doc_indices],
                starts,
                lengths,
                chunk_ids,
                *token_columns,
            ]

    schema = "doc_id long, doc_tokens long, start long, length long, number long, whole_ids binary, remaining_ids binary"
    return map_batches(select_id_and_text(docs), chunk_batches, schema)


def _assign_remainders(
    remainders: DataFrame, plan: DataFrame, window: int
) -> DataFrame:
    """Join each remainder to its placement run, splitting it in two if it crosses a sequence boundary."""
    ranked = remainders.join(plan, "length").withColumn(
        "rank", F.col("number") - F.col("first")
    )
    position = F.expr(
        f"position + (rank DIV per_sequence) * {window} + rank % per_sequence * length"
    )
    assigned = ranked.filter("rank >= 0 AND rank < count").withColumn(
        "position", position
    )
    head_length = F.least("length", window - F.col("position") % window)
    splits = F.array(
        F.struct(F.lit(0).cast("long").alias("skipped"), head_length.alias("taken")),
        F.struct(
            head_length.alias("skipped"), (F.col("length") - head_length).alias("taken")
        ),
    )
    chunks = assigned.select(*_CHUNK_COLUMNS, "position", F.inline(splits)).filter(
        "taken > 0"
    )
    return chunks.selectExpr(
        "doc_id",
        "doc_tokens",
        "start + skipped AS start",
        "taken AS length",
        f"substring(ids, int(skipped) * {TOKEN_ID_BYTES} + 1, int(taken) * {TOKEN_ID_BYTES}) AS ids",
        f"(position + skipped) DIV {window} AS sequence_id",
        f"(position + skipped) % {window} AS offset",
    )
