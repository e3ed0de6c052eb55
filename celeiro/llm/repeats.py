"""Exact substring deduplication across a corpus, using prefix-partitioned suffix trees.

Suffixes are counted by their first few words. A prefix that occurs once is a leaf and needs no further processing.
A prefix whose suffixes fit in memory forms one group: it is shuffled to a single task, which builds its subtree and
finds duplicates at the deep internal nodes. Oversized groups are repartitioned by longer prefixes, as in the
vertical partitioning of Mansour, Allam, Skiadopoulos and Kalnis (VLDB 2011). A prefix that is still too frequent at
the full window length is itself a deep node, so its suffixes never need to be co-located.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.llm.runtime import (
    ROW_KEY,
    Batches,
    Columns,
    select_id_and_text,
    map_batches,
    row_key,
    checkpoint_and_cleanup,
    slice_text_batches,
    rebatch_by_group,
)
from celeiro.llm.suffix_trees import choose_suffixes, find_repeats_in_contexts
from celeiro.llm.words import Words, sizes_to_offsets
from celeiro.operators.frames import union_by_name
from celeiro.operators.joins import skew_join

# A span is a sequence of consecutive words starting at word index ``offset`` in its document.
_SPAN_KEY = [*ROW_KEY, "offset"]
_SPAN_KEY_DDL = "doc long, variant long, offset int"


def remove_duplicate_spans(
    docs: DataFrame, window: int = 50, group_suffixes: int = 2048
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` (the maximal removed word ranges, end exclusive) and
    ``text`` (the remaining words joined by single spaces). All occurrences are removed, and duplicate rows count as
    separate occurrences. A text shorter than the window keeps its words. Each subtree has at most ``group_suffixes``
    leaves. Words are compared exactly, except that windows more frequent than that limit are matched by a 64-bit hash.
    """
    texts = select_id_and_text(docs).select("doc_id", *row_key(), "text")
    pending_spans = texts.select(*ROW_KEY, F.lit(0).alias("offset"), "text")
    duplicate_dfs = []
    for prefix_words in sorted({max(window * fifths // 5, 1) for fifths in (1, 3, 5)}):
        result = _find_duplicate_spans(
            pending_spans, window, prefix_words, group_suffixes
        )
        duplicate_dfs.append(result.filter(F.isnull("text")))
        pending_spans = result.filter(F.isnotnull("text")).drop("length")
        if pending_spans.isEmpty():
            break
    ranges = (
        union_by_name(duplicate_dfs)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("offset", "length")).alias("ranges"))
    )
    return map_batches(
        texts.join(ranges, ROW_KEY, "left").select("doc_id", "text", "ranges"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long, repeats array<struct<start: long, end: long>>, text string",
    )


def _find_duplicate_spans(
    spans: DataFrame, window: int, prefix_words: int, group_suffixes: int
) -> DataFrame:
    """Return spans with their ``length``; ``text`` is null for duplicates and set for spans needing longer prefixes."""
    suffixes = map_batches(
        spans,
        partial(_list_suffixes, window, prefix_words),
        f"{_SPAN_KEY_DDL}, prefix long, begin int, before int, length int",
    )
    suffixes = checkpoint_and_cleanup(suffixes, "suffixes")
    prefix_counts = suffixes.groupBy("prefix").count().filter("count > 1")
    groups = checkpoint_and_cleanup(
        prefix_counts.select(
            "prefix", (F.col("count") > group_suffixes).alias("crowded")
        ),
        "prefixes",
    )
    suffix = F.struct("begin", "before", "length", "prefix", "crowded")
    shared_suffixes = skew_join(suffixes, groups, ["prefix"]).groupBy(*_SPAN_KEY)
    shared_suffixes = checkpoint_and_cleanup(
        shared_suffixes.agg(F.sort_array(F.collect_set(suffix)).alias("suffixes")),
        "shared-suffixes",
    )

    contexts = map_batches(
        spans.join(shared_suffixes, _SPAN_KEY),
        partial(_extract_contexts, window, prefix_words == window),
        f"{_SPAN_KEY_DDL}, length int, text string, before int, prefix long, crowded boolean",
    )
    rekeyed = contexts.withColumn(
        "prefix",
        F.when(F.col("crowded"), F.xxhash64(*_SPAN_KEY)).otherwise(F.col("prefix")),
    )
    partitioned = rekeyed.repartition("prefix").sortWithinPartitions("prefix")
    result = map_batches(
        partitioned,
        partial(_find_subtree_duplicates, window),
        f"{_SPAN_KEY_DDL}, length int, text string",
    )
    return checkpoint_and_cleanup(result, "repeats")


def _list_suffixes(
    window: int, prefix_words: int, batches: Batches
) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        prefix, begin, start, end = choose_suffixes(words, window, prefix_words)
        row_indices = words.owner[start]
        keys = batch.select(_SPAN_KEY).take(row_indices).columns
        yield [
            *keys,
            prefix,
            begin - words.first[row_indices],
            start - begin,
            end - begin,
        ]


def _extract_contexts(
    window: int, crowded_is_repeated: bool, batches: Batches
) -> Iterator[Columns]:
    """Extract the words around each shared suffix, merging adjacent contexts from oversized groups into one span."""
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        row_indices = batch["suffixes"].value_parent_indices().to_numpy()
        begin, before, length, prefix, is_oversized = map(
            np.asarray, batch["suffixes"].flatten().flatten()
        )
        start = words.first[row_indices] + begin
        end = start + length
        extends_previous = (
            is_oversized[1:]
            & is_oversized[:-1]
            & (row_indices[1:] == row_indices[:-1])
            & (start[1:] == end[:-1] - window + 1)
        )
        is_run_start = np.append(True, ~extends_previous)
        is_run_end = np.append(~extends_previous, True)
        start, end, is_oversized = (
            start[is_run_start],
            end[is_run_end],
            is_oversized[is_run_start],
        )
        content = words.bytes.tobytes()
        texts = [
            content[a:b]
            for a, b in zip(
                words.starts[start].tolist(), words.ends[end - 1].tolist(), strict=True
            )
        ]
        *keys, offset = batch.select(_SPAN_KEY).take(row_indices[is_run_start]).columns
        texts = pa.array(texts, pa.binary(), mask=is_oversized & crowded_is_repeated)
        yield [
            *keys,
            offset.to_numpy() + begin[is_run_start],
            end - start,
            texts,
            before[is_run_start],
            prefix[is_run_start],
            is_oversized,
        ]


def _find_subtree_duplicates(window: int, batches: Batches) -> Iterator[Columns]:
    for batch, _ in rebatch_by_group(batches, ["prefix"]):
        yield batch.filter(batch["crowded"]).select(
            [*_SPAN_KEY, "length", "text"]
        ).columns
        leaves = batch.filter(pc.invert(batch["crowded"]))
        if leaves.num_rows:
            row_indices, start, end = find_repeats_in_contexts(
                Words(leaves["text"]), leaves["before"].to_numpy(), window
            )
            *keys, offset = leaves.select(_SPAN_KEY).take(row_indices).columns
            yield [
                *keys,
                offset.to_numpy() + start,
                end - start,
                pa.nulls(len(row_indices)),
            ]


def _remove_spans(batches: Batches) -> Iterator[Columns]:
    for batch in slice_text_batches(batches):
        words = Words(batch["text"])
        offset, length = map(np.asarray, batch["ranges"].flatten().flatten())
        span_starts = (
            words.first[batch["ranges"].value_parent_indices().to_numpy()] + offset
        )
        is_removed = words.covered(span_starts, span_starts + length)
        n_removed = words.count_per_text(is_removed)

        extends_previous = np.zeros(len(words) + 1, bool)
        extends_previous[1:-1] = is_removed[1:] & is_removed[:-1]
        extends_previous[words.first] = False
        first_indices = np.flatnonzero(is_removed & ~extends_previous[:-1])
        last_indices = np.flatnonzero(is_removed & ~extends_previous[1:])
        doc_offsets = words.first[words.owner[first_indices]]
        ranges = pa.StructArray.from_arrays(
            [first_indices - doc_offsets, last_indices + 1 - doc_offsets],
            ["start", "end"],
        )
        repeats = pa.ListArray.from_arrays(
            sizes_to_offsets(words.count_per_text(first_indices)), ranges
        )
        remaining_words = pa.LargeListArray.from_arrays(
            sizes_to_offsets(words.counts - n_removed),
            words.spellings.filter(~is_removed),
        )
        text = pc.binary_join(remaining_words, pa.scalar(b" ", pa.large_binary()))
        yield [batch["doc_id"], words.counts, n_removed, repeats, text]
