"""Compaction of the small files that chunked loads leave in fact tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import small_table
from celeiro.session import run_concurrently

TARGET_FILE_BYTES = 128 << 20
_CONCURRENT_PARTITIONS = 8


def compact(
    lake: Lakehouse, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions whose average file size is under half the target, without shuffling or changing rows.

    Partitions are swapped individually, so an interrupted compaction loses no data and the next run resumes it.
    Partitions with no new files since their last compaction are skipped. Returns one row per partition with its
    partition columns, ``files_before``, ``files_after``, ``bytes_before`` and ``bytes_after``.
    """
    lake.finish_swaps(table)
    before = _get_partition_file_stats(lake, table)
    to_compact = [
        path
        for path, stats in before.items()
        if stats.n_files > math.ceil(2 * stats.n_bytes / target_bytes)
        and not _compaction_marker_path(lake, table, stats, target_bytes).exists()
    ]
    # List the files of every partition before the first swap.
    coalesced = {
        path: lake.read(table, [path]).coalesce(
            math.ceil(before[path].n_bytes / target_bytes)
        )
        for path in to_compact
    }
    run_concurrently(
        lake.spark,
        lambda item: lake.swap_partition(table, *item),
        coalesced.items(),
        _CONCURRENT_PARTITIONS,
    )

    after = _get_partition_file_stats(lake, table) if to_compact else before
    for path in to_compact:
        _compaction_marker_path(lake, table, after[path], target_bytes).write_text("")
    metrics_df = small_table(
        lake.spark,
        [
            (path, old.n_files, after[path].n_files, old.n_bytes, after[path].n_bytes)
            for path, old in before.items()
        ],
        "path string, files_before bigint, files_after bigint, bytes_before bigint, bytes_after bigint",
    )
    values = F.str_to_map("path", F.lit("/"), F.lit("="))
    types = {field.name: field.dataType for field in table.schema}
    partition_cols = (
        values[name].try_cast(types.get(name, "int")).alias(name)
        for name in table.folder_columns
    )
    return metrics_df.select(*partition_cols, *metrics_df.columns[1:])


def _get_partition_file_stats(lake: Lakehouse, table: Table) -> dict[str, Row]:
    """Return ``n_files`` and ``n_bytes`` per partition, listing the files on the executors."""
    if not lake.holds(table):
        return {}
    files_df = lake.spark.read.load(
        str(lake.folder(table)), "binaryFile", pathGlobFilter="*.parquet"
    )
    partition_pattern = "/".join(f"{name}=[^/]*" for name in table.folder_columns)
    path = F.regexp_extract("path", f"/({partition_pattern})/[^/]+$", 1)
    stats_df = files_df.groupBy(path.alias("path")).agg(
        F.count("*").alias("n_files"), F.sum("length").alias("n_bytes")
    )
    return {stats.path: stats for stats in stats_df.collect()}


def _compaction_marker_path(
    lake: Lakehouse, table: Table, stats: Row, target_bytes: int
) -> StoragePath:
    """Return the marker path that prevents recompacting files that compress well enough to look small again."""
    return (
        lake.folder(table)
        / stats.path
        / f"_compacted-{target_bytes}-{stats.n_files}-{stats.n_bytes}"
    )
