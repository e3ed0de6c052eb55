"""Row-level provenance for file scans: source file name, modification time and position in the input."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.operators.frames import small_table
from celeiro.operators.joins import lookup_join
from celeiro.operators.ranking import ROW_COUNTER_BITS
from celeiro.sources.files import FILE_PATH_COLUMN, extract_from_path

POSITION, LANDED_AT, FROM_PATH = PROVENANCE = ("_position", "_landed_at", "_from_path")

_MAX_SLOTS = 1 << (63 - ROW_COUNTER_BITS)


def with_provenance(
    scan_df: DataFrame, file_uris: Iterable[str], path_pattern: str | None = None
) -> DataFrame:
    """Add the ``PROVENANCE`` columns to a scan of any subset of ``file_uris``.

    ``LANDED_AT`` is the file modification time in UTC, and ``FROM_PATH`` is the first capture group of
    ``path_pattern`` in the file path. ``POSITION`` is unique and monotonically increasing across ``file_uris`` and
    within each file, but not consecutive. Its high bits order the file splits and its low bits count rows within
    the task, so no sort is needed and the order is independent of how Spark splits and packs the files.
    """
    file_metadata = [
        (uri, rank, extract_from_path(uri, path_pattern))
        for rank, uri in enumerate(file_uris)
    ]
    slots_per_file = _MAX_SLOTS // max(len(file_metadata), 1)
    mtime_micros = F.unix_micros("_metadata.file_modification_time")
    annotated_df = scan_df.withColumns(
        {
            "_file": F.col(FILE_PATH_COLUMN),
            "_split": F.floor(
                F.col("_metadata.file_block_start")
                / F.col("_metadata.file_size")
                * slots_per_file
            ),
            "_row": F.monotonically_increasing_id() % (1 << ROW_COUNTER_BITS),
            LANDED_AT: F.timestamp_add(
                "MICROSECOND", mtime_micros, F.lit("1970-01-01").cast("timestamp_ntz")
            ),
        }
    )
    file_metadata_df = small_table(
        scan_df.sparkSession,
        file_metadata,
        f"_file string, _rank bigint, {FROM_PATH} string",
    )
    position = F.shiftleft(
        F.col("_rank") * slots_per_file + F.col("_split"), ROW_COUNTER_BITS
    ) + F.col("_row")
    ranked_df = lookup_join(
        annotated_df, file_metadata_df, ["_file"], "left", spread_by=["_split", "_row"]
    )
    return ranked_df.withColumn(POSITION, position).select(
        *scan_df.columns, *PROVENANCE
    )
