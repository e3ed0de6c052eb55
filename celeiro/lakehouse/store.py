"""Read and write tables under one storage root. Assumes a single writer per table at a time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.lakehouse.tables import BUCKET_COLUMN, IDS_PER_BUCKET, MAX_BUCKETS, Table
from celeiro.operators.frames import ROWS_PER_TASK, small_table, task_count
from celeiro.operators.ranking import first_per_key
from celeiro.session import new_scratch_path

log = logging.getLogger(__name__)

COMPRESSION = "zstd"

# Directory for quarantined rows, run reports and streaming state. The hyphen keeps it out of the SQL catalog.
RUN_LOG_DIR = "run-log"

_COMPLETE_MARKER = "_COMPLETE"


class WriteResult(NamedTuple):
    rows: int
    # Paths of the written partitions, recorded only when overwriting a ``replaced_whole`` table.
    partitions: frozenset[str]


class Lakehouse:
    """Table store with one directory per table. ``root`` defaults to a new directory in shared scratch storage."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (
            StoragePath(spark, str(root))
            if root
            else new_scratch_path(spark, "lakehouse")
        )
        self.run_log = self.root / RUN_LOG_DIR

    def folder(self, table: Table) -> StoragePath:
        return self.root / table.name

    def holds(self, table: Table) -> bool:
        return self.folder(table).holds_data(".parquet")

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table, optionally filtered by ``partition_path``. A table that was never written reads as empty."""
        rows = self._scan(table)
        if partitions is not None:
            rows = rows.filter(partition_path(table).isin(list(partitions)))
        return rows.select(table.columns)

    def read_ids(self, table: Table, column: str, ids: Collection[int]) -> DataFrame:
        """Read the rows matching a small set of ids, pruning other buckets and row groups."""
        rows = self._scan(table).filter(F.col(column).isin(list(ids)))
        if column == table.bucketed_by:
            rows = rows.filter(
                F.col(BUCKET_COLUMN).isin(
                    [_bucket_id(F.lit(id_value)) for id_value in ids]
                )
            )
        return rows.select(table.columns)

    def append(self, table: Table, rows: DataFrame) -> int:
        self.finish_swaps(table)
        return write_table(table, rows, self.folder(table), "append").rows

    def replace(self, table: Table, rows: DataFrame) -> int:
        """Overwrite the previous load and return the number of rows written. An empty load is a no-op."""
        self.finish_swaps(table)
        existing_files = (
            list(self.folder(table).data_files()) if table.replaced_whole else []
        )
        result = self.replace_partitions(table, rows)
        if not result.rows:
            log.warning(
                "the load of %s has no rows; the stored table is left as it was",
                table.name,
            )
        elif stale_files := [
            file
            for file in existing_files
            if file.rpartition("/")[0] not in result.partitions
        ]:
            archive_dir = self.retired(table).new_folder()
            for file in stale_files:
                (self.folder(table) / file).move_to(archive_dir / file)
        return result.rows

    def replace_partitions(self, table: Table, rows: DataFrame) -> WriteResult:
        """Overwrite only the partitions present in ``rows``. Spark stages the files, so a failed job changes nothing."""
        return write_table(
            table, rows, self.folder(table), "overwrite", partitions="dynamic"
        )

    def swap_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows`` when ``rows`` reads from those same partitions.

        The rows are written once to a staging directory and marked complete. Each partition is then swapped with its
        replacement using two renames, and the old version is archived under ``retired``.
        """
        staging_dir = self._swaps(table).new_folder()
        stage(table, rows, staging_dir)
        self._publish(table, staging_dir)

    def swap_partition(self, table: Table, path: str, rows: DataFrame) -> None:
        """Like ``swap_partitions`` for a single ``partition_path``, with no shuffle or sort by partition columns."""
        staging_dir = self._swaps(table).new_folder()
        data_df = rows.drop(*table.folder_columns)
        unpartitioned_table = Table(
            table.name, data_df.schema.toDDL(), sorted_by=table.sorted_by
        )
        if write_table(unpartitioned_table, data_df, staging_dir / path, "append").rows:
            (staging_dir / _COMPLETE_MARKER).write_text("")
            self._publish(table, staging_dir)

    def finish_swaps(self, table: Table) -> None:
        """Complete any interrupted partition swaps. Every job calls this before modifying the table."""
        for staging_dir in list_completed_attempts(self._swaps(table)):
            self._publish(table, staging_dir)

    def retired(self, table: Table) -> StoragePath:
        """Return the archive directory for files removed from the table, for the storage owner to restore or expire."""
        return self.run_log / "retired" / table.name

    def _swaps(self, table: Table) -> StoragePath:
        return self.run_log / "swaps" / table.name

    def _publish(self, table: Table, staging_dir: StoragePath) -> None:
        archive_dir = self.retired(table) / staging_dir.name
        for path in _list_partitions(staging_dir, len(table.folder_columns)):
            target_dir = self.folder(table) / path
            if target_dir.exists():
                target_dir.move_to(archive_dir / path)
            (staging_dir / path).move_to(target_dir)
        staging_dir.move_to(archive_dir / "_journal")

    def _scan(self, table: Table) -> DataFrame:
        ddl = f"{table.ddl}, {BUCKET_COLUMN} int" if table.bucketed_by else table.ddl
        if not self.folder(table).exists():
            return small_table(self.spark, [], ddl)
        return self.spark.read.schema(ddl).parquet(str(self.folder(table)))


def with_bucket(table: Table, rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn(BUCKET_COLUMN, _bucket_id(F.col(table.bucketed_by)))
        if table.bucketed_by
        else rows
    )


def partition_path(table: Table, get_column: Callable[[str], Column] = F.col) -> Column:
    """Return a row's partition path relative to its table, such as ``ano_mes=202401/balde=3``."""
    return F.concat_ws(
        "/",
        *(
            F.concat(F.lit(f"{name}="), get_column(name).cast("string"))
            for name in table.folder_columns
        ),
    )


def cast_to_schema(table: Table) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in table.schema]


def first_per_table_key(
    table: Table, rows: DataFrame, order: Sequence[Column], n_rows: int
) -> DataFrame:
    """Deduplicate on the table key, keeping the first row by ``order``. A key must determine its partition.

    ``n_rows`` is the estimated input size. Bucketed tables are repartitioned by their partition columns, so this
    function and ``write_table`` share one shuffle and one sort.
    """
    if not table.bucketed_by:
        return first_per_key(rows, table.key, order)
    repartitioned_df = with_bucket(table, rows).repartition(
        task_count(rows.sparkSession, n_rows), *table.folder_columns
    )
    return first_per_key(
        repartitioned_df,
        list(dict.fromkeys([*table.folder_columns, *table.key])),
        order,
    )


def write_table(
    table: Table,
    rows: DataFrame,
    output_dir: StoragePath,
    mode: str,
    partitions: str = "static",
) -> WriteResult:
    """Write the declared columns to ``output_dir`` in the table's layout, observing the row count and partitions.

    Input that already has the bucket column, as from ``first_per_table_key``, is assumed to be repartitioned by the
    partition columns.
    """
    if table.bucketed_by and BUCKET_COLUMN in rows.columns:
        rows = rows.select(*cast_to_schema(table), BUCKET_COLUMN)
    else:
        rows = with_bucket(table, rows.select(*cast_to_schema(table)))
        rows = (
            rows.hint("rebalance", *table.folder_columns) if table.rebalanced else rows
        )
    track_paths = table.replaced_whole and mode == "overwrite"
    paths = _distinct_partition_paths(table) if track_paths else F.lit("")
    observation = Observation()
    rows = rows.observe(
        observation, F.count("*").alias("rows"), F.concat_ws("\n", paths).alias("paths")
    )
    if table.sorted_by:
        rows = rows.sortWithinPartitions(*table.folder_columns, *table.sorted_by)
    # Cap rows per row group: each is read by one task, and the byte limit alone could allow hundreds of millions.
    writer = rows.write.option("parquet.block.row.count.limit", ROWS_PER_TASK)
    writer = writer.option("partitionOverwriteMode", partitions)
    writer.parquet(
        str(output_dir),
        mode=mode,
        partitionBy=table.folder_columns,
        compression=COMPRESSION,
    )
    return WriteResult(
        observation.get["rows"], frozenset(observation.get["paths"].splitlines())
    )


def stage(table: Table, rows: DataFrame, staging_dir: StoragePath) -> int:
    """Write the rows to a dedicated staging directory and add a completion marker."""
    result = write_table(table, rows, staging_dir, "append")
    (staging_dir / _COMPLETE_MARKER).write_text("")
    return result.rows


def list_completed_attempts(parent_dir: StoragePath) -> list[StoragePath]:
    return [
        staging_dir
        for staging_dir in parent_dir.folders()
        if (staging_dir / _COMPLETE_MARKER).exists()
    ]


def _distinct_partition_paths(table: Table) -> Column:
    """Aggregate the distinct ``partition_path`` values, formatting each once per partition rather than per row."""
    partition_values = F.collect_set(F.struct(*table.folder_columns))
    return F.transform(
        partition_values, lambda partition: partition_path(table, partition.getField)
    )


def _list_partitions(parent_dir: StoragePath, depth: int) -> list[str]:
    children = [child for child in parent_dir.folders() if "=" in child.name]
    if depth == 1:
        return [child.name for child in children]
    return [
        f"{child.name}/{path}"
        for child in children
        for path in _list_partitions(child, depth - 1)
    ]


def _bucket_id(key: Column) -> Column:
    return F.pmod(F.floor(key / IDS_PER_BUCKET), F.lit(MAX_BUCKETS)).cast("int")
