"""Idempotent incremental writes that can be interrupted and retried without losing or duplicating rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.filesystem import StoragePath
from celeiro.lakehouse.store import (
    Lakehouse,
    list_completed_attempts,
    cast_to_schema,
    first_per_table_key,
    partition_path,
    stage,
    with_bucket,
)
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import materialise, union_by_name
from celeiro.operators.ranking import first_per_key, add_row_numbers


def insert_new_dimension_rows(
    lake: Lakehouse, dimension: Table, source_df: DataFrame, order: Sequence[str]
) -> int:
    """Insert the first row for each new natural key, assigning the next ids in ``order``. Existing rows never change.

    A dimension's first column is its surrogate key and its second is the natural key.
    """
    surrogate_key, natural_key = dimension.columns[:2]
    new_df = first_per_key(source_df.dropna(subset=natural_key), [natural_key], order)
    max_id = 0
    exists = lake.holds(dimension)
    if exists:
        existing_df = lake.read(dimension)
        new_df = new_df.join(existing_df, natural_key, "anti")
        max_id = existing_df.agg(F.max(surrogate_key)).first()[0] or 0
    numbered_df, n_inserted = add_row_numbers(new_df, order, surrogate_key)
    if n_inserted or not exists:
        lake.append(
            dimension,
            numbered_df.withColumn(surrogate_key, F.col(surrogate_key) + max_id),
        )
    return n_inserted


def append_idempotent(
    lake: Lakehouse, table: Table, df: DataFrame, delivery: str
) -> int:
    """Append the batch identified by ``delivery`` exactly once and return the number of newly written rows.

    The rows are staged, marked complete and then moved into the table file by file. A retry only moves the files
    left by an interrupted call, and the completion marker remains as the commit record.
    """
    attempts_dir = _commit_log_path(lake, table) / delivery
    n_written = 0
    if not list_completed_attempts(attempts_dir):
        n_written = stage(table, df, attempts_dir.new_folder())
    _commit_staged_files(lake, table, attempts_dir)
    return n_written


def recover_pending_appends(lake: Lakehouse, table: Table, prefix: str) -> None:
    """Complete interrupted ``append_idempotent`` calls for batches whose names start with ``prefix``."""
    for attempts_dir in _commit_log_path(lake, table).folders():
        if attempts_dir.name.startswith(prefix):
            _commit_staged_files(lake, table, attempts_dir)


def upsert_latest(
    lake: Lakehouse,
    table: Table,
    df: DataFrame,
    version: Sequence[str],
    few_repeats: bool = False,
) -> list[str]:
    """Upsert a batch, keeping the row with the highest ``version`` per table key. Ties keep the existing row.

    The batch is materialised once and compared with the affected partitions on keys and versions only. Returns the
    paths of all affected partitions, but rewrites only those with inserts or updates. A batch that is newer than
    every row in a partition is detected without shuffling any keys. A key must determine its partition.

    Set ``few_repeats`` to skip deduplicating the batch up front, which saves a shuffle. Version columns that the
    table does not store must then come last.
    """
    lake.finish_swaps(table)
    source_only_cols = [name for name in version if name not in table.columns]
    order = [
        *(F.desc(name) for name in version if name not in source_only_cols),
        F.asc("_is_new"),
        *map(F.desc, source_only_cols),
    ]
    source_df = (
        df
        if few_repeats
        else first_per_key(df, table.key, [F.desc(name) for name in version])
    )
    batch_df = with_bucket(
        table,
        materialise(
            source_df.select(*cast_to_schema(table), *source_only_cols), "batch"
        ),
    )
    affected_paths = _collect_partition_paths(table, batch_df)

    def union_with_existing(paths: list[str]) -> DataFrame:
        # Avoid a join: fact tables compress so well that the planner would broadcast millions of rows from either side.
        new_df = (
            batch_df
            if paths == affected_paths
            else batch_df.filter(partition_path(table).isin(paths))
        )
        existing_df = with_bucket(table, lake.read(table, paths))
        return union_by_name(
            [
                existing_df.withColumn("_is_new", F.lit(False)),
                new_df.withColumn("_is_new", F.lit(True)),
            ]
        )

    row_counts, changed_paths = _get_upsert_partition_stats(
        table, union_with_existing(affected_paths), version[0]
    )

    def get_latest_rows(paths: list[str]) -> DataFrame:
        return first_per_table_key(
            table,
            union_with_existing(paths),
            order,
            sum(row_counts[path] for path in paths),
        )

    if paths_to_check := [path for path in affected_paths if path not in changed_paths]:
        changed_paths.update(
            _collect_partition_paths(
                table, get_latest_rows(paths_to_check).filter("_is_new")
            )
        )
    if changed_paths:
        lake.swap_partitions(table, get_latest_rows(sorted(changed_paths)))
    return affected_paths


def _collect_partition_paths(table: Table, df: DataFrame) -> list[str]:
    return sorted(
        {
            path
            for (path,) in df[table.folder_columns]
            .distinct()
            .select(partition_path(table))
            .collect()
        }
    )


def _get_upsert_partition_stats(
    table: Table, df: DataFrame, version: str
) -> tuple[dict[str, int], set[str]]:
    """Return row counts per partition, and the partitions where a new row's version exceeds all existing ones."""
    is_new = F.col("_is_new")
    max_new, max_existing = (
        F.max(F.when(condition, F.col(version))) for condition in (is_new, ~is_new)
    )
    aggs = F.count("*").alias("_size"), (
        F.every(is_new) | (max_new > max_existing)
    ).alias("_wins")
    stats = (
        df.groupBy(*table.folder_columns)
        .agg(*aggs)
        .select(partition_path(table), "_size", "_wins")
        .collect()
    )
    return {path: n_rows for path, n_rows, _ in stats}, {
        path for path, _, has_newer in stats if has_newer
    }


def _commit_staged_files(
    lake: Lakehouse, table: Table, attempts_dir: StoragePath
) -> None:
    lake.finish_swaps(table)
    for staging_dir in list_completed_attempts(attempts_dir):
        for file in list(staging_dir.data_files()):
            (staging_dir / file).move_to(lake.folder(table) / file)


def _commit_log_path(lake: Lakehouse, table: Table) -> StoragePath:
    return lake.run_log / "receipts" / table.name
