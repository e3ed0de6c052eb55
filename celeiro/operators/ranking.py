"""Ranking, top-k selection and row numbering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName
from celeiro.operators.frames import materialise

# monotonically_increasing_id stores the row counter in this many low bits and the partition ID above them.
ROW_COUNTER_BITS = 33


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles at most ``k`` rows per task.
    """
    ranked_df = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(F.col(rank_col) <= k)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the entire first row in sort order. Null keys form one group."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def most_frequent(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return the ``k`` most frequent non-null values per key with their ``rank``, breaking ties by smallest value."""
    counts_df = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    return top_per_key(counts_df, keys, [F.desc("count"), value_col], k)


def mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    return most_frequent(df, keys, value_col, 1).select(*keys, value_col)


def smallest_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, k: int
) -> DataFrame:
    """Return the ``k`` smallest distinct non-null values per key with their ``rank``."""
    return top_per_key(
        df.filter(F.col(value_col).isNotNull()).select(*keys, value_col).distinct(),
        keys,
        [value_col],
        k,
    )


def collect_ranked_list(
    ranked_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Collect the values of a top-k result into one small array per key, ordered by ``rank``."""
    sorted_structs = F.sort_array(F.collect_list(F.struct("rank", value_col)))
    return ranked_df.groupBy(*keys).agg(sorted_structs[value_col].alias(value_col))


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str
) -> tuple[DataFrame, int]:
    """Add consecutive 1-based row numbers without a single-partition sort, and also return the row count.

    The rows are range-sorted and materialised, so a task retry cannot renumber them. Each row number is the
    position within its partition plus the sizes of all preceding partitions; only those sizes are collected.
    """
    materialised_df = materialise(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        "numbered",
    )
    return make_ids_consecutive(materialised_df, output_col)


def make_ids_consecutive(
    materialised_df: DataFrame, id_col: str
) -> tuple[DataFrame, int]:
    """Renumber a materialised ``monotonically_increasing_id`` column from 1, and also return the row count."""
    partition_id = F.shiftright(id_col, ROW_COUNTER_BITS).cast("int")
    partition_sizes = dict(materialised_df.groupBy(partition_id).count().collect())
    start_ids, row_count = [], 0
    for index in range(max(partition_sizes, default=0) + 1):
        start_ids.append(row_count + 1)
        row_count += partition_sizes.get(index, 0)
    start_id = F.get(F.from_json(F.lit(str(start_ids)), "array<bigint>"), partition_id)
    return (
        materialised_df.withColumn(
            id_col, start_id + F.col(id_col) % (1 << ROW_COUNTER_BITS)
        ),
        row_count,
    )
