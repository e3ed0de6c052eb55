"""Join strategies that are robust to key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.text import folded
from celeiro.operators.frames import estimate_size_bytes, materialise, union_by_name

NUM_SALTS = 32
TILE_ROWS = 256
MAX_HOT_KEYS = 65_536


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to a much smaller table, such as a dimension; ``how`` is inner, left, semi or anti.

    The lookup table is broadcast only if it fits the session's broadcast threshold. Otherwise, every key is salted
    by the ``spread_by`` columns present in ``df``, and adaptive execution splits any remaining skew. These columns
    must not be computed doubles, as floating-point noise could send a row to a different partition on retry.

    A left join deduplicates the lookup table on the join key. This lets Catalyst eliminate the join from any query
    that does not use the lookup columns.
    """
    if not fits_broadcast(lookup_df):
        # The planner assumes an aggregate is as large as its input. Measuring it may avoid shuffling ``df``.
        lookup_df = materialise(lookup_df, "lookup")

    def deduplicate_if_left_join(keys: Sequence[str], right: DataFrame) -> DataFrame:
        return right.dropDuplicates(keys) if how == "left" else right

    if fits_broadcast(lookup_df):
        return df.join(
            F.broadcast(deduplicate_if_left_join(on, lookup_df)), list(on), how
        )
    spread_by = [name for name in spread_by if name in df.columns]
    if not spread_by:
        return skew_join(df, deduplicate_if_left_join(on, lookup_df), on, how)
    salted = df.withColumn("_salt", F.pmod(F.hash(*on, *spread_by), F.lit(NUM_SALTS)))
    join_keys = [*on, "_salt"]
    replicated = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return skew_join(
        salted, deduplicate_if_left_join(join_keys, replicated), join_keys, how
    ).drop("_salt")


def with_normalised_text(
    df: DataFrame, text_col: str, output_col: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add the normalised form of a low-cardinality text column, normalising each distinct value once."""
    lookup_df = df.select(text_col).distinct().withColumn(output_col, folded(text_col))
    return lookup_join(df.drop(output_col), lookup_df, [text_col], "left", spread_by)


def fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def skew_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed DataFrame to one of comparable size that is too large to replicate per salt.

    Adaptive execution splits a skewed partition only when both inputs are plain shuffles and nothing downstream
    relies on the join's partitioning. Adding a derived join key guarantees both.
    """
    key_hash = F.hash(*on)
    return (
        left.withColumn("_slot", key_hash)
        .join(right.withColumn("_slot", key_hash), [*on, "_slot"], how)
        .drop("_slot")
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    key_sizes: DataFrame,
) -> DataFrame:
    """Inner join, salting each hot key by ``spread_by`` with a number of salts proportional to its row count.

    ``key_sizes`` is a materialised table of keys and their approximate row count in ``left``, named ``size``. It
    affects only load balancing, never the result. A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all rows,
    so fewer than ``MAX_HOT_KEYS`` keys are broadcast, and only their rows in ``right`` are replicated. Unlike
    ``skew_join``, this does not need adaptive execution and also helps when narrow rows join to large values.
    """
    total_rows = key_sizes.agg(F.sum("size")).first()[0] or 0
    rows_per_salt = max(math.ceil(total_rows / MAX_HOT_KEYS), TILE_ROWS)
    hot_keys = key_sizes.filter(F.col("size") > rows_per_salt).repartition(1)
    salt_counts = F.broadcast(
        hot_keys.groupBy(*on).agg(F.ceil(F.max("size") / rows_per_salt).alias("_salts"))
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(salt_counts, list(on), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    salted = with_salt(left, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated = with_salt(right, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*on, "_salt"]).drop("_salt")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id: str,
    right_id: str,
    condition: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi join on many-to-many keys, whose cost is the product of both sides' row counts.

    Adaptive execution splits by input bytes, so it misses this kind of skew. Each side of a key is hashed by its id
    into blocks of about ``TILE_ROWS`` rows, and each pair of blocks (a tile) is partitioned independently. A semi
    join therefore returns a row once for each block in which it has a match.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).union(
        right.select(*on, F.lit(False))
    )
    blocks_per_side = (
        F.ceil(F.count_if(is_side) / TILE_ROWS)
        for is_side in (F.col("_is_left"), ~F.col("_is_left"))
    )
    block_counts = (
        tagged_keys.groupBy(*on)
        .agg(F.array(*blocks_per_side).alias("_blocks"))
        .filter(F.array_min("_blocks") > 0)
    )
    tile_keys = [*on, "_block0", "_block1"]
    n_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(df: DataFrame, id_col: str, side: int) -> DataFrame:
        n_blocks = F.col("_blocks")[side]
        n_other_blocks = F.col("_blocks")[1 - side]
        with_block = skew_join(df, block_counts, on).withColumn(
            f"_block{side}", F.pmod(F.xxhash64(id_col), n_blocks)
        )
        replicated = with_block.withColumn(
            f"_block{1 - side}", F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        ).drop("_blocks")
        # An explicit partition count stops adaptive execution from coalescing tiles because their input is small.
        return replicated.repartition(n_partitions, *tile_keys)

    right_aliases = {name: f"_their_{name}" for name in tile_keys}
    tile_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    right_tiled = (
        partition_by_tile(right, right_id, 1)
        .withColumnsRenamed(right_aliases)
        .hint("merge")
    )
    conditions = tile_conditions if condition is None else [*tile_conditions, condition]
    return (
        partition_by_tile(left, left_id, 0)
        .join(right_tiled, conditions, how)
        .drop("_block0", "_block1", *right_aliases.values())
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row without a window, which would move each group into a single task.

    For a few large groups, pass ``spread_by`` columns so the aggregates are joined back with ``lookup_join``.
    """
    df = materialise(df, "members")
    agg_df = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return (
        lookup_join(df, agg_df, keys, spread_by=spread_by)
        if spread_by
        else skew_join(df, agg_df, keys)
    )


def as_of_join(
    df: DataFrame, history: DataFrame, on: Sequence[str], day: str, since: str
) -> DataFrame:
    """Join each row to the ``history`` row with the same key and the latest ``since`` on or before its ``day``.

    Both sides are unioned and forward-filled per key, which avoids a range join. Each must have one row per key
    and date, so the date range bounds each window partition.
    """
    value_cols = [name for name in history.columns if name not in on]
    timeline = union_by_name(
        [
            history.select(
                *on, F.col(since).alias("_at"), F.struct(*value_cols).alias("_known")
            ),
            df.withColumn("_at", F.col(day)),
        ]
    )
    is_left_row = F.col("_known").isNull()
    window = (
        Window.partitionBy(*on)
        .orderBy("_at", is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "_latest", F.last("_known", ignorenulls=True).over(window)
    ).filter(is_left_row)
    return filled.select(*df.columns, "_latest.*")
