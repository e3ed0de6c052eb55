"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.measures import exact_mean
from celeiro.operators.joins import skew_join

# Values in one bucket differ by less than 0.1%, and all positive doubles fit in 1.5 million buckets.
_BUCKETS_PER_LOG_UNIT = 1024


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``median`` and ``n_values`` per non-null key, for positive values. Even counts average the middle two.

    Spark's ``median`` holds a whole group in one aggregation buffer. This uses a log-scale histogram to find the
    one or two buckets around the median, and sorts only the distinct values in those buckets.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("band", F.floor(F.log(value_col) * _BUCKETS_PER_LOG_UNIT))
    )
    group_window = Window.partitionBy(*keys)
    histogram = (
        value_counts.groupBy(*keys, "band")
        .agg(F.sum("count").alias("count"))
        .withColumns(
            {
                "n_values": F.sum("count").over(group_window),
                "earlier": F.sum("count").over(group_window.orderBy("band"))
                - F.col("count"),
            }
        )
    )
    contains_median = (F.col("n_values") / 2).between(
        F.col("earlier"), F.col("earlier") + F.col("count")
    )
    candidates = skew_join(
        value_counts, histogram.filter(contains_median).drop("count"), [*keys, "band"]
    )
    offset_in_bucket = F.sum("count").over(
        Window.partitionBy(*keys, "band").orderBy(value_col)
    ) - F.col("count")
    middle_values = candidates.withColumn(
        "earlier", F.col("earlier") + offset_in_bucket
    ).filter(contains_median)
    return middle_values.groupBy(*keys).agg(
        exact_mean(value_col).alias("median"), F.max("n_values").alias("n_values")
    )
