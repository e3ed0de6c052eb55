"""Aggregate over date intervals using cumulative sums instead of a range join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions.measures import FIXED_POINT_SCALE, split_fixed_point
from celeiro.operators.frames import union_by_name


def sum_over_intervals(
    intervals: DataFrame,
    daily_df: DataFrame,
    on: Sequence[str],
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Sum the measure columns of ``daily_df`` over each distinct interval, ``start_col`` to ``end_col`` inclusive.

    Each sum is the cumulative sum at the interval's end minus that on the day before its start, so the cost is
    independent of interval length. It is null if the interval contains no values. ``daily_df`` must have one row
    per key and date. Intervals add only their distinct endpoints, so the date range bounds each window partition.
    """
    measures = [name for name in daily_df.columns if name not in (*on, date_col)]
    parts = {
        f"{name}_{part}": value
        for name in measures
        for part, value in zip(
            ("units", "remainder", "count"),
            (*split_fixed_point(name), F.isnotnull(name).cast("long")),
        )
    }
    signed_bounds = F.array(
        F.struct(F.date_sub(start_col, 1).alias(date_col), F.lit(-1).alias("_sign")),
        F.struct(F.col(end_col).alias(date_col), F.lit(1).alias("_sign")),
    )
    endpoints = intervals.select("*", F.inline(signed_bounds))
    timeline = union_by_name(
        [
            daily_df.withColumns({**parts, "_is_end": F.lit(False)}),
            endpoints.select(*on, date_col, F.lit(True).alias("_is_end")).distinct(),
        ]
    )
    window = (
        Window.partitionBy(*on)
        .orderBy(date_col, "_is_end")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_sums = timeline.select(
        *on,
        date_col,
        "_is_end",
        *(F.sum(part).over(window).alias(part) for part in parts),
    )

    def sum_part(part: str) -> Column:
        return F.sum(F.col("_sign") * F.col(part))

    sums = (
        F.when(
            sum_part(f"{name}_count") > 0,
            sum_part(f"{name}_units") / FIXED_POINT_SCALE
            + sum_part(f"{name}_remainder"),
        )
        for name in measures
    )
    endpoint_sums = endpoints.join(
        cumulative_sums.filter("_is_end"), [*on, date_col], "left"
    )
    return endpoint_sums.groupBy(*intervals.columns).agg(
        *(total.alias(name) for name, total in zip(measures, sums))
    )
