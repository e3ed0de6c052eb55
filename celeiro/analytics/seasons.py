"""Season-over-season changes in climate-risk zoning. Reads the landed feed, as the fact table has no season column."""

from __future__ import annotations

import functools
import operator
import re
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.analytics.zoning import risk_percent
from celeiro.functions.calendar import (
    PERIODS_PER_YEAR,
    get_period_columns,
    season_start,
)
from celeiro.operators.frames import materialise, transform_columns
from celeiro.operators.joins import lookup_join
from celeiro.plans.landed import LandedStar
from celeiro.plans.matching import (
    join_municipality_by_code,
    match_crop_labels,
    normalise_municipality_code,
)
from celeiro.plans.zoning import RISKS
from celeiro.sources.feeds import Landing

_ZONE_KEYS = ["cultura", "codigo_ibge", "tipo_solo"]
_PERIODS = range(1, PERIODS_PER_YEAR + 1)


def aggregate_season_risk_levels(zoning: DataFrame) -> DataFrame:
    """Return each period's minimum positive risk as the array ``levels``, per zone and season (``ano``).

    The data stays in wide format, so only one row per zone, season and task is shuffled, regardless of the number of
    ordinances.
    """
    period_columns = get_period_columns(zoning.columns)
    columns_by_period = defaultdict(list)
    for name in period_columns:
        columns_by_period[re.sub(r"\A.*?0*([0-9]*)\Z", r"\1", name)].append(name)
    season = season_start("safra", min_digits=4).alias("ano")
    zoning_with_season = zoning.select(*_ZONE_KEYS, season, *period_columns).dropna(
        subset=[*_ZONE_KEYS, "ano"]
    )
    risks = transform_columns(zoning_with_season, period_columns, risk_percent)

    def min_risk(period: int) -> Column:
        positive_risks = [
            F.when(F.col(name) > 0, F.col(name))
            for name in columns_by_period[str(period)]
        ]
        return F.min(functools.reduce(F.least, positive_risks))

    return risks.groupBy(*_ZONE_KEYS, "ano").agg(
        F.array(*map(min_risk, _PERIODS)).alias("levels")
    )


def compare_seasons(risk_levels: DataFrame) -> DataFrame:
    """Compare each of a crop's seasons with the previous one, for every zone that has rows in either.

    ``opened`` and ``closed`` list the periods recommended only in the later or the earlier season, respectively.
    ``riskier`` and ``safer`` list those recommended in both at different risk levels.
    """
    season_window = Window.partitionBy("cultura").orderBy("ano")
    crop_years = risk_levels.select("cultura", "ano").distinct()
    season_pairs = crop_years.withColumn(
        "ano_anterior", F.lag("ano").over(season_window)
    ).dropna()

    def join_season_pairs(season_col: str, levels_col: str) -> DataFrame:
        renamed = risk_levels.withColumnsRenamed(
            {"ano": season_col, "levels": levels_col}
        )
        return lookup_join(
            renamed, season_pairs, ["cultura", season_col], spread_by=["codigo_ibge"]
        )

    def filter_periods(predicate: Callable[[Column, Column], Column]) -> Column:
        element_at = F.try_element_at
        return F.filter(
            F.lit(list(_PERIODS)),
            lambda period: predicate(
                element_at("before", period), element_at("after", period)
            ),
        )

    changes = {
        "opened": filter_periods(
            lambda before, after: before.isNull() & after.isNotNull()
        ),
        "closed": filter_periods(
            lambda before, after: before.isNotNull() & after.isNull()
        ),
        "riskier": filter_periods(operator.lt),
        "safer": filter_periods(operator.gt),
    }
    status = (
        F.when(F.isnull("before"), "added")
        .when(F.isnull("after"), "withdrawn")
        .when(F.col("before") == F.col("after"), "unchanged")
        .otherwise("changed")
    )
    join_keys = [*_ZONE_KEYS, "ano", "ano_anterior"]
    joined = join_season_pairs("ano", "after").join(
        join_season_pairs("ano_anterior", "before"), join_keys, "full"
    )
    return joined.select(
        *join_keys,
        status.alias("status"),
        *(periods.alias(name) for name, periods in changes.items()),
    )


def zoning_season_changes(spark: SparkSession, landing: str) -> DataFrame:
    """Return the planting periods that opened, closed or changed risk each season, per crop, municipality and soil."""
    star = LandedStar(Landing(spark, landing))
    raw = star.landing.read(RISKS.feed)
    tracked_crop_rows = RISKS.with_crop(
        RISKS.good_rows(raw),
        match_crop_labels(raw, RISKS.crop_label, star.tracked_crops),
    )
    zoning = join_municipality_by_code(
        tracked_crop_rows,
        normalise_municipality_code(RISKS.place_code),
        star.municipalities(),
    )
    return compare_seasons(
        materialise(aggregate_season_risk_levels(zoning), "season-levels")
    )
