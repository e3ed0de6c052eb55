"""Forecast producer prices one month ahead.

Prices behave like a random walk, so the forecast starts from the latest month. Outliers, such as prices quoted
per sack, are replaced by the rolling median. A seasonal adjustment per crop and calendar month is then applied.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR
from celeiro.analytics.prices import PRODUCER, clean_monthly_quotes
from celeiro.lakehouse import tables
from celeiro.models.scoring import ROUNDING_DECIMALS, Backtest
from celeiro.operators.frames import materialise
from celeiro.operators.joins import as_of_join, lookup_join
from celeiro.operators.medians import exact_median
from celeiro.plans.landed import open_star

MIN_HISTORY_MONTHS = 24

_SERIES_KEYS = ["cultura", "uf"]
_RECENT_MONTHS = 5
_MAX_LOG_PRICE_CHANGE = math.log(1.5)
# Shrink the seasonal adjustment, because an estimate from only a few years of data is noisy.
_SEASONAL_WEIGHT = 0.6


def compute_monthly_levels(monthly_prices: DataFrame, year: int) -> DataFrame:
    """Compute the ``median`` price and point-in-time features per series and ``month``, up to ``year``.

    ``level`` is the outlier-corrected price, ``baseline`` is the mean of the last twelve values, and ``history``
    is the running count of months before ``year``. All use only data available at the end of that month.
    """
    quotes = clean_monthly_quotes(monthly_prices)
    producer_quotes = quotes.filter(
        (F.col("nivel_comercializacao") == PRODUCER) & (F.col("ano") <= year)
    )
    series_window = Window.partitionBy(_SERIES_KEYS).orderBy("month")
    rolling_median = F.percentile("median", 0.5).over(
        series_window.rowsBetween(1 - _RECENT_MONTHS, 0)
    )
    is_inlier = F.abs(F.log("median") - F.log(rolling_median)) < _MAX_LOG_PRICE_CHANGE
    return (
        exact_median(producer_quotes, [*_SERIES_KEYS, "ano", "mes"], "valor_kg")
        .withColumn("month", F.col("ano") * 12 + F.col("mes"))
        .withColumns(
            {
                "level": F.when(is_inlier, F.col("median")).otherwise(rolling_median),
                "baseline": F.avg("median").over(series_window.rowsBetween(-11, 0)),
                "history": F.count_if(F.col("ano") < year).over(series_window),
            }
        )
        .withColumn(
            "move",
            F.log("median")
            - F.log(F.max("level").over(series_window.rangeBetween(-1, -1))),
        )
    )


def backtest_prices(monthly_prices: DataFrame, year: int = LATEST_YEAR) -> Backtest:
    """Forecast each month of ``year`` from the months before it. The error is relative to the actual median."""
    levels = materialise(compute_monthly_levels(monthly_prices, year), "levels")
    train_df = levels.filter(F.col("ano") < year)
    seasonality = (
        train_df.filter(F.abs("move") < _MAX_LOG_PRICE_CHANGE)
        .groupBy("cultura", "mes")
        .agg(F.round(F.avg("move"), ROUNDING_DECIMALS).alias("usual_move"))
    )
    targets = (
        train_df.filter(F.col("history") == MIN_HISTORY_MONTHS)
        .select(*_SERIES_KEYS, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mes"))
        .withColumn("eve", year * 12 + F.col("mes") - 1)
    )
    features_df = as_of_join(
        targets,
        levels.select(*_SERIES_KEYS, "month", "level", "baseline"),
        _SERIES_KEYS,
        "eve",
        "month",
    )
    actuals = levels.filter(F.col("ano") == year).select(*_SERIES_KEYS, "mes", "median")
    test_df = lookup_join(features_df, seasonality, ["cultura", "mes"], "left").join(
        actuals, [*_SERIES_KEYS, "mes"], "left"
    )
    return Backtest(
        "price_forecast",
        test_df.withColumn(
            "prediction",
            F.col("level") * F.exp(F.zeroifnull("usual_move") * _SEASONAL_WEIGHT),
        ),
        (*_SERIES_KEYS, "mes"),
        lambda predicted: F.abs(predicted - F.col("median")) / F.col("median"),
    )


def price_forecast(
    spark: SparkSession, folder: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Forecast the producer price per kg for each month of ``year``, per crop and state with enough history."""
    return backtest_prices(
        open_star(spark, folder).fact(tables.MONTHLY_PRICES), year
    ).reported_as("forecast_kg")
