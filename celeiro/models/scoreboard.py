"""Collect all models' held-out scores in one table to check that each still beats its baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR, crop_year_panel
from celeiro.lakehouse import tables
from celeiro.models.prices import backtest_prices
from celeiro.models.yields import backtest_failures, backtest_yields, predict_yields
from celeiro.operators.frames import union_by_name
from celeiro.plans.landed import open_star


def model_scores(
    spark: SparkSession, folder: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Return the mean error of each model and its baseline on ``year``; lower is better."""
    yield_predictions = predict_yields(crop_year_panel(spark, folder), year)
    prices = open_star(spark, folder).fact(tables.MONTHLY_PRICES)
    backtests = (
        backtest_yields(yield_predictions, year),
        backtest_failures(yield_predictions, year),
        backtest_prices(prices, year),
    )
    scores = union_by_name(backtest.scores() for backtest in backtests)
    return scores.withColumn("beats_baseline", F.col("score") < F.col("baseline_score"))
