"""Predict a year's yields and crop failures before the harvest survey is published.

A single ridge regression is fitted across all crops. It models yield, relative to the crop's geometric mean,
from the municipality's historical yield level and the year's local vegetation and weather anomalies.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR, crop_year_panel
from celeiro.functions.measures import below
from celeiro.functions.parsing import finite
from celeiro.models.scoring import ROUNDING_DECIMALS, Backtest
from celeiro.operators.frames import materialise
from celeiro.operators.joins import with_group_aggregates
from celeiro.reports.profiles import FAILURE_YIELD

_KEYS = ("cultura", "codigo_ibge")

# Relative yields outside this range are data entry errors, and are clamped so they do not distort the fit.
_PLAUSIBLE_RELATIVE_YIELD = (0.0, 4.0)
# NDVI anomalies outside this range indicate clouds or water rather than crops.
_PLAUSIBLE_INDEX_CHANGE = (-0.25, 0.25)
# Weight of the crop-level prior, in years of a municipality's own history.
_PRIOR_YEARS = 0.3
_MIN_OBSERVED_DAYS = 180
_RIDGE_PENALTY = 1e-3
# How sharply the odds of failure fall as the predicted yield passes the threshold.
_FAILURE_STEEPNESS = 4


def build_yield_features(panel: DataFrame, year: int) -> DataFrame:
    """Build ``features`` for planted rows up to ``year``: the local level and its interaction with each anomaly."""
    has_enough_days = F.col("observed_days") >= _MIN_OBSERVED_DAYS
    anomalies = _with_training_targets(panel, year).withColumns(
        {
            "trend": _deviation_from_mean(F.col("ano").cast("double")),
            "mean_index": _deviation_from_mean(F.col("ndvi_mean_safra")),
            "peak_index": _deviation_from_mean(F.col("ndvi_max_safra")),
            "wetness": _deviation_from_mean(
                F.when(
                    has_enough_days, F.log1p(F.try_divide("rain_mm", "observed_days"))
                )
            ),
            "frosts": _deviation_from_mean(
                F.when(has_enough_days, F.log1p("frost_days"))
            ),
            "level": 1 + _leave_one_out_mean(F.col("relative") - 1, _PRIOR_YEARS),
            "own_mean": F.avg("known").over(Window.partitionBy(*_KEYS)),
        }
    )
    mean_index, peak_index = (
        _clamp(F.col(name), *_PLAUSIBLE_INDEX_CHANGE)
        for name in ("mean_index", "peak_index")
    )
    anomalies = anomalies.withColumn(
        "greenness", F.coalesce((mean_index + peak_index) / 2, mean_index, peak_index)
    )
    # Droughts are regional, so the state's mean anomaly smooths noisy NDVI values and imputes missing ones.
    enriched = with_group_aggregates(
        anomalies.fillna({"uf": ""}), ["uf", "ano"], state_greenness=F.avg("greenness")
    )
    greenness = F.coalesce("greenness", "state_greenness")
    # Negative anomalies affect yield more than equal positive ones, so they get separate coefficients.
    negative_anomalies = (
        F.least(signal, F.lit(0.0)) for signal in (greenness, "wetness")
    )
    signals = (
        "trend",
        greenness,
        "state_greenness",
        "wetness",
        "frosts",
        *negative_anomalies,
    )
    features = F.array(
        "level", *(F.col("level") * F.zeroifnull(finite(signal)) for signal in signals)
    )
    return materialise(enriched.withColumn("features", features), "features")


def _with_training_targets(panel: DataFrame, year: int) -> DataFrame:
    """Add the ``known`` and ``relative`` yields, both null from ``year`` on. Drop crops with no training data."""
    planted = panel.filter((F.col("ano") <= year) & (F.col("area_plantada_ha") > 0))
    with_crop_stats = with_group_aggregates(
        planted.withColumn("known", F.when(F.col("ano") < year, finite("yield_t_ha"))),
        ["cultura"],
        spread_by=["codigo_ibge"],
        # Use the geometric mean, which is robust to data entry errors.
        crop_norm=F.zeroifnull(F.exp(F.avg(F.log("known")))),
        crop_mean=F.avg("known"),
        crop_failure_rate=F.avg(_crop_failure_indicator("known")),
    )
    relative_yield = _clamp(
        F.try_divide("known", "crop_norm"), *_PLAUSIBLE_RELATIVE_YIELD
    )
    return with_crop_stats.dropna(subset="crop_mean").withColumn(
        "relative", relative_yield
    )


def _deviation_from_mean(value: Column) -> Column:
    return value - _leave_one_out_mean(value)


def _leave_one_out_mean(value: Column, prior_years: float = 0.0) -> Column:
    """Average the series' other training rows to avoid target leakage. The prior shrinks the mean towards 0."""
    window = Window.partitionBy(*_KEYS)
    train_value = F.when(F.col("known").isNotNull(), value)
    total = F.zeroifnull(F.sum(train_value).over(window)) - F.zeroifnull(train_value)
    return F.try_divide(
        total,
        F.count(train_value).over(window)
        - train_value.isNotNull().cast("int")
        + prior_years,
    )


def predict_yields(panel: DataFrame, year: int) -> DataFrame:
    """Fit on the years before ``year`` and add the ``expected`` yield to the ``build_yield_features`` output."""
    features_df = build_yield_features(panel, year)
    train_df = features_df.dropna(subset="relative").select(
        array_to_vector("features").alias("features"), "relative"
    )
    if train_df.isEmpty():
        return features_df.withColumn("expected", F.col("crop_norm"))
    model = LinearRegression(
        labelCol="relative", solver="normal", regParam=_RIDGE_PENALTY
    ).fit(train_df)
    intercept, *weights = (
        round(float(weight), ROUNDING_DECIMALS)
        for weight in (model.intercept, *model.coefficients)
    )
    relative_yield = sum(
        (F.col("features")[index] * weight for index, weight in enumerate(weights)),
        F.lit(intercept),
    )
    predicted_yield = _clamp(relative_yield, *_PLAUSIBLE_RELATIVE_YIELD) * F.col(
        "crop_norm"
    )
    return features_df.withColumn(
        "expected", F.round(predicted_yield, ROUNDING_DECIMALS)
    )


def backtest_yields(expected: DataFrame, year: int) -> Backtest:
    """Backtest yields by absolute error relative to the crop mean. The baseline is the municipality's mean yield."""
    test_df = expected.filter(F.col("ano") == year)
    scale = F.when(F.col("crop_mean") > 0, F.col("crop_mean"))
    return Backtest(
        "yield_model",
        test_df.withColumns(
            {
                "prediction": F.col("expected"),
                "baseline": F.coalesce("own_mean", "crop_mean"),
            }
        ),
        _KEYS,
        lambda predicted: F.abs(predicted - F.col("yield_t_ha")) / scale,
    )


def backtest_failures(expected: DataFrame, year: int) -> Backtest:
    """Backtest failure probabilities by Brier score. The baseline is the crop's historical failure rate.

    The expected yield is mapped to a log-logistic failure probability, then calibrated linearly on past years.
    """
    risk_score = 1 / (1 + F.pow(F.col("expected") / FAILURE_YIELD, _FAILURE_STEEPNESS))
    coefficients = expected.agg(
        F.regr_intercept(_crop_failure_indicator("known"), risk_score),
        F.regr_slope(_crop_failure_indicator("known"), risk_score),
    ).first()
    calibrated = F.coalesce(
        F.lit(coefficients[0]) + F.lit(coefficients[1]) * risk_score,
        "crop_failure_rate",
    )
    probability = F.round(_clamp(calibrated, 0.0, 1.0), ROUNDING_DECIMALS)
    test_df = expected.filter(F.col("ano") == year)
    return Backtest(
        "crop_failure_model",
        test_df.withColumns(
            {"prediction": probability, "baseline": F.col("crop_failure_rate")}
        ),
        _KEYS,
        lambda predicted: F.pow(predicted - _crop_failure_indicator("yield_t_ha"), 2),
    )


def yield_model(spark: SparkSession, folder: str, year: int = LATEST_YEAR) -> DataFrame:
    """Predict the yield, in tonnes per hectare, of every crop and municipality planted in ``year``."""
    expected = predict_yields(crop_year_panel(spark, folder), year)
    return backtest_yields(expected, year).reported_as("predicted_yield")


def crop_failure_model(
    spark: SparkSession, folder: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Predict the probability that each crop and municipality planted in ``year`` yields under 1 t/ha."""
    expected = predict_yields(crop_year_panel(spark, folder), year)
    return backtest_failures(expected, year).reported_as("failure_probability")


def _crop_failure_indicator(yield_col: str) -> Column:
    return below(yield_col, F.lit(FAILURE_YIELD)).cast("double")


def _clamp(value: Column, low: float, high: float) -> Column:
    return F.when(value < low, low).when(value > high, high).otherwise(value)
