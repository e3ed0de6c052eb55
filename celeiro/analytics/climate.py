"""Analyses of daily weather.

The fact table has one row per municipality and day, so a window partitioned by municipality is bounded by the
number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.functions.calendar import ten_day_period_length, ten_day_period
from celeiro.functions.measures import exact_mean, exact_sum
from celeiro.lakehouse import tables
from celeiro.operators.intervals import sum_over_intervals
from celeiro.plans.landed import open_star

FROST_THRESHOLD_C = 2.0
DRY_DAY_THRESHOLD_MM = 1.0
DRY_PERIOD_THRESHOLD_MM = 10.0
LONG_DRY_SPELL_DAYS = 15
# Growing degree days (GDD) accumulate when the daily mean temperature exceeds this base.
GDD_BASE_TEMP_C = 10.0

PRECIPITATION_COLUMN = "precipitacao_total_mm"


def count_frost_days() -> Column:
    """Return an aggregate expression that counts days at or below the ground frost threshold."""
    return F.count_if(F.col("temp_min_c") <= FROST_THRESHOLD_C).cast("int")


def yearly_weather(weather: DataFrame) -> DataFrame:
    """Aggregate days with a rain reading, total rain, mean temperature and frost days by municipality and year."""
    return weather.groupBy("codigo_ibge", F.year("data").alias("ano")).agg(
        F.count(PRECIPITATION_COLUMN).cast("int").alias("observed_days"),
        exact_sum(PRECIPITATION_COLUMN).alias("rain_mm"),
        exact_mean("temp_media_c").alias("temp_media_c"),
        count_frost_days().alias("frost_days"),
    )


def find_dry_spells(
    weather: DataFrame,
    min_days: int = LONG_DRY_SPELL_DAYS,
    dry_day_mm: float = DRY_DAY_THRESHOLD_MM,
) -> DataFrame:
    """Return each maximal run of at least ``min_days`` consecutive dry days. A missing day or reading ends a run."""
    # Gaps and islands: date minus row number is constant across consecutive days, so it identifies the run.
    run_id = F.unix_date("data") - F.row_number().over(
        Window.partitionBy("codigo_ibge").orderBy("data")
    )
    return (
        weather.filter(F.col(PRECIPITATION_COLUMN) < dry_day_mm)
        .withColumn("run", run_id)
        .groupBy("codigo_ibge", "run")
        .agg(
            F.min("data").alias("first_day"),
            F.max("data").alias("last_day"),
            F.count("*").cast("int").alias("n_days"),
            F.max("temp_max_c").alias("peak_temp_c"),
        )
        .filter(F.col("n_days") >= min_days)
        .drop("run")
    )


def dry_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return all dry spells of at least 15 consecutive days with less than 1 mm of rain per day."""
    return open_star(spark, folder).reduced(tables.WEATHER, find_dry_spells)


def summarise_periods(weather: DataFrame) -> DataFrame:
    """Compute rain statistics and the share of dry and frost years per ten-day period, using complete periods only."""
    complete_periods = (
        weather.dropna(subset=[PRECIPITATION_COLUMN, "temp_min_c"])
        .groupBy("codigo_ibge", F.year("data"), ten_day_period("data").alias("period"))
        .agg(
            (F.count("*") == ten_day_period_length(F.min("data"))).alias("is_complete"),
            exact_sum(PRECIPITATION_COLUMN).alias("rain"),
            count_frost_days().alias("frosts"),
        )
        .filter("is_complete")
    )
    return complete_periods.groupBy("codigo_ibge", "period").agg(
        F.count("*").cast("int").alias("n_years"),
        exact_mean("rain").alias("mean_rain_mm"),
        F.min("rain").alias("min_rain_mm"),
        (F.count_if(F.col("rain") < DRY_PERIOD_THRESHOLD_MM) / F.count("*")).alias(
            "dry_share"
        ),
        (F.count_if(F.col("frosts") > 0) / F.count("*")).alias("frost_share"),
    )


def ten_day_climate(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each municipality's climate by the ten-day periods used in climate-risk zoning."""
    return open_star(spark, folder).reduced(tables.WEATHER, summarise_periods)


def aggregate_growing_season_weather(
    seed_fields: DataFrame, weather: DataFrame
) -> DataFrame:
    """Sum rain, growing degree days and frost days from planting to harvest, per crop, municipality and date range."""
    growing_seasons = (
        seed_fields.filter(F.col("data_plantio") <= F.col("data_colheita"))
        .groupBy("cultura", "codigo_ibge", "data_plantio", "data_colheita")
        .agg(F.count("*").alias("n_fields"))
    )
    degrees_above_base = F.col("temp_media_c") - GDD_BASE_TEMP_C
    daily_measures = weather.select(
        "codigo_ibge",
        "data",
        F.lit(1).alias("weather_days"),
        F.col(PRECIPITATION_COLUMN).alias("rain_mm"),
        F.when(degrees_above_base <= 0, 0.0)
        .otherwise(degrees_above_base)
        .alias("degree_days"),
        (F.col("temp_min_c") <= FROST_THRESHOLD_C).cast("int").alias("frost_days"),
    )
    totals = sum_over_intervals(
        growing_seasons,
        daily_measures,
        ["codigo_ibge"],
        "data",
        "data_plantio",
        "data_colheita",
    )
    return totals.withColumns(
        {
            name: F.zeroifnull(name).cast("int")
            for name in ("weather_days", "frost_days")
        }
    )


def seed_field_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return growing-season weather totals for seed fields."""
    star = open_star(spark, folder)
    return aggregate_growing_season_weather(
        star.fact(tables.SEED_FIELDS), star.fact(tables.WEATHER)
    )
