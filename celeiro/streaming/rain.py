"""Maintain monthly rainfall and frost aggregates as weather responses arrive, including revisions to earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.analytics.climate import PRECIPITATION_COLUMN, count_frost_days
from celeiro.functions.calendar import format_year_month
from celeiro.functions.measures import exact_sum
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.tables import Table
from celeiro.plans.weather import WEATHER, upsert_responses
from celeiro.reports.application import rain_in_window
from celeiro.streaming.inbox import MicroBatch, StreamJob

MONTHLY_RAIN_TABLE = Table(
    "chuva_mensal",
    "id_municipio int, ano_mes int, n_days int, rain_mm double, frost_days int",
    partition="ano_mes",
    bucketed_by="id_municipio",
    rebalanced=True,
)


def update_months(star: StoredStar, batch: MicroBatch) -> None:
    """Upsert into the daily fact table and reaggregate the affected partitions to avoid double-counting revised days."""
    daily_df = star.lake.read(WEATHER.table, upsert_responses(star, batch.rows))
    monthly_df = daily_df.groupBy("id_municipio", "ano_mes").agg(
        F.count("*").alias("n_days"),
        exact_sum(PRECIPITATION_COLUMN).alias("rain_mm"),
        count_frost_days().alias("frost_days"),
    )
    star.lake.replace_partitions(MONTHLY_RAIN_TABLE, monthly_df)


MONTHLY_RAIN_JOB = StreamJob("monthly-rain", WEATHER.feed, update_months)


def monthly_rain(star: StoredStar) -> DataFrame:
    """Return the current monthly totals and whether rainfall was suitable for fertiliser application."""
    return star.with_names(star.lake.read(MONTHLY_RAIN_TABLE)).select(
        "codigo_ibge",
        format_year_month("ano_mes").alias("mes_referencia"),
        "n_days",
        "rain_mm",
        "frost_days",
        rain_in_window("rain_mm").alias("rain_in_window"),
    )
