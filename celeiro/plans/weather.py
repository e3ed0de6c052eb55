"""Daily weather (Open-Meteo). API responses contain parallel daily arrays and may overlap or revise earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.calendar import year_month
from celeiro.functions.parsing import date, finite
from celeiro.functions.text import value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.incremental import upsert_latest
from celeiro.lakehouse.star import StarSchema, StoredStar
from celeiro.lakehouse.store import first_per_table_key
from celeiro.operators.frames import (
    STREAMED_TASKS,
    with_optimizer_barrier,
    estimate_size_bytes,
    task_count,
)
from celeiro.operators.ranking import first_per_key
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.quality import rules
from celeiro.sources import feeds

STATION = "OPEN-METEO"

# Maps each measure column to its source array in the API response.
DAILY_MEASURES = {
    "precipitacao_total_mm": "precipitation_sum",
    "temp_max_c": "temperature_2m_max",
    "temp_min_c": "temperature_2m_min",
    "temp_media_c": "temperature_2m_mean",
}

_READING_VERSION_COLUMNS = ("consultado_em", "linha", "_lag")
# A low estimate of one daily reading's size in the landing zone, used to size a lazy plan without running a count.
_BYTES_PER_DAY = 3


def clean_answers(raw: DataFrame) -> DataFrame:
    return raw.withColumn("codigo_ibge", value_of("codigo_ibge"))


def explode_days(answers: DataFrame) -> DataFrame:
    """Explode each response into one row per day, with a 1-based ``posicao``. Short measure arrays yield nulls."""
    exploded_df = answers.select(
        "*", F.posexplode("daily.time").alias("_index", "_day")
    )
    measures = {
        name: finite(F.get(f"daily.{array_field}", "_index"))
        for name, array_field in DAILY_MEASURES.items()
    }
    return exploded_df.withColumns(
        {"posicao": F.col("_index") + 1, "data": date("_day"), **measures}
    ).drop("daily", "_index", "_day")


def extract_daily_readings(
    answers: DataFrame, star: StarSchema, n_partitions: int = 1
) -> DataFrame:
    """Explode readings with a valid date and a known municipality, repartitioning first if ``n_partitions`` > 1."""
    matched_df = join_municipality_by_code(
        answers, normalise_municipality_code("codigo_ibge"), star.municipalities()
    )
    if n_partitions > 1:
        matched_df = matched_df.repartition(n_partitions, "linha")
    readings_df = with_optimizer_barrier(explode_days(matched_df), "data").filter(
        F.col("data").isNotNull()
    )
    # ``_lag`` orders a response's readings for the same date just as ``posicao`` does, but is nearly constant across
    # dates, so it compresses much better in the shuffle.
    readings_df = readings_df.withColumn("_lag", F.col("posicao") - F.unix_date("data"))
    return readings_df.withColumns(
        {
            "umidade_media": F.lit(None).cast("double"),
            "estacao_id": F.lit(STATION),
            "ano_mes": year_month("data"),
        }
    )


def latest_readings(answers: DataFrame, star: StarSchema) -> DataFrame:
    """Return the latest reading per municipality and day, without filling its nulls from earlier readings."""
    order_by = [F.desc(name) for name in _READING_VERSION_COLUMNS]
    if isinstance(star, StoredStar):
        n_readings = answers.agg(F.sum(F.array_size("daily.time"))).first()[0] or 0
        # Repartitioning responses is cheaper than spilling a file split's exploded rows during the partitioned write.
        readings_df = extract_daily_readings(
            answers,
            star,
            (
                STREAMED_TASKS
                if task_count(star.spark, n_readings) > STREAMED_TASKS
                else 1
            ),
        )
        return first_per_table_key(tables.WEATHER, readings_df, order_by, n_readings)
    # Each task sorts its readings to deduplicate them, and a single file split can contain tens of millions.
    n_partitions = task_count(
        star.spark, estimate_size_bytes(answers) // _BYTES_PER_DAY
    )
    return first_per_key(
        extract_daily_readings(answers, star, n_partitions),
        tables.WEATHER.key,
        order_by,
    )


WEATHER = FactLoad(
    source="open_meteo",
    feed=feeds.WEATHER,
    contract=rules.WEATHER,
    table=tables.WEATHER,
    clean=clean_answers,
    resolve=latest_readings,
    place_code="codigo_ibge",
)


def upsert_responses(star: StoredStar, answers: DataFrame) -> list[str]:
    """Upsert a batch of raw responses into the fact table and return the affected partitions.

    A stored reading is replaced only by a newer one, so late, out-of-order and replayed batches are safe.
    """
    readings_df = extract_daily_readings(
        WEATHER.good_rows(WEATHER.feed.conform(answers)), star
    )
    return upsert_latest(
        star.lake,
        tables.WEATHER,
        readings_df,
        _READING_VERSION_COLUMNS,
        few_repeats=True,
    )


def etl_weather(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load all weather responses, overwriting the fact table."""
    return run_load(spark, landing, WEATHER, root)
