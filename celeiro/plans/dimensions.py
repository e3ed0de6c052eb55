"""Loads for the crop and municipality dimensions. They are insert-only, so surrogate keys never change."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.errors import (
    SPARK_ERRORS,
    MissingColumnsError,
    MissingFeedError,
    summarise_error,
)
from celeiro.functions.text import has_value, trimmed_value, value_of
from celeiro.lakehouse.incremental import insert_new_dimension_rows
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import CROPS, MUNICIPALITIES
from celeiro.operators.frames import small_table
from celeiro.plans.matching import OFFICIAL_SOURCE, normalise_municipality_code
from celeiro.sources import feeds
from celeiro.sources.feeds import Landing

log = logging.getLogger(__name__)

UNKNOWN_STATE = "XX"


def build_crop_dimension(spark: SparkSession, crops: Sequence[str]) -> DataFrame:
    """Build the initial crop dimension for a new lakehouse."""
    return small_table(spark, enumerate(dict.fromkeys(crops), start=1), CROPS.ddl)


def seed_crops(star: StoredStar) -> None:
    """Assign a surrogate key to every tracked crop and persist the list of tracked crops in the lakehouse."""
    tracked_crops_df = build_crop_dimension(star.spark, star.tracked_crops)
    if star.lake.holds(CROPS):
        insert_new_dimension_rows(star.lake, CROPS, tracked_crops_df, ["id_cultura"])
    else:
        star.lake.append(CROPS, tracked_crops_df.coalesce(1))
    star.remember_crops()


def add_crops(lake: Lakehouse, df: DataFrame, label_col: str) -> int:
    """Insert new crop labels in order of their first ``linha``, trimmed and lower-cased with accents preserved."""
    candidates_df = df.select(
        F.lower(trimmed_value(label_col)).alias("nome_padronizado"), "linha"
    )
    return insert_new_dimension_rows(lake, CROPS, candidates_df, ["linha"])


def flatten_directory(directory_df: DataFrame) -> DataFrame:
    """Flatten the nested directory. The state comes from the micro-region, falling back to the immediate region."""
    state = F.coalesce(
        value_of("microrregiao.mesorregiao.uf.sigla"),
        value_of("regiao_imediata.regiao_intermediaria.uf.sigla"),
        F.lit(UNKNOWN_STATE),
    )
    return directory_df.select(
        "linha",
        value_of("id").alias("codigo_ibge"),
        value_of("nome").alias("nome"),
        F.upper(state).alias("uf"),
        value_of("microrregiao.id").alias("microrregiao_id"),
        F.lit(OFFICIAL_SOURCE).alias("origem"),
    )


def load_directory(lake: Lakehouse, landing: Landing) -> list[str]:
    """Insert new codes from the directory. If it is missing or unreadable, skip the load and return a warning."""
    try:
        directory_df = landing.read(feeds.DIRECTORY)
    except (MissingFeedError, MissingColumnsError, *SPARK_ERRORS) as error:
        warning = f"{MUNICIPALITIES.name} is left as it was: {summarise_error(error)}"
        log.warning(warning)
        return [warning]
    insert_new_dimension_rows(
        lake, MUNICIPALITIES, flatten_directory(directory_df), ["linha"]
    )
    return []


def backfill_municipalities(
    lake: Lakehouse, harvests_df: DataFrame, zoning_df: DataFrame
) -> int:
    """Backfill missing municipality codes from the raw harvest survey and zoning data, preferring the survey."""
    place_name = value_of("d1n")
    state_suffix = r" - ([A-Z]{2})\z"
    harvest_candidates_df = harvests_df.filter(
        F.col("d1c").rlike(r"(?U)\A\s*[0-9]")
    ).select(
        "linha",
        normalise_municipality_code("d1c").alias("codigo_ibge"),
        F.regexp_replace(place_name, state_suffix, "").alias("nome"),
        F.nullif(F.regexp_extract(place_name, state_suffix, 1), F.lit("")).alias("uf"),
        F.lit("pam").alias("origem"),
        F.lit(1).alias("precedence"),
    )
    zoning_candidates_df = zoning_df.filter(has_value("geocodigo")).select(
        "linha",
        normalise_municipality_code("geocodigo").alias("codigo_ibge"),
        value_of("municipio").alias("nome"),
        value_of("uf").alias("uf"),
        F.lit("zarc").alias("origem"),
        F.lit(2).alias("precedence"),
    )
    candidates_df = harvest_candidates_df.unionByName(zoning_candidates_df).withColumn(
        "microrregiao_id", F.lit(None).cast("string")
    )
    return insert_new_dimension_rows(
        lake, MUNICIPALITIES, candidates_df, ["precedence", "linha"]
    )


def dim_crop(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Seed the tracked crops, insert any other crops found in the harvest survey, and return the dimension."""
    lake = Lakehouse(spark, root)
    seed_crops(StoredStar(lake))
    add_crops(lake, Landing(spark, landing).read(feeds.HARVESTS), "cultura_raw")
    return lake.read(CROPS).select("nome_padronizado", "id_cultura")


def dim_municipality(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the official directory, keeping the first entry per code, and return the dimension."""
    lake = Lakehouse(spark, root)
    load_directory(lake, Landing(spark, landing))
    return lake.read(MUNICIPALITIES).select("codigo_ibge", "id_municipio", "nome", "uf")


def dim_municipality_backfill(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the directory, backfill missing municipalities, and return the dimension including ``origem``."""
    lake = Lakehouse(spark, root)
    landing_zone = Landing(spark, landing)
    load_directory(lake, landing_zone)
    backfill_municipalities(
        lake, landing_zone.read(feeds.HARVESTS), landing_zone.read(feeds.ZONING)
    )
    return lake.read(MUNICIPALITIES).select(
        "codigo_ibge", "id_municipio", "nome", "uf", "origem"
    )
