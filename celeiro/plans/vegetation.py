"""The yearly satellite vegetation index (NDVI) of each municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.functions.parsing import integer, number
from celeiro.functions.text import value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.ranking import first_per_key
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.quality import rules
from celeiro.sources import feeds


def clean_vegetation(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "codigo_ibge": value_of("codigo_ibge"),
            "ano": integer("ano"),
            "ndvi_max_safra": number("ndvi_max_safra"),
            "ndvi_mean_safra": number("ndvi_mean_safra"),
        }
    )


def first_of_each_year(seasons: DataFrame, star: StarSchema) -> DataFrame:
    matched_df = join_municipality_by_code(
        seasons, normalise_municipality_code("codigo_ibge"), star.municipalities()
    )
    return first_per_key(matched_df, ["codigo_ibge", "ano"], ["linha"])


VEGETATION = FactLoad(
    source="ndvi",
    feed=feeds.VEGETATION,
    contract=rules.VEGETATION,
    table=tables.VEGETATION,
    clean=clean_vegetation,
    resolve=first_of_each_year,
    place_code="codigo_ibge",
)


def etl_ndvi(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Load the vegetation index, keeping the first valid row per municipality and year."""
    return run_load(spark, landing, VEGETATION, root)
