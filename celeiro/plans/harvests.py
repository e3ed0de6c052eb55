"""Load plan for the municipal harvest survey (IBGE's PAM, via SIDRA). Pivots one raw row per variable to measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.measures import exact_mean
from celeiro.functions.parsing import integer, number
from celeiro.functions.text import has_value, value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.frames import with_optimizer_barrier
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.quality import rules
from celeiro.sources import feeds

# Maps a substring of the variable label to its measure column. If several match, the last entry takes precedence.
VARIABLES = {
    "Área plantada": "area_plantada_ha",
    "Área colhida": "area_colhida_ha",
    "Quantidade produzida": "qtde_produzida_ton",
    "Valor da produção": "valor_producao_mil_reais",
}


def clean_harvests(raw: DataFrame) -> DataFrame:
    matches = (
        F.when(F.col("d2n").contains(label), measure)
        for label, measure in reversed(VARIABLES.items())
    )
    return raw.withColumns(
        {
            "cultura": value_of("cultura_raw"),
            "cod_municipio_ibge": normalise_municipality_code("d1c"),
            "ano": integer("d3n"),
            "medida": F.coalesce(*matches),
            "valor": number("v"),
        }
    )


def pivot_measures(values: DataFrame, star: StarSchema) -> DataFrame:
    """Pivot to one row per crop, municipality and year, averaging duplicate and revised values.

    The municipality dimension is joined after the aggregation, when the join key is no longer skewed.
    """
    parsed_cols = ("ano", "medida", "valor")
    valid_df = with_optimizer_barrier(
        values.filter(has_value("d1n")), *parsed_cols
    ).dropna(subset=parsed_cols)
    measures = (
        exact_mean(F.when(F.col("medida") == name, F.col("valor"))).alias(name)
        for name in VARIABLES.values()
    )
    harvests_df = valid_df.groupBy("cultura", "cod_municipio_ibge", "ano").agg(
        *measures
    )
    return join_municipality_by_code(
        harvests_df, F.col("cod_municipio_ibge"), star.municipalities()
    )


HARVESTS = FactLoad(
    source="sidra",
    feed=feeds.HARVESTS,
    contract=rules.HARVESTS,
    table=tables.HARVESTS,
    clean=clean_harvests,
    resolve=pivot_measures,
    crop_label="cultura_raw",
    place_code="d1c",
)


def etl_pam(spark: SparkSession, landing: str, root: str | None = None) -> DataFrame:
    """Load the harvest survey, overwriting only the years present in the batch."""
    return run_load(spark, landing, HARVESTS, root)
