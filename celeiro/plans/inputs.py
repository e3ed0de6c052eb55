"""Load plans for the farm input registries: pesticides (Agrofit) and fertiliser establishments (SIPEAGRO)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.functions.text import trimmed_value, value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.ranking import first_per_key
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import join_municipality_by_name
from celeiro.quality import rules
from celeiro.sources import feeds

# Maps each cleaned column to its raw source column.
PESTICIDE_COLUMNS = {
    "cultura": "cultura",
    "cultura_raw": "cultura",
    "nr_registro": "nr_registro",
    "marca_comercial": "marca_comercial",
    "ingrediente_ativo": "ingrediente_ativo",
    "titular_registro": "titular_de_registro",
    "classe": "classe",
    "situacao": "situacao",
    "praga_comum": "praga_nome_comum",
}
SITE_COLUMNS = {
    "nr_registro_estabelecimento": "numero_registro_estabelecimento",
    "uf": "unidade_da_federacao",
    "municipio": "municipio",
    "status_registro": "status_do_registro",
    "cnpj": "cnpj",
    "razao_social": "razao_social",
    "nome_fantasia": "nome_fantasia",
    "area_atuacao": "area_atuacao",
    "atividade": "atividade",
    "classificacao": "classificacao",
}


def clean_pesticides(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {name: value_of(source_col) for name, source_col in PESTICIDE_COLUMNS.items()}
    )


def clean_sites(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {name: trimmed_value(source_col) for name, source_col in SITE_COLUMNS.items()}
    )


def current_sites(listings: DataFrame, star: StarSchema) -> DataFrame:
    """Return the first row per registration, from its latest download. Sites with no municipality match are kept."""
    sites_df = first_per_key(listings, ["nr_registro_estabelecimento"], ["linha"])
    return join_municipality_by_name(sites_df, star.municipalities(), "left")


PESTICIDES = FactLoad(
    source="agrofit",
    feed=feeds.PESTICIDES,
    contract=rules.PESTICIDES,
    table=tables.PESTICIDES,
    clean=clean_pesticides,
    crop_label="cultura",
)
FERTILISER_SITES = FactLoad(
    source="fertilizantes",
    feed=feeds.FERTILISER_SITES,
    contract=rules.FERTILISER_SITES,
    table=tables.FERTILISER_SITES,
    clean=clean_sites,
    resolve=current_sites,
)


def etl_pesticides(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the pesticide registry: one row per product, tracked crop and pest, regardless of status."""
    return run_load(spark, landing, PESTICIDES, root)


def etl_fertiliser_sites(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the fertiliser establishments: one row per registration, regardless of status."""
    return run_load(spark, landing, FERTILISER_SITES, root)
