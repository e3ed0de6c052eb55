"""Load plan for the national cultivar registry (RNC) and its maintainer dimension."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.parsing import date
from celeiro.functions.text import (
    ColumnOrName,
    as_column,
    apply_corrections,
    scrubbed,
    split_alternate_name,
    value_of,
)
from celeiro.lakehouse import tables
from celeiro.lakehouse.incremental import insert_new_dimension_rows
from celeiro.lakehouse.star import StarSchema
from celeiro.lakehouse.store import Lakehouse
from celeiro.operators.frames import materialise, transform_columns
from celeiro.operators.joins import lookup_join, with_normalised_text
from celeiro.operators.ranking import first_per_key
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import ROW_DISCRIMINATOR_COLUMNS, match_crop_labels
from celeiro.quality import rules
from celeiro.sources import feeds
from celeiro.sources.csv_feeds import REGISTRY_NULL_TOKENS
from celeiro.sources.feeds import Landing

# Maps plant names misspelled in the registry to their correct spelling.
SPELLING_CORRECTIONS = {
    "Alocasia": "Alocásia",
    "Amarilis": "Amarílis",
    "Aralia": "Arália",
    "Bicuiba": "Bicuíba",
    "Bromelia": "Bromélia",
    "Cainga": "Caingá",
    "Catuaba": "Catuába",
    "Croton": "Cróton",
    "Euforbia": "Eufórbia",
    "Gipsofila": "Gipsófila",
    "Guaraiuva": "Guaraiúva",
    "Magnolia": "Magnólia",
    "Orquidea": "Orquídea",
    "OrquÍdea": "Orquídea",
    "Peperomia": "Peperômia",
    "Pera": "Pêra",
}

# Keywords in a maintainer's name that identify it as a public-sector body.
PUBLIC_BODIES = (
    "EMBRAPA",
    "UNIVERSIDADE",
    "INSTITUTO",
    "EPAGRI",
    "PESAGRO",
    "IAPAR",
    "SECRETARIA",
    "FACULDADE",
)
NO_SECTOR = "Nulo"

CLEANED_COLUMNS = (
    "cultivar",
    "nome_secundario",
    "nome_comum",
    "cultura",
    "nome_cientifico",
    "grupo_especie",
    "situacao",
    "nr_formulario",
    "nr_registro",
    "data_reg",
    "data_val",
    "ano",
    "mantenedor",
    "setor",
)
_FREE_TEXT_COLUMNS = (
    "cultivar",
    "nome_comum",
    "nome_cientifico",
    "grupo_especie",
    "situacao",
    "mantenedor",
)


def registry_text(raw: ColumnOrName) -> Column:
    return scrubbed(value_of(raw, REGISTRY_NULL_TOKENS))


def classify_sector(
    maintainer: ColumnOrName, public_keywords: Sequence[str] = PUBLIC_BODIES
) -> Column:
    """Classify the maintainer as ``Público`` or ``Privado``. Return null if the maintainer is null."""
    is_public = F.upper(maintainer).rlike("|".join(map(re.escape, public_keywords)))
    return F.when(is_public, "Público").when(
        as_column(maintainer).isNotNull(), "Privado"
    )


def clean_registry(raw: DataFrame) -> DataFrame:
    """Clean and parse the raw registry rows. ``cultura`` is the plant name, whether or not the crop is tracked."""
    name, alternate_name = split_alternate_name("cultivar")
    return (
        transform_columns(raw, _FREE_TEXT_COLUMNS, registry_text)
        .withColumns(
            {
                "cultivar": name,
                "nome_secundario": alternate_name,
                "nome_comum": apply_corrections("nome_comum", SPELLING_CORRECTIONS),
                "nr_formulario": value_of("nr_formulario", REGISTRY_NULL_TOKENS),
                "nr_registro": value_of("nr_registro", REGISTRY_NULL_TOKENS),
                "data_reg": date("data_registro"),
                "data_val": date("data_validade"),
                "setor": F.coalesce(classify_sector("mantenedor"), F.lit(NO_SECTOR)),
            }
        )
        .withColumns({"cultura": F.col("nome_comum"), "ano": F.year("data_reg")})
    )


def distinct_applications(cleaned: DataFrame) -> DataFrame:
    """Deduplicate on the cleaned columns, keeping the first row by ``linha``."""
    return first_per_key(cleaned, CLEANED_COLUMNS, ["linha"])


def tracked_registrations(applications: DataFrame, star: StarSchema) -> DataFrame:
    """Keep the first row per registration, dropping the registration if that row's crop is not tracked."""
    registrations_df = first_per_key(
        applications, ["nr_registro"], ["linha"]
    ).withColumnRenamed("cultura", "_label")
    crops_df = match_crop_labels(applications, "cultura", star.tracked_crops)
    return lookup_join(
        registrations_df, crops_df, ["_label"], spread_by=ROW_DISCRIMINATOR_COLUMNS
    ).withColumn("setor", classify_sector("mantenedor"))


def add_maintainers(lake: Lakehouse, applications: DataFrame) -> int:
    """Insert new maintainers from valid applications into the dimension, regardless of species."""
    candidates_df = applications.select(
        F.col("mantenedor").alias("nome"), "setor", "linha"
    )
    return insert_new_dimension_rows(lake, tables.MAINTAINERS, candidates_df, ["linha"])


CULTIVARS = FactLoad(
    source="cultivares",
    feed=feeds.CULTIVARS,
    contract=rules.CULTIVARS,
    table=tables.CULTIVARS,
    clean=clean_registry,
    resolve=tracked_registrations,
    drop_copies=distinct_applications,
    extend_dimension=add_maintainers,
)


def etl_cultivars(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load one row per registration of a tracked crop, after adding new maintainers to their dimension."""
    return run_load(spark, landing, CULTIVARS, root)


def dim_maintainer(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Insert new maintainers from the registry and return the maintainer dimension."""
    lake = Lakehouse(spark, root)
    add_maintainers(
        lake, CULTIVARS.good_rows(Landing(spark, landing).read(feeds.CULTIVARS))
    )
    return lake.read(tables.MAINTAINERS).select("nome", "id_mantenedor", "setor")


def clean_cultivar_registry(spark: SparkSession, landing: str) -> DataFrame:
    """Return the cleaned registry for all species, before validation. ``cultura`` is the normalised plant name."""
    applications = distinct_applications(
        clean_registry(Landing(spark, landing).read(feeds.CULTIVARS))
    )
    materialised_df = materialise(
        applications.select("linha", *CLEANED_COLUMNS), "applications"
    )
    return with_normalised_text(
        materialised_df, "nome_comum", "cultura", ROW_DISCRIMINATOR_COLUMNS
    ).select(materialised_df.columns)


def summarise_spelling_corrections(raw: DataFrame) -> DataFrame:
    """Return each cleaned plant name with its corrected spelling and raw row count."""
    grouped_by_name = (
        raw.groupBy("nome_comum")
        .count()
        .groupBy(registry_text("nome_comum").alias("nome_original"))
    )
    corrected_name = apply_corrections("nome_original", SPELLING_CORRECTIONS)
    return (
        grouped_by_name.agg(F.sum("count").alias("n_rows"))
        .dropna()
        .select(
            "nome_original",
            corrected_name.alias("nome_comum"),
            (corrected_name != F.col("nome_original")).alias("corrected"),
            "n_rows",
        )
    )


def correct_spellings(spark: SparkSession, landing: str) -> DataFrame:
    """Report which plant names in the registry have their accents corrected."""
    return summarise_spelling_corrections(Landing(spark, landing).read(feeds.CULTIVARS))
