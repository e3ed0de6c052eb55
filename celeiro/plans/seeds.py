"""Seed production (SIGEF): commercial seed fields and farmers' saved-seed declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from celeiro.functions.parsing import comma_number, date
from celeiro.functions.text import value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import join_municipality_by_name
from celeiro.quality import rules
from celeiro.sources import feeds


def clean_seed_fields(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            **{
                name: value_of(name)
                for name in (
                    "safra",
                    "especie",
                    "categoria",
                    "municipio",
                    "uf",
                    "status",
                )
            },
            "cultura": value_of("especie"),
            "cultivar_raw": value_of("cultivar"),
            "data_plantio": date("data_do_plantio"),
            "data_colheita": date("data_de_colheita"),
            "area_ha": comma_number("area"),
            "producao_bruta_t": comma_number("producao_bruta"),
            "producao_est_t": comma_number("producao_estimada"),
        }
    )


def clean_seed_reserves(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            **{
                name: value_of(name)
                for name in ("periodo", "especie", "municipio", "uf")
            },
            "cultura": value_of("especie"),
            "tipo_periodo": value_of("tipoperiodo"),
            "cultivar_raw": value_of("cultivar"),
            "data_plantio": value_of("dataplantio"),
            "area_total_ha": comma_number("areatotal"),
            "area_plantada_ha": comma_number("areaplantada"),
            "area_estimada_ha": comma_number("areaestimada"),
            "quantidade_reservada_t": comma_number("quantreservada"),
        }
    )


def in_known_places(rows: DataFrame, star: StarSchema) -> DataFrame:
    return join_municipality_by_name(rows, star.municipalities())


SEED_FIELDS = FactLoad(
    source="sigef",
    feed=feeds.SEED_FIELDS,
    contract=rules.SEED_FIELDS,
    table=tables.SEED_FIELDS,
    clean=clean_seed_fields,
    resolve=in_known_places,
    crop_label="especie",
)
SEED_RESERVES = FactLoad(
    source="sigef",
    feed=feeds.SEED_RESERVES,
    contract=rules.SEED_RESERVES,
    table=tables.SEED_RESERVES,
    clean=clean_seed_reserves,
    resolve=in_known_places,
    crop_label="especie",
)


def etl_seed_fields(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the seed fields of tracked crops in known municipalities."""
    return run_load(spark, landing, SEED_FIELDS, root)


def etl_seed_reserves(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the saved-seed declarations of tracked crops in known municipalities."""
    return run_load(spark, landing, SEED_RESERVES, root)
