"""CONAB state harvest figures and price quotes. Each fact table stores two overlapping feeds without merging them."""

from __future__ import annotations

import dataclasses

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.parsing import comma_number, date, integer_or_zero, number
from celeiro.functions.text import trimmed_value, value_of
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.plans.load import FactLoad, run_load
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.quality import rules
from celeiro.sources import feeds

HISTORY = "producao_historica"
ESTIMATES = "producao_estimativa"
STATE_MONTHLY = "precos_uf_mensal"
MUNICIPAL_MONTHLY = "precos_mun_mensal"
STATE_WEEKLY = "precos_uf_semanal"
MUNICIPAL_WEEKLY = "precos_mun_semanal"


def clean_forecasts(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            "cultura": value_of("produto"),
            "uf": trimmed_value("uf"),
            "ano_agricola": trimmed_value("ano_agricola"),
            "safra": trimmed_value("dsc_safra_previsao"),
            "area_plantada_mil_ha": number("area_plantada_mil_ha"),
            "producao_mil_t": number("producao_mil_t"),
            "produtividade_t_ha": number("produtividade_mil_ha_mil_t"),
        }
    )


def clean_prices(raw: DataFrame) -> DataFrame:
    """Parse raw price quotes. An unparseable year becomes 0, which the contract then rejects."""
    return raw.withColumns(
        {
            "cultura": value_of("produto"),
            "uf": trimmed_value("uf"),
            "cod_municipio_ibge": trimmed_value("cod_ibge"),
            "ano": integer_or_zero("ano"),
            "mes": integer_or_zero("mes"),
            "semana": integer_or_zero("semana"),
            "data_referencia": trimmed_value("data_inicial_final_semana"),
            "nivel_comercializacao": trimmed_value("dsc_nivel_comercializacao"),
            "valor_kg": comma_number("valor_produto_kg"),
        }
    )


def locate_quotes(quotes: DataFrame, star: StarSchema) -> DataFrame:
    """Left join quotes to the municipality dimension, since state-level quotes have no municipality."""
    return join_municipality_by_code(
        quotes, normalise_municipality_code("cod_ibge"), star.municipalities(), "left"
    )


def filter_valid_quotes(prices: DataFrame, feed_name: str) -> DataFrame:
    """Filter a price fact table to the rows from ``feed_name`` with a positive price."""
    return prices.filter((F.col("feed") == feed_name) & (F.col("valor_kg") > 0))


def week_start() -> Column:
    """Parse the start date of a weekly quote's ``dd/mm/yyyy - dd/mm/yyyy`` range."""
    return date("data_referencia")


FORECASTS = FactLoad(
    source="conab",
    feed=feeds.FORECASTS,
    contract=rules.FORECASTS,
    table=tables.FORECASTS,
    clean=clean_forecasts,
    crop_label="produto",
    feed_names=(HISTORY, ESTIMATES),
)
MONTHLY_PRICES = FactLoad(
    source="conab",
    feed=feeds.PRICES,
    contract=rules.PRICES,
    table=tables.MONTHLY_PRICES,
    clean=clean_prices,
    resolve=locate_quotes,
    crop_label="produto",
    feed_names=(STATE_MONTHLY, MUNICIPAL_MONTHLY),
)
WEEKLY_PRICES = dataclasses.replace(
    MONTHLY_PRICES,
    table=tables.WEEKLY_PRICES,
    feed_names=(STATE_WEEKLY, MUNICIPAL_WEEKLY),
)


def etl_conab_production(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the state harvest history and forecasts, overwriting only the feeds present in the batch."""
    return run_load(spark, landing, FORECASTS, root)


def etl_prices_monthly(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the monthly state and municipal quotes, overwriting only the feeds present in the batch."""
    return run_load(spark, landing, MONTHLY_PRICES, root)


def etl_prices_weekly(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Load the weekly state and municipal quotes, overwriting only the feeds present in the batch."""
    return run_load(spark, landing, WEEKLY_PRICES, root)
