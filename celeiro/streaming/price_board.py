"""Maintain the latest weekly price for each market as quotes and corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from celeiro.analytics.prices import clean_weekly_quotes
from celeiro.lakehouse.incremental import upsert_latest
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.tables import Table
from celeiro.plans.markets import WEEKLY_PRICES
from celeiro.streaming.inbox import MicroBatch, StreamJob

PRICE_BOARD_TABLE = Table(
    "painel_precos",
    """id_cultura int, id_municipio int, nivel_comercializacao string,
       week_start date, recebido_em timestamp_ntz, valor_kg double""",
    partition="id_cultura",
    bucketed_by="id_municipio",
    key=("id_cultura", "id_municipio", "nivel_comercializacao"),
    rebalanced=True,
)


def update_board(star: StoredStar, batch: MicroBatch) -> None:
    """Upsert the latest quotes. A correction replaces the same week's quote; late quotes for older weeks are ignored."""
    quotes_df = clean_weekly_quotes(
        star.with_ids(WEEKLY_PRICES.fact_rows(batch.rows, star), PRICE_BOARD_TABLE)
    ).dropna(subset=PRICE_BOARD_TABLE.key)
    upsert_latest(
        star.lake,
        PRICE_BOARD_TABLE,
        quotes_df,
        version=("week_start", "recebido_em", "valor_kg"),
    )


PRICE_BOARD_JOB = StreamJob("price-board", WEEKLY_PRICES.feed, update_board)


def latest_prices(star: StoredStar) -> DataFrame:
    prices_df = star.with_names(star.lake.read(PRICE_BOARD_TABLE))
    return prices_df.select(
        "cultura", "codigo_ibge", "nivel_comercializacao", "week_start", "valor_kg"
    )
