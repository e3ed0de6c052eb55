"""Economic viability report: a crop's production value by state and year, in total and per planted hectare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.measures import (
    exact_mean,
    exact_sum,
    null_if_zero,
    per_hectare,
    round2,
)
from celeiro.lakehouse import tables
from celeiro.lakehouse.star import StarSchema
from celeiro.operators.frames import small_table, union_by_name
from celeiro.plans.landed import open_star
from celeiro.plans.markets import MUNICIPAL_MONTHLY, STATE_MONTHLY
from celeiro.reports.lookups import as_upper, get_tracked_crop

# The ceiling price is this fixed multiple of the mean, not an observed maximum.
CEILING_MARKUP = 1.2

_KEY = ["cultura", "uf", "ano"]
_KG_PER_TONNE = 1000
_MILLION = 1e6


def estimate_harvest_revenue(
    harvests: DataFrame, prices: DataFrame, ceiling_markup: float = CEILING_MARKUP
) -> DataFrame:
    """Estimate revenue as production times the unweighted mean price, per crop, state and year with a harvest.

    A zero price, production or value is treated as null. Revenue per hectare is derived from the rounded value
    to keep the published figures consistent.
    """
    production = harvests.groupBy(
        "cultura", F.col("uf_municipio").alias("uf"), "ano"
    ).agg(
        exact_sum("qtde_produzida_ton").alias("producao_total_ton"),
        exact_sum("area_plantada_ha").alias("area"),
    )
    mean_prices = prices.groupBy(_KEY).agg(exact_mean("valor_kg").alias("per_kg"))
    price_per_tonne = null_if_zero("per_kg") * _KG_PER_TONNE
    return (
        production.join(mean_prices, _KEY, "left")
        .withColumn(
            "vgb_apurado_milhoes",
            round2(null_if_zero("producao_total_ton") * price_per_tonne / _MILLION),
        )
        .select(
            *_KEY,
            "producao_total_ton",
            round2(price_per_tonne).alias("preco_medio_anual_ton"),
            round2(price_per_tonne * ceiling_markup).alias("valor_teto_atingido"),
            "vgb_apurado_milhoes",
            round2(
                per_hectare(null_if_zero("vgb_apurado_milhoes") * _MILLION, "area")
            ).alias("renda_media_hectare"),
        )
    )


def economic_viability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gross production value (VGB) and revenue per hectare for every surveyed crop, state and year."""
    star = open_star(spark, folder)
    return estimate_harvest_revenue(star.fact(tables.HARVESTS), _monthly_prices(star))


def viability_of(star: StarSchema, cultura: str, uf: str, ano: int) -> DataFrame:
    """Return one viability row, with nulls for missing facts. Raises ``UnknownKeyError`` for an unknown crop."""
    crop = get_tracked_crop(star, cultura)
    state = as_upper(uf)
    year = int(ano)
    crop_year_filter = (F.col("cultura") == crop) & (F.col("ano") == year)
    placeholder_df = small_table(
        star.spark,
        [(crop, state, year)],
        "cultura string, uf_municipio string, ano int",
    )
    harvests = star.fact(tables.HARVESTS).filter(
        crop_year_filter & (F.col("uf_municipio") == state)
    )
    prices = _monthly_prices(star).filter(crop_year_filter & (F.col("uf") == state))
    return estimate_harvest_revenue(union_by_name([harvests, placeholder_df]), prices)


def _monthly_prices(star: StarSchema) -> DataFrame:
    return star.best_feed(tables.MONTHLY_PRICES, MUNICIPAL_MONTHLY, STATE_MONTHLY)
