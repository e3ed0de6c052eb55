"""Analyses of municipal price quotes. Repeated and corrected quotes are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from celeiro.functions.measures import below, exact_mean, exact_sum
from celeiro.lakehouse import tables
from celeiro.operators.frames import with_optimizer_barrier, union_by_name
from celeiro.operators.joins import as_of_join, lookup_join
from celeiro.operators.medians import exact_median
from celeiro.plans.landed import open_star
from celeiro.plans.markets import (
    MUNICIPAL_MONTHLY,
    MUNICIPAL_WEEKLY,
    filter_valid_quotes,
    week_start,
)

PRODUCER = "PRODUTOR"
TRADE_LEVELS = {
    PRODUCER: "preco_produtor",
    "ATACADO": "preco_atacado",
    "VAREJO": "preco_varejo",
}

# An outlier differs from its peer group's median by more than this factor, in a group of at least MIN_PEERS quotes.
OUTLIER_FACTOR = 2
MIN_PEERS = 5

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def clean_monthly_quotes(monthly_prices: DataFrame) -> DataFrame:
    """Keep municipal quotes with a state and a valid month, and upper-case the state and trade level."""
    upper_cased = {name: F.upper(name) for name in ("uf", "nivel_comercializacao")}
    quotes = filter_valid_quotes(monthly_prices, MUNICIPAL_MONTHLY).withColumns(
        upper_cased
    )
    return with_optimizer_barrier(quotes, "mes", *upper_cased).filter(
        F.col("uf").isNotNull() & F.col("mes").between(1, 12)
    )


def clean_weekly_quotes(weekly_prices: DataFrame) -> DataFrame:
    """Keep municipal quotes with a parseable ``week_start``."""
    quotes = filter_valid_quotes(weekly_prices, MUNICIPAL_WEEKLY).withColumn(
        "week_start", week_start()
    )
    return with_optimizer_barrier(quotes, "week_start").filter(
        F.col("week_start").isNotNull()
    )


def compare_trade_levels(monthly_prices: DataFrame) -> DataFrame:
    """Compute each trade level's mean price per crop, state and month, and its ratio to the producer price."""
    trade_level = F.col("nivel_comercializacao")
    mean_prices = (
        exact_mean(F.when(trade_level == name, F.col("valor_kg"))).alias(price_col)
        for name, price_col in TRADE_LEVELS.items()
    )
    return (
        clean_monthly_quotes(monthly_prices)
        .filter(trade_level.isin(*TRADE_LEVELS))
        .groupBy("cultura", "uf", "ano", "mes")
        .agg(*mean_prices)
        .withColumn("razao_atacado", F.try_divide("preco_atacado", "preco_produtor"))
        .withColumn("razao_varejo", F.try_divide("preco_varejo", "preco_produtor"))
    )


def price_spreads(spark: SparkSession, folder: str) -> DataFrame:
    """Compare producer, wholesale and retail prices."""
    return compare_trade_levels(open_star(spark, folder).fact(tables.MONTHLY_PRICES))


def compute_weekly_price_changes(weekly_prices: DataFrame) -> DataFrame:
    """Compute each market's weekly mean price, its ratio to exactly a week earlier and the four-week moving average."""
    market_keys = ("cultura", "codigo_ibge", "nivel_comercializacao")
    market_window = Window.partitionBy(*market_keys).orderBy(F.unix_date("week_start"))
    return (
        clean_weekly_quotes(weekly_prices)
        .dropna(subset=market_keys)
        .groupBy(*market_keys, "week_start")
        .agg(F.count("*").alias("n_quotes"), exact_mean("valor_kg").alias("preco"))
        .withColumns(
            {
                "ratio_to_last_week": F.try_divide(
                    "preco", F.max("preco").over(market_window.rangeBetween(-7, -7))
                ),
                "mean_4_weeks": F.avg("preco").over(market_window.rangeBetween(-21, 0)),
            }
        )
    )


def weekly_price_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Return short-term price changes for every market. Missing weeks are not filled."""
    return compute_weekly_price_changes(
        open_star(spark, folder).fact(tables.WEEKLY_PRICES)
    )


def find_outliers(
    monthly_prices: DataFrame, factor: float = OUTLIER_FACTOR
) -> DataFrame:
    """Return quotes over ``factor`` times above or below the exact median per crop, state, trade level and year."""
    peer_keys = ["cultura", "uf", "nivel_comercializacao", "ano"]
    quotes = filter_valid_quotes(monthly_prices, MUNICIPAL_MONTHLY).select(
        *peer_keys, "mes", "codigo_ibge", "valor_kg"
    )
    medians = exact_median(quotes, peer_keys, "valor_kg").filter(
        F.col("n_values") >= MIN_PEERS
    )
    median = F.col("median")
    is_outlier = below(median * factor, "valor_kg") | below("valor_kg", median / factor)
    quotes_with_median = lookup_join(
        quotes, medians, peer_keys, spread_by=["codigo_ibge", "mes"]
    )
    return quotes_with_median.filter(is_outlier).select(
        *quotes.columns, median.alias("mediana_kg")
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return quotes that pass validation but skew the viability report's mean price, such as prices per sack."""
    return find_outliers(open_star(spark, folder).fact(tables.MONTHLY_PRICES))


def value_seed_harvests(seed_fields: DataFrame, weekly_prices: DataFrame) -> DataFrame:
    """Value daily seed harvests per crop and state by an as-of join to weekly producer prices, with no age limit."""
    harvests = (
        seed_fields.filter(
            F.col("data_colheita").isNotNull() & (F.col("producao_bruta_t") > 0)
        )
        .groupBy("cultura", F.col("uf_municipio").alias("uf"), "data_colheita")
        .agg(exact_sum("producao_bruta_t").alias("producao_t"))
    )
    prices = (
        clean_weekly_quotes(weekly_prices)
        .filter(
            (F.upper("nivel_comercializacao") == PRODUCER) & F.col("uf").isNotNull()
        )
        .groupBy(
            "cultura",
            F.upper("uf").alias("uf"),
            F.col("week_start").alias("price_week"),
        )
        .agg(exact_mean("valor_kg").alias("preco_kg"))
    )
    priced_harvests = as_of_join(
        harvests, prices, ["cultura", "uf"], day="data_colheita", since="price_week"
    )
    return priced_harvests.withColumn(
        "valor_reais", F.col("producao_t") * 1000 * F.col("preco_kg")
    )


def seed_harvest_value(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the value of seed harvests if sold as grain on the harvest date."""
    star = open_star(spark, folder)
    return value_seed_harvests(
        star.fact(tables.SEED_FIELDS), star.fact(tables.WEEKLY_PRICES)
    )


def estimate_price_quantiles(
    monthly_prices: DataFrame, weekly_prices: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Compute approximate quantiles with mergeable sketches, so data skew towards one crop is not a bottleneck."""
    quotes = union_by_name(
        [
            filter_valid_quotes(monthly_prices, MUNICIPAL_MONTHLY),
            filter_valid_quotes(weekly_prices, MUNICIPAL_WEEKLY),
        ]
    )
    quantiles = F.percentile_approx(
        "valor_kg", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        quotes.filter(F.col("nivel_comercializacao").isNotNull())
        .groupBy("cultura", "nivel_comercializacao", "ano")
        .agg(
            F.count("*").alias("n_quotes"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate price quantiles per crop, trade level and year, over monthly and weekly quotes."""
    star = open_star(spark, folder)
    return estimate_price_quantiles(
        star.fact(tables.MONTHLY_PRICES), star.fact(tables.WEEKLY_PRICES)
    )
