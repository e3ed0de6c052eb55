"""Streaming audit of the price feeds: daily counts of received, duplicate, invalid and loadable rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from celeiro.functions.calendar import year_month
from celeiro.functions.text import value_of
from celeiro.lakehouse.incremental import append_idempotent, upsert_latest
from celeiro.lakehouse.star import StoredStar
from celeiro.lakehouse.tables import Table
from celeiro.operators.joins import lookup_join
from celeiro.plans.markets import MONTHLY_PRICES, WEEKLY_PRICES, clean_prices
from celeiro.plans.matching import match_crop_labels
from celeiro.quality import rules
from celeiro.sources.feeds import PRICES
from celeiro.streaming.inbox import MicroBatch, StreamJob

ARRIVALS_TABLE = Table(
    "chegadas_precos",
    "feed string, dia date, fingerprint array<bigint>, n_rows bigint, n_bad bigint, n_loadable bigint, ano_mes int",
    partition="ano_mes",
    rebalanced=True,
    sorted_by=("dia",),
)
HEALTH_TABLE = Table(
    "auditoria_precos",
    "feed string, dia date, n_rows bigint, n_repeats bigint, n_bad bigint, n_loadable bigint, ano int",
    partition="ano",
    key=("feed", "dia"),
)


def aggregate_arrivals(raw_df: DataFrame, crops: Sequence[str]) -> DataFrame:
    """Count total, invalid and loadable rows for each distinct raw quote, identified by a 128-bit hash."""
    quotes_df = raw_df.filter(
        F.col("feed").isin(*MONTHLY_PRICES.feed_names, *WEEKLY_PRICES.feed_names)
    )
    # Hash functions skip nulls, so encode null as the empty string, which never occurs as a value.
    hash_inputs = [
        F.coalesce(value_of(name), F.lit(""))
        for name in PRICES.schema.names
        if name != "recebido_em"
    ]
    fingerprint = F.array(
        *(F.xxhash64(F.lit(seed), *hash_inputs, "recebido_em") for seed in (0, 1))
    )
    flagged_df = clean_prices(quotes_df.withColumn("fingerprint", fingerprint)).select(
        "feed",
        F.to_date("recebido_em").alias("dia"),
        "fingerprint",
        rules.PRICES.is_broken().alias("is_bad"),
        F.col("produto").alias("_label"),
    )
    return (
        lookup_join(
            flagged_df,
            match_crop_labels(quotes_df, "produto", crops),
            ["_label"],
            "left",
            spread_by=["fingerprint"],
        )
        .groupBy(year_month("dia").alias("ano_mes"), "feed", "dia", "fingerprint")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_bad").alias("n_bad"),
            F.count_if(~F.col("is_bad") & F.col("cultura").isNotNull()).alias(
                "n_loadable"
            ),
        )
    )


def update_health(star: StoredStar, batch: MicroBatch) -> None:
    """Append to the arrivals log and recompute the affected days from it, since duplicates can span batches."""
    lake = star.lake
    append_idempotent(
        lake,
        ARRIVALS_TABLE,
        aggregate_arrivals(batch.rows, star.tracked_crops),
        batch.name,
    )
    affected_days = [
        day
        for (day,) in batch.rows.select(F.to_date("recebido_em"))
        .dropna()
        .distinct()
        .collect()
    ]
    if not affected_days:
        return
    daily_counts_df = (
        lake.read(
            ARRIVALS_TABLE,
            {f"ano_mes={day.year * 100 + day.month}" for day in affected_days},
        )
        .filter(
            f"dia IN ({', '.join(f'DATE {day.isoformat()!r}' for day in affected_days)})"
        )
        .groupBy(F.year("dia").alias("ano"), "feed", "dia")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_bad", "n_loadable")),
            (F.sum("n_rows") - F.count_distinct("fingerprint")).alias("n_repeats"),
        )
    )
    upsert_latest(lake, HEALTH_TABLE, daily_counts_df, version=["n_rows"])


FEED_HEALTH_JOB = StreamJob("feed-health", PRICES, update_health)


def feed_health(star: StoredStar) -> DataFrame:
    return star.lake.read(HEALTH_TABLE).drop("ano")
