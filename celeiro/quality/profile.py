"""Metrics on the values that cleaning drops or changes, so that an upstream format change shows up as a spike."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.parsing import comma_number, date, number
from celeiro.functions.text import NULL_TOKENS, folded, has_value, value_of
from celeiro.operators.frames import union_by_name
from celeiro.plans.cultivars import (
    clean_registry,
    distinct_applications,
    summarise_spelling_corrections,
)
from celeiro.sources import feeds
from celeiro.sources.csv_feeds import REGISTRY_NULL_TOKENS
from celeiro.sources.feeds import Feed, Landing

# Raw columns whose unparseable values silently become null, mapped to their parsers.
_PARSED_COLUMNS = {
    feeds.HARVESTS: {"v": number},
    feeds.FORECASTS: {
        "area_plantada_mil_ha": number,
        "producao_mil_t": number,
        "produtividade_mil_ha_mil_t": number,
    },
    feeds.PRICES: {"valor_produto_kg": comma_number},
    feeds.VEGETATION: {"ndvi_max_safra": number, "ndvi_mean_safra": number},
    feeds.SEED_FIELDS: {
        "area": comma_number,
        "producao_bruta": comma_number,
        "producao_estimada": comma_number,
        "data_do_plantio": date,
        "data_de_colheita": date,
    },
    feeds.CULTIVARS: {"data_registro": date, "data_validade": date},
}


def cleaning_profile(spark: SparkSession, landing: str) -> DataFrame:
    """Return a count ``n`` per raw table and metric: parse failures, corrections, duplicates and missing keys."""
    landing_zone = Landing(spark, landing)
    site_metrics = {
        "missing_registrations": F.count_if(
            value_of("numero_registro_estabelecimento").isNull()
        )
    }
    crops = (
        landing_zone.read(feeds.PESTICIDES)
        .select("cultura")
        .distinct()
        .select(folded(value_of("cultura")).alias("crop"))
    )
    return union_by_name(
        [
            *(_count_parse_failures(landing_zone, feed) for feed in _PARSED_COLUMNS),
            *_registry_cleaning_metrics(landing_zone.read(feeds.CULTIVARS)),
            _compute_metrics(
                feeds.FERTILISER_SITES,
                landing_zone.read(feeds.FERTILISER_SITES),
                site_metrics,
            ),
            _compute_metrics(
                feeds.PESTICIDES, crops, {"distinct_crops": F.count_distinct("crop")}
            ),
        ]
    )


def _count_parse_failures(landing: Landing, feed: Feed) -> DataFrame:
    null_tokens = REGISTRY_NULL_TOKENS if feed is feeds.CULTIVARS else NULL_TOKENS
    failure_counts = {
        f"unparsed:{column}": F.count_if(
            parse(column).isNull() & has_value(column, null_tokens)
        )
        for column, parse in _PARSED_COLUMNS[feed].items()
    }
    return _compute_metrics(feed, landing.read(feed), failure_counts)


def _registry_cleaning_metrics(raw: DataFrame) -> list[DataFrame]:
    spelling_metrics = {
        "spellings_corrected": F.zeroifnull(
            F.sum(F.when(F.col("corrected"), F.col("n_rows")))
        )
    }
    cleaning_metrics = {
        "duplicates_removed": raw.agg(F.count("*")).scalar() - F.count("*"),
        "alternate_names": F.count("nome_secundario"),
        "missing_registrations": F.count_if(F.col("nr_registro").isNull()),
    }
    return [
        _compute_metrics(
            feeds.CULTIVARS, summarise_spelling_corrections(raw), spelling_metrics
        ),
        _compute_metrics(
            feeds.CULTIVARS,
            distinct_applications(clean_registry(raw)),
            cleaning_metrics,
        ),
    ]


def _compute_metrics(
    feed: Feed, df: DataFrame, aggregates: Mapping[str, Column]
) -> DataFrame:
    """Compute all aggregates in a single pass and return one row per metric."""
    counts = df.agg(
        *(aggregate.alias(metric) for metric, aggregate in aggregates.items())
    )
    return counts.withColumn("table_name", F.lit(feed.name)).unpivot(
        "table_name", None, "metric", "n"
    )
