"""Reports on how source labels, codes and place names match the dimensions, including unmatched row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.crops import TRACKED_CROPS
from celeiro.functions.text import folded, has_value, trimmed, trimmed_value, value_of
from celeiro.operators.frames import materialise, union_by_name
from celeiro.operators.ranking import first_per_key
from celeiro.operators.similarity import edit_distance_join
from celeiro.plans.landed import LOADS, LandedStar
from celeiro.plans.matching import (
    join_municipality_by_code,
    join_municipality_by_name,
    normalise_municipality_code,
    with_tracked_crop,
)
from celeiro.sources import feeds
from celeiro.sources.csv_feeds import REGISTRY_NULL_TOKENS
from celeiro.sources.feeds import Landing


def resolve_crop(spark: SparkSession, landing: str) -> DataFrame:
    """Return each distinct crop label in the feeds with its tracked crop (null if unmatched) and row count."""
    landing_zone = Landing(spark, landing)
    label_cols = {
        load.feed: F.col(load.crop_label) for load in LOADS if load.crop_label
    }
    label_cols[feeds.CULTIVARS] = value_of("nome_comum", REGISTRY_NULL_TOKENS)
    labels = union_by_name(
        landing_zone.read(feed).select(label.alias("label"))
        for feed, label in label_cols.items()
    )
    label_counts = labels.groupBy("label").agg(F.count("*").alias("n_rows"))
    crop_id = F.array_position(F.lit(list(TRACKED_CROPS)), F.col("cultura")).cast("int")
    resolved = with_tracked_crop(label_counts, "label").filter(has_value("label"))
    return resolved.select("label", "cultura", crop_id.alias("id_cultura"), "n_rows")


def match_seed_locations(star: LandedStar) -> DataFrame:
    """Return each distinct place name in both seed feeds with its municipality (null if unmatched) and row count."""
    seeds = union_by_name(
        star.landing.read(feed) for feed in (feeds.SEED_FIELDS, feeds.SEED_RESERVES)
    )
    by_location = seeds.groupBy(
        *(value_of(name).alias(name) for name in ("municipio", "uf"))
    )
    locations = join_municipality_by_name(
        by_location.agg(F.count("*").alias("n_rows")), star.municipalities(), "left"
    )
    return locations.select("municipio", "uf", "codigo_ibge", "n_rows")


def resolve_municipality_name(spark: SparkSession, landing: str) -> DataFrame:
    """Match the seed feeds' place names to municipalities, showing how many rows are dropped per unmatched name."""
    return match_seed_locations(LandedStar(Landing(spark, landing)))


def suggest_municipalities(
    locations: DataFrame, municipalities: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Add the closest same-state municipality by edit distance on normalised names. Ties go to the lowest code."""
    source = materialise(
        locations.withColumns(
            {"state": F.upper(trimmed("uf")), "typed": folded("municipio")}
        ),
        "places",
    )
    lookup = municipalities.select(
        F.col("uf").alias("state"),
        folded("nome").alias("official"),
        "codigo_ibge",
        "nome",
    )
    candidates = first_per_key(lookup, ["state", "official"], ["codigo_ibge"])
    matches = edit_distance_join(
        source, candidates, ["state"], "typed", "official", max_distance
    )
    best_matches = first_per_key(
        matches.join(candidates, ["state", "official"]),
        ["state", "typed"],
        ["distance", "codigo_ibge"],
    )
    return source.join(best_matches, ["state", "typed"], "left").select(
        *locations.columns,
        F.col("codigo_ibge").alias("codigo_sugerido"),
        F.col("nome").alias("nome_sugerido"),
        "distance",
    )


def municipality_name_suggestions(spark: SparkSession, landing: str) -> DataFrame:
    """Suggest a municipality for each unmatched place name whose rows the seed loads drop."""
    star = LandedStar(Landing(spark, landing))
    unmatched = (
        match_seed_locations(star)
        .filter(F.col("codigo_ibge").isNull())
        .drop("codigo_ibge")
        .dropna()
    )
    return suggest_municipalities(unmatched, star.municipalities())


def risk_municipalities(spark: SparkSession, landing: str) -> DataFrame:
    """Return each municipality code in the zoning feed, its first name and state, and whether the dimension has it."""
    star = LandedStar(Landing(spark, landing))
    first_row = F.min(F.struct("linha", "municipio", "uf"))
    location_counts = (
        star.landing.read(feeds.ZONING)
        .groupBy("geocodigo", "municipio", "uf")
        .agg(F.min("linha").alias("linha"), F.count("*").alias("n_rows"))
    )
    codes = location_counts.groupBy(
        trimmed_value("geocodigo").alias("cod_municipio_ibge")
    ).agg(first_row.alias("first"), F.sum("n_rows").alias("n_rows"))
    return join_municipality_by_code(
        codes.dropna(),
        normalise_municipality_code("cod_municipio_ibge"),
        star.municipalities(),
        "left",
    ).select(
        "cod_municipio_ibge",
        value_of("first.municipio").alias("municipio"),
        value_of("first.uf").alias("uf"),
        "n_rows",
        F.col("codigo_ibge").isNotNull().alias("in_directory"),
    )
