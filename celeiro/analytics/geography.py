"""Geospatial analyses of municipalities, located from landed weather requests and an optional coordinate list."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.harvests import LATEST_YEAR
from celeiro.errors import MissingFeedError
from celeiro.functions.measures import exact_sum
from celeiro.functions.parsing import date
from celeiro.lakehouse import tables
from celeiro.operators.frames import materialise, union_by_name
from celeiro.operators.joins import with_group_aggregates
from celeiro.operators.spatial import nearest_neighbours, cluster_by_proximity
from celeiro.plans.landed import LandedStar
from celeiro.plans.matching import (
    join_municipality_by_code,
    normalise_municipality_code,
)
from celeiro.sources import feeds
from celeiro.sources.feeds import Landing

FALLBACK_NEIGHBOUR_COUNT = 3
NEIGHBOUR_RADIUS_KM = 30.0


def locate_municipalities(responses: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Return each municipality's first valid coordinates and whether any response has a valid date (``has_weather``).

    Rows without a request timestamp come from a coordinate list and are used only if no request has valid coordinates.
    """
    location = F.struct(
        F.isnull("consultado_em").alias("is_listed"), "linha", "latitude", "longitude"
    )
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    has_valid_date = F.exists(
        "daily.time", lambda day: date(day).isNotNull()
    ).eqNullSafe(True)
    locations = responses.groupBy(
        normalise_municipality_code("codigo_ibge").alias("code")
    ).agg(
        F.min(F.when(has_valid_coordinates, location)).alias("first"),
        F.max(has_valid_date).alias("has_weather"),
    )
    return join_municipality_by_code(
        locations.dropna(subset="first"), F.col("code"), municipalities
    ).select(
        "codigo_ibge",
        F.col("nome_municipio").alias("nome"),
        F.col("uf_municipio").alias("uf"),
        "first.latitude",
        "first.longitude",
        "has_weather",
    )


def attach_coordinates(spark: SparkSession, landing: str) -> DataFrame:
    """Return the latitude and longitude used to request each municipality's weather."""
    return load_municipality_locations(LandedStar(Landing(spark, landing))).drop(
        "has_weather"
    )


def find_fallback_neighbours(
    locations: DataFrame, k: int = FALLBACK_NEIGHBOUR_COUNT
) -> DataFrame:
    """Return the ``k`` nearest neighbours with weather data for each location without it, with no distance limit."""
    locations = materialise(locations, "places")
    neighbours = nearest_neighbours(
        locations.filter(~F.col("has_weather")),
        locations.filter("has_weather"),
        "codigo_ibge",
        k,
    )
    return neighbours.withColumnRenamed("donor", "codigo_doador")


def nearest_weather_source(spark: SparkSession, landing: str) -> DataFrame:
    """Return the three nearest fallback municipalities for each municipality without weather data."""
    return find_fallback_neighbours(
        load_municipality_locations(LandedStar(Landing(spark, landing)))
    )


def find_crop_belts(
    harvests: DataFrame,
    locations: DataFrame,
    year: int = LATEST_YEAR,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
) -> DataFrame:
    """Assign each producing municipality to a crop belt: a connected component of neighbours within ``radius_km``.

    Each belt is identified by its lowest municipality code.
    """
    producers = (
        harvests.filter((F.col("ano") == year) & (F.col("qtde_produzida_ton") > 0))
        .join(locations, "codigo_ibge")
        .select("cultura", "codigo_ibge", "qtde_produzida_ton", "latitude", "longitude")
    )
    belts = with_group_aggregates(
        cluster_by_proximity(producers, ["cultura"], radius_km),
        ["cluster"],
        belt=F.min("codigo_ibge"),
        belt_size=F.count("*"),
        belt_ton=exact_sum("qtde_produzida_ton"),
    )
    return belts.select("cultura", "codigo_ibge", "belt", "belt_size", "belt_ton")


def production_belts(
    spark: SparkSession, landing: str, year: int = LATEST_YEAR
) -> DataFrame:
    """Cluster each crop's producing municipalities into belts, connecting those at most 30 km apart."""
    star = LandedStar(Landing(spark, landing))
    return find_crop_belts(
        star.fact(tables.HARVESTS), load_municipality_locations(star), year
    )


def load_municipality_locations(star: LandedStar) -> DataFrame:
    source_dfs = [star.landing.read(feeds.WEATHER)]
    with suppress(MissingFeedError):
        source_dfs.append(star.landing.read(feeds.COORDINATES))
    return locate_municipalities(union_by_name(source_dfs), star.municipalities())
