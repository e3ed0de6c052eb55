"""All twelve fact loads, and the star schema as lazy views over the landing zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.functions.crops import TRACKED_CROPS
from celeiro.lakehouse.star import StarSchema, StoredStar, get_denormalised_columns
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import DIMENSIONS, Table
from celeiro.operators.frames import materialise
from celeiro.operators.paging import apply_optional_filters
from celeiro.operators.ranking import first_per_key
from celeiro.plans import (
    cultivars,
    harvests,
    inputs,
    markets,
    seeds,
    vegetation,
    weather,
    zoning,
)
from celeiro.plans.dimensions import flatten_directory, build_crop_dimension
from celeiro.plans.matching import normalise_municipality_code
from celeiro.sources.feeds import DIRECTORY, Landing

LOADS = (
    harvests.HARVESTS,
    zoning.RISKS,
    markets.FORECASTS,
    markets.MONTHLY_PRICES,
    markets.WEEKLY_PRICES,
    inputs.PESTICIDES,
    cultivars.CULTIVARS,
    inputs.FERTILISER_SITES,
    seeds.SEED_FIELDS,
    seeds.SEED_RESERVES,
    weather.WEATHER,
    vegetation.VEGETATION,
)


class LandedStar(StarSchema):
    """A star schema computed lazily from the landing zone, with the same rows that an ingestion would write."""

    def __init__(
        self, landing_zone: Landing, tracked_crops: Sequence[str] = TRACKED_CROPS
    ) -> None:
        super().__init__(landing_zone.spark, tracked_crops)
        self.landing = landing_zone

    def crops(self) -> DataFrame:
        return build_crop_dimension(self.spark, self.tracked_crops)

    def municipalities(self) -> DataFrame:
        """Build the municipality dimension. No ids are stored, so each code's first row number is used as its id."""
        directory_df = flatten_directory(self.landing.read(DIRECTORY)).filter(
            F.col("codigo_ibge").isNotNull()
        )
        return first_per_key(
            directory_df, ["codigo_ibge"], ["linha"]
        ).withColumnRenamed("linha", "id_municipio")

    def fact(self, table: Table, codigo_ibge: str | None = None) -> DataFrame:
        """Build a fact table. If the feed has municipality codes, filter on them before parsing or unpivoting."""
        load = next(load for load in LOADS if load.table == table)
        raw = self.landing.read(load.feed)
        if load.place_code:
            raw = apply_optional_filters(
                raw, (normalise_municipality_code(load.place_code), codigo_ibge)
            )
        return apply_optional_filters(
            load.fact_rows(raw, self), ("codigo_ibge", codigo_ibge)
        ).select(*get_denormalised_columns(table))

    def rereadable(self, df: DataFrame) -> DataFrame:
        return materialise(df, "selection")


def open_star(spark: SparkSession, path: str) -> StarSchema:
    """Open the star schema at ``path``, which is either a lakehouse root or a landing zone."""
    lake = Lakehouse(spark, path)
    if any(lake.folder(dimension).exists() for dimension in DIMENSIONS):
        return StoredStar(lake)
    return LandedStar(Landing(spark, path))
