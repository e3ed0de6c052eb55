"""Fill gaps in each geolocated municipality's daily weather by interpolating from its nearest neighbours with data."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.geography import (
    FALLBACK_NEIGHBOUR_COUNT,
    load_municipality_locations,
)
from celeiro.lakehouse import tables
from celeiro.lakehouse.store import Lakehouse
from celeiro.lakehouse.tables import Table
from celeiro.operators.frames import materialise, task_count
from celeiro.operators.joins import lookup_join
from celeiro.operators.ranking import add_row_numbers, top_per_key
from celeiro.operators.spatial import nearest_neighbours, spatial_order
from celeiro.plans.landed import LandedStar
from celeiro.plans.weather import DAILY_MEASURES
from celeiro.sources.feeds import Landing

# Donor distances are clamped to this minimum, which caps the inverse-distance weight.
MIN_DISTANCE_KM = 1.0
# Each batch holds one year of data for this many municipalities and their donors, roughly 10 MB.
PLACES_PER_REGION = 256

FILLED_WEATHER = Table(
    "meteorologia_completa",
    """codigo_ibge string, data date, precipitacao_total_mm double, temp_max_c double, temp_min_c double,
       temp_media_c double, observed boolean, n_estimated int, ano int""",
    partition="ano",
    key=("codigo_ibge", "data"),
    sorted_by=("codigo_ibge", "data"),
    replaced_whole=True,
)


def find_weighted_neighbours(
    locations: DataFrame, k: int = FALLBACK_NEIGHBOUR_COUNT
) -> DataFrame:
    """Return the ``k`` nearest other locations with weather data per location, weighted by inverse squared distance."""
    candidates = nearest_neighbours(
        locations, locations.where("has_weather"), "codigo_ibge", k + 1
    )
    neighbours = top_per_key(
        candidates.where("donor != codigo_ibge"), ["codigo_ibge"], ["nearness"], k
    )
    weight = F.pow(F.greatest("distance_km", F.lit(MIN_DISTANCE_KM)), -2)
    return neighbours.select("codigo_ibge", "donor", weight.alias("weight"))


def fill_weather_gaps(
    weather: DataFrame, locations: DataFrame, k: int = FALLBACK_NEIGHBOUR_COUNT
) -> DataFrame:
    """Fill gaps by inverse distance weighting, returning one row per location for every date in ``weather``.

    Each measure is the location's own value, falling back to the weighted mean of its donors' observed values for
    that day, then to null. ``observed`` is true if the location has an input row for the day, and ``n_estimated``
    counts the interpolated measures. ``weather`` must be unique by location and day. Both inputs are read several
    times, so they should be materialised.

    Nearby locations share donors, so they are grouped into regions and each reading is shuffled only once per region.
    """
    dates_by_year = _collect_dates_by_year(weather)
    numbered, n_locations = add_row_numbers(
        locations, [*spatial_order(), "codigo_ibge"], "_number"
    )
    regions = numbered.select(
        "codigo_ibge", F.ceil(F.col("_number") / PLACES_PER_REGION).alias("region")
    )
    self_links = locations.select(
        "codigo_ibge", F.col("codigo_ibge").alias("donor"), F.lit(0.0).alias("weight")
    )
    links = materialise(
        self_links.unionByName(find_weighted_neighbours(locations, k)).join(
            regions, "codigo_ibge"
        ),
        "donors",
    )

    donor_readings = weather.select(
        F.col("codigo_ibge").alias("donor"),
        "data",
        F.year("data").alias("ano"),
        *DAILY_MEASURES,
    )
    region_readings = lookup_join(
        donor_readings,
        links.select("donor", "region").distinct(),
        ["donor"],
        spread_by=["data"],
    )
    yearly_links = links.withColumn(
        "ano", F.explode(F.lit(list(dates_by_year)).cast("array<int>"))
    )
    n_partitions = task_count(
        locations.sparkSession, n_locations * sum(map(len, dates_by_year.values()))
    )
    # Both sides derive from links, so re-alias the columns with toDF to avoid ambiguous references in the cogroup.
    grouped_links, grouped_readings = (
        df.toDF(*df.columns)
        .repartition(n_partitions, "region", "ano")
        .groupBy("region", "ano")
        for df in (yearly_links, region_readings)
    )
    return grouped_links.cogroup(grouped_readings).applyInArrow(
        _make_region_interpolator(dates_by_year), FILLED_WEATHER.schema[:-1]
    )


def _collect_dates_by_year(weather: DataFrame) -> dict[int, pa.Array]:
    """Collect the distinct dates to the driver, by year. They span at most three centuries, so the result is small."""
    dates = weather.select("data").distinct().toArrow()["data"].combine_chunks().sort()
    years = pc.year(dates)
    return {
        year.as_py(): dates.filter(pc.equal(years, year)) for year in years.unique()
    }


def _make_region_interpolator(
    dates_by_year: dict[int, pa.Array],
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the interpolator for one region and year, as a closure so that executors do not need this package."""
    measures = list(DAILY_MEASURES)

    def interpolate(links: pa.Table, readings: pa.Table) -> pa.Table:
        # Self-links have zero weight, so they sort first and mark the start of each location's links.
        links = links.sort_by(
            [(name, "ascending") for name in ("codigo_ibge", "weight", "donor")]
        )
        weights = links["weight"].to_numpy()
        donors = links["donor"].unique()
        dates = dates_by_year[links["ano"][0].as_py()]
        self_link_idx = np.flatnonzero(weights == 0)
        donor_idx = pc.index_in(links["donor"], donors).to_numpy()
        grid_idx = (
            pc.index_in(readings["donor"], donors).to_numpy(),
            pc.index_in(readings["data"], dates).to_numpy(),
        )

        def to_link_date_matrix(
            values: np.ndarray | bool, fill_value: float | bool
        ) -> np.ndarray:
            grid = np.full((len(donors), len(dates)), fill_value)
            grid[grid_idx] = values
            return grid[donor_idx]

        filled = {}
        n_estimated = np.zeros((len(self_link_idx), len(dates)), np.int32)
        for name in measures:
            values = to_link_date_matrix(readings[name].to_numpy(), np.nan)
            has_value = ~np.isnan(values)
            weighted_sum = np.add.reduceat(
                np.where(has_value, values, 0) * weights[:, None], self_link_idx
            )
            total_weight = np.add.reduceat(has_value * weights[:, None], self_link_idx)
            is_estimated = ~has_value[self_link_idx] & (total_weight > 0)
            n_estimated += is_estimated
            result = np.divide(
                weighted_sum,
                total_weight,
                out=values[self_link_idx],
                where=is_estimated,
            )
            filled[name] = pa.array(result.ravel(), from_pandas=True)
        return pa.table(
            {
                "codigo_ibge": links["codigo_ibge"].take(
                    np.repeat(self_link_idx, len(dates))
                ),
                "data": pa.concat_arrays([dates] * len(self_link_idx)),
                **filled,
                "observed": to_link_date_matrix(True, False)[self_link_idx].ravel(),
                "n_estimated": n_estimated.ravel(),
            }
        )

    return interpolate


def weather_gap_fill(
    spark: SparkSession, landing: str, root: str | None = None
) -> DataFrame:
    """Write the gap-filled weather to a separate table in ``root`` (scratch storage by default) and read it back."""
    star = LandedStar(Landing(spark, landing))
    lake = Lakehouse(spark, root)
    weather = materialise(
        star.fact(tables.WEATHER).select("codigo_ibge", "data", *DAILY_MEASURES),
        "weather",
    )
    filled = fill_weather_gaps(
        weather, materialise(load_municipality_locations(star), "places")
    )
    lake.replace(FILLED_WEATHER, filled.withColumn("ano", F.year("data")))
    return lake.read(FILLED_WEATHER).drop("ano")
