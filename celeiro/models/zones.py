"""Cluster municipalities into zones with similar seasonal precipitation and temperature."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from celeiro.analytics.climate import PRECIPITATION_COLUMN
from celeiro.functions.measures import exact_mean
from celeiro.functions.parsing import finite
from celeiro.lakehouse import tables
from celeiro.operators.frames import materialise, small_table
from celeiro.operators.joins import with_group_aggregates
from celeiro.plans.landed import open_star

NUM_ZONES = 6

_PROFILE_LENGTH = 24
_PROFILES_PER_TASK = 50_000
_MIN_TASKS = 4
_SEED = 1


def seasonal_profiles(weather: DataFrame) -> DataFrame:
    """Build each municipality's ``profile``: twelve monthly means of daily precipitation, then of temperature.

    Incomplete profiles are dropped.
    """
    monthly_means = weather.groupBy("codigo_ibge", F.month("data").alias("month")).agg(
        exact_mean(PRECIPITATION_COLUMN).alias("rain"),
        exact_mean("temp_media_c").alias("warmth"),
    )
    months = F.sort_array(F.collect_list(F.struct("month", "rain", "warmth")))
    profiles = (
        monthly_means.dropna()
        .groupBy("codigo_ibge")
        .agg(F.concat(months["rain"], months["warmth"]).alias("profile"))
    )
    return profiles.filter(F.size("profile") == _PROFILE_LENGTH)


def cluster_profiles(profiles: DataFrame, n_zones: int = NUM_ZONES) -> DataFrame:
    """Run k-means on standardised profiles. Return each municipality's ``zone`` and ``distance`` to its centroid."""
    profiles = materialise(profiles, "profiles")
    feature_cols = [F.col("profile")[index] for index in range(_PROFILE_LENGTH)]
    n_profiles, means, stddevs = profiles.agg(
        F.count("*"),
        F.array(*map(F.avg, feature_cols)),
        F.array(*map(F.stddev_pop, feature_cols)),
    ).first()
    if not n_profiles:
        return small_table(
            profiles.sparkSession, [], "codigo_ibge string, zone int, distance double"
        )

    feature_stats = zip(feature_cols, means, stddevs)
    z_scores = F.array(
        *(
            F.try_divide(value - mean, F.lit(stddev))
            for value, mean, stddev in feature_stats
        )
    )
    # Seeded initialisation samples by row position, so partitioning and ordering must depend only on the data.
    features_df = (
        profiles.repartition(
            max(_MIN_TASKS, n_profiles // _PROFILES_PER_TASK), "codigo_ibge"
        )
        .sortWithinPartitions("codigo_ibge")
        .withColumn(
            "profile",
            F.transform(z_scores, lambda z_score: F.zeroifnull(finite(z_score))),
        )
        .withColumn("features", array_to_vector("profile"))
    )
    # The default block solver fails when there are fewer distinct profiles than zones.
    model = KMeans(k=n_zones, seed=_SEED, maxIter=100, tol=1e-3, solver="row").fit(
        features_df
    )
    assignments = model.transform(features_df).select(
        "codigo_ibge", (F.col("prediction") + 1).alias("zone"), "profile"
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda value, mean: F.pow(value - mean, 2)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    with_centroids = with_group_aggregates(
        assignments,
        ["zone"],
        spread_by=["codigo_ibge"],
        centre=F.array(*map(F.avg, feature_cols)),
    )
    return with_centroids.select("codigo_ibge", "zone", distance.alias("distance"))


def climate_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the municipalities with weather data for every calendar month into six climate zones."""
    return cluster_profiles(
        open_star(spark, folder).reduced(tables.WEATHER, seasonal_profiles)
    )
