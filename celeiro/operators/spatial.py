"""Exact spatial searches over tables with ``latitude`` and ``longitude``, built from equi-joins on grid cells."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from celeiro.functions import geo
from celeiro.operators.components import connected_components
from celeiro.operators.frames import materialise
from celeiro.operators.joins import lookup_join, skew_join, tiled_join
from celeiro.operators.ranking import top_per_key

# Each level splits a cell into 4 x 4. Cells span 90 degrees at level 1 and about half a metre at the last level.
_CELL_SPLIT = 4
_LEVELS = 13

# Bounds are widened by a millimetre so that floating-point error never prunes a true match.
_TOLERANCE_KM = 1e-6


def nearest_neighbours(
    targets_df: DataFrame, donors_df: DataFrame, key: str, k: int, leaf_size: int = 64
) -> DataFrame:
    """Return each target's ``k`` nearest donors as ``key``, ``nearness`` (1-based), ``donor`` and ``distance_km``.

    Ties are broken by the smallest donor key. The search traverses a hierarchical grid of donor cells with one
    join per level, pruning cells that lie beyond the upper bound on the distance to the k-th nearest donor. It
    stops once no cell has more than ``leaf_size`` donors, so dense clusters add levels, not candidate pairs.
    """
    position = geo.position("latitude", "longitude")
    # Among donors with identical coordinates, only the k smallest keys can be selected.
    eligible_df = top_per_key(donors_df, ["latitude", "longitude"], [key], k)
    cells_df = materialise(
        _build_cell_pyramid(eligible_df.withColumn("place", position)), "cells"
    )
    max_dense_level = (
        cells_df.filter(F.col("n") > leaf_size).agg(F.max("level")).first()[0] or 0
    )
    depth = min(max_dense_level + 1, _LEVELS)

    top_cells = F.sequence(
        F.lit(0).cast("long"), F.lit(_CELL_SPLIT**2 - 1).cast("long")
    )
    frontier_df = targets_df.select(
        key, position.alias("place"), F.explode(top_cells).alias("cell")
    )
    for level in range(2, depth + 1):
        children_df = cells_df.filter(F.col("level") == level).drop("level")
        candidates_df = lookup_join(
            frontier_df.withColumnRenamed("cell", "parent"),
            children_df,
            ["parent"],
            spread_by=[key],
        )
        frontier_df = _prune_candidate_cells(candidates_df, key, k)

    leaves_df = eligible_df.select(
        F.col(key).alias("donor"),
        position.alias("donor_place"),
        _cell(F.lit(depth)).alias("cell"),
    )
    distance = geo.chord_to_arc(geo.chord_distance("place", "donor_place"))
    distances_df = skew_join(frontier_df, leaves_df, ["cell"]).select(
        key, "donor", distance.alias("distance_km")
    )
    distance_micrometres = F.rint(F.col("distance_km") * 1e9)
    nearest_df = top_per_key(
        distances_df, [key], [distance_micrometres, "donor"], k, "nearness"
    )
    return nearest_df.select(key, "nearness", "donor", "distance_km")


def spatial_order() -> list[Column]:
    """Return sort keys that approximately preserve spatial locality."""
    return [_cell(F.lit(level)) for level in range(1, _LEVELS + 1)]


def _cell(level: Column) -> Column:
    """Return the row's cell ID in the square latitude/longitude grid at ``level``."""
    grid_size = F.pow(F.lit(_CELL_SPLIT), level).cast("long")
    row, column = (
        F.least(F.floor((F.col(name) + 180) / 360 * grid_size), grid_size - 1)
        for name in ("latitude", "longitude")
    )
    return row * grid_size + column


def _build_cell_pyramid(donors_df: DataFrame) -> DataFrame:
    level = F.col("level")
    return (
        donors_df.withColumn("level", F.explode(F.sequence(F.lit(1), F.lit(_LEVELS))))
        .groupBy("level", _cell(level - 1).alias("parent"), _cell(level).alias("cell"))
        .agg(F.count("*").alias("n"), geo.bounding_box("place").alias("box"))
    )


def _prune_candidate_cells(candidates_df: DataFrame, key: str, k: int) -> DataFrame:
    target_window = Window.partitionBy(key)
    bounds_df = candidates_df.withColumns(
        {
            "near": geo.min_chord_to_box("place", "box"),
            "far": geo.max_chord_to_box("place", "box"),
        }
    ).drop("box")
    cumulative_df = bounds_df.withColumn(
        "donors_within", F.sum("n").over(target_window.orderBy("far"))
    )
    search_radius = F.min(
        F.when(F.col("donors_within") >= k, F.col("far")).otherwise(math.inf)
    ).over(target_window)
    pruned_df = cumulative_df.withColumn("reach", search_radius).filter(
        F.col("near") <= F.col("reach") + _TOLERANCE_KM
    )
    return pruned_df.select(key, "place", "cell")


def cluster_by_proximity(
    df: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Add a ``cluster`` column using single-linkage clustering per key, linking rows at most ``radius_km`` apart.

    Space is divided into cubes whose diagonal equals the radius. Rows in the same cube are connected without
    comparison, so only edges between cubes are computed and the graph has one node per cube, not per row.
    """
    radius = geo.arc_to_chord(radius_km)
    positions_df = df.withColumn("place", geo.position("latitude", "longitude"))
    cube_coords = {
        axis: F.floor(F.col("place")[axis] / (radius / math.sqrt(3)))
        for axis in geo.AXES
    }
    binned_df = positions_df.withColumns(cube_coords).withColumn(
        "node", F.to_json(F.struct(*keys, *geo.AXES))
    )
    points = materialise(binned_df, "points")
    components_df = connected_components(
        _find_connected_cubes(_find_boundary_points(points, keys, radius), radius)
    )
    labelled_df = skew_join(points, components_df, ["node"], "left")
    return labelled_df.select(
        *df.columns, F.coalesce("component", "node").alias("cluster")
    )


def _find_boundary_points(
    points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """For each pair of nearby cubes ``(a, b)``, return the points within ``radius`` of the other's bounding box."""
    cube_keys = [*keys, *geo.AXES]
    positions_df = points.select(*cube_keys, "node", "place").distinct()
    neighbours_df = points.groupBy(*cube_keys, F.col("node").alias("other")).agg(
        geo.bounding_box("place").alias("box")
    )
    for axis in geo.AXES:
        # The radius is 1.73 times the side length, so it spans at most two cubes along each axis.
        neighbours_df = neighbours_df.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 2, F.col(axis) + 2))
        )
    in_range = (F.col("node") != F.col("other")) & (
        geo.min_chord_to_box("place", "box") <= radius + _TOLERANCE_KM
    )
    # Force a sort-merge join: the planner underestimates the exploded neighbours and might broadcast them.
    return (
        skew_join(positions_df, neighbours_df.hint("merge"), cube_keys)
        .filter(in_range)
        .select(
            F.least("node", "other").alias("a"),
            F.greatest("node", "other").alias("b"),
            (F.col("node") < F.col("other")).alias("in_a"),
            "place",
            geo.max_chord_to_box("place", "box").alias("far"),
        )
    )


def _find_connected_cubes(boundary_df: DataFrame, radius: float) -> DataFrame:
    """Return the cube pairs linked by at least one pair of points within ``radius``.

    Comparing the best candidate point from each side resolves nearly every pair. The rest use a tiled semi join,
    which distributes two dense cubes across many tasks, stops at the first match and emits no point pairs.
    """
    boundary_df = materialise(boundary_df, "facing")
    sides = {"from_a": F.col("in_a"), "from_b": ~F.col("in_a")}
    best_points_df = boundary_df.groupBy("a", "b").agg(
        *(
            F.min(F.when(side, F.struct("far", "place")))["place"].alias(name)
            for name, side in sides.items()
        )
    )
    in_range = geo.chord_distance("from_a", "from_b") <= radius
    unresolved_df = materialise(
        skew_join(
            boundary_df,
            best_points_df.filter(~in_range).select("a", "b"),
            ["a", "b"],
            "semi",
        ),
        "undecided",
    )
    left_df, right_df = (
        unresolved_df.filter(side).select("a", "b", F.col("place").alias(name))
        for name, side in sides.items()
    )
    confirmed_df = tiled_join(
        left_df, right_df, ["a", "b"], "from_a", "from_b", in_range, "semi"
    )
    return (
        best_points_df.filter(in_range)
        .select("a", "b")
        .union(confirmed_df.select("a", "b"))
    )
