"""Spherical distances, and bounding boxes for pruning spatial searches.

Bounding boxes use 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from celeiro.functions.text import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude to an Earth-centred Cartesian ``struct<x, y, z>``, in kilometres."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    unit_vector = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return F.struct(
        *(
            (component * EARTH_RADIUS_KM).alias(axis)
            for axis, component in zip(AXES, unit_vector)
        )
    )


def chord_distance(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two positions, which is monotonic in great-circle distance."""
    return _euclidean_norm([as_column(a)[axis] - as_column(b)[axis] for axis in AXES])


def chord_to_arc(chord_km: ColumnOrName) -> Column:
    """Convert a chord length to a great-circle distance."""
    diameter = 2 * EARTH_RADIUS_KM
    return F.asin(F.least(as_column(chord_km) / diameter, F.lit(1.0))) * diameter


def arc_to_chord(arc_km: float) -> float:
    diameter = 2 * EARTH_RADIUS_KM
    return diameter * math.sin(min(arc_km / diameter, math.pi / 2))


def bounding_box(point: ColumnOrName) -> Column:
    """Aggregate positions into their minimum axis-aligned bounding box, with corners ``struct<low, high>``."""
    point = as_column(point)
    low, high = (
        F.struct(*(agg_func(point[axis]).alias(axis) for axis in AXES))
        for agg_func in (F.min, F.max)
    )
    return F.struct(low.alias("low"), high.alias("high"))


def min_chord_to_box(point: ColumnOrName, box: ColumnOrName) -> Column:
    """Return a lower bound on the chord distance from ``point`` to any position inside ``box``."""
    return _euclidean_norm(
        [
            F.greatest(low_offset, high_offset, F.lit(0.0))
            for low_offset, high_offset in _axis_offsets_to_box(point, box)
        ]
    )


def max_chord_to_box(point: ColumnOrName, box: ColumnOrName) -> Column:
    """Return an upper bound on the chord distance from ``point`` to any position inside ``box``."""
    return _euclidean_norm(
        [
            F.least(low_offset, high_offset)
            for low_offset, high_offset in _axis_offsets_to_box(point, box)
        ]
    )


def _axis_offsets_to_box(
    point: ColumnOrName, box: ColumnOrName
) -> list[tuple[Column, Column]]:
    point, low, high = as_column(point), as_column(box)["low"], as_column(box)["high"]
    return [(low[axis] - point[axis], point[axis] - high[axis]) for axis in AXES]


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return F.sqrt(x * x + y * y + z * z)
