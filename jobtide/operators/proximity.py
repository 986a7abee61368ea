"""Spatial join of locations that lie within a given distance of each other."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtide.functions.geo import EARTH_RADIUS_KM, distance_km, unit_vector
from jobtide.operators.joins import MAX_LOOKUP_BYTES, join_lookup

_AXES = ("x", "y", "z")

# Pads the coarse filters by about 6 mm, so rounding errors never drop a pair on the boundary.
_EPSILON = 1e-9

# Factor by which the sites table exceeds Spark's size estimate once exploded into grid cubes.
_TYPICAL_CUBES_PER_SITE = 8


def join_sites_within_radius(
    points: DataFrame,
    sites: DataFrame,
    max_km: float,
    *,
    keep_lone_points: bool = False,
) -> DataFrame:
    """Join each point to every site within ``max_km`` and add their ``distance_km``.

    Both sides have ``longitude`` and ``latitude``; the result keeps the point's. Space is divided
    into a grid of cubes as wide as the radius. Each site is replicated to the few cubes within its
    radius and each point matches only its own cube, giving an equi-join that never replicates the
    points.
    """
    max_chord = 2 * math.sin(min(max_km / EARTH_RADIUS_KM, math.pi) / 2) + _EPSILON
    position = dict(zip(_AXES, unit_vector("longitude", "latitude"), strict=True))
    same_cube = [
        F.floor(F.col(axis) / max_chord) == F.col(f"cube_{axis}") for axis in _AXES
    ]
    squared_chord = sum((F.col(axis) - F.col(f"site_{axis}")) ** 2 for axis in _AXES)
    distance = distance_km("longitude", "latitude", "site_longitude", "site_latitude")
    site_cubes = _explode_neighbour_cubes(sites.withColumns(position), max_chord)
    pairs = join_lookup(
        points.withColumns(position),
        site_cubes,
        [*same_cube, squared_chord <= max_chord**2, distance <= max_km],
        "left" if keep_lone_points else "inner",
        MAX_LOOKUP_BYTES // _TYPICAL_CUBES_PER_SITE,
    )
    site_columns = [
        name for name in sites.columns if name not in ("longitude", "latitude")
    ]
    matched_distance = F.when(F.col("site_x").isNotNull(), distance)
    return pairs.select(
        *points.columns, *site_columns, matched_distance.alias("distance_km")
    )


def _explode_neighbour_cubes(sites: DataFrame, max_chord: float) -> DataFrame:
    """Explode each site into its 27 nearby cubes, keeping those in range that cross the surface."""
    # Squared distances in cube widths: cube to site, and min and max from cube to Earth's centre.
    site_dist_sq = 0
    min_radius_sq = 0
    max_radius_sq = 0
    for axis in _AXES:
        coord = F.col(axis) / max_chord
        cube = F.col(f"cube_{axis}")
        neighbours = F.sequence(F.floor(coord) - 1, F.floor(coord) + 1)
        sites = sites.withColumn(f"cube_{axis}", F.explode(neighbours))
        site_dist_sq += F.greatest(cube - coord, coord - cube - 1, F.lit(0)) ** 2
        min_radius_sq += (F.abs(cube + 0.5) - 0.5) ** 2
        max_radius_sq += (F.abs(cube + 0.5) + 0.5) ** 2
    in_range = sites.filter(
        (site_dist_sq <= 1)
        & (min_radius_sq <= ((1 + _EPSILON) / max_chord) ** 2)
        & (max_radius_sq >= ((1 - _EPSILON) / max_chord) ** 2)
    )
    return in_range.withColumnsRenamed(
        {name: f"site_{name}" for name in (*_AXES, "longitude", "latitude")}
    )
