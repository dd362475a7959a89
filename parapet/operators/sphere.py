"""The grid-based equi-join used by all distance searches.

Points are converted to 3D Cartesian coordinates on a sphere and joined on the cubes of a 3D grid. Chord
distance orders pairs exactly as great-circle distance does, needs no trigonometry per pair, and has no
special cases at the poles or the antimeridian.

Each *reference point* (``residents``), at ``_rx``, ``_ry``, ``_rz``, is keyed by the cube that contains it.
Each *query point* (``seekers``), at ``_sx``, ``_sy``, ``_sz``, is replicated to the cubes within its search
radius ``_reach``, of which there are at most eight.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_008.8


def with_position(points: DataFrame, prefix: str) -> DataFrame:
    """Add the Cartesian coordinates ``<prefix>x``, ``<prefix>y`` and ``<prefix>z`` in metres."""
    r_xy = f"{EARTH_RADIUS_M}D * cos(radians(lat))"
    x = f"{r_xy} * cos(radians(lon))"
    y = f"{r_xy} * sin(radians(lon))"
    z = f"{EARTH_RADIUS_M}D * sin(radians(lat))"
    return points.selectExpr(
        "*", f"{x} AS {prefix}x", f"{y} AS {prefix}y", f"{z} AS {prefix}z"
    )


def gap() -> Column:
    """Return the chord distance between a query point and a reference point."""
    return F.expr(
        "sqrt({})".format(
            " + ".join(f"(_s{v} - _r{v}) * (_s{v} - _r{v})" for v in "xyz")
        )
    )


def chord_length(great_circle_m: float) -> float:
    """Convert a great-circle distance to a chord distance."""
    return (
        2
        * EARTH_RADIUS_M
        * math.sin(min(great_circle_m / (2 * EARTH_RADIUS_M), math.pi / 2))
    )


def with_cube(points: DataFrame, side_m: float, output_col: str) -> DataFrame:
    """Add the grid indices of the cube with side ``side_m`` that contains each point."""
    cube = ", ".join(f"floor(_c{v} / {side_m}D) AS {v}" for v in "xyz")
    return with_position(points, "_c").select(
        *points.columns, F.expr(f"struct({cube})").alias(output_col)
    )


def cube_key(prefix: str, side: str) -> Column:
    """Return the join key of the cube that contains a point."""
    return F.expr(
        f"xxhash64({side}, {', '.join(f'floor({prefix}{v} / {side})' for v in 'xyz')})"
    )


def explode_search_cubes(seekers: DataFrame) -> DataFrame:
    """Explode each query point into one row per ``_cube`` of size ``_side`` within its search radius ``_reach``."""
    for v in "xyz":
        indices = f"sequence(floor((_s{v} - _reach) / _side), floor((_s{v} + _reach) / _side))"
        seekers = seekers.selectExpr("*", f"explode({indices}) AS _{v}")
    centre_norm_sq = " + ".join(f"pow(_{v} + 0.5D, 2)" for v in "xyz")
    # Prune cubes whose centre is more than half a diagonal from the surface, as they cannot contain any points.
    seekers = seekers.where(
        f"abs(sqrt({centre_norm_sq}) - {EARTH_RADIUS_M}D / _side) < 0.87D"
    )
    return seekers.withColumn("_cube", F.xxhash64("_side", "_x", "_y", "_z")).drop(
        "_side", "_x", "_y", "_z"
    )


def search(seekers: DataFrame, residents: DataFrame, hint: str = "merge") -> DataFrame:
    """Join query points to the reference points within their ``_reach``. Both need the cube size in ``_side``."""
    pairs = residents.withColumn("_cube", cube_key("_r", "_side")).join(
        explode_search_cubes(seekers).hint(hint), "_cube"
    )
    return pairs.where(gap() <= F.col("_reach"))
