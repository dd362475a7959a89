"""Aggregation over all points within a fixed radius."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.operators.sphere import chord_length, gap, search, with_cube, with_position
from parapet.session import checkpoint, checkpoint_observing

# A hotspot is a cube with side HOTSPOT_FRACTION * radius that contains more than HOTSPOT_SIZE points.
HOTSPOT_SIZE = 64
HOTSPOT_FRACTION = 1 / 8
# Hotspots that must be joined point by point are salted into slices of about this size.
SLICE_SIZE = 256


def find_hotspots(points: DataFrame, radius_m: float) -> DataFrame | None:
    """Return the hotspot cubes of ``points`` for use in ``within_radius``, or None if there are none."""
    sizes = (
        with_cube(points, HOTSPOT_FRACTION * radius_m, "_crowd")
        .groupBy("_crowd")
        .count()
    )
    hotspots = sizes.where(F.col("count") > HOTSPOT_SIZE).selectExpr(
        "_crowd", f"ceil(count / {SLICE_SIZE}) AS _slices"
    )
    hotspots, metrics = checkpoint_observing(hotspots, found=F.count("*"))
    return hotspots if metrics["found"] else None


def within_radius(
    locations: DataFrame,
    targets: DataFrame,
    radius_m: float,
    aggregations: Mapping[str, Callable[[str], Column]],
    hotspots: DataFrame | None,
) -> DataFrame:
    """Join each location to the ``aggregations`` columns of targets within great-circle distance ``radius_m``.

    The caller must aggregate each of these columns with its function. This lets a hotspot that is fully in range be
    returned as one pre-aggregated row; only hotspots on the boundary of the radius are joined point by point.
    """
    chord = chord_length(radius_m)
    side = F.lit(2 * chord)
    refs = with_position(locations, "_r").withColumn("_side", side)
    # Use the targets as query points, so all pairs for a location are produced and aggregated in one task.
    queries = with_cube(
        targets.select("lon", "lat", *aggregations),
        HOTSPOT_FRACTION * radius_m,
        "_crowd",
    )
    queries = with_position(queries, "_s").drop("lon", "lat")
    sparse_queries = (
        queries if hotspots is None else queries.join(hotspots, "_crowd", "left_anti")
    )
    pair_dfs = [
        search(
            sparse_queries.withColumns({"_reach": F.lit(chord), "_side": side}), refs
        )
    ]
    if hotspots is not None:
        salted = queries.join(hotspots, "_crowd").withColumn(
            "_slice", F.expr("pmod(xxhash64(_sx, _sy, _sz), _slices)")
        )
        diagonal_sq = " + ".join(f"pow(max(_s{v}) - min(_s{v}), 2)" for v in "xyz")
        summaries = salted.groupBy("_crowd", "_slices").agg(
            *(F.expr(f"(min(_s{v}) + max(_s{v})) / 2 AS _s{v}") for v in "xyz"),
            F.expr(f"sqrt({diagonal_sq}) / 2 + 1e-6 AS _spread"),
            *(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()),
        )
        matches = checkpoint(
            search(
                summaries.withColumns(
                    {"_reach": chord + F.col("_spread"), "_side": side}
                ),
                refs,
            )
        )
        fully_in_range = gap() + F.col("_spread") <= chord
        salts = F.expr("explode(sequence(0, _slices - 1)) AS _slice")
        boundary_pairs = matches.where(~fully_in_range).select(
            *refs.columns, "_crowd", salts
        )
        boundary_pairs = boundary_pairs.join(salted.hint("merge"), ["_crowd", "_slice"])
        pair_dfs += [
            matches.where(fully_in_range),
            boundary_pairs.where(gap() <= chord),
        ]
    return reduce(
        DataFrame.unionByName,
        (pairs.select(*locations.columns, *aggregations) for pairs in pair_dfs),
    )
