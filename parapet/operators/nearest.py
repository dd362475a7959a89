"""Exact nearest-neighbour search: compute a cheap upper bound on each point's search radius, then join once."""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.functions import boxes
from parapet.functions.arrow import with_struct_fields
from parapet.functions.geometry import distance_in_metres
from parapet.operators.box_join import BoxIndex
from parapet.operators.ranking import top_per_group
from parapet.operators.sizing import broadcast_limit
from parapet.operators.skew import join_summary
from parapet.operators.sphere import (
    EARTH_RADIUS_M,
    cube_key,
    gap,
    search,
    explode_search_cubes,
    with_position,
)
from parapet.session import checkpoint, checkpoint_observing

# Distances are ranked after rounding to millimetres, so search radii are padded by this much to include ties.
TIE_TOLERANCE_M = 0.002

# Cube side lengths in metres, from under two centimetres to more than twice the Earth's diameter.
_CUBE_SIDES = [4.0**power for power in (*range(-3, 6), *range(6, 15, 2))]
# Cubes larger than _WIDEST_SEARCH are not searched directly, but subdivided level by level down to the leaf size.
_WIDEST_SEARCH = 1024.0
_LEAF_SIDE = 256.0
_STEP = 16
# Up to this many reference points per leaf, a brute-force search is cheaper than shuffling them into smaller cubes.
_DENSE_LEAF_THRESHOLD = 256
_CUBE_BYTES = 64
# Estimated size of a query point's row, replicated to each of the eight cubes it may search.
_QUERY_POINT_BYTES = 8 * 64
_CURVE_BITS, _CURVE_LOOKS = 24, 8
_MIN_METRES_PER_DEGREE = 110_574.0
# Sphere, ellipsoid and UTM plane agree on any short distance to within this factor.
_EARTH_MODEL_MARGIN = 1.02


def _z_order() -> list[Column]:
    """Return two sort keys that encode a point's Z-order position with sub-millimetre precision."""

    def spread_bits(axis: str, word: int) -> str:
        bits = f"floor(({axis} + 180) / 512 * {2.0 ** (word * _CURVE_BITS)}D) % {2**_CURVE_BITS}"
        return f"bigint(conv(bin({bits}), 4, 10))"  # Parsing binary digits as base 4 leaves every other bit free.

    return [
        F.expr(
            f"2 * {spread_bits('lat', word)} + {spread_bits('lon', word)} AS _z{word}"
        )
        for word in (1, 2)
    ]


def _bound_by_z_order_neighbours(
    batches: Iterator[pa.RecordBatch], count: int
) -> Iterator[pa.RecordBatch]:
    half_window = max(count, _CURVE_LOOKS)
    previous = padding = np.full((half_window, 3), np.inf)
    for batch in batches:
        coords = np.column_stack([batch.column(f"_r{v}").to_numpy() for v in "xyz"])
        is_target = batch.column("_is_target").to_numpy(zero_copy_only=False)
        targets, offsets = np.concatenate(
            [previous, coords[is_target], padding]
        ), np.cumsum(is_target)
        distances = [
            np.linalg.norm(targets[offsets + shift] - coords, axis=1)
            for shift in range(2 * half_window)
        ]
        radii = np.minimum(
            np.partition(distances, count - 1, axis=0)[count - 1], 2 * EARTH_RADIUS_M
        )
        previous = targets[-2 * half_window : -half_window]
        yield batch.append_column("_reach", pa.array(radii + TIE_TOLERANCE_M))


def _with_search_radius(points: DataFrame, count: int) -> DataFrame:
    """Add 3D coordinates and ``_reach``, a search radius that covers at least ``count`` rows with ``_is_target``.

    Points are sorted along a space-filling curve. Adjacent targets in that order give an upper bound on
    the radius that is tight in both dense and sparse regions.
    """
    ordered = (
        points.repartitionByRange("_z1", "_z2")
        .sortWithinPartitions("_z1", "_z2")
        .drop("_z1", "_z2")
    )
    positioned = with_position(ordered, "_r")
    schema = positioned.withColumn("_reach", F.col("_rx")).schema
    return positioned.mapInArrow(
        partial(_bound_by_z_order_neighbours, count=count), schema
    )


def _with_leaf_cube(residents: DataFrame) -> DataFrame:
    return residents.withColumn("_cube", cube_key("_r", f"{_LEAF_SIDE}D"))


def _descend(
    seekers: DataFrame, residents: DataFrame, widest: float, count: int
) -> DataFrame:
    """Join isolated query points to the reference points in leaf cubes that may hold one of their ``count`` nearest.

    Each level joins the point counts and bounds of the child cubes. The furthest corner of any child with enough
    points tightens the search radius, and children outside the new radius are pruned.
    """
    bounds = {
        f"_{end}{v}": (F.min if end == "low" else F.max)
        for end in ("low", "high")
        for v in "xyz"
    }
    cubes = residents.select(
        F.lit(1).alias("_count"),
        *(F.col(f"_r{name[-1]}").alias(name) for name in bounds),
    )
    levels, side = {}, _LEAF_SIDE
    while side < widest:
        aggregates = F.sum("_count").alias("_count"), *(
            agg_fn(name).alias(name) for name, agg_fn in bounds.items()
        )
        cubes = cubes.groupBy(cube_key("_low", f"{side}D").alias("_inner")).agg(
            *aggregates
        )
        side *= _STEP
        levels[side] = cubes.withColumn("_cube", cube_key("_low", f"{side}D"))

    min_dist = F.sqrt(
        sum(
            F.expr(f"pow(greatest(_low{v} - _s{v}, _s{v} - _high{v}, 0D), 2)")
            for v in "xyz"
        )
    )
    max_dist = F.sqrt(
        sum(
            F.expr(f"pow(greatest(_s{v} - _low{v}, _high{v} - _s{v}), 2)")
            for v in "xyz"
        )
    )
    radius = (
        F.min(F.when(F.col("_count") >= count, max_dist)).over(
            Window.partitionBy("_seeker")
        )
        + TIE_TOLERANCE_M
    )
    frontier = []
    for side, children in reversed(levels.items()):
        probes = reduce(
            DataFrame.unionByName,
            [*frontier, explode_search_cubes(seekers.where(F.col("_side") == side))],
        )
        matches = probes.join(children, "_cube").where(min_dist <= F.col("_reach"))
        matches = matches.withColumn("_reach", F.least("_reach", radius)).where(
            min_dist <= F.col("_reach")
        )
        frontier = [matches.withColumn("_cube", F.col("_inner")).select(probes.columns)]
    return _with_leaf_cube(residents).join(*frontier, "_cube")


def _search_by_cube_size(
    seekers: DataFrame, residents: DataFrame, query_counts: dict[float, int]
) -> list[DataFrame]:
    """Join each query point to reference points in cubes of its ``_side``.

    ``query_counts`` gives an upper bound on the number of query points per cube size. Sizes with few query
    points use a broadcast join to avoid shuffling the reference points.
    """
    budget_bytes = max(broadcast_limit(seekers.sparkSession), 0)
    sizes_by_hint = {}
    for size in sorted(query_counts, key=query_counts.get):
        budget_bytes -= query_counts[size] * _QUERY_POINT_BYTES
        sizes_by_hint.setdefault(
            "broadcast" if budget_bytes >= 0 else "merge", []
        ).append(size)
    return [
        search(
            seekers.where(F.col("_side").isin(sizes)),
            residents.withColumn("_side", F.explode(F.lit(sizes))),
            hint,
        )
        for hint, sizes in sizes_by_hint.items()
    ]


def _search_leaves(
    seekers: DataFrame, residents: DataFrame, query_counts: dict[float, int]
) -> list[DataFrame]:
    """Find candidate pairs for query points whose ``_side`` is at most the leaf size.

    These queries share the leaf grid, so each reference point is shuffled once. Only the points in dense
    leaves are replicated to every cube size in ``query_counts``.
    """
    leaf_side = F.lit(_LEAF_SIDE)
    refs = _with_leaf_cube(residents)
    leaf_queries = seekers.withColumnRenamed("_side", "_own_side").withColumn(
        "_side", leaf_side
    )
    dense = (
        refs.groupBy("_cube")
        .count()
        .where(F.col("count") > _DENSE_LEAF_THRESHOLD)
        .select("_cube")
    )
    dense, metrics = checkpoint_observing(dense, leaves=F.count("*"))
    if not metrics["leaves"]:
        return [search(leaf_queries, residents.withColumn("_side", leaf_side))]

    can_broadcast = metrics["leaves"] * _CUBE_BYTES <= broadcast_limit(
        seekers.sparkSession
    )
    dense = dense.hint("broadcast" if can_broadcast else "merge")
    probes = explode_search_cubes(leaf_queries)
    sparse_pairs = refs.join(dense, "_cube", "anti").join(
        probes.join(dense, "_cube", "anti").hint("merge"), "_cube"
    )
    dense_probes = (
        probes.join(dense, "_cube", "semi")
        .drop("_cube")
        .withColumnRenamed("_own_side", "_side")
    )
    dense_pairs = _search_by_cube_size(
        dense_probes.dropDuplicates(["_seeker"]),
        refs.join(dense, "_cube", "semi"),
        query_counts,
    )
    return [sparse_pairs.where(gap() <= F.col("_reach")), *dense_pairs]


def _collect_nearest(
    candidate_dfs: list[DataFrame], key: list[str], count: int
) -> DataFrame:
    """Collect the ``count`` nearest candidates for each ``key`` into the sorted array ``entries``."""
    distance = (
        2 * EARTH_RADIUS_M * F.asin(F.least(gap() / (2 * EARTH_RADIUS_M), F.lit(1.0)))
    )
    entry = F.struct(
        _to_millimetres(distance), "neighbour_id", distance.alias("distance_m")
    ).alias("entry")
    pairs = reduce(
        DataFrame.unionByName, (df.select(*key, entry) for df in candidate_dfs)
    )
    nearest = top_per_group(pairs, key, ["entry"], count)
    return nearest.groupBy(key).agg(
        F.sort_array(F.collect_list("entry")).alias("entries")
    )


def k_nearest(points: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` nearest other ids for each ``id`` with ``lon`` and ``lat``, with no distance limit.

    Each point gets a search radius guaranteed to contain enough neighbours, and one join on these radii finds the
    exact result. Among points at the same location, only the first ``k + 1`` ids are eligible. A location with that
    many is saturated (``_is_full``): it is queried once, within the tie tolerance, and its points share the result.
    """
    points = checkpoint(points.select("id", "lon", "lat"))
    coords = ["lon", "lat"]
    is_saturated = (F.count("*").over(Window.partitionBy(coords)) > k).alias("_is_full")
    eligible = (
        top_per_group(points, coords, ["id"], k + 1, "_seat")
        .select("*", is_saturated)
        .select("*", *_z_order())
    )
    bounded = _with_search_radius(eligible.withColumn("_is_target", F.lit(True)), k + 1)
    bounded = bounded.withColumn(
        "_reach", F.when(F.col("_is_full"), TIE_TOLERANCE_M).otherwise(F.col("_reach"))
    )
    side = F.coalesce(
        *(F.when(2 * F.col("_reach") <= size, size) for size in _CUBE_SIDES)
    )
    bounded, metrics = checkpoint_observing(
        bounded.withColumns(
            {"_side": side, "_seeker": F.monotonically_increasing_id()}
        ),
        full=F.expr("count_if(_is_full AND _seat = 1)"),
        **{
            str(i): F.expr(f"count_if(NOT _is_full AND _side = {size}D)")
            for i, size in enumerate(_CUBE_SIDES)
        },
    )
    query_counts = {
        size: metrics[str(i)] for i, size in enumerate(_CUBE_SIDES) if metrics[str(i)]
    }
    refs = bounded.selectExpr("id AS neighbour_id", "_rx", "_ry", "_rz")
    queries = bounded.withColumnsRenamed({f"_r{v}": f"_s{v}" for v in "xyz"})
    unsaturated = queries.where("NOT _is_full")
    saturated = queries.where("_is_full AND _seat = 1")

    leaf_query_counts = {
        size: count for size, count in query_counts.items() if size <= _LEAF_SIDE
    }
    candidate_dfs = _search_leaves(
        unsaturated.where(F.col("_side") <= _LEAF_SIDE), refs, leaf_query_counts
    )
    if _WIDEST_SEARCH in query_counts:
        candidate_dfs += _search_by_cube_size(
            unsaturated, refs, {_WIDEST_SEARCH: query_counts[_WIDEST_SEARCH]}
        )
    if (max_side := max(query_counts, default=0)) > _WIDEST_SEARCH:
        distant_pairs = _descend(
            unsaturated.where(F.col("_side") > _WIDEST_SEARCH), refs, max_side, k + 1
        )
        candidate_dfs.append(distant_pairs.where(gap() <= F.col("_reach")))
    per_point = _collect_nearest(candidate_dfs, ["_seeker", "id"], k + 1)
    shared = _collect_nearest(
        _search_by_cube_size(saturated, refs, {_CUBE_SIDES[0]: metrics["full"]}),
        coords,
        k + 1,
    )

    neighbours = per_point.select("id", "entries").union(
        join_summary(points, shared, coords).select("id", "entries")
    )
    without_self = F.slice(
        F.filter("entries", lambda entry: entry.neighbour_id != F.col("id")), 1, k
    )
    ranked = neighbours.select("id", F.posexplode(without_self))
    return ranked.select(
        "id",
        (F.col("pos") + 1).alias("neighbour_rank"),
        "col.neighbour_id",
        "col.distance_m",
    )


def _to_millimetres(distance: Column) -> Column:
    return F.floor(distance * 1000 + 0.5).alias("millimetres")


def nearest_shape(
    locations: DataFrame, shapes: DataFrame, radius_m: float
) -> DataFrame:
    """Return the ``id`` and ``distance_m`` of the nearest footprint in range for each distinct ``lon`` and ``lat``.

    ``shapes`` has ``id``, ``geometry``, ``box`` and one vertex as ``lon`` and ``lat``, and is read twice.
    The distance to a nearby vertex bounds each location's search radius, so few exact distances are needed.
    Locations with no footprint in range are omitted.
    """
    vertices = shapes.select("lon", "lat", F.lit(True).alias("_is_target"))
    points = vertices.unionByName(
        locations.select("lon", "lat").distinct().withColumn("_is_target", F.lit(False))
    )
    bounded = _with_search_radius(points.select("*", *_z_order()), 1).where(
        "NOT _is_target"
    )
    search_radius = F.least(
        F.col("_reach") * _EARTH_MODEL_MARGIN, F.lit(radius_m + TIE_TOLERANCE_M)
    )
    queries = bounded.select(
        "lon",
        "lat",
        (search_radius * _EARTH_MODEL_MARGIN / _MIN_METRES_PER_DEGREE).alias("_up"),
    )

    # A search window that crosses the antimeridian is searched on both sides of it.
    queries = queries.selectExpr(
        "*",
        "least(_up / cos(radians(least(abs(lat) + _up, 90D))), 180D) AS _aside",
        "explode(array(lon - 360, lon, lon + 360)) AS _middle",
    ).where("abs(_middle) - _aside <= 180")
    window = boxes.box(
        *map(F.expr, ("_middle - _aside", "lat - _up", "_middle + _aside", "lat + _up"))
    )
    index = BoxIndex.build(
        queries.select("lon", "lat", window.alias("_window")), "_window"
    )

    # Pad the boxes: an edge that is straight in projected coordinates curves slightly outside its lon/lat box.
    pad = F.radians(F.pow(boxes.longest_side("box"), 2))
    padded_box = boxes.box(
        *(
            F.col(f"box.{side}") + sign * pad
            for side, sign in zip(boxes.SIDES, (-1, -1, 1, 1))
        )
    )
    pairs = index.join(shapes.select("id", "geometry", padded_box.alias("box")))
    distances = with_struct_fields(
        pairs,
        F.struct(distance_in_metres("geometry", "lon", "lat").alias("distance_m")),
    )
    best = F.min(
        F.struct(_to_millimetres(F.col("distance_m")), "id", "distance_m")
    ).alias("best")
    nearest = (
        distances.where(F.col("distance_m").isNotNull()).groupBy("lon", "lat").agg(best)
    )
    return nearest.select("lon", "lat", "best.id", "best.distance_m").where(
        F.col("distance_m") <= radius_m
    )
