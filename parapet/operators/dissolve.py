"""Dissolve footprints that touch or overlap into one geometry per block.

A block's footprints are never collected in one task. Each pair of neighbours emits events where one covers the other's
walls, and a running sum along each wall finds the uncovered segments. Only those, the final boundary, are collected.
"""

import math
from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.measures import with_measures
from parapet.functions.walls import WALL_COLUMNS, cover_events, enclosed_by, outermost
from parapet.operators.box_join import BoxIndex
from parapet.operators.overlaps import rough_box, with_linked_group
from parapet.operators.skew import join_summary
from parapet.operators.spatial_join import intersecting_pairs
from parapet.session import checkpoint, checkpoint_observing

UNION_BATCH_SIZE = 64
_BLOCK_COLUMNS = ("block_id", "building_count")


def dissolve(shapes: DataFrame, lot_size: int = UNION_BATCH_SIZE) -> DataFrame:
    """Return ``block_id``, ``building_count`` and the unioned ``geometry`` of each connected group of footprints.

    ``shapes`` needs a unique ``id``, a valid ``geometry`` and its ``box``; ``block_id`` is the smallest id in the block.
    Parts that touch only at points stay separate polygons, and every boundary vertex is preserved. Groups of
    near-duplicates are first pruned in batches of ``lot_size``, which does not affect the result.
    """
    members = with_linked_group(shapes, intersecting_pairs, "block_id")
    block_sizes = (
        members.groupBy("block_id")
        .agg(F.count("*").alias("building_count"))
        .where("building_count > 1")
    )
    members = checkpoint(
        join_summary(members, block_sizes, ["block_id"], "left").fillna(
            1, ["building_count"]
        )
    )
    parts = (
        members.where("building_count > 1")
        .select(*_BLOCK_COLUMNS, "geometry", rough_box())
        .distinct()
    )
    boundaries = (
        _open_walls(_drop_covered_footprints(parts, lot_size))
        .groupBy(*_BLOCK_COLUMNS)
        .agg(F.collect_set("stretch").alias("rim"))
    )
    dissolved = boundaries.select(
        *_BLOCK_COLUMNS, enclosed_by(F.sort_array("rim")).alias("geometry")
    )
    return dissolved.union(
        members.where("building_count = 1").select(dissolved.columns)
    )


def _open_walls(parts: DataFrame) -> DataFrame:
    index = BoxIndex.build(
        with_measures(parts.select(*_BLOCK_COLUMNS, "geometry"), box=measures.BOX)
    )
    neighbours = index.join_index(index.with_suffix("_b")).where(
        "block_id = block_id_b"
    )
    events = neighbours.select(
        *_BLOCK_COLUMNS, F.inline(cover_events("geometry", "geometry_b"))
    )
    window = Window.partitionBy(*WALL_COLUMNS).orderBy(
        F.expr("x * sign(x1 - x0)"), F.expr("y * sign(y1 - y0)")
    )
    coords = (
        F.col("x"),
        F.col("y"),
        *(F.coalesce(F.lead(axis).over(window), f"{axis}1") for axis in "xy"),
    )
    segment = F.struct(
        *(coord.alias(name) for coord, name in zip(coords, WALL_COLUMNS))
    ).alias("stretch")
    segments = events.select(
        *_BLOCK_COLUMNS, segment, F.sum("change").over(window).alias("cover")
    )
    return segments.where(
        "cover = 0 AND (stretch.x0 != stretch.x1 OR stretch.y0 != stretch.y1)"
    )


def _drop_covered_footprints(parts: DataFrame, lot_size: int) -> DataFrame:
    """Drop footprints fully covered by others with the same ``rough_box``, until large groups stop shrinking much."""
    previous_count = math.inf
    for iteration in count():
        parts = checkpoint(parts)
        large_groups = (
            parts.groupBy("rough_box").count().where(F.col("count") > lot_size)
        )
        large_groups, metrics = checkpoint_observing(large_groups, piled=F.sum("count"))
        if not metrics["piled"] or metrics["piled"] > 0.75 * previous_count:
            return parts
        previous_count = metrics["piled"]
        salt = F.pmod(
            F.xxhash64("geometry", F.lit(iteration)), F.ceil(F.col("count") / lot_size)
        )
        batches = join_summary(parts, large_groups, ["rough_box"]).groupBy(
            *_BLOCK_COLUMNS, "rough_box", salt
        )
        batches = batches.agg(F.collect_list("geometry").alias("members"))
        uncovered = batches.select(
            *_BLOCK_COLUMNS,
            "rough_box",
            F.explode(outermost("members")).alias("geometry"),
        )
        parts = join_summary(
            parts, large_groups, ["rough_box"], "left_anti"
        ).unionByName(uncovered)
