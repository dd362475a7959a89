"""Spatial self-joins on a footprint layer: intersecting pairs and their connected components."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions import boxes
from parapet.operators.box_join import BoxIndex, extent_aggregates
from parapet.operators.components import connected_components, with_component
from parapet.operators.skew import join_summary
from parapet.session import checkpoint

# More than this many footprints with nearly identical bounding boxes are treated as a stack.
STACK_SIZE = 12
# Stacks that need pairwise comparison of their members are salted into slices of about this size.
SLICE_SIZE = 64

LinkFilter = Callable[[DataFrame, str, str], DataFrame]


def candidate_pairs(index: BoxIndex) -> DataFrame:
    """Return the pairs with ``id_a < id_b`` whose bounding boxes intersect. All columns end in ``_a`` or ``_b``."""
    return (
        index.with_suffix("_a").join_index(index.with_suffix("_b")).where("id_a < id_b")
    )


def with_linked_group(
    shapes: DataFrame, link_filter: LinkFilter, output_col: str
) -> DataFrame:
    """Add ``output_col``, the smallest ``id`` in each footprint's connected component.

    ``shapes`` has a unique ``id``, ``geometry`` and ``box``. ``link_filter`` takes candidate pairs
    and their two geometry columns; it must keep equal geometries and drop disjoint ones.
    """
    index = BoxIndex.build(shapes)
    if (
        index.rows.groupBy(rough_box())
        .count()
        .where(F.col("count") > STACK_SIZE)
        .isEmpty()
    ):
        links = link_filter(candidate_pairs(index), "geometry_a", "geometry_b").select(
            "id_a", "id_b"
        )
    else:
        links = _build_stack_links(
            index.rows.select("id", "geometry", "box"), link_filter
        )
    return with_component(index.rows, "id", connected_components(links), output_col)


def rough_box() -> Column:
    """Return a hash key of the bounding box, quantised to about an eighth of its size."""
    parts = []
    for axis in "xy":
        step = f"pow(2, floor(log2(box.{axis}max - box.{axis}min)) - 3)"
        parts += [
            step,
            f"rint(box.{axis}min / {step})",
            f"rint(box.{axis}max / {step})",
        ]
    return F.expr(f"xxhash64({', '.join(parts)})").alias("rough_box")


def _build_stack_links(shapes: DataFrame, link_filter: LinkFilter) -> DataFrame:
    """Build links that give the same components as all pairs would, without enumerating pairs within a stack.

    Exact duplicates link to their smallest id, and stack members to one leader. Stacks are then compared by
    their leaders. Members of two stacks are compared only if the stacks' boxes intersect and the stacks are
    not already connected.
    """
    deduped = checkpoint(
        shapes.groupBy("geometry", "box")
        .agg(F.min("id").alias("id"))
        .select("*", rough_box())
    )
    duplicate_links = shapes.join(
        deduped.selectExpr("geometry", "id AS original"), "geometry"
    ).select("id", "original")

    leader = F.min_by(F.struct("id", "geometry"), F.xxhash64("id")).alias("leader")
    leaders = (
        deduped.groupBy("rough_box")
        .agg(leader, F.count("*").alias("size"))
        .where("size > 1")
    )
    leader_matches = link_filter(
        join_summary(deduped, leaders, ["rough_box"]), "geometry", "leader.geometry"
    )
    members = deduped.join(
        leader_matches.selectExpr("id", "leader.id AS pile"), "id", "left"
    )
    members = checkpoint(
        members.select("id", "geometry", "box", F.coalesce("pile", "id").alias("pile"))
    )
    stacks = members.groupBy("pile").agg(
        F.max(F.when(F.col("id") == F.col("pile"), F.col("geometry"))).alias(
            "geometry"
        ),
        boxes.box(*extent_aggregates("box").values()).alias("box"),
        F.count("*").alias("size"),
    )

    index = BoxIndex.build(stacks.withColumnRenamed("pile", "id"))
    pairs = candidate_pairs(index)
    components = connected_components(
        link_filter(pairs, "geometry_a", "geometry_b").select("id_a", "id_b")
    )
    unresolved = pairs.where("size_a + size_b > 2").select(
        "id_a", "id_b", "size_a", "size_b"
    )
    for side in "ab":
        unresolved = with_component(
            unresolved, f"id_{side}", components, f"group_{side}"
        )
    with_size = join_summary(
        members, index.rows.selectExpr("id AS pile", "size"), ["pile"]
    )
    matches = link_filter(
        _member_pairs(unresolved.where("group_a != group_b"), with_size),
        "geometry_a",
        "geometry_b",
    )
    return (
        duplicate_links.union(members.select("id", "pile"))
        .union(components)
        .union(matches.select("id_a", "id_b"))
    )


def _member_pairs(stack_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand stack pairs into member pairs whose boxes intersect. The join is salted to avoid skew on large stacks."""
    salt = F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / SLICE_SIZE))
    salted = members.select("pile", salt, "geometry", "box")
    for side in "ab":
        salts = F.explode(
            F.sequence(F.lit(0), F.ceil(F.col(f"size_{side}") / SLICE_SIZE) - 1)
        )
        side_members = salted.toDF(
            f"id_{side}", f"slice_{side}", f"geometry_{side}", f"box_{side}"
        ).hint("merge")
        stack_pairs = stack_pairs.withColumn(f"slice_{side}", salts).join(
            side_members, [f"id_{side}", f"slice_{side}"]
        )
    return stack_pairs.where(boxes.intersects("box_a", "box_b"))
