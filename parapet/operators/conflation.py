"""Conflate two footprint layers, filling gaps in one from the other without duplicating buildings."""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions.geometry import intersection_over_smaller
from parapet.operators.box_join import BoxIndex
from parapet.operators.components import MAX_TASK_LINKS
from parapet.operators.overlaps import STACK_SIZE, LinkFilter, rough_box
from parapet.operators.ranking import top_per_group
from parapet.operators.spatial_join import similar_pairs
from parapet.session import checkpoint, checkpoint_observing

# The largest top-k that Spark still applies before the shuffle.
_MAX_FRONTIER_SIZE = 1000


def conflate(
    base: DataFrame, candidates: DataFrame, order: Column, min_overlap: float = 0.5
) -> tuple[DataFrame, DataFrame]:
    """Return all of ``base``, and the ``candidates`` that conflict with neither it nor an earlier accepted candidate.

    Both tables need a unique integer ``id``, ``geometry`` and ``box``. Candidates are processed by ascending ``order``,
    nulls last, then by id. Two shapes conflict if their intersection covers at least ``min_overlap`` of the smaller one.
    Both results gain ``dropped_count``, the number of rejected candidates that conflict with the shape.
    """
    base = checkpoint(base)
    candidates = checkpoint(candidates)
    filter_conflicts = partial(
        similar_pairs, min_ratio=min_overlap, ratio=intersection_over_smaller
    )
    precedence = F.min(F.struct(order.isNull(), order, "id")).alias("precedence")
    deduplicated = candidates.groupBy("geometry", "box").agg(
        precedence, F.count("*").alias("copies")
    )
    index = BoxIndex.build(deduplicated.withColumn("id", F.col("precedence.id")))

    def find_conflicts(shapes: DataFrame) -> DataFrame:
        pairs = index.with_suffix("_b").join(shapes.select("id", "geometry", "box"))
        return filter_conflicts(pairs, "geometry", "geometry_b").select(
            "id", "id_b", "copies_b"
        )

    base_conflicts = checkpoint(find_conflicts(base))
    unmatched = index.rows.join(
        base_conflicts.selectExpr("id_b AS id").distinct(), "id", "left_anti"
    )
    accepted = index.rows.join(
        resolve_conflicts(unmatched, filter_conflicts), "id", "left_semi"
    )
    base_counts = base_conflicts.groupBy("id").agg(
        F.sum("copies_b").alias("dropped_count")
    )
    accepted_counts = (
        find_conflicts(accepted)
        .groupBy("id")
        .agg((F.sum("copies_b") - 1).alias("dropped_count"))
    )  # Exclude the self-match.
    return base.join(base_counts, "id", "left").fillna(
        0, ["dropped_count"]
    ), candidates.join(accepted_counts, "id")


def resolve_conflicts(
    shapes: DataFrame,
    filter_conflicts: LinkFilter,
    max_task_links: int = MAX_TASK_LINKS,
) -> DataFrame:
    """Return the ``id`` of each shape that conflicts with no accepted shape of smaller ``precedence``.

    ``precedence`` must be unique. Each iteration compares only the *frontier*, the top few shapes per ``rough_box``,
    with all undecided shapes, so the first of a group of near-duplicates eliminates the rest without an all-pairs
    comparison. Each task then processes its partition of the frontier in order. Shapes that depend on one in another
    partition or outside the frontier are deferred to the next iteration.
    """
    columns = ["id", "precedence", "geometry", "box"]
    frontier_size = STACK_SIZE
    accepted = shapes.select("id").limit(0)
    while True:
        shapes, metrics = checkpoint_observing(
            shapes.select(columns), undecided=F.count("*")
        )
        if not metrics["undecided"]:
            return accepted
        frontier = top_per_group(
            shapes.select("id", "precedence", rough_box()),
            ["rough_box"],
            ["precedence"],
            frontier_size,
        )
        index = BoxIndex.build(
            shapes.join(frontier.selectExpr("id", "id AS front_id"), "id", "left")
        )
        frontier = replace(index, rows=index.rows.where("front_id IS NOT NULL"))
        pairs = frontier.join_index(index.with_suffix("_b")).where("id != id_b")
        conflicts = filter_conflicts(pairs, "geometry", "geometry_b")
        edges = checkpoint(
            conflicts.select(
                "box.xmin", "id", "precedence", "id_b", "precedence_b", "front_id_b"
            )
        )

        predecessors = (
            edges.where("precedence_b < precedence")
            .drop("id_b", "precedence_b")
            .distinct()
        )
        dependencies = predecessors.union(
            frontier.rows.select("box.xmin", "id", "precedence", "front_id")
        )
        partitioned = dependencies.repartitionByRange(
            dependencies.count() // max_task_links + 1, "xmin", "id"
        )
        ordered = partitioned.sortWithinPartitions("precedence").select(
            "id", "front_id_b"
        )
        selected = checkpoint(ordered.mapInArrow(_select_greedily, "id bigint"))
        decided = (
            edges.join(selected, "id", "left_semi")
            .selectExpr("id_b AS id")
            .distinct()
            .union(selected)
        )
        accepted = accepted.union(selected)
        shapes = shapes.join(decided, "id", "left_anti")


def _select_greedily(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Given ordered (shape, conflicting predecessor) rows, yield the shapes whose predecessors are all known to be rejected."""
    accepted, rejected = set(), set()
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for shape_id, group in groupby(rows, lambda row: row[0]):
        predecessors = {predecessor for _, predecessor in group} - {shape_id}
        if not predecessors.isdisjoint(accepted):
            rejected.add(shape_id)
        elif predecessors <= rejected:
            accepted.add(shape_id)
    yield pa.record_batch({"id": pa.array(accepted, pa.int64())})
