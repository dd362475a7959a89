"""Density-based clustering (DBSCAN) of lon/lat points."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.operators.components import connected_components, with_component
from parapet.operators.proximity import find_hotspots, within_radius
from parapet.operators.skew import join_summary
from parapet.operators.sphere import chord_length, with_cube
from parapet.session import checkpoint


def density_clusters(points: DataFrame, radius_m: float, min_points: int) -> DataFrame:
    """Return ``near_count``, ``member_kind`` ('core', 'border' or 'noise') and ``cluster_id`` for each ``id``.

    Neighbour pairs are aggregated without being materialised. Coincident points are merged into one weighted
    location, and core points in a cube small enough that all are neighbours share one graph node.
    """
    points = checkpoint(points.select("id", "lon", "lat"))
    locations = checkpoint(
        points.groupBy("lon", "lat").agg(
            F.min("id").alias("spot"), F.count("*").alias("weight")
        )
    )
    hotspots = find_hotspots(locations, radius_m)
    neighbours = within_radius(
        locations.drop("weight"), locations, radius_m, {"weight": F.sum}, hotspots
    )
    counts = neighbours.groupBy("spot", "lon", "lat").agg(
        F.sum("weight").alias("near_count")
    )
    counts = checkpoint(
        with_cube(counts, chord_length(radius_m) / math.sqrt(3.001), "cube")
    )

    is_core = F.col("near_count") >= min_points
    first_cores = (
        counts.where(is_core).groupBy("cube").agg(F.min("spot").alias("first_core"))
    )
    node = F.when(is_core, F.col("first_core")).otherwise(F.col("spot")).alias("node")
    nodes = checkpoint(
        join_summary(counts, first_cores, ["cube"], "left").select(
            "lon", "lat", "near_count", node
        )
    )
    cores = nodes.where(is_core).withColumnRenamed("node", "core")
    edges = within_radius(nodes, cores, radius_m, {"core": F.min}, hotspots)
    edges = checkpoint(
        edges.select("node", "core", is_core.alias("is_core")).distinct()
    )

    clusters = connected_components(edges.where("is_core").select("node", "core"))
    labelled_edges = with_component(edges, "core", clusters, "cluster_id")
    labels = labelled_edges.groupBy("node").agg(F.min("cluster_id").alias("cluster_id"))
    member_kind = (
        F.when(is_core, "core")
        .when(F.col("cluster_id").isNotNull(), "border")
        .otherwise("noise")
    )
    members = points.join(join_summary(nodes, labels, ["node"], "left"), ["lon", "lat"])
    return members.select(
        "id", "near_count", member_kind.alias("member_kind"), "cluster_id"
    )
