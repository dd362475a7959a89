"""Spatial relationships between buildings: overlaps, duplicates, nearest neighbours and clusters."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.operators.box_join import BoxIndex
from parapet.operators.clustering import density_clusters
from parapet.operators.dissolve import dissolve
from parapet.operators.footprints import (
    CENTROID_MEASURES,
    distinct_footprints,
    distinct_shapes,
    deduplicate,
)
from parapet.operators.nearest import k_nearest
from parapet.operators.overlaps import candidate_pairs, with_linked_group
from parapet.operators.skew import join_summary
from parapet.operators.spatial_join import intersecting_pairs, similar_pairs
from parapet.session import checkpoint, new_work_folder
from parapet.sources.geoparquet import read_geoparquet, write_geoparquet
from parapet.sources.tables import read_table


def footprint_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of intersecting buildings and classify their spatial relation."""
    index = BoxIndex.build(distinct_shapes(read_table(spark, data_dir, "buildings")))
    relation = (
        F.when(~F.col("interiors_meet"), "touches")
        .when(F.col("contains") & F.col("within"), "equal")
        .when(F.col("contains"), "contains")
        .when(F.col("within"), "within")
        .otherwise("overlaps")
    )
    pairs = intersecting_pairs(candidate_pairs(index), "geometry_a", "geometry_b")
    return pairs.select("id_a", "id_b", relation.alias("relation"))


def attached_building_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group touching or overlapping buildings into contiguous blocks."""
    shapes = distinct_shapes(
        read_table(spark, data_dir, "buildings"), area_sqm=measures.AREA
    )
    members = with_linked_group(shapes, intersecting_pairs, "group_id")
    groups = members.groupBy("group_id").agg(
        F.count("*").alias("group_size"), F.sum("area_sqm").alias("group_sqm")
    )
    return join_summary(members, groups, ["group_id"]).select("id", *groups.columns)


def footprint_dissolve(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    min_courtyard_sqm: float = 1.0,
) -> DataFrame:
    """Dissolve intersecting footprints into one geometry per block, write them to ``out`` and return their metrics.

    Overlapping area is counted once, and shared walls are excluded from the perimeter.
    """
    out = out or new_work_folder(spark, "blocks")
    blocks = dissolve(distinct_shapes(read_table(spark, data_dir, "buildings")))
    write_geoparquet(
        measures.with_measures(
            blocks, geometry=measures.STANDARD_WKB, bbox=measures.BOX
        ),
        out,
    )
    courtyards = measures.hole_count_with_min_area(min_courtyard_sqm)
    metrics = {
        "ground_sqm": measures.AREA,
        "perimeter_m": measures.PERIMETER,
        "courtyard_count": courtyards,
    }
    return measures.with_measures(read_geoparquet(spark, out), **metrics).select(
        "block_id", "building_count", *metrics
    )


def duplicate_footprint_merge(
    spark: SparkSession, data_dir: str, out: str | None = None, min_ratio: float = 0.5
) -> DataFrame:
    """Cluster near-duplicate footprints and write the latest record of each cluster to ``out``."""
    buildings = read_table(spark, data_dir, "buildings")
    find_duplicates = partial(similar_pairs, min_ratio=min_ratio)
    members = with_linked_group(
        distinct_shapes(buildings, "update_time"), find_duplicates, "cluster"
    )
    sort_key = F.struct(
        F.col("update_time").isNull(), -F.unix_micros("update_time"), "id"
    )
    clusters = members.groupBy("cluster").agg(
        F.min_by("id", sort_key).alias("survivor_id"),
        F.count("*").alias("cluster_size"),
    )
    id_mapping = checkpoint(
        join_summary(members, clusters, ["cluster"]).select(
            "id", "survivor_id", "cluster_size"
        )
    )
    survivors = deduplicate(
        buildings.join(id_mapping.where("id = survivor_id"), "id", "left_semi")
    )
    write_geoparquet(survivors, out or new_work_folder(spark, "deduplicated"))
    return id_mapping


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Find each building's ``k`` nearest neighbours, to measure spacing and isolation."""
    return k_nearest(
        distinct_footprints(
            read_table(spark, data_dir, "buildings"), **CENTROID_MEASURES
        ),
        k,
    )


def building_clusters(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0, min_points: int = 10
) -> DataFrame:
    """Identify settlements by density-based clustering and flag isolated buildings."""
    centroids = distinct_footprints(
        read_table(spark, data_dir, "buildings"), **CENTROID_MEASURES
    )
    return density_clusters(centroids, radius_m, min_points)
