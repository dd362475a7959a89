"""Footprint measurements, reprojection and spatial filters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.measures import with_measures
from parapet.operators.footprints import deduplicate, footprints
from parapet.operators.zones import filter_intersecting, match_polygon
from parapet.plans.landmarks import STUDY_AREA
from parapet.sources.tables import read_table


def footprint_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's centroid and flag whether it lies inside the footprint."""
    metrics = {
        "centroid_lon": measures.LON,
        "centroid_lat": measures.LAT,
        "is_inside": measures.CENTROID_INSIDE,
    }
    return with_measures(read_table(spark, data_dir, "buildings"), **metrics).select(
        "id", *metrics
    )


def footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's area and perimeter in its local UTM zone.

    The area in zone 56S is included to show the distortion caused by using a fixed zone.
    """
    metrics = {
        "area_sqm": measures.AREA,
        "area_56s_sqm": measures.area_in_crs("EPSG:32756"),
        "perimeter_m": measures.PERIMETER,
    }
    return with_measures(read_table(spark, data_dir, "buildings"), **metrics).select(
        "id", *metrics
    )


def footprint_reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each footprint to the UTM zone of its centroid and return one row per vertex, in metres."""
    buildings = deduplicate(
        read_table(spark, data_dir, "buildings").select("id", "geometry")
    )
    df = footprints(buildings, "id", epsg=measures.EPSG, item=measures.PROJECTED_RINGS)
    for index_col in "polygon_no", "ring_no", "vertex_no":
        df = df.select(
            *df.drop("item").columns, F.posexplode("item").alias(index_col, "item")
        )
        df = df.withColumn(index_col, F.col(index_col) + 1)
    return df.select("id", "polygon_no", "ring_no", "vertex_no", "epsg", "item.*")


def shape_intersects_filter(
    spark: SparkSession, data_dir: str, shape: bytes = STUDY_AREA
) -> DataFrame:
    """Return the footprints that intersect a study area."""
    return filter_intersecting(read_table(spark, data_dir, "buildings"), shape).select(
        "id", "class", "height"
    )


def shape_contains_filter(
    spark: SparkSession, data_dir: str, shape: bytes = STUDY_AREA
) -> DataFrame:
    """Return the buildings whose footprint or centroid is contained in a study area."""
    matches = match_polygon(read_table(spark, data_dir, "buildings"), shape).where(
        "is_contained OR centroid_inside"
    )
    return matches.select(
        "id", F.col("is_contained").alias("footprint_inside"), "centroid_inside"
    )
