"""Spatial joins and proximity queries between points of interest and buildings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import boxes, measures
from parapet.functions.values import finite_or_null, normalise_text
from parapet.operators.footprints import (
    CENTROID_MEASURES,
    distinct_footprints,
    distinct_shapes,
    deduplicate,
    footprints,
)
from parapet.operators.nearest import nearest_shape
from parapet.operators.proximity import find_hotspots, within_radius
from parapet.operators.ranking import most_frequent
from parapet.operators.skew import join_summary
from parapet.operators.spatial_join import points_on_shapes
from parapet.session import checkpoint
from parapet.sources.tables import read_table

LOCATION_COLUMNS = ["lon", "lat"]


def _read_located_places(spark: SparkSession, data_dir: str, *columns) -> DataFrame:
    places = read_table(spark, data_dir, "places").where(boxes.is_valid_lon_lat())
    return deduplicate(
        places.select("place_id", *LOCATION_COLUMNS, *columns), "place_id"
    )


def place_footprint_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each place to the buildings that contain it, keeping unmatched places."""
    places = deduplicate(
        read_table(spark, data_dir, "places").select("place_id", *LOCATION_COLUMNS),
        "place_id",
    )
    shapes = distinct_shapes(
        read_table(spark, data_dir, "buildings"), "class", "height"
    )
    matches = points_on_shapes(
        places.select(*LOCATION_COLUMNS).distinct(), shapes
    ).where("is_inside")
    return places.join(matches, LOCATION_COLUMNS, "left").select(
        "place_id", "id", "class", "height"
    )


def footprints_with_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place count, category count and most frequent category of each building that has places."""
    places = _read_located_places(
        spark, data_dir, normalise_text("category").alias("category")
    )
    location_counts = places.groupBy(*LOCATION_COLUMNS, "category").count()
    matches = points_on_shapes(
        location_counts, distinct_shapes(read_table(spark, data_dir, "buildings"))
    )
    return (
        matches.groupBy("id", "category")
        .agg(F.sum("count").alias("count"))
        .groupBy("id")
        .agg(
            F.sum("count").alias("place_count"),
            F.count("category").cast("int").alias("category_count"),
            most_frequent("category", "count").alias("main_category"),
        )
    )


def nearest_footprint(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Snap each place to the nearest building within a radius."""
    places = _read_located_places(spark, data_dir)
    vertex = {"lon": measures.FIRST_VERTEX_LON, "lat": measures.FIRST_VERTEX_LAT}
    # Ties are broken by smallest id, so keep only that id for each distinct geometry.
    deduplicated = (
        read_table(spark, data_dir, "buildings")
        .groupBy("geometry")
        .agg(F.min("id").alias("id"))
    )
    shapes = checkpoint(
        footprints(deduplicated, "id", "geometry", box=measures.BOX, **vertex)
    )
    nearest = nearest_shape(places, shapes, radius_m)
    return join_summary(places, nearest, LOCATION_COLUMNS, "left").select(
        "place_id", "id", "distance_m"
    )


def footprints_near_places(
    spark: SparkSession, data_dir: str, radius_m: float = 100.0
) -> DataFrame:
    """Aggregate count, total area and maximum height of buildings whose centroid is within a radius of each place."""
    places = _read_located_places(spark, data_dir)
    buildings = read_table(spark, data_dir, "buildings")
    agg_inputs = F.lit(1).cast("bigint").alias("building_count"), finite_or_null(
        "height"
    ).alias("max_height")
    centroids = checkpoint(
        distinct_footprints(
            buildings, *agg_inputs, total_sqm=measures.AREA, **CENTROID_MEASURES
        )
    )
    agg_funcs = {"building_count": F.sum, "total_sqm": F.sum, "max_height": F.max}
    nearby = within_radius(
        places.select(*LOCATION_COLUMNS).distinct(),
        centroids,
        radius_m,
        agg_funcs,
        find_hotspots(centroids, radius_m),
    )
    metrics = nearby.groupBy(*LOCATION_COLUMNS).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items())
    )
    report = join_summary(places, metrics, LOCATION_COLUMNS, "left").select(
        "place_id", *agg_funcs
    )
    return report.fillna(0, ["building_count", "total_sqm"])
