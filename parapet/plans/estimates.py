"""Low-cost approximate aggregations using sketches, and predictions from ML models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.cities.config import parse_city_extents, city_footprints
from parapet.functions import measures
from parapet.functions.values import normalise_text
from parapet.models.attributes import train_classes, train_heights
from parapet.models.typology import with_cell_type
from parapet.operators.footprints import distinct_footprints, footprints
from parapet.session import new_work_folder
from parapet.sources.tables import read_table

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def approx_occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct building and H3 cell counts with HyperLogLog, per source dataset and overall."""
    indexed = footprints(
        read_table(spark, data_dir, "buildings"),
        "source_id",
        "id",
        h3_cell=measures.cell(9),
    )
    sketch_columns = {"approx_buildings": "id", "approx_cells": "h3_cell"}
    sketches = (
        F.hll_sketch_agg(column, SKETCH_BITS).alias(name)
        for name, column in sketch_columns.items()
    )
    sources = indexed.groupBy("source_id").agg(
        F.count("*").alias("row_count"), *sketches
    )
    sources = sources.withColumn("is_total", F.lit(False))
    merged = (F.hll_union_agg(name).alias(name) for name in sketch_columns)
    total = sources.agg(
        F.lit(True).alias("is_total"),
        F.zeroifnull(F.sum("row_count")).alias("row_count"),
        *merged,
    )
    estimates = (F.hll_sketch_estimate(name).alias(name) for name in sketch_columns)
    return sources.unionByName(total, allowMissingColumns=True).select(
        "is_total", "source_id", "row_count", *estimates
    )


def approx_area_quantiles(
    spark: SparkSession,
    data_dir: str,
    quantiles: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99),
) -> DataFrame:
    """Compute approximate footprint area quantiles for each city."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    probabilities = F.lit(list(quantiles))
    city_buildings = city_footprints(
        read_table(spark, data_dir, "buildings"), extents, area_sqm=measures.AREA
    )
    city_stats = city_buildings.groupBy("city").agg(
        F.count("*").alias("building_count"),
        probabilities.alias("quantile"),
        F.percentile_approx("area_sqm", probabilities, QUANTILE_ACCURACY).alias(
            "area_sqm"
        ),
    )
    exploded = city_stats.select(
        "city", "building_count", F.inline(F.arrays_zip("quantile", "area_sqm"))
    )
    return exploded.select("city", "quantile", "building_count", "area_sqm")


def height_estimation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a model on known heights to impute missing ones, so that height queries can cover every building."""
    return train_heights(
        read_table(spark, data_dir, "buildings"),
        out or new_work_folder(spark, "height-model"),
    )


def class_prediction(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on shape, size and neighbourhood features, and predict a class for every building."""
    return train_classes(
        read_table(spark, data_dir, "buildings"),
        out or new_work_folder(spark, "class-model"),
    )


def neighbourhood_typology(
    spark: SparkSession, data_dir: str, out: str | None = None, types: int = 5
) -> DataFrame:
    """Cluster H3 cells into types of urban form by density, building size and residential share."""
    is_residential = (
        normalise_text("subtype")
        .eqNullSafe("residential")
        .cast("int")
        .alias("residential")
    )
    buildings = read_table(spark, data_dir, "buildings")
    measured = distinct_footprints(
        buildings, is_residential, h3_cell=measures.cell(8), area_sqm=measures.AREA
    )
    cell_features = measured.groupBy("h3_cell").agg(
        F.count("*").alias("building_count"),
        F.avg("area_sqm").alias("avg_sqm"),
        F.avg("residential").alias("residential_share"),
    )
    return with_cell_type(
        cell_features, out or new_work_folder(spark, "typology"), types
    )
