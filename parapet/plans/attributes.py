"""Attribute filters, searches and statistics for buildings.

The ``*_SQL`` constants are equivalent DuckDB queries that the tests use as a reference for the jobs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.cities.config import parse_city_extents, city_footprints
from parapet.functions import measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.measures import with_measures
from parapet.functions.values import (
    TALL_THRESHOLD_M,
    above,
    finite_or_null,
    fold_case_and_accents,
    fold_each,
    normalise_text,
    normalise_or_unknown,
)
from parapet.operators.footprints import (
    distinct_footprints,
    deduplicate,
    with_primary_name,
)
from parapet.operators.ranking import exact_percentiles
from parapet.operators.skew import join_summary
from parapet.session import checkpoint
from parapet.sources.tables import read_table

PERCENTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}

TALL_BY_CLASS_SQL = """
    SELECT id, class, height, num_floors FROM buildings
    WHERE isfinite(height) AND height > 20 AND class IN ('residential', 'commercial')
"""
FLAT_COLUMNS_SQL = """
    SELECT id, names."primary" AS primary_name, names.common['en'] AS english_name,
           cardinality(names.common)::INT AS language_count, bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax
    FROM buildings
"""
CLASS_SUMMARY_SQL = """
    SELECT class, count(*) AS building_count, count(h) AS height_count,
           min(h) AS min_height, avg(h) AS avg_height, max(h) AS max_height, avg(num_floors) AS avg_floors
    FROM (SELECT class, num_floors, CASE WHEN isfinite(height) THEN height END AS h FROM buildings)
    GROUP BY class
"""
HEIGHT_PERCENTILES_SQL = """
    SELECT nullif(lower(trim(class, E' \\t\\r\\n')), '') AS class, count(*) AS height_count,
           quantile_cont(height, 0.25) AS p25, quantile_cont(height, 0.5) AS p50, quantile_cont(height, 0.75) AS p75,
           quantile_cont(height, 0.9) AS p90, quantile_cont(height, 0.99) AS p99
    FROM (SELECT DISTINCT id, class, height FROM buildings WHERE isfinite(height) AND height > 0)
    GROUP BY 1
"""


def attribute_filter(
    spark: SparkSession,
    data_dir: str,
    min_height: float = TALL_THRESHOLD_M,
    classes: Sequence[str] = ("residential", "commercial"),
) -> DataFrame:
    """Filter the full buildings layer by height and class."""
    filtered = read_table(spark, data_dir, "buildings").where(
        above("height", min_height) & F.col("class").isin(*classes)
    )
    return filtered.select("id", "class", "height", "num_floors")


def nested_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested name and bounding box fields into top-level columns."""
    common_names = F.col("names.common")
    return read_table(spark, data_dir, "buildings").select(
        "id",
        F.col("names.primary").alias("primary_name"),
        common_names["en"].alias("english_name"),
        F.when(common_names.isNotNull(), F.size(common_names)).alias("language_count"),
        "bbox.xmin",
        "bbox.ymin",
        "bbox.xmax",
        "bbox.ymax",
    )


def name_search(spark: SparkSession, data_dir: str, term: str = "cafe") -> DataFrame:
    """Return buildings and their centroids where any name contains ``term``, ignoring case and accents."""
    named = read_table(spark, data_dir, "buildings").where(F.col("names").isNotNull())
    names = F.concat(
        F.array("names.primary"), F.coalesce(F.map_values("names.common"), F.array())
    )
    match_flags = F.transform(
        fold_each(names),
        lambda name: name.contains(fold_case_and_accents(term)).eqNullSafe(True),
    )
    filtered = with_struct_fields(named, F.struct(match_flags.alias("hits"))).where(
        F.array_contains("hits", True)
    )
    matches = filtered.select(
        "id",
        F.col("names.primary").alias("primary_name"),
        F.col("hits")[0].alias("primary_matches"),
        F.size(F.array_remove("hits", False)).alias("match_count"),
        "geometry",
    )
    return with_measures(
        deduplicate(matches), centroid_lon=measures.LON, centroid_lat=measures.LAT
    ).drop("geometry")


def attribute_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate building counts, heights and floors by class, without deduplication or class normalisation."""
    height = finite_or_null("height")
    return (
        read_table(spark, data_dir, "buildings")
        .groupBy("class")
        .agg(
            F.count("*").alias("building_count"),
            F.count(height).alias("height_count"),
            F.min(height).alias("min_height"),
            F.avg(height).alias("avg_height"),
            F.max(height).alias("max_height"),
            F.avg("num_floors").alias("avg_floors"),
        )
    )


def attribute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up building counts and floor area by city, subtype and class, with subtotals."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    city_buildings = city_footprints(
        read_table(spark, data_dir, "buildings"), extents, area_sqm=measures.AREA
    )
    metrics = {
        "building_count": F.count("*"),
        "tall_count": F.count_if(above("height", TALL_THRESHOLD_M)),
        "total_sqm": F.sum("area_sqm"),
        "floor_sqm": F.sum(F.col("area_sqm") * F.greatest("num_floors", F.lit(0))),
    }
    # Pre-aggregate at the finest grain, because the rollup triples its input rows.
    grouped = city_buildings.groupBy(
        "city",
        *(normalise_or_unknown(name).alias(name) for name in ("subtype", "class")),
    )
    base_totals = grouped.agg(*(metric.alias(name) for name, metric in metrics.items()))
    depth = (3 - F.bit_count(F.grouping_id())).alias("depth")
    rolled_up = base_totals.rollup("city", "subtype", "class").agg(
        depth, *(F.sum(name).alias(name) for name in metrics)
    )
    share = F.col("building_count") / F.max("building_count").over(
        Window.partitionBy("city")
    )
    return rolled_up.where("depth > 0").select(
        "city", "depth", "subtype", "class", *metrics, share.alias("city_share")
    )


def height_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact height percentiles for each building class."""
    valid_buildings = read_table(spark, data_dir, "buildings").where(above("height", 0))
    heights = deduplicate(
        valid_buildings.select("id", normalise_text("class").alias("class"), "height")
    )
    return exact_percentiles(
        heights, ["class"], "height", PERCENTILES
    ).withColumnRenamed("value_count", "height_count")


def height_outliers(
    spark: SparkSession, data_dir: str, factor: float = 4.0, min_peers: int = 5
) -> DataFrame:
    """Return height outliers relative to the median for the same class and H3 cell."""
    buildings = read_table(spark, data_dir, "buildings").withColumn(
        "class", normalise_text("class")
    )
    valid_buildings = buildings.where(above("height", 0) & F.col("class").isNotNull())
    peers = checkpoint(
        distinct_footprints(
            valid_buildings, "class", "height", h3_cell=measures.cell(7)
        )
    )
    group_keys = ["h3_cell", "class"]
    medians = exact_percentiles(
        peers, group_keys, "height", {"median_height": 0.5}, interpolate=False
    )
    joined = join_summary(
        peers, medians.where(F.col("value_count") >= min_peers), group_keys
    )
    median = F.col("median_height")
    outliers = joined.where(~F.col("height").between(median / factor, median * factor))
    return outliers.select(
        "id",
        *group_keys,
        "height",
        "median_height",
        F.col("value_count").alias("peer_count"),
    )


def source_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source dataset: row count, duplicates, usable geometry, attribute completeness and coverage."""
    df = with_primary_name(read_table(spark, data_dir, "buildings"))
    df = with_measures(df, h3_cell=measures.cell(9), area_sqm=measures.AREA)
    is_usable = F.col("h3_cell").isNotNull()
    quality_checks = {
        "usable_share": is_usable,
        "height_share": above("height", 0).eqNullSafe(True),
        "class_share": normalise_text("class").isNotNull(),
        "name_share": normalise_text("primary_name").isNotNull(),
    }
    df = df.withColumns(
        quality_checks | {"area_sqm": F.when(is_usable, F.col("area_sqm"))}
    )
    first_values = (
        F.first(name).alias(name)
        for name in ("source_id", "h3_cell", "area_sqm", "update_time", *quality_checks)
    )
    buildings = checkpoint(
        df.groupBy("id").agg(F.count("*").alias("copies"), *first_values)
    )
    profile = buildings.groupBy("source_id").agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("building_count"),
        *(F.avg(F.col(name).cast("int")).alias(name) for name in quality_checks),
        F.count_distinct("h3_cell").alias("cell_count"),
        F.max("update_time").alias("last_update"),
    )
    areas = buildings.selectExpr("source_id AS source", "area_sqm")
    medians = exact_percentiles(areas, ["source"], "area_sqm", {"median_sqm": 0.5})
    joined = profile.join(
        medians, F.col("source_id").eqNullSafe(F.col("source")), "left"
    )
    return joined.select(
        *profile.drop("last_update").columns, "median_sqm", "last_update"
    )
