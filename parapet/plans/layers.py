"""Jobs that read, validate, enrich and write the full footprint layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.geometry import centroid_coordinates
from parapet.functions.measures import with_measures
from parapet.functions.names import all_columns
from parapet.operators.box_join import extent_aggregates
from parapet.operators.footprints import CELL_RESOLUTIONS, enrich, validate
from parapet.session import checkpoint, new_work_folder, create_small_df
from parapet.sources import folders
from parapet.sources.deliveries import union_deliveries, find_deliveries
from parapet.sources.geoparquet import read_geoparquet, write_geoparquet
from parapet.sources.tables import read_table, table_path, write_parquet


def geoparquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each row's geometry and return its type, exact bounds, and polygon, hole and vertex counts."""
    decoded = with_measures(
        read_geoparquet(spark, table_path(data_dir, "buildings")),
        kind=measures.GEOMETRY_TYPE,
        polygon_count=measures.POLYGON_COUNT,
        hole_count=measures.HOLE_COUNT,
        vertex_count=measures.VERTEX_COUNT,
        box=measures.BOX,
    )
    return decoded.select(
        "id", "kind", "polygon_count", "hole_count", "vertex_count", "box.*"
    )


def geoparquet_write(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the layer with centroids as standard GeoParquet, and read it back.

    Overwrites ``<out>/footprints``. Geometry is written as little-endian WKB, or null if it is unusable.
    """
    output_path = f"{out or new_work_folder(spark, 'export')}/footprints"
    buildings = read_geoparquet(spark, table_path(data_dir, "buildings"))
    standardised = with_measures(
        buildings, geometry=measures.STANDARD_WKB, centroid=measures.CENTROID
    )
    write_geoparquet(standardised, output_path, replace=True)
    return with_struct_fields(
        read_geoparquet(spark, output_path), centroid_coordinates("centroid")
    ).select(
        "id",
        F.lower(F.hex("geometry")).alias("geometry_hex"),
        "centroid_lon",
        "centroid_lat",
        "height",
        F.col("names.primary").alias("primary_name"),
        "update_time",
    )


def geoparquet_import(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Union all GeoParquet files under ``data_dir`` into one lon/lat layer in ``out``, and return an import report.

    The report has one row per declared CRS and primary geometry column, with a ``reason`` if those files were
    rejected.
    """
    out = out or new_work_folder(spark, "import")
    deliveries = find_deliveries(spark, data_dir)
    write_geoparquet(union_deliveries(spark, deliveries), out)
    imported = spark.read.parquet(out).selectExpr(
        "delivered_epsg epsg", "delivered_column primary_column", "geometry"
    )
    bounds = (bound.alias(name) for name, bound in extent_aggregates("box").items())
    grouped = with_measures(imported, box=measures.BOX).groupBy(
        "epsg", "primary_column"
    )
    geometry_stats = grouped.agg(F.count("geometry").alias("usable_count"), *bounds)
    rows = [(*delivery[:3], delivery.refusal) for delivery in deliveries]
    report = create_small_df(
        spark, rows, "epsg int, primary_column string, row_count bigint, reason string"
    )
    return report.join(geometry_stats, ["epsg", "primary_column"], "left").selectExpr(
        "epsg",
        "primary_column",
        "if(reason IS NULL, 'imported', 'refused') AS status",
        "row_count",
        "if(reason IS NULL, nvl(usable_count, 0), NULL) AS usable_count",
        *extent_aggregates("box"),
        "reason",
    )


def footprint_enrich(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Enrich each row with its centroid and H3 cells, overwrite ``<out>/enriched_layer``, and read it back."""
    output_path = f"{out or new_work_folder(spark, 'layer')}/enriched_layer"
    write_geoparquet(
        enrich(read_geoparquet(spark, table_path(data_dir, "buildings"))),
        output_path,
        replace=True,
    )
    enriched = with_struct_fields(
        read_geoparquet(spark, output_path), centroid_coordinates("centroid")
    )
    return enriched.select(
        "id", "centroid_lon", "centroid_lat", *CELL_RESOLUTIONS, "height", "class"
    )


def footprint_validation(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Split buildings into ``<out>/clean`` and ``<out>/quarantine``, and return each id's validation status."""
    out = out or new_work_folder(spark, "validation")
    buildings = read_table(spark, data_dir, "buildings")
    validated = checkpoint(validate(buildings))
    if not folders.is_finished(
        spark, f"{out}/clean"
    ):  # An interrupted run may have already completed this write.
        write_geoparquet(
            validated.where("status = 'ok'").select(*all_columns(buildings)),
            f"{out}/clean",
        )
    write_parquet(validated.where("status != 'ok'"), f"{out}/quarantine")
    return validated.select("id", "status", "copies", "bbox_missing", "bad_height")
