"""Ingest traced outlines and reconcile them with existing building footprints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.measures import with_measures
from parapet.functions.names import all_columns
from parapet.functions.values import finite_or_null
from parapet.operators.box_join import BoxIndex
from parapet.operators.conflation import conflate
from parapet.operators.footprints import deduplicate, enrich, footprints
from parapet.operators.outlines import accepted, check_outlines, repair_outlines
from parapet.operators.spatial_join import similar_pairs, spatial_join
from parapet.session import checkpoint, new_work_folder
from parapet.sources import folders
from parapet.sources.geoparquet import read_geoparquet, write_geoparquet
from parapet.sources.tables import read_table, write_parquet


def _read_outlines_and_buildings(
    spark: SparkSession, data_dir: str, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted outlines in lon/lat and the deduplicated buildings."""
    outlines = accepted(check_outlines(read_table(spark, data_dir, "traced_outlines")))
    buildings = read_table(spark, data_dir, "buildings").select("id", "geometry")
    return outlines.select("outline_id", "geometry", *columns), deduplicate(buildings)


def outline_ingest(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate outlines, reproject them to lon/lat and return the status of each.

    Valid rows are written to ``<out>/accepted`` and rejected rows to ``<out>/quarantine``.
    """
    out = out or new_work_folder(spark, "outlines")
    location = {
        "centroid_lon": measures.LON,
        "centroid_lat": measures.LAT,
        "h3_r9": measures.cell(9),
    }
    validated = check_outlines(read_table(spark, data_dir, "traced_outlines"))
    validated = checkpoint(
        with_measures(validated, "converted", bbox=measures.BOX, **location)
    )
    if not folders.is_finished(
        spark, f"{out}/accepted"
    ):  # An interrupted run may have completed this write.
        write_geoparquet(
            accepted(validated).withColumnRenamed("epsg", "traced_epsg"),
            f"{out}/accepted",
        )
    rejected = validated.where(F.col("status") != "accepted").drop(
        "converted", "bbox", *location
    )
    write_parquet(rejected, f"{out}/quarantine")
    return validated.select("outline_id", "status", "epsg", *location)


def outline_repair(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Repair unclosed, self-intersecting and incorrectly nested outlines, and return the result for each.

    Rows with a non-null geometry are written to ``out``.
    """
    out = out or new_work_folder(spark, "repaired-outlines")
    metrics = {
        "polygon_count": measures.POLYGON_COUNT,
        "hole_count": measures.HOLE_COUNT,
        "area_sqm": measures.AREA,
        "centroid_lon": measures.LON,
        "centroid_lat": measures.LAT,
    }
    repaired = repair_outlines(read_table(spark, data_dir, "traced_outlines"))
    repaired = checkpoint(with_measures(repaired, bbox=measures.BOX, **metrics))
    write_geoparquet(repaired.where(F.col("geometry").isNotNull()), out)
    return repaired.select(
        "outline_id",
        "repair",
        *metrics,
        F.lower(F.hex("geometry")).alias("geometry_hex"),
    )


def outline_footprint_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join outlines to the footprints they intersect, with containment flags for both directions."""
    pairs = spatial_join(*_read_outlines_and_buildings(spark, data_dir), "outline_id")
    return pairs.selectExpr(
        "outline_id",
        "id",
        "contains AS outline_contains",
        "within AS footprint_contains",
    )


def unmapped_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlines that intersect no existing footprint, as candidates for unmapped or new buildings."""
    unmapped = spatial_join(
        *_read_outlines_and_buildings(spark, data_dir, "confidence"),
        "outline_id",
        how="left_anti",
    )
    return footprints(
        unmapped,
        "outline_id",
        "confidence",
        area_sqm=measures.AREA,
        h3_r8=measures.cell(8),
    )


def outline_best_match(
    spark: SparkSession, data_dir: str, min_ratio: float = 0.5
) -> DataFrame:
    """Match each outline to the building with the highest intersection over union (IoU)."""
    outlines, buildings = _read_outlines_and_buildings(spark, data_dir)
    index = BoxIndex.build(
        footprints(outlines, "outline_id", "geometry", box=measures.BOX)
    )
    existing = footprints(
        buildings,
        "id",
        F.col("geometry").alias("footprint"),
        footprint_box=measures.BOX,
    )
    candidates = similar_pairs(
        index.join(existing, "footprint_box"), "geometry", "footprint", min_ratio
    )
    best_matches = candidates.groupBy("outline_id").agg(
        F.min_by("id", F.struct(-F.col("overlap_ratio"), "id")).alias("id"),
        F.max("overlap_ratio").alias("overlap_ratio"),
        F.count("*").cast("int").alias("candidate_count"),
    )
    return (
        index.rows.select("outline_id")
        .join(best_matches, "outline_id", "left")
        .fillna(0, ["candidate_count"])
    )


def layer_conflation(
    spark: SparkSession, data_dir: str, out: str | None = None, min_share: float = 0.5
) -> DataFrame:
    """Add buildings found only in the traced layer to the published layer, and write the merged layer to ``out``.

    Outlines are processed in descending order of confidence. An outline is dropped if its overlap with a published
    footprint or a previously retained outline covers at least ``min_share`` of the smaller geometry.
    """
    out = out or new_work_folder(spark, "merged-layer")
    buildings = deduplicate(read_table(spark, data_dir, "buildings"))
    outlines = accepted(check_outlines(read_table(spark, data_dir, "traced_outlines")))
    outlines = outlines.withColumnsRenamed({"outline_id": "id", "epsg": "traced_epsg"})
    layers = (
        footprints(layer, *all_columns(layer), box=measures.BOX)
        for layer in (buildings, outlines)
    )
    published, traced = conflate(*layers, -finite_or_null("confidence"), min_share)
    traced = traced.withColumnRenamed("box", "bbox").withColumn(
        "origin", F.lit("traced")
    )
    published = published.drop("box").withColumn("origin", F.lit("published"))
    merged = published.unionByName(traced, allowMissingColumns=True)
    write_geoparquet(enrich(merged.withColumnRenamed("id", "origin_id")), out)
    result = with_measures(read_geoparquet(spark, out), area_sqm=measures.AREA)
    return result.select("origin", "origin_id", "area_sqm", "h3_r9", "dropped_count")
