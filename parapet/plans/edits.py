"""Change data capture (CDC) jobs for edits made after the layer was published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.geometry import same_vertices
from parapet.functions.measures import with_measures
from parapet.functions.values import finite_or_null
from parapet.operators.changes import (
    as_versions,
    latest_versions,
    monthly_batches,
    valid_at,
    version_history,
)
from parapet.operators.footprint_table import FootprintTable
from parapet.operators.footprints import CELL_RESOLUTIONS, deduplicate
from parapet.operators.hexagons import heat_score
from parapet.operators.running_totals import RunningTotals
from parapet.operators.skew import join_summary
from parapet.session import new_work_folder
from parapet.sources.keyed_table import BATCH, KeyedTable
from parapet.sources.tables import read_table, write_parquet

TRACKED = ("geometry", "height", "class")


def footprint_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the enriched table in ``out`` instead of rebuilding it."""
    table = FootprintTable(spark, out or new_work_folder(spark, "footprints"))
    table.start(read_table(spark, data_dir, "buildings"))
    table.merge(read_table(spark, data_dir, "building_changes"))
    return table.read().select(
        "id", "change_id", "update_time", "height", "class", *CELL_RESOLUTIONS
    )


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the buildings that were added, removed or modified since the layer was published."""
    buildings = read_table(spark, data_dir, "buildings")
    changes = read_table(spark, data_dir, "building_changes")
    edited = join_summary(
        buildings, changes.select("id").distinct(), ["id"], "left_semi"
    )
    baseline = deduplicate(
        edited.select("id", *(F.col(name).alias(f"old_{name}") for name in TRACKED))
    )
    joined = latest_versions(as_versions(changes, *TRACKED)).join(
        baseline.withColumn("existed", F.lit(True)), "id", "left"
    )
    joined = with_measures(
        with_measures(joined, "old_geometry", old_cell=measures.cell(9)),
        new_cell=measures.cell(9),
    )

    in_both = F.col("existed") & ~F.col("is_deleted")
    equality_checks = {
        "geometry_changed": same_vertices("old_geometry", "geometry"),
        "height_changed": finite_or_null("old_height").eqNullSafe(
            finite_or_null("height")
        ),
        "class_changed": F.col("old_class").eqNullSafe(F.col("class")),
    }
    flagged = with_struct_fields(
        joined,
        F.struct(
            *(
                F.when(in_both, ~is_equal).alias(name)
                for name, is_equal in equality_checks.items()
            )
        ),
    )
    change_type = (
        F.when(F.col("existed") & F.col("is_deleted"), "removed")
        .when(F.col("existed").isNull() & ~F.col("is_deleted"), "added")
        .when(F.greatest(*equality_checks), "modified")
    )
    changed = flagged.withColumn("difference", change_type).dropna(subset="difference")
    return changed.select("id", "difference", *equality_checks, "old_cell", "new_cell")


def _build_history(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, changes = (
        with_measures(read_table(spark, data_dir, table), h3_r9=measures.cell(9))
        for table in ("buildings", "building_changes")
    )
    tracked_columns = "height", "class", "h3_r9"
    return version_history(
        deduplicate(baseline.select("id", *tracked_columns)),
        as_versions(changes, *tracked_columns),
    )


def footprint_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write every version of each building with its validity interval (SCD Type 2), and read the table back."""
    out = out or new_work_folder(spark, "history")
    history = _build_history(spark, data_dir)
    write_parquet(history, out)
    return spark.read.schema(history.schema).parquet(out)


def footprints_as_of(
    spark: SparkSession, data_dir: str, instant: str = "2025-04-01T00:00:00Z"
) -> DataFrame:
    """Return a point-in-time snapshot of the layer, for reproducing earlier results."""
    return (
        _build_history(spark, data_dir)
        .where(valid_at(F.lit(instant).cast("timestamp")))
        .drop("valid_to")
    )


def _heat_contributions(rows: DataFrame) -> DataFrame:
    area_delta = (
        (F.col("sign") * F.col("area_sqm")).cast("decimal(26, 9)").alias("total_sqm")
    )
    return rows.dropna(subset="h3_cell").select(
        "h3_cell", BATCH, F.col("sign").alias("building_count"), area_delta
    )


def heat_incremental_refresh(
    spark: SparkSession, data_dir: str, out: str | None = None, resolution: int = 7
) -> DataFrame:
    """Incrementally refresh the heat scores in ``out``, applying monthly change batches idempotently."""
    buildings = read_table(spark, data_dir, "buildings")
    changes = read_table(spark, data_dir, "building_changes")
    heat_measures = {"h3_cell": measures.cell(resolution), "area_sqm": measures.AREA}
    out = out or new_work_folder(spark, "heat")
    totals = RunningTotals(spark, out, "h3_cell", _heat_contributions)
    totals.start(
        deduplicate(
            with_measures(buildings, **heat_measures).select("id", *heat_measures)
        )
    )
    batch_column, batches = monthly_batches(
        changes, KeyedTable(spark, f"{out}/months", ["month"]), totals.buildings.batches
    )
    totals.apply(
        as_versions(
            with_measures(changes, **heat_measures), *heat_measures, also=[batch_column]
        ),
        batches,
    )
    return (
        totals.start_and_now()
        .where("building_count > 0 OR start IS NOT NULL")
        .select(
            "h3_cell",
            F.zeroifnull("start.building_count").alias("count_before"),
            F.zeroifnull(heat_score("start.building_count", "start.total_sqm")).alias(
                "score_before"
            ),
            "building_count",
            heat_score().alias("heat_proxy_score"),
        )
    )
