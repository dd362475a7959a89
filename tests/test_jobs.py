"""Check each deterministic job against its brute-force reference implementation or equivalent SQL."""

import duckdb
import pytest

from parapet.cli import find_jobs
from parapet.plans import attributes, questions, statements
from tests.brute.expected import EXPECTED
from tests.compare import assert_rows_equal

JOBS = find_jobs()
SQL_BY_JOB = {
    "attribute_filter": attributes.TALL_BY_CLASS_SQL,
    "attribute_summary": attributes.CLASS_SUMMARY_SQL,
    "capped_sql_listing": statements.TALLEST_THOUSAND_SQL,
    "height_percentiles": attributes.HEIGHT_PERCENTILES_SQL,
    "nested_projection": attributes.FLAT_COLUMNS_SQL,
    "zone_envelopes": questions.ZONE_CORNERS_SQL,
}
JOBS_WITH_JOINS = [
    "attached_building_groups",
    "building_clusters",
    "footprint_overlaps",
    "nearest_footprint",
    "nearest_neighbours",
    "outline_footprint_join",
    "place_footprint_join",
]
HEADLINE_JOBS = [
    "cbd_comparison",
    "cbd_tall_buildings",
    "densest_cells",
    "footprint_enrich",
    "heat_proxy",
    "outline_ingest",
]
JOBS_WITH_EAGER_ACTIONS = [
    "attached_building_groups",
    "builtup_depth",
    "city_load",
    "heat_hotspots",
    "heat_incremental_refresh",
    "layer_conflation",
    "nearest_neighbours",
]


@pytest.mark.parametrize("job", HEADLINE_JOBS)
def test_job_matches_brute_force_on_sample_tables(spark, worlds, job):
    assert_rows_equal(
        JOBS[job](spark, worlds("sf0.001").data_dir), EXPECTED[job](worlds("sf0.001"))
    )


@pytest.mark.parametrize("job", JOBS_WITH_EAGER_ACTIONS)
def test_job_runs_on_empty_tables(spark, worlds, job):
    assert_rows_equal(
        JOBS[job](spark, worlds("empty").data_dir), EXPECTED[job](worlds("empty"))
    )


@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_sql(spark, world, job):
    connection = duckdb.connect()
    for table in "buildings", "zones":
        connection.sql(
            f"CREATE TABLE {table} AS FROM '{world.data_dir}/{table}.parquet'"
        )
    assert_rows_equal(
        JOBS[job](spark, world.data_dir), connection.sql(SQL_BY_JOB[job]).fetchall()
    )


@pytest.mark.parametrize("job", JOBS_WITH_JOINS)
def test_job_matches_brute_force_with_shuffle_joins_and_small_batches(
    spark, worlds, settings, job
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        }
    )
    dataset = worlds("awkward")
    assert_rows_equal(JOBS[job](spark, dataset.data_dir), EXPECTED[job](dataset))
