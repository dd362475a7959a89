"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from parapet.cli import find_jobs
from tests.compare import get_executed_plan


@pytest.fixture
def plan(spark, tables, settings):
    settings({"spark.sql.maxMetadataStringLength": "100000"})
    return lambda job: get_executed_plan(find_jobs()[job](spark, tables("sf0.001")))


def test_heat_proxy_reads_one_column_decodes_once_and_shuffles_once(plan):
    plan_text = plan("heat_proxy")
    assert "ReadSchema: struct<geometry:binary>" in plan_text
    assert (
        plan_text.count("ArrowEvalPython"),
        plan_text.count("Exchange"),
        plan_text.count("TakeOrderedAndProject"),
    ) == (1, 1, 1)


def test_bbox_and_height_filters_are_pushed_down(plan):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema", plan_text := plan("cbd_tall_buildings")
    )[1]
    assert (
        "GreaterThan(height,20.0)" in pushed_filters
        and "LessThanOrEqual(bbox.xmin,115.87)" in pushed_filters
    )
    assert "Exchange" not in plan_text and "common" not in plan_text


@pytest.mark.parametrize("job", ["spatial_sql_functions", "cbd_density_gradient"])
def test_area_of_interest_filter_is_pushed_down(plan, job):
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(bbox.xmin,1\d\d", plan(job))


def test_city_filters_are_pushed_down_and_limits_apply_before_shuffle(plan):
    plan_text = plan("city_preview")
    assert plan_text.count("GreaterThanOrEqual(bbox.xmax,1") == 12
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan_text)


@pytest.mark.parametrize(
    "job",
    [
        "footprint_overlaps",
        "footprints_near_places",
        "outline_best_match",
        "zone_comparison",
    ],
)
def test_spatial_joins_are_equi_joins_without_row_at_a_time_udfs(plan, job):
    plan_text = plan(job)
    assert re.search("SortMergeJoin|BroadcastHashJoin", plan_text)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython|SinglePartition", plan_text
    )
