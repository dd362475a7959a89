"""Tests that estimates stay within their error bounds and models beat a constant baseline on held-out rows."""

import math
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parapet.models import attributes, features
from parapet.plans import estimates
from parapet.sources.tables import read_table
from tests.awkward import UNIT_SHAPES, scale_and_translate, write_tables
from tests.brute import geometry as g
from tests.brute.world import group_by_key, mean, normalise_text
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def sample(worlds):
    return worlds("sf0.01")


def test_distinct_counts_are_within_five_percent(spark, world):
    groups = {
        (False, source): rows
        for source, rows in group_by_key(
            world.footprints, lambda row: row.source_id
        ).items()
    }
    groups[True, None] = world.footprints
    actual_counts = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.approx_occupied_cells(spark, world.data_dir))
    }
    assert actual_counts.keys() == groups.keys()
    for key, rows in groups.items():
        exact_counts = len({row.id for row in rows}), len({row.cell(9) for row in rows})
        assert actual_counts[key][0] == len(rows) and actual_counts[key][
            1:
        ] == pytest.approx(exact_counts, rel=0.05, abs=3)


def test_quantile_rank_error_is_within_half_a_percent(spark, world):
    areas = {
        city: sorted(row.area for row in rows)
        for city, rows in world.city_footprints.items()
        if rows
    }
    result_rows = collect_rows(estimates.approx_area_quantiles(spark, world.data_dir))
    assert len(result_rows) == 6 * len(areas)
    for city, quantile, n, area in result_rows:
        min_rank = max(math.floor((quantile - 0.005) * n), 1)
        max_rank = min(math.ceil((quantile + 0.005) * n), n)
        assert (
            n == len(areas[city])
            and areas[city][min_rank - 1] * 0.999999
            <= area
            <= areas[city][max_rank - 1] * 1.000001
        )


def test_height_model_beats_median_baseline_and_ignores_heights_when_scoring(
    spark, sample, tmp_path
):
    result_df = estimates.height_estimation(spark, sample.data_dir, str(tmp_path))
    labels = [(row.id, row.height if row.above(0) else None) for row in sample.distinct]
    assert_rows_equal(result_df.select("id", "known_height"), labels)
    splits = group_by_key(result_df.collect(), lambda row: row.data_split)
    median = statistics.median(row.known_height for row in splits["train"])
    mae = mean(abs(row.known_height - row.estimated_height) for row in splits["test"])
    baseline_mae = mean(abs(row.known_height - median) for row in splits["test"])
    assert 0.15 <= len(splits["test"]) / len(splits["test"] + splits["train"]) <= 0.25
    assert mae <= 0.8 * baseline_mae
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.mean_absolute_error, report.baseline_error) == pytest.approx(
        (mae, baseline_mae), rel=1e-3
    )

    unlabelled_df = read_table(spark, sample.data_dir, "buildings").withColumn(
        "height", F.lit(None).cast("double")
    )
    scored_df = attributes.estimate_heights(unlabelled_df, str(tmp_path))
    assert_rows_equal(scored_df, collect_rows(result_df.select(*scored_df.columns)))


def test_classifier_beats_majority_baseline_and_ignores_class_and_subtype_when_scoring(
    spark, sample, tmp_path
):
    result_df = estimates.class_prediction(spark, sample.data_dir, str(tmp_path))
    assert_rows_equal(
        result_df.select("id", "known_class"),
        [(row.id, normalise_text(row.use)) for row in sample.distinct],
    )
    splits = group_by_key(rows := result_df.collect(), lambda row: row.data_split)
    train_class_counts = Counter(row.known_class for row in splits["train"])
    accuracy = mean(row.known_class == row.predicted_class for row in splits["test"])
    baseline_accuracy = mean(
        row.known_class == train_class_counts.most_common(1)[0][0]
        for row in splits["test"]
    )
    assert accuracy >= baseline_accuracy + 0.1
    assert all(
        row.predicted_class in train_class_counts and 0 < row.confidence <= 1
        for row in rows
    )
    report = spark.read.json(f"{tmp_path}/report").first()
    assert (report.accuracy, report.baseline_accuracy) == pytest.approx(
        (accuracy, baseline_accuracy)
    )

    blank_labels = dict.fromkeys(("class", "subtype"), F.lit(""))
    unlabelled_df = read_table(spark, sample.data_dir, "buildings").withColumns(
        blank_labels
    )
    scored_df = attributes.predict_classes(unlabelled_df, str(tmp_path))
    assert_rows_equal(scored_df, collect_rows(result_df.select(*scored_df.columns)))


def test_predictions_are_null_without_labels(spark, tables, tmp_path):
    unlabelled_df = read_table(spark, tables("awkward"), "buildings").withColumns(
        {"class": F.lit(" "), "height": F.lit(0.0)}
    )
    heights_df, classes_df = (
        train(unlabelled_df, str(tmp_path))
        for train in (attributes.train_heights, attributes.train_classes)
    )
    assert set(collect_rows(heights_df.drop("id"))) == {("unlabelled", None, None)}
    assert set(collect_rows(classes_df.drop("id"))) == {
        ("unlabelled", None, None, None)
    }


@pytest.mark.parametrize("count", [1, 3])
def test_models_handle_very_small_datasets(spark, tmp_path, count):
    buildings = [
        {
            "id": 1 + i,
            "geometry": g.to_wkb(scale_and_translate(UNIT_SHAPES[i], 150.0 + i, -30.0)),
            "height": 6.0,
            "class": "hut",
        }
        for i in range(count)
    ]
    data_dir = write_tables(tmp_path, buildings=buildings)
    assert_rows_equal(
        estimates.height_estimation(spark, data_dir).select("estimated_height"),
        [(6.0,)] * count,
    )
    assert_rows_equal(
        estimates.class_prediction(spark, data_dir).select("predicted_class"),
        [("hut",)] * count,
    )
    assert_rows_equal(
        estimates.neighbourhood_typology(spark, data_dir).select("cell_type"),
        zip(range(1, count + 1)),
    )


def test_typology_explains_most_variance_and_is_deterministic(
    spark, sample, settings, out
):
    result_df = estimates.neighbourhood_typology(spark, sample.data_dir, str(out))
    expected = [
        (
            cell,
            len(rows),
            mean(r.area for r in rows),
            mean(normalise_text(r.subtype) == "residential" for r in rows),
        )
        for cell, rows in sample.cells(8, sample.distinct).items()
    ]
    assert_rows_equal(result_df.drop("cell_type"), expected)
    _, count, area, residential_share, cluster_ids = np.array(collect_rows(result_df)).T
    features = np.column_stack([np.log(count), np.log(area), residential_share])
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(cluster_ids) == {1, 2, 3, 4, 5}
    assert (
        sum(
            scaled[cluster_ids == k].var(axis=0).sum() * (cluster_ids == k).sum()
            for k in set(cluster_ids)
        )
        <= 0.4 * (scaled**2).sum()
    )
    saved_profiles = (
        spark.read.parquet(str(out))
        .where("feature = 'log_avg_sqm'")
        .orderBy("cell_type")
        .collect()
    )
    assert [row.mean for row in saved_profiles] == pytest.approx(
        [np.log(area[cluster_ids == k]).mean() for k in range(1, 6)]
    )

    settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_rows_equal(
        estimates.neighbourhood_typology(spark, sample.data_dir),
        collect_rows(result_df),
    )


def test_category_encodings_are_unique(spark):
    categories_df = spark.range(300).selectExpr("nullif(string(id), '0') AS class")
    encoded_df = features.with_features(
        categories_df, [], features.fit_category_encoder(categories_df, ["class"])
    )
    assert len({row.features for row in encoded_df.collect()}) == 300
