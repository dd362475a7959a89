"""Tests for k-nearest-neighbour search on data ranging from dense clusters to sparse regions."""

import math
import random

import pytest

from parapet.operators import nearest
from parapet.operators.nearest import k_nearest
from parapet.operators.sphere import EARTH_RADIUS_M
from parapet.session import create_small_df
from tests.compare import assert_rows_equal

POINT_SCHEMA = "id bigint, lon double, lat double"


def random_points(count, spread_deg):
    rng = random.Random(count + spread_deg)
    return [
        (
            10 + rng.uniform(-spread_deg, spread_deg),
            50 + rng.uniform(-spread_deg, spread_deg),
        )
        for _ in range(count)
    ]


def brute_force_knn(rows, k):
    """Yield each point's neighbours, excluding null ids and its own id only after selecting the ``k + 1`` nearest."""
    radians = [
        (point_id, math.radians(lon), math.radians(lat)) for point_id, lon, lat in rows
    ]
    vectors = [
        (
            point_id,
            (
                math.cos(lat) * math.cos(lon),
                math.cos(lat) * math.sin(lon),
                math.sin(lat),
            ),
        )
        for point_id, lon, lat in radians
    ]
    for point_id, vector in vectors:
        distances = [
            (other_id, 2 * EARTH_RADIUS_M * math.asin(math.dist(vector, other) / 2))
            for other_id, other in vectors
        ]
        distances.sort(
            key=lambda entry: (
                round(entry[1], 3),
                -math.inf if entry[0] is None else entry[0],
                entry[1],
            )
        )
        neighbours = [
            entry
            for entry in distances[: k + 1]
            if point_id is not None and entry[0] not in (point_id, None)
        ]
        yield from (
            (point_id, rank, *entry) for rank, entry in enumerate(neighbours[:k], 1)
        )


def test_candidates_shuffle_only_to_leaf_and_coarsest_cube_without_hotspots(
    spark, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_counts = []
    original_search = nearest.search

    def search_spy(queries_df, candidates_df, hint="merge"):
        shuffled_counts.append(candidates_df.count() if hint == "merge" else 0)
        return original_search(queries_df, candidates_df, hint)

    monkeypatch.setattr(nearest, "search", search_spy)
    points = [
        point
        for spread_deg in (1e-5, 1e-4, 1e-3, 1e-2)
        for point in random_points(50, spread_deg)
    ]
    rows = [(i, *point) for i, point in enumerate(points)]
    assert_rows_equal(
        k_nearest(create_small_df(spark, rows, POINT_SCHEMA), 3),
        brute_force_knn(rows, 3),
    )
    assert sum(shuffled_counts) == 2 * len(rows)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_knn_matches_brute_force_with_hotspots_duplicates_and_null_ids(
    spark, settings, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    points = [
        *random_points(300, 2e-5),
        *random_points(200, 3e-3),
        *random_points(30, 0.1),
        *random_points(6, 30),
    ]
    points += [point for i, point in enumerate(points[::23]) for _ in range(i % 6)]
    # Distances under half a millimetre round to zero, so the smaller id ranks ahead of exactly coincident points.
    points += [(20 + 1e-9, 20.0), *[(20.0, 20.0)] * 40]
    rows = [(i, *point) for i, point in enumerate(points)]
    rows += [*rows[::50], (3, *points[310]), (None, *points[320]), (None, 11.0, 51.0)]
    assert_rows_equal(
        k_nearest(create_small_df(spark, rows, POINT_SCHEMA), 3),
        brute_force_knn(rows, 3),
    )


@pytest.mark.parametrize("rows", [[], [(1, 10.0, 50.0)]])
def test_fewer_than_two_points_have_no_neighbours(spark, rows):
    assert_rows_equal(k_nearest(create_small_df(spark, rows, POINT_SCHEMA), 3), [])
