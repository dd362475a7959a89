"""Tests that use low thresholds to exercise the operators' code paths for large or skewed input."""

import random
import re
from itertools import accumulate, pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from parapet.functions.boxes import BOX_TYPE, Box
from parapet.functions.geometry import polygon_wkb
from parapet.operators import nearest
from parapet.operators.box_join import BoxIndex
from parapet.operators.components import connected_components
from parapet.operators.depth import with_depth
from parapet.operators.footprints import distinct_shapes
from parapet.operators.nearest import k_nearest
from parapet.operators.overlaps import with_linked_group
from parapet.operators.proximity import find_hotspots, within_radius
from parapet.operators.ranking import with_ordered_window
from parapet.operators.skew import join_summary
from parapet.operators.spatial_join import intersecting_pairs, spatial_join
from parapet.operators.zones import (
    MAX_INLINE_RECTANGLES,
    Rectangles,
    filter_intersecting,
    match_polygon,
    prune_by_bbox,
)
from parapet.session import checkpoint_observing, create_small_df, create_batched_df
from parapet.sources.tables import read_table
from tests.awkward import PENTAGON, make_star_ring
from tests.brute import geometry as g
from tests.brute.world import (
    adjacent,
    boxes_intersect,
    cell_at,
    components,
    group_by_key,
    grid_distances,
)
from tests.compare import assert_rows_equal, get_executed_plan, collect_rows

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


def random_boxes(seed, count):
    rng = random.Random(seed)
    corners = [
        (rng.randint(-40, 40) / 2048, rng.randint(-40, 40) / 2048) for _ in range(count)
    ]
    sizes = rng.choices([0, 1 / 2048, 1 / 128, 0.4, 50.0], [3, 9, 9, 1, 0.3], k=count)
    return [Box(x, y, x + size, y + size / 2) for (x, y), size in zip(corners, sizes)]


def create_box_df(spark, id_col, boxes):
    rows = [(i, box and box._asdict()) for i, box in enumerate([*boxes, None])]
    return create_small_df(spark, rows, f"{id_col} int, {id_col}_box {BOX_TYPE}")


def find_intersecting_pairs(left, right):
    return [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if boxes_intersect(a, b)
    ]


@pytest.mark.parametrize("limit", ["-1", "150k", "50m"])
def test_box_join_returns_each_pair_once_for_mixed_box_sizes(spark, settings, limit):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    left = random_boxes(1, 250)
    right = random_boxes(2, 250)
    pairs_df = BoxIndex.build(create_box_df(spark, "a", left), "a_box").join(
        create_box_df(spark, "b", right), "b_box"
    )
    assert_rows_equal(pairs_df.select("a", "b"), find_intersecting_pairs(left, right))
    assert (
        "Broadcast" in get_executed_plan(pairs_df),
        "SortMergeJoin" in get_executed_plan(pairs_df),
    ) == (limit != "-1", limit != "50m")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_join_summary_splits_skewed_partition(spark, settings, how):
    settings(LOW_SKEW_THRESHOLD_CONF)
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "if(id % 20 > 0, -1, id) AS key"
    )
    joined_df = join_summary(df, df.groupBy("key").count(), ["key"], how)
    totals_df = joined_df.agg(F.count("*"), F.max(F.struct(*joined_df.columns)))
    assert totals_df.collect()[0][0] == 60_000
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize("limit", ["-1", "50m"])
def test_dense_tile_is_subdivided_without_missing_or_duplicate_pairs(
    spark, settings, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": limit})
    rng, grid_step = random.Random(9), 2.0**-18
    corners = [
        (rng.randint(-270, 10) * grid_step, rng.randint(-10, 270) * grid_step)
        for _ in range(3000)
    ]
    dense_boxes = [
        Box(x, y, x + 3 * grid_step, y + 2 * grid_step) for x, y in corners
    ] + random_boxes(5, 20)
    probe_boxes = (
        dense_boxes[:200] + random_boxes(6, 100) + [Box(-0.002, -0.002, -0.0005, 0.002)]
    )
    index = BoxIndex.build(create_box_df(spark, "a", dense_boxes), "a_box")
    assert index.cuts.tiles == 1
    assert_rows_equal(
        index.join(create_box_df(spark, "b", probe_boxes), "b_box").select("a", "b"),
        find_intersecting_pairs(dense_boxes, probe_boxes),
    )


def test_box_index_detects_all_dense_tiles_among_millions_of_rows(spark):
    tile = "if(id < 900000, id % 300, id)"
    box = "named_struct('xmin', x, 'ymin', y, 'xmax', x, 'ymax', y) AS box"
    x = f"({tile} % 2000 + id / 1e7) / 1024 AS x"
    y = f"({tile} div 2000 + 0.5D) / 1024 AS y"
    assert (
        BoxIndex.build(
            spark.range(4_000_000).selectExpr(x, y).selectExpr(box)
        ).cuts.tiles
        == 300
    )


def test_match_polygon_returns_same_rows_for_simple_and_densified_polygon(
    spark, tables
):
    buildings_df = read_table(spark, tables("sf0.001"), "buildings").select(
        "id", "geometry", "bbox"
    )
    vertices = [(151.25, -34.0), (151.25, -33.75), (151.0, -34.0)]
    simple_df = match_polygon(buildings_df, polygon_wkb(vertices))
    densified_df = match_polygon(
        buildings_df,
        polygon_wkb(vertices + [(151 + i / 256, -34.0) for i in range(1, 64)]),
    )
    assert "Join" in get_executed_plan(densified_df) and simple_df.count() > 10
    assert_rows_equal(densified_df, collect_rows(simple_df))


def test_merged_extents_prune_gaps_between_rectangles(spark, tables):
    boxes = [
        Box(x, y + i / 8, x + 0.1, y + i / 8 + 0.1)
        for x, y in [(100, -50), (170, -10)]
        for i in range(30)
    ]
    extents = Rectangles(create_box_df(spark, "a", boxes), "a_box").extents
    assert len(extents) <= MAX_INLINE_RECTANGLES
    assert all(
        any(
            xmin <= w and ymin <= s and e <= xmax and n <= ymax
            for xmin, ymin, xmax, ymax in extents
        )
        for w, s, e, n in boxes
    )
    pruned_df = prune_by_bbox(
        read_table(spark, tables("sf0.001"), "buildings"), *extents
    )
    assert (
        "PushedFilters: [Or(" in get_executed_plan(pruned_df)
        and pruned_df.where("bbox.xmin BETWEEN 114 AND 156").isEmpty()
    )


def test_knn_limits_candidates_for_isolated_point_near_dense_cluster(
    spark, monkeypatch
):
    candidate_dfs = []
    original_descend = nearest._descend
    monkeypatch.setattr(
        nearest,
        "_descend",
        lambda *args: candidate_dfs.append(original_descend(*args))
        or candidate_dfs[-1],
    )
    cluster_df = spark.range(40_000).selectExpr(
        "id", "10 + id % 200 * 3e-4 AS lon", "10 + (id div 200) * 3e-4 AS lat"
    )
    result_df = k_nearest(
        cluster_df.union(spark.sql("SELECT -1L, 9.1D, 9.2D")), 3
    ).where("id = -1")
    assert_rows_equal(
        result_df.select("neighbour_rank", "neighbour_id"), [(1, 0), (2, 200), (3, 1)]
    )
    assert candidate_dfs[0].count() < 100


def test_box_join_splits_skewed_partition(spark, settings):
    settings(LOW_SKEW_THRESHOLD_CONF)

    def create_points_df(count, id_col, x_expr):
        box = f"named_struct('xmin', {x_expr}, 'ymin', 0D, 'xmax', {x_expr}, 'ymax', 0D) AS {id_col}_box"
        return spark.range(count, numPartitions=8).selectExpr(
            f"xxhash64(id) AS {id_col}", box
        )

    skewed_df = create_points_df(60_000, "b", "if(id % 20 > 0, 0D, id / 100D)")
    totals_df = (
        BoxIndex.build(create_points_df(100, "a", "id / 100D"), "a_box")
        .join(skewed_df, "b_box")
        .agg(F.count("*"), F.max("b"))
    )
    assert totals_df.collect()[0][0] == 57_005
    assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize("count", [0, MAX_INLINE_RECTANGLES, MAX_INLINE_RECTANGLES + 1])
def test_inlined_and_joined_rectangles_match_brute_force(spark, count):
    rectangles = random_boxes(3, count)
    probe_boxes = random_boxes(4, 200)
    pairs_df = Rectangles(create_box_df(spark, "a", rectangles), "a_box").join(
        create_box_df(spark, "b", probe_boxes), "b_box"
    )
    assert_rows_equal(
        pairs_df.select("a", "b"), find_intersecting_pairs(rectangles, probe_boxes)
    )
    assert ("Join" in get_executed_plan(pairs_df)) == (count > MAX_INLINE_RECTANGLES)


@pytest.mark.parametrize(
    ("predicate", "how", "expected"),
    [
        (
            "intersects",
            "inner",
            [("yard", "shed"), ("yard", "estate"), ("well", "estate"), ("well", "lid")],
        ),
        (
            "contains",
            "left",
            [("yard", "shed"), ("well", "lid"), ("far", None), ("torn", None)],
        ),
        ("within", "left_semi", [("yard",), ("well",)]),
        ("intersects", "left_anti", [("far",), ("torn",)]),
    ],
)
def test_spatial_join_predicates_and_join_types(spark, predicate, how, expected):
    def create_layer_df(id_col, **shapes):
        rows = [
            (name, g.to_wkb([[g.rectangle(*ring) for ring in rings]]))
            for name, rings in shapes.items()
        ]
        return create_small_df(
            spark, [*rows, ("torn", b"\x01")], f"{id_col} string, geometry binary"
        )  # Synthetic corrupt WKB.

    left_df = create_layer_df(
        "a",
        yard=[(0, 0, 9, 9), (3, 3, 6, 6)],
        well=[(4, 4, 5, 5)],
        far=[(20, 20, 21, 21)],
    )
    right_df = create_layer_df(
        "b", shed=[(0, 0, 0.001, 0.001)], estate=[(0, 0, 10, 10)], lid=[(4, 4, 5, 5)]
    )
    joined_df = spatial_join(left_df, right_df, "a", predicate, how)
    assert_rows_equal(
        joined_df.drop("geometry", "interiors_meet", "contains", "within"), expected
    )


def test_filter_intersecting_with_complex_polygon(spark, worlds):
    dataset = worlds("awkward")
    shape = [
        [
            make_star_ring(151.204, -33.87, 0.003, 300),
            make_star_ring(151.204, -33.87, 0.001, 50),
        ]
    ]
    filtered_df = filter_intersecting(
        read_table(spark, dataset.data_dir, "buildings"), g.to_wkb(shape)
    )
    assert_rows_equal(
        filtered_df.select("id"),
        [(row.id,) for row in dataset.footprints if g.relate(row.shape, shape)[0]],
    )


@pytest.mark.parametrize(
    ("kind", "name", "max_task_links"),
    [("bigint", int, 30), ("string", "n{:04d}".format, 10_000)],
)
def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, kind, name, max_task_links
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "15"})
    rng = random.Random(3)
    edges = [*pairwise(range(200)), *((999, leaf) for leaf in range(300, 420))]
    edges = [
        tuple(map(name, edge))
        for edge in edges + [rng.sample(range(500, 600), 2) for _ in range(60)]
    ]
    edges_df = create_small_df(
        spark, rng.sample(edges, len(edges)), f"a {kind}, b {kind}"
    )
    result_df = connected_components(edges_df, max_task_links)
    groups = components({node for edge in edges for node in edge}, edges)
    assert_rows_equal(
        result_df, [(node, min(group)) for group in groups for node in group]
    )


def test_connected_components_converges_quickly_on_long_ascending_chain(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"})
    checkpoint_spy = Mock(wraps=checkpoint_observing)
    monkeypatch.setattr(
        "parapet.operators.components.checkpoint_observing", checkpoint_spy
    )
    chain_df = spark.range(20_000).selectExpr("id", "id + 1").repartition(8, "id")
    assert_rows_equal(
        connected_components(chain_df, 500).groupBy("component").count(), [(0, 20_001)]
    )
    assert checkpoint_spy.call_count <= 10


def test_ordered_window_computes_totals_and_lead_values_across_partitions(
    spark, settings
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(4)
    keys = [rng.choice([None, "hot", "hot", str(i % 40)]) for i in range(400)]
    rows = [
        (key, i, rng.randint(0, 3), rng.choice([None, i])) for i, key in enumerate(keys)
    ]
    df = create_small_df(spark, rows, "key string, place int, weight int, value int")
    expected = []
    for group in group_by_key(rows, lambda row: row[0]).values():
        running_totals, lead_values = list(accumulate(row[2] for row in group)), [
            row[3] for row in group[1:]
        ] + [None]
        expected += [
            (*row, running_total, running_totals[-1], lead)
            for row, running_total, lead in zip(group, running_totals, lead_values)
        ]
    assert_rows_equal(
        with_ordered_window(
            df, ["key"], ["place"], F.col("weight"), "value", max_task_rows=10
        ),
        expected,
    )


def test_depth_propagates_across_blocks_and_accounts_for_holes(spark):
    cells = set(grid_distances(cell_at(PENTAGON, 9), 12))
    cells.remove(sorted(cells)[-40])
    expected, remaining, depth = [], cells, 0
    while remaining:
        boundary, depth = {
            cell for cell in remaining if adjacent(cell) - remaining
        }, depth + 1
        expected, remaining = (
            expected + [(cell, depth) for cell in boundary],
            remaining - boundary,
        )
    assert depth > 8
    assert_rows_equal(
        with_depth(
            create_small_df(spark, zip(cells), "h3_cell bigint"), 9, block_levels=2
        ),
        expected,
    )


def test_depth_converges_quickly_on_large_region(spark, monkeypatch):
    checkpoint_spy = Mock(wraps=checkpoint_observing)
    monkeypatch.setattr("parapet.operators.depth.checkpoint_observing", checkpoint_spy)
    distances = grid_distances(cell_at((151.2, -33.9), 9), 90)
    result_df = with_depth(create_small_df(spark, zip(distances), "h3_cell bigint"), 9)
    assert_rows_equal(
        result_df, [(cell, 91 - distance) for cell, distance in distances.items()]
    )
    assert checkpoint_spy.call_count <= 10


def test_within_radius_counts_hotspot_exactly_without_materializing_all_pairs(spark):
    rng = np.random.default_rng(5)
    points = np.concatenate(
        [rng.uniform(0, 5e-5, (3000, 2)), rng.uniform(-1.2e-3, 1.2e-3, (60, 2))]
    ) + (20, 60)
    rows = [(i, *point, 1) for i, point in enumerate(points)]
    df = create_small_df(spark, rows, "id int, lon double, lat double, n long")
    pairs_df = within_radius(
        df.drop("n"), df, 100, {"n": F.sum}, find_hotspots(df, 100)
    )
    expected = [
        (i, int((g.great_circle_distance(point, points) <= 100).sum()))
        for i, point in enumerate(points)
    ]
    assert_rows_equal(pairs_df.groupBy("id").sum("n"), expected)
    assert pairs_df.count() < len(points) ** 2 / 20
    assert re.search(
        r"hashpartitioning\(_crowd#\d+, _slice", get_executed_plan(pairs_df)
    )


def test_single_touching_pair_merges_two_dense_clusters(spark):
    def make_cluster(x_offset, max_width):
        widths = [1024 + i / 16 for i in range(200)] + [max_width]
        return [
            g.rectangle(
                1 + x_offset / 2**22, 1, 1 + (x_offset + width) / 2**22, 1 + 2**-12
            )
            for width in widths
        ]

    mirrored = [
        [(2 + 2100 / 2**22 - x, y) for x, y in ring] for ring in make_cluster(0, 1050)
    ]
    rows = [
        (i, g.to_wkb([[ring]]))
        for i, ring in enumerate(
            make_cluster(0, 1050) + mirrored + make_cluster(4096, 1050)
        )
    ]
    shapes_df = distinct_shapes(
        create_small_df(spark, rows, "id bigint, geometry binary")
    )
    assert_rows_equal(
        with_linked_group(shapes_df, intersecting_pairs, "block")
        .groupBy("block")
        .count(),
        [(0, 402), (402, 201)],
    )


def test_create_batched_df_materializes_iterator_in_batches(spark):
    df = create_batched_df(spark, zip(range(7)), "number int", lot_rows=3)
    assert_rows_equal(df, zip(range(7)))
    assert get_executed_plan(df).count("Scan ExistingRDD") == 2


def test_knn_searches_globally_and_terminates_with_fewer_than_k_neighbours(spark):
    df = create_small_df(
        spark,
        [(1, 179.9, 0.0), (2, -179.9, 0.0), (3, 0.0, 90.0)],
        "id int, lon double, lat double",
    )
    result_df = k_nearest(df, 3).select("id", "neighbour_rank", "neighbour_id")
    assert_rows_equal(
        result_df, [(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    )
