"""Tests for dissolving footprints into blocks and conflating two layers."""

import math
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parapet.operators import dissolve as dissolving
from parapet.operators.conflation import resolve_conflicts
from parapet.operators.dissolve import dissolve
from parapet.operators.footprints import distinct_shapes
from parapet.operators.spatial_join import similar_pairs
from parapet.plans.neighbours import footprint_dissolve
from parapet.plans.outlines import layer_conflation
from parapet.session import create_small_df
from tests.awkward import UNIT_SHAPES, scale_and_translate
from tests.brute import geometry as g
from tests.brute.expected import EXPECTED
from tests.brute.world import Row, components
from tests.compare import assert_rows_equal


def layer(spark, shapes):
    return distinct_shapes(
        create_small_df(
            spark, enumerate(map(g.to_wkb, shapes)), "id bigint, geometry binary"
        )
    )


def place_on_grid(shape, grid_x=0.0, grid_y=0.0):
    """Place a shape on a grid with exactly representable coordinates, so edges and vertices coincide exactly."""
    return scale_and_translate(
        shape, 150 + grid_x * 2**-15, -30 + grid_y * 2**-15, 2**-15
    )


def assert_is_union(shape, parts):
    assert set(map(frozenset, g.get_edges(shape))) == set(
        map(frozenset, g.rim(parts))
    ) and g.is_valid(shape)


def test_stored_blocks_are_unions_of_their_footprints(spark, world, out):
    result_df = footprint_dissolve(spark, world.data_dir, str(out))
    expected = []
    stored_blocks = {
        record["block_id"]: Row(record) for record in pq.read_table(out).to_pylist()
    }
    for group in components(world.distinct, (pair[:2] for pair in world.touching)):
        block, parts = stored_blocks[min(row.id for row in group)], [
            row.shape for row in group
        ]
        if len(parts) == 1:
            assert [block.shape] == parts
        else:
            assert_is_union(block.shape, parts)
        perimeter = sum(math.dist(*edge) for edge in g.get_edges(block.in_metres))
        courtyard_count = sum(
            g.area([[hole]]) >= 1 for _, *holes in block.in_metres for hole in holes
        )
        expected.append(
            (block.block_id, len(parts), block.area, perimeter, courtyard_count)
        )
    assert_rows_equal(result_df, expected)


def test_dissolve_handles_empty_input(spark, tables):
    assert footprint_dissolve(spark, tables("empty")).isEmpty()


def test_dissolve_handles_shared_edges_and_vertices(spark):
    rng, square = random.Random(2), UNIT_SHAPES[0]
    courtyard = [
        place_on_grid(square, x, y)
        for x in (0, 4, 8)
        for y in (0, 4, 8)
        if (x, y) != (4, 4)
    ]
    corner_to_corner = [
        place_on_grid(square, 20 + x, y) for x, y in [(0, 4), (4, 0), (8, 4), (4, 8)]
    ]
    random_shapes = [
        place_on_grid(
            rng.choice(UNIT_SHAPES), 40 + rng.randrange(50), rng.randrange(50)
        )
        for _ in range(150)
    ]
    shapes = courtyard + corner_to_corner + random_shapes
    blocks = {
        row.block_id: g.from_wkb(row.geometry)[0]
        for row in dissolve(layer(spark, shapes)).collect()
    }
    assert [list(map(len, blocks[block_id])) for block_id in (0, 8)] == [
        [2],
        [1, 1, 1, 1],
    ]
    assert_is_union([polygon for shape in blocks.values() for polygon in shape], shapes)


def test_pruning_overlapping_footprints_preserves_boundary_and_hole_coverage(
    spark, monkeypatch
):
    rng = random.Random(3)
    part_counts = []
    original_open_walls = dissolving._open_walls
    monkeypatch.setattr(
        dissolving,
        "_open_walls",
        lambda df: part_counts.append(df.count()) or original_open_walls(df),
    )
    holed_square = [[g.rectangle(0, 0, 5, 5), g.rectangle(2, 2, 3, 3)]]
    shapes = [
        place_on_grid(holed_square, rng.uniform(-0.2, 0.2), rng.uniform(-0.2, 0.2))
        for _ in range(70)
    ]
    shapes.append(place_on_grid([[g.rectangle(0.1, 0.1, 4.9, 4.9)]]))
    (block,) = dissolve(layer(spark, shapes), lot_size=24).collect()
    assert block.building_count == 71 and part_counts[0] < 55
    assert_is_union(g.from_wkb(block.geometry)[0], shapes)


def test_conflation_preserves_source_attributes(spark, worlds, out):
    dataset = worlds("sf0.001")
    assert_rows_equal(
        layer_conflation(spark, dataset.data_dir, str(out)),
        EXPECTED["layer_conflation"](dataset),
    )
    sources = {
        "published": dataset.by_id,
        "traced": {row.outline_id: row for row in dataset.outlines},
    }
    for row in map(Row, pq.read_table(out).to_pylist()):
        source = sources[row.origin][row.origin_id]
        assert all(
            getattr(row, name) == getattr(source, name, None)
            for name in ("height", "names", "confidence")
        )
        assert (row.h3_r7, row.h3_r8) == (
            source.cell(7),
            source.cell(8),
        ) and row.centroid


@pytest.mark.parametrize("max_task_links", [400, 10_000])
def test_resolve_conflicts_keeps_alternate_chain_shapes_and_limits_candidate_pairs(
    spark, max_task_links
):
    rng = random.Random(4)
    square = [[g.rectangle(0, 0, 5, 5)]]
    candidate_counts = []
    chain = [place_on_grid(square, 3 * i) for i in range(300)]
    cluster = [
        place_on_grid(square, rng.random() / 10, 100 + rng.random() / 10)
        for _ in range(1000)
    ]

    def filter_conflicts(candidates_df, a, b):
        candidate_counts.append(candidates_df.count())
        return similar_pairs(candidates_df, a, b, min_ratio=0.2)

    shapes_df = layer(spark, chain + cluster).withColumn("precedence", F.col("id"))
    assert_rows_equal(
        resolve_conflicts(shapes_df, filter_conflicts, max_task_links),
        zip(range(0, 301, 2)),
    )
    assert len(candidate_counts) == 600 // max_task_links + 1 and sum(
        candidate_counts
    ) < 20 * len(cluster)
