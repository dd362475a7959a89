"""Check the planar kernels against exact brute-force results on a small grid where almost every case is degenerate."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from parapet.kernels import arrays, planar, utm, wkb
from parapet.kernels.shapes import cross
from tests.awkward import UNUSABLE_WKB, UNIT_SHAPES, scale_and_translate, make_star_ring
from tests.brute import geometry as g

SQUARE, TRIANGLE, ELL, COURTYARD, TWO_PARTS = UNIT_SHAPES


def to_geometry_batch(*shapes):
    return wkb.decode(pa.array([g.to_wkb(shape) for shape in shapes]))[0]


def box(*bounds):
    return [[g.rectangle(*bounds)]]


@pytest.fixture(scope="module")
def scribbles():
    """Return random shapes with positive area, including topologically invalid ones."""
    rng = random.Random(5)

    def random_ring(vertex_count):
        return g.ring(
            *((rng.randint(0, 6), rng.randint(0, 6)) for _ in range(vertex_count))
        )

    def random_shape():
        shell = g.rectangle(0, 0, 6, 6)
        with_holes = [[shell, random_ring(3)]], [
            [shell, random_ring(3), random_ring(3)]
        ]
        return rng.choice(
            [
                [[random_ring(3)]],
                [[random_ring(5)]],
                *with_holes,
                [[random_ring(3)], [random_ring(4)]],
            ]
        )

    return [
        shape
        for shape in (random_shape() for _ in range(2500))
        if g.status_of(shape) == "ok"
    ]


@pytest.fixture(scope="module")
def valid_shapes(scribbles):
    return [shape for shape in scribbles if g.is_valid(shape)]


@pytest.mark.parametrize(
    ("a", "b", "intersects", "within"),
    [
        (box(2.25, 2.25, 2.75, 2.75), SQUARE, True, True),
        *(
            (box(2.25, 2.25, 2.75, 2.75), other, False, False)
            for other in (TRIANGLE, ELL, COURTYARD, TWO_PARTS)
        ),
        (box(4, 4, 5, 5), SQUARE, True, False),
        (box(-1, 1, 5, 2), SQUARE, True, False),
        *((shape, SQUARE, True, True) for shape in UNIT_SHAPES),
        (box(0.5, 0.5, 3.5, 3.5), COURTYARD, True, False),
        (box(1, 1, 3, 3), COURTYARD, True, False),
        ([[g.ring((0.5, 0.5), (3.5, 0.5), (0.5, 3.5))]], ELL, True, False),
    ],
)
def test_relate_matches_hand_computed_results(a, b, intersects, within):
    actual = planar.relate(to_geometry_batch(a), to_geometry_batch(b))
    assert (actual.intersects[0], actual.within[0]) == (intersects, within)


def test_relate_and_intersection_area_match_brute_force(valid_shapes, monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_ITEMS", 5000)
    rng = random.Random(6)
    pairs = [rng.choices(valid_shapes, k=2) for _ in range(2000)]
    pairs += [
        (shape, other)
        for shape in valid_shapes[:200]
        for other in (shape, [[g.get_rings(shape)[-1][::-1]]])
    ]
    left, right = (to_geometry_batch(*side) for side in zip(*pairs))
    assert list(zip(*planar.relate(left, right))) == [g.relate(a, b) for a, b in pairs]
    expected_areas = [float(g.shared_area(a, b)) for a, b in pairs]
    assert planar.intersection_area(left.oriented(), right.oriented()) == pytest.approx(
        expected_areas, abs=1e-9
    )


def test_point_in_polygon_matches_brute_force(valid_shapes):
    rng = random.Random(7)
    points = [(rng.randint(0, 12) / 2, rng.randint(0, 12) / 2) for _ in valid_shapes]
    inside, on_boundary = planar.locate(
        to_geometry_batch(*valid_shapes),
        np.array([complex(*point) for point in points]),
    )
    actual = np.select([inside, on_boundary], ["inside", "boundary"], "outside")
    assert actual.tolist() == list(map(g.position, points, valid_shapes))


def test_orientation_is_exact_for_nearly_collinear_points():
    offsets = np.arange(40) * 2.0**-53
    points = (0.5 + offsets[:, None] + 1j * (0.5 + offsets)).ravel()
    expected = [
        np.sign(g.turn((p.real, p.imag), (12.0, 12.0), (24.0, 24.0))) for p in points
    ]
    assert (
        planar.orientation(
            points, np.full(len(points), 12 + 12j), np.full(len(points), 24 + 24j)
        ).tolist()
        == expected
    )


def test_orientation_is_exact_along_diagonal_edge():
    rng = np.random.default_rng(2)
    grid_step = 2.0**-45
    size = rng.integers(2**30, 2**32, 2000)
    jitter = rng.integers(-1, 2, (4, 2000))
    start = np.full(2000, 151.25 - 33.75j)
    end, point = (
        start + grid_step * (size + jitter[k] + 1j * (size + jitter[k + 1]))
        for k in (0, 2)
    )
    expected = [
        np.sign(g.turn(*((z.real, z.imag) for z in triple)))
        for triple in zip(start, end, point)
    ]
    assert np.sign(cross(end - start, point - start)).tolist() != expected
    assert planar.orientation(start, end, point).tolist() == expected


def test_simplified_shape_matches_original_within_window():
    rng = np.random.default_rng(1)
    original = (
        to_geometry_batch(
            [[make_star_ring(0, 0, 10, 2000), make_star_ring(0, 0, 3, 300)]]
        )
        .oriented()
        .take(np.zeros(400, int))
    )
    x, y = rng.uniform(-13, 12, (2, 400))
    simplified = original.thinned(x, y, x + 1, y + 1)
    probes = to_geometry_batch(
        *(scale_and_translate(ELL, *corner, 0.24) for corner in zip(x, y))
    )
    assert simplified.point_count.mean() < 40
    for predicate in "intersects", "within":
        assert (
            getattr(planar.relate(probes, simplified), predicate)
            == getattr(planar.relate(probes, original), predicate)
        ).all()
    assert planar.intersection_area(probes, simplified) == pytest.approx(
        planar.intersection_area(probes, original), abs=1e-10
    )


@pytest.mark.parametrize(
    ("shape", "area", "middle"),
    [
        (SQUARE, 16, 2),
        (TRIANGLE, 8, 4 / 3),
        (ELL, 7, 19 / 14),
        (COURTYARD, 12, 2),
        (TWO_PARTS, 5, 1.5),
    ],
)
def test_area_and_centroid_ignore_winding_start_vertex_and_byte_order(
    shape, area, middle
):
    footprint = scale_and_translate(shape, 151.2, -33.9, 5e-5)
    reordered = [[g.ring(*ring[1:])[::-1] for ring in polygon] for polygon in footprint]
    shapes = wkb.decode_usable_polygons(
        pa.array([g.to_wkb(footprint), g.to_wkb(reordered, ">")])
    )
    assert shapes.area == pytest.approx([area * 25e-10] * 2, rel=1e-8)
    assert shapes.centroid == pytest.approx(
        [151.2 - 33.9j + middle * (5e-5 + 5e-5j)] * 2, abs=1e-12
    )


def test_wkb_round_trip_preserves_bytes(scribbles):
    wkb_array = pa.array([None, *map(g.to_wkb, scribbles), None])
    assert wkb.encode(wkb.decode_usable_polygons(wkb_array)).equals(wkb_array)
    assert wkb.encode(wkb.decode_usable_polygons(wkb_array[7:20])).equals(
        wkb_array[7:20]
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 200), st.integers(0, 9), st.binary(max_size=4)),
        max_size=8,
    )
)
def test_corrupt_wkb_returns_status_without_raising(mutations):
    # The corruption is synthetic.
    valid_wkb = g.to_wkb(TWO_PARTS)
    values = UNUSABLE_WKB + [
        valid_wkb[:offset] + replacement + valid_wkb[offset + length :]
        for offset, length, replacement in mutations
    ]
    expected = [error or g.status_of(shape) for shape, error in map(g.from_wkb, values)]
    assert [
        wkb.GeometryStatus(code).name.lower()
        for code in wkb.validate_shapes(*wkb.decode(pa.array(values)))[1]
    ] == expected


@pytest.mark.parametrize(
    ("point", "epsg"),
    [
        ((151.205, -33.87), 32756),
        ((115.855, -31.945), 32756),
        ((-0.1, 51.5), 32630),
        ((-179.9, 80.0), 32660),
    ],
)
def test_utm_projection_matches_integrated_meridian_arc(point, epsg):
    projected = utm.to_metres(np.array([complex(*point)]), np.array([epsg]))
    assert projected[0] == pytest.approx(complex(*g.to_utm([point], epsg)[0]), abs=1e-5)
    assert utm.to_degrees(projected, np.array([epsg]))[0].imag == pytest.approx(
        point[1], abs=1e-11
    )
    assert utm.to_degrees(projected, np.array([epsg]))[0].real == pytest.approx(
        point[0], abs=1e-11
    )
