"""Tests for H3 indexing against published reference values and global grid invariants."""

import numpy as np
import pytest

from parapet.kernels import hexgrid


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(0)
    return rng.uniform(-180, 180, 200_000) + 1j * np.degrees(
        np.arcsin(rng.uniform(-1, 1, 200_000))
    )


@pytest.mark.parametrize(
    ("lon", "lat", "resolution", "cell"),
    [
        (-122.418307270836, 37.7752702151959, 9, 0x8928308280FFFFF),
        (-122.0553238, 37.3615593, 7, 0x87283472BFFFFFF),
        (-122.0553238, 37.3615593, 5, 0x85283473FFFFFFF),
        (-74.044444, 40.689167, 10, 0x8A2A1072B59FFFF),
        (37.79506683, 55.71290588, 15, 644325524701193974),
        (13.377704, 52.516262, 8, 613036919424548863),
        (0, 0, 15, 0x8F754E64992D6D8),
        (0, 90, 0, 0x8001FFFFFFFFFFF),
    ],
)
def test_cells_match_reference_values(lon, lat, resolution, cell):
    assert hexgrid.points_to_cells(np.array([complex(lon, lat)]), resolution)[0] == cell


@pytest.mark.parametrize(
    ("lon", "lat", "cells"),
    [
        (151.205, -33.87, [0x87BE0E35CFFFFFF, 0x88BE0E35CBFFFFF, 0x89BE0E35CB7FFFF]),
        (144.965, -37.81, [0x87BE63563FFFFFF, 0x88BE635637FFFFF, 0x89BE6356347FFFF]),
        (153.035, -27.465, [0x87BE8D105FFFFFF, 0x88BE8D1051FFFFF, 0x89BE8D10507FFFF]),
    ],
)
def test_cells_of_sydney_melbourne_and_brisbane(lon, lat, cells):
    assert [
        hexgrid.points_to_cells(np.array([complex(lon, lat)]), resolution)[0]
        for resolution in (7, 8, 9)
    ] == cells


def test_centre_and_vertex_match_reference_values():
    cell = np.array([0x85283473FFFFFFF])
    assert hexgrid.cell_centres(cell)[0] == pytest.approx(
        -121.976375972551 + 37.345793375368j, abs=1e-11
    )
    assert hexgrid.corners(cell)[0, 0] == pytest.approx(
        -121.91508032705622 + 37.271355866731895j, abs=1e-11
    )


@pytest.mark.parametrize("resolution", range(16))
def test_cell_centre_round_trips_to_same_cell(points, resolution):
    cells = hexgrid.points_to_cells(points[:5000], resolution)
    assert (
        hexgrid.points_to_cells(hexgrid.cell_centres(cells), resolution) == cells
    ).all()
    assert hexgrid.is_valid_cell(cells).all()


def test_is_valid_cell_rejects_invalid_indexes():
    deleted_pentagon_subsequence = 0x81087FFFFFFFFFF
    invalid_unused_digit = 0x85283473FFFFFF0
    assert not hexgrid.is_valid_cell(
        np.array([0, -1, 7, deleted_pentagon_subsequence, invalid_unused_digit])
    ).any()


@pytest.mark.parametrize("resolution", [0, 1, 2])
def test_cells_tile_the_globe(points, resolution):
    cells = np.unique(hexgrid.points_to_cells(points, resolution))
    cell_indices, neighbours, _ = hexgrid.grid_disk(cells, 1)
    assert len(cells) == 2 + 120 * 7**resolution
    assert sorted(cells[np.bincount(cell_indices) == 6] >> 45 & 127) == [
        4,
        14,
        24,
        38,
        49,
        58,
        63,
        72,
        83,
        97,
        107,
        117,
    ]
    assert set(zip(cells[cell_indices], neighbours)) == set(
        zip(neighbours, cells[cell_indices])
    )
    assert len(np.unique(hexgrid.corners(cells).round(7))) == 2 * len(cells) - 4


@pytest.mark.parametrize("resolution", [1, 2])
def test_grid_distance_and_grid_disk_match_breadth_first_search(points, resolution):
    cells = np.unique(hexgrid.points_to_cells(points, resolution))
    cell_indices, neighbours, _ = hexgrid.grid_disk(cells, 1)
    pentagon_index = np.flatnonzero(np.bincount(cell_indices) == 6)[3]
    for origin in pentagon_index, pentagon_index + 2, 300, 777:
        distances = np.where(cells == cells[origin], 0, 1000)
        for _ in range(70):
            np.minimum.at(
                distances,
                cell_indices,
                distances[np.searchsorted(cells, neighbours)] + 1,
            )
        assert (
            hexgrid.grid_distance(np.full(len(cells), cells[origin]), cells)
            == distances
        ).all()
        assert dict(zip(*hexgrid.grid_disk(cells[[origin]], 7)[1:])) == dict(
            zip(cells[distances <= 7], distances[distances <= 7])
        )
