"""Column functions for H3 cells. Null or invalid cell IDs return null."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parapet.functions.arrow import (
    column_function,
    integers,
    to_list_array,
    points_from_lon_lat,
    to_nullable_array,
    to_struct_array,
)
from parapet.kernels import hexgrid, utm, wkb
from parapet.kernels.cover import CellCover
from parapet.kernels.shapes import Shapes


def distinct_cells(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the distinct valid cells in a batch and each row's index into them, for use with ``take``."""
    values, inverse = np.unique(integers(column), return_inverse=True)
    is_valid = hexgrid.is_valid_cell(values)
    return values[is_valid], to_nullable_array(
        (np.cumsum(is_valid) - 1)[inverse], is_valid[inverse]
    )


def cells_to_polygons(cells: np.ndarray) -> Shapes:
    """Return cell boundary polygons. Those crossing the antimeridian extend past 180 degrees instead of wrapping."""
    return Shapes.from_corners(
        hexgrid.unwrap_longitudes(
            hexgrid.corners(cells), hexgrid.cell_centres(cells).real[:, None]
        )
    )


def steps_of_batch(a: pa.Array, b: pa.Array) -> pa.Array:
    (cells_a, i), (cells_b, j) = (
        np.unique(integers(column), return_inverse=True) for column in (a, b)
    )
    pairs, inverse = np.unique(i * len(cells_b) + j, return_inverse=True)
    cells_a = cells_a[pairs // len(cells_b)]
    cells_b = cells_b[pairs % len(cells_b)]
    same_resolution = hexgrid.get_resolution(cells_a) == hexgrid.get_resolution(cells_b)
    is_valid = (
        hexgrid.is_valid_cell(cells_a)
        & hexgrid.is_valid_cell(cells_b)
        & same_resolution
    )
    distances = np.zeros(len(pairs), np.int64)
    distances[is_valid] = hexgrid.grid_distance(cells_a[is_valid], cells_b[is_valid])
    return to_nullable_array(distances[inverse], is_valid[inverse])


def cell_to_string(cell: str) -> Column:
    """Format a cell ID as a standard H3 hexadecimal string."""
    return F.lower(F.hex(cell))


@column_function("bigint")
def point_cell(lon: pa.Array, lat: pa.Array, *, resolution: int) -> pa.Array:
    points = points_from_lon_lat(lon, lat)
    return to_nullable_array(
        hexgrid.points_to_cells(points, resolution), np.isfinite(points)
    )


@column_function("bigint")
def grid_steps(a: pa.Array, b: pa.Array) -> pa.Array:
    """Return the grid distance between two cells, or null if their resolutions differ."""
    return steps_of_batch(a, b)


@column_function("struct<lon:double,lat:double>")
def cell_centre(cell: pa.Array) -> pa.Array:
    cells, inverse = distinct_cells(cell)
    centres = hexgrid.cell_centres(cells)
    return to_struct_array(lon=centres.real, lat=centres.imag).take(inverse)


@column_function("array<struct<lon:double,lat:double>>")
def cell_corners(cell: pa.Array, *, continuous: bool = False) -> pa.Array:
    """Return vertices counter-clockwise from the northernmost. ``continuous`` avoids wrapping at the antimeridian."""
    cells, inverse = distinct_cells(cell)
    corners = hexgrid.corners(cells)
    if continuous:
        corners = hexgrid.unwrap_longitudes(
            corners, hexgrid.cell_centres(cells).real[:, None]
        )
    start_idx = np.argmax(corners.imag - 1j * corners.real, axis=1)
    corners = np.take_along_axis(
        corners, (start_idx[:, None] + np.arange(6)) % 6, axis=1
    )
    is_distinct = corners != np.roll(corners, 1, axis=1)
    items = to_struct_array(
        lon=corners[is_distinct].real, lat=corners[is_distinct].imag
    )
    return to_list_array(
        np.nonzero(is_distinct)[0], items, np.ones(len(cells), bool)
    ).take(inverse)


@column_function("double")
def cell_area(cell: pa.Array) -> pa.Array:
    """Return the cell's area in square metres, measured in its own UTM zone."""
    cells, inverse = distinct_cells(cell)
    shapes = cells_to_polygons(cells)
    epsg = utm.get_zone_epsg(hexgrid.unwrap_longitudes(shapes.centroid, 0))
    return pa.array(utm.project(shapes, epsg).area).take(inverse)


@column_function("array<struct<neighbour_cell:bigint,grid_steps:int>>")
def cell_disk(cell: pa.Array, *, radius: int) -> pa.Array:
    """Return all cells within grid distance ``radius``, starting with the origin cell."""
    cells, inverse = distinct_cells(cell)
    row_idx, neighbours, distances = hexgrid.grid_disk(cells, radius)
    items = to_struct_array(
        neighbour_cell=neighbours, grid_steps=distances.astype(np.int32)
    )
    return to_list_array(row_idx, items, np.ones(len(cells), bool)).take(inverse)


def _build_cover(
    shape: pa.Array, across: pa.Array, block: pa.Array, resolution: int
) -> CellCover:
    return CellCover(
        wkb.decode_usable_polygons(shape), resolution, integers(across), integers(block)
    )


def _cover_to_lists(
    cover: CellCover, mask: np.ndarray, **fields: np.ndarray
) -> pa.Array:
    items = to_struct_array(
        h3_cell=cover.cell[mask],
        **{name: values[mask] for name, values in fields.items()}
    )
    return to_list_array(cover.row[mask], items, cover.shapes.present)


@column_function("array<struct<h3_cell:bigint>>")
def cells_centred_in(
    shape: pa.Array, across: pa.Array, block: pa.Array, *, resolution: int
) -> pa.Array:
    """For one block of a shape, return the cells whose centre lies in the shape's interior."""
    cover = _build_cover(shape, across, block, resolution)
    return _cover_to_lists(cover, cover.centre_inside())


@column_function("array<struct<h3_cell:bigint,centre_inside:boolean>>")
def cells_touching(
    shape: pa.Array, across: pa.Array, block: pa.Array, *, resolution: int
) -> pa.Array:
    """For one block of a shape, return the cells that intersect the shape."""
    cover = _build_cover(shape, across, block, resolution)
    return _cover_to_lists(
        cover, cover.intersects(), centre_inside=cover.centre_inside()
    )


@column_function("array<struct<h3_cell:bigint,fraction:double>>")
def cell_fractions(
    shape: pa.Array, across: pa.Array, block: pa.Array, *, resolution: int
) -> pa.Array:
    """For one block of a shape, return the fraction of the shape's area in each cell."""
    cover = _build_cover(shape, across, block, resolution)
    fraction = cover.fraction()
    return _cover_to_lists(cover, fraction > 0, fraction=fraction)
