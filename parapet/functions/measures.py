"""Per-footprint measures, such as centroid, H3 cell and area.

A job lists the measures it needs, and the geometry is decoded once to compute all of them::

    with_measures(buildings, h3_cell=cell(7), area_sqm=AREA)

Unless documented otherwise, a measure is null for unusable geometry.
"""

import re
from collections.abc import Callable
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from parapet.functions.arrow import (
    make_arrow_udf,
    to_nullable_array,
    to_struct_array,
    with_struct_fields,
)
from parapet.functions.boxes import BOX_TYPE, SIDES
from parapet.kernels import hexgrid, planar, utm, wkb
from parapet.kernels.shapes import Shapes


class DecodedBatch:
    """A decoded geometry batch that caches intermediate results shared between measures."""

    def __init__(self, geometry: pa.Array):
        self.shapes, self.status = wkb.validate_shapes(*wkb.decode(geometry))

    @cached_property
    def epsg(self) -> np.ndarray:
        return utm.get_zone_epsg(self.shapes.centroid)

    @cached_property
    def in_metres(self) -> Shapes:
        return utm.project(self.shapes, self.epsg)

    def if_usable(self, values: np.ndarray) -> pa.Array:
        return to_nullable_array(values, self.shapes.present)

    def if_usable_or_empty(self, values: np.ndarray) -> pa.Array:
        return to_nullable_array(
            values, self.shapes.present | (self.status == wkb.GeometryStatus.EMPTY)
        )


class Measure(NamedTuple):
    sql_type: str
    compute: Callable[[DecodedBatch], pa.Array]


def with_measures(
    df: DataFrame, geometry: Column | str = "geometry", /, **measures: Measure
) -> DataFrame:
    """Add one column per measure. Triggers no shuffle or action, so it also works on streaming DataFrames."""

    def compute_measures(column: pa.Array) -> pa.Array:
        batch = DecodedBatch(column)
        return to_struct_array(
            **{name: measure.compute(batch) for name, measure in measures.items()}
        )

    fields = ",".join(
        f"`{name}`:{measure.sql_type}" for name, measure in measures.items()
    )
    measures_struct = make_arrow_udf(compute_measures, f"struct<{fields}>", "measure")(
        geometry
    )
    return with_struct_fields(
        df, measures_struct, replacing=measures.keys() & df.columns
    )


def parse_crs(crs: str | None) -> int | None:
    """Return the EPSG code for lon/lat or a WGS84 UTM zone, or None for any other input."""
    match = re.fullmatch(
        r"[ \t\r\n]*epsg:([1-9][0-9]{3,4})[ \t\r\n]*", (crs or "").lower()
    )
    code = int(match[1]) if match else 0
    return code if code == utm.LON_LAT_EPSG or utm.is_utm(code) else None


def check_resolution(resolution: int) -> int:
    if not 0 <= resolution <= hexgrid.MAX_RESOLUTION:
        raise ValueError(
            f"H3 resolutions run from 0 to {hexgrid.MAX_RESOLUTION}, not {resolution}"
        )
    return resolution


def cell(resolution: int) -> Measure:
    """Return a measure for the centroid's H3 cell.

    Cells don't nest exactly, so each resolution is computed directly from the centroid.
    """
    check_resolution(resolution)
    return _make_shape_measure(
        "bigint", lambda shapes: hexgrid.points_to_cells(shapes.centroid, resolution)
    )


def area_in_crs(crs: str) -> Measure:
    """Return a measure for the area in square metres in a fixed UTM zone.

    Overestimates the area of footprints far from that zone. Empty geometries have area 0.
    """
    epsg = parse_crs(crs)
    if epsg in (None, utm.LON_LAT_EPSG):
        raise ValueError(f"Areas need a WGS84 UTM zone such as EPSG:32756, not {crs!r}")
    return Measure(
        "double",
        lambda b: b.if_usable_or_empty(
            utm.project(b.shapes, np.full(b.shapes.size, epsg)).area
        ),
    )


def hole_count_with_min_area(min_sqm: float) -> Measure:
    """Return a measure that counts holes with an area of at least ``min_sqm`` in the shape's own UTM zone."""

    def count_holes(batch: DecodedBatch) -> pa.Array:
        shapes = batch.in_metres
        is_large_hole = ~shapes.is_shell & (np.abs(shapes.signed_ring_area) >= min_sqm)
        return batch.if_usable(shapes.per_row(is_large_hole).astype(np.int32))

    return Measure("int", count_holes)


def _make_shape_measure(sql_type: str, func: Callable[[Shapes], np.ndarray]) -> Measure:
    dtype = {"int": np.int32, "bigint": np.int64, "double": float, "boolean": bool}[
        sql_type
    ]
    return Measure(
        sql_type, lambda batch: batch.if_usable(func(batch.shapes).astype(dtype))
    )


def _status(batch: DecodedBatch) -> pa.Array:
    return pa.array([status.name.lower() for status in wkb.GeometryStatus]).take(
        batch.status
    )


def _geometry_type(batch: DecodedBatch) -> pa.Array:
    return pa.array(["Polygon", "MultiPolygon"]).take(
        batch.if_usable(batch.shapes.is_multi.astype(int))
    )


def _box(batch: DecodedBatch) -> pa.Array:
    return to_struct_array(
        batch.shapes.present, **dict(zip(SIDES, batch.shapes.bounds))
    )


def _projected_rings(batch: DecodedBatch) -> pa.Array:
    shapes = batch.in_metres
    part_count = np.zeros(shapes.size, int)
    part_count[shapes.ring_row] = shapes.ring_part + 1
    part_idx = (np.cumsum(part_count) - part_count)[shapes.ring_row] + shapes.ring_part
    nested = to_struct_array(easting=shapes.points.real, northing=shapes.points.imag)
    for counts in shapes.ring_length, np.bincount(part_idx), part_count:
        nested = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(counts)).astype(np.int32), nested
        )
    return nested


# 'ok', or the reason why the geometry is unusable. Never null.
STATUS = Measure("string", _status)
IS_USABLE = Measure("boolean", lambda batch: pa.array(batch.shapes.present))
GEOMETRY_TYPE = Measure("string", _geometry_type)
POLYGON_COUNT = _make_shape_measure(
    "int", lambda shapes: shapes.per_row(shapes.is_shell)
)
HOLE_COUNT = _make_shape_measure("int", lambda shapes: shapes.per_row(~shapes.is_shell))
VERTEX_COUNT = _make_shape_measure("int", lambda shapes: shapes.point_count)
# The exact bounding box of the vertices.
BOX = Measure(BOX_TYPE, _box)
# The geometry re-encoded as little-endian WKB, with rings and vertices unchanged.
STANDARD_WKB = Measure("binary", lambda batch: wkb.encode(batch.shapes))
FIRST_VERTEX_LON = _make_shape_measure("double", lambda shapes: shapes.first_point.real)
FIRST_VERTEX_LAT = _make_shape_measure("double", lambda shapes: shapes.first_point.imag)

# The area-weighted centroid, treating lon/lat as planar. It may fall in a hole or outside the shape.
CENTROID = Measure("binary", lambda batch: wkb.encode_points(batch.shapes.centroid))
LON = _make_shape_measure("double", lambda shapes: shapes.centroid.real)
LAT = _make_shape_measure("double", lambda shapes: shapes.centroid.imag)
CENTROID_INSIDE = _make_shape_measure(
    "boolean", lambda shapes: planar.locate(shapes, shapes.centroid)[0]
)

# Measured in metres in the UTM zone of each footprint's centroid. Area and perimeter are 0 for empty geometry.
EPSG = Measure("int", lambda batch: batch.if_usable(batch.epsg.astype(np.int32)))
AREA = Measure("double", lambda batch: batch.if_usable_or_empty(batch.in_metres.area))
PERIMETER = Measure(
    "double", lambda batch: batch.if_usable_or_empty(batch.in_metres.perimeter)
)
# Nested arrays of polygons, rings and vertices in stored order; empty for unusable geometry.
PROJECTED_RINGS = Measure(
    "array<array<array<struct<easting:double,northing:double>>>>", _projected_rings
)
