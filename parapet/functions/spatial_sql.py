"""Ten spatial functions for Spark SQL, registered under their conventional ``ST_`` names.

Values are WKB points, polygons and multipolygons. ``ST_Transform`` tags projected results (in metres) with
their EPSG code, as in EWKB; all other values are lon/lat. Null inputs return null. Unusable
geometry has no centroid, cell or area and satisfies no predicate, but never fails a query.

Predicates are evaluated on every input row or pair, so prefilter the candidates first. The simple comparisons in
``box_may_meet(bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax, west, south, east, north)`` are pushed down to the Parquet
scan, and the ``cover_<city>`` views turn a spatial join into an equi-join on ``h3_cell``.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from parapet.functions import boxes
from parapet.functions.arrow import (
    make_arrow_udf,
    integers,
    to_list_array,
    to_nullable_array,
    numbers,
)
from parapet.functions.cells import distinct_cells, cells_to_polygons, steps_of_batch
from parapet.functions.measures import check_resolution, parse_crs
from parapet.kernels import hexgrid, planar, utm, wkb
from parapet.kernels.cover import CellCover
from parapet.kernels.shapes import NAN_POINT, Shapes, in_lon_lat_range


class _GeometryBatch:
    """A batch in which each row is a usable polygon, a usable point or neither."""

    def __init__(self, column: pa.Array, projected: np.ndarray | None = None):
        self.known = column.is_valid().to_numpy(zero_copy_only=False)
        self.plain, self.srid = wkb.without_srid(column)
        self.projected = utm.is_utm(self.srid) if projected is None else projected
        self.shapes, status = wkb.validate_shapes(
            *wkb.decode(self.plain), self.projected
        )
        self.is_empty = status == wkb.GeometryStatus.EMPTY

    @cached_property
    def points(self) -> np.ndarray:
        points = wkb.decode_points(self.plain)
        return np.where(in_lon_lat_range(points) | self.projected, points, NAN_POINT)


def _parse_epsg_codes(crs: pa.Array) -> np.ndarray:
    encoded = crs.cast(pa.string()).dictionary_encode()
    codes = {text: parse_crs(text) for text in encoded.dictionary.to_pylist()}
    if unsupported := [text for text, code in codes.items() if code is None]:
        raise ValueError(
            f"Only EPSG:4326 and the WGS84 UTM zones are supported, not {unsupported[0]!r}"
        )
    return integers(pa.array(list(codes.values()), pa.int64()).take(encoded.indices))


def _to_cell_lists(
    row_cell_pairs: list[tuple[np.ndarray, np.ndarray]], is_valid: np.ndarray
) -> pa.Array:
    row_idx, cells = np.concatenate([np.empty((2, 0), int), *row_cell_pairs], axis=1)
    order = np.argsort(row_idx, kind="stable")
    return to_list_array(row_idx[order], cells[order], is_valid)


def _centroid(geometry: pa.Array) -> pa.Array:
    batch = _GeometryBatch(geometry)
    centroids = np.where(batch.shapes.present, batch.shapes.centroid, batch.points)
    return wkb.with_srid(wkb.encode_points(centroids), batch.srid)


def _area(geometry: pa.Array) -> pa.Array:
    batch = _GeometryBatch(geometry)
    return to_nullable_array(
        batch.shapes.area,
        batch.shapes.present | batch.is_empty | np.isfinite(batch.points),
    )


def _transform(
    geometry: pa.Array, source_crs: pa.Array, target_crs: pa.Array
) -> pa.Array:
    source = _parse_epsg_codes(source_crs)
    target = _parse_epsg_codes(target_crs)
    batch = _GeometryBatch(geometry, utm.is_utm(source))
    has_crs = (source > 0) & (target > 0)
    shapes = batch.shapes.only(has_crs)
    shapes = shapes.moved(
        utm.transform_points(
            shapes.points, source[shapes.point_row], target[shapes.point_row]
        )
    )
    points = utm.transform_points(
        np.where(has_crs, batch.points, NAN_POINT), source, target
    )
    result = pc.if_else(
        batch.is_empty & has_crs,
        batch.plain,
        pc.coalesce(wkb.encode(shapes), wkb.encode_points(points)),
    )
    return wkb.with_srid(result, np.where(utm.is_utm(target), target, 0))


def _envelope(*bounds: pa.Array) -> pa.Array:
    coords = np.array([numbers(bound) for bound in bounds])
    is_new = (np.diff(coords, prepend=np.nan) != 0).any(
        axis=0
    )  # Build a constant envelope only once.
    coords = coords[:, is_new]
    return wkb.encode(
        Shapes.from_bounds(*coords).only(np.isfinite(coords).all(axis=0))
    ).take(np.cumsum(is_new) - 1)


class _PredicateOperand:
    """One operand of a spatial predicate. Each distinct value, such as a constant, is decoded only once."""

    def __init__(self, column: pa.Array):
        encoded = column.cast(pa.binary()).dictionary_encode("encode")
        batch = _GeometryBatch(encoded.dictionary)
        indices = integers(encoded.indices)
        self.shapes = batch.shapes.take(indices)
        self.points = batch.points[indices]
        self.known = batch.known[indices]


def _intersects(first: pa.Array, second: pa.Array) -> pa.Array:
    a = _PredicateOperand(first)
    b = _PredicateOperand(second)
    point_hits = [
        *planar.locate(a.shapes, b.points),
        *planar.locate(b.shapes, a.points),
        a.points == b.points,
    ]
    return to_nullable_array(
        planar.relate(a.shapes, b.shapes).intersects | np.any(point_hits, axis=0),
        a.known & b.known,
    )


def _contains(first: pa.Array, second: pa.Array) -> pa.Array:
    a = _PredicateOperand(first)
    b = _PredicateOperand(second)
    contains_point = planar.locate(a.shapes, b.points)[0] | (a.points == b.points)
    return to_nullable_array(
        planar.relate(a.shapes, b.shapes).contains | contains_point, a.known & b.known
    )


def _cell_ids(
    geometry: pa.Array, resolution: pa.Array, full_cover: pa.Array
) -> pa.Array:
    """Return a point's cell, or the cells that intersect a polygon (without ``full_cover``, those centred in it)."""
    batch = _GeometryBatch(geometry)
    resolutions = integers(resolution)
    full = integers(full_cover)
    is_point = np.isfinite(batch.points)
    size = len(resolutions)
    is_valid = (
        (batch.shapes.present | is_point)
        & ~batch.projected
        & np.isfinite(numbers(resolution))
        & (full >= 0)
    )
    results = []
    for res in map(check_resolution, np.unique(resolutions[is_valid]).tolist()):
        row_mask = is_valid & (resolutions == res)
        results.append(
            (
                np.flatnonzero(row_mask & is_point),
                hexgrid.points_to_cells(batch.points[row_mask & is_point], res),
            )
        )
        cover = CellCover(
            batch.shapes.only(row_mask), res, np.ones(size, int), np.zeros(size, int)
        )
        mask = np.where(
            full[cover.row],
            cover.intersects() if full[row_mask].any() else False,
            cover.centre_inside(),
        )
        results.append((cover.row[mask], cover.cell[mask]))
    return _to_cell_lists(results, is_valid)


def _k_ring(cell: pa.Array, k: pa.Array, exact_ring: pa.Array) -> pa.Array:
    cells = integers(cell)
    radii = integers(k)
    exact = integers(exact_ring)
    is_valid = hexgrid.is_valid_cell(cells) & (radii >= 0) & (exact >= 0)
    results = []
    for radius in np.unique(radii[is_valid]).tolist():
        rows = np.flatnonzero(is_valid & (radii == radius))
        origin_idx, neighbours, distances = hexgrid.grid_disk(cells[rows], radius)
        mask = (distances == radius) | (exact[rows[origin_idx]] == 0)
        results.append((rows[origin_idx[mask]], neighbours[mask]))
    return _to_cell_lists(results, is_valid)


def _to_geom(cell_lists: pa.Array) -> pa.Array:
    """Convert each cell in an array to its boundary polygon."""
    cell_lists = cell_lists.cast(pa.list_(pa.int64()))
    cells, inverse = distinct_cells(cell_lists.flatten())
    lengths = integers(pc.list_value_length(cell_lists))
    row_idx = np.repeat(np.arange(len(lengths)), np.maximum(lengths, 0))
    return to_list_array(
        row_idx, wkb.encode(cells_to_polygons(cells)).take(inverse), lengths >= 0
    )


SPATIAL_FUNCTIONS = {
    "ST_Area": (_area, "double"),
    "ST_Centroid": (_centroid, "binary"),
    "ST_Contains": (_contains, "boolean"),
    "ST_H3CellDistance": (steps_of_batch, "bigint"),
    "ST_H3CellIDs": (_cell_ids, "array<bigint>"),
    "ST_H3KRing": (_k_ring, "array<bigint>"),
    "ST_H3ToGeom": (_to_geom, "array<binary>"),
    "ST_Intersects": (_intersects, "boolean"),
    "ST_PolygonFromEnvelope": (_envelope, "binary"),
    "ST_Transform": (_transform, "binary"),
}


def register_spatial_functions(spark: SparkSession) -> None:
    """Register the spatial SQL functions in this session, skipping names that already exist."""
    for name, (func, return_type) in SPATIAL_FUNCTIONS.items():
        if not spark.catalog.functionExists(name):
            spark.udf.register(name, make_arrow_udf(func, return_type, name))
    extent = "west", "south", "east", "north"
    parameters = ", ".join(f"{name} DOUBLE" for name in (*boxes.SIDES, *extent))
    if not spark.catalog.functionExists("box_may_meet"):
        body = boxes.may_intersect_sql(boxes.SIDES, [extent])
        spark.sql(
            f"CREATE TEMPORARY FUNCTION box_may_meet({parameters}) RETURNS BOOLEAN RETURN {body}"
        )
