"""Exact spatial predicates and measures for geometry pairs, treating lon/lat as planar.

These run on the candidate pairs of a join. They expect usable polygons, as supplied by the operators,
and treat null as a geometry that intersects nothing.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parapet.functions.arrow import (
    column_function,
    integers,
    points_from_lon_lat,
    to_nullable_array,
    numbers,
    to_struct_array,
)
from parapet.functions.boxes import Box
from parapet.functions.measures import BOX, DecodedBatch
from parapet.kernels import planar, utm, wkb
from parapet.kernels.arrays import indices_to_mask
from parapet.kernels.shapes import Shapes
from parapet.kernels.validity import closed

Ring = Sequence[tuple[float, float]]


def polygon_wkb(shell: Ring, *holes: Ring) -> bytes:
    """Encode a polygon given as lon/lat pairs to WKB, for use as a job parameter."""
    rings = [shell, *holes]
    points = np.array([complex(*vertex) for ring in rings for vertex in ring])
    zeros = np.zeros(len(rings), int)
    shapes = Shapes(
        points, np.array([len(ring) for ring in rings]), zeros, zeros, np.array([False])
    )
    return wkb.encode(closed(shapes))[0].as_py()


def get_bounds(shape: bytes) -> Box:
    shapes = wkb.decode_usable_polygons(pa.array([shape], pa.binary()))
    if not shapes.present[0]:
        raise ValueError("The shape is not a usable polygon in lon/lat")
    return Box(*shapes.bounds[:, 0].tolist())


def _decode_shapes(column: pa.Array) -> Shapes:
    return wkb.decode(column)[0]


@column_function(
    "struct<intersects:boolean,interiors_meet:boolean,contains:boolean,within:boolean>"
)
def relation(a: pa.Array, b: pa.Array) -> pa.Array:
    """Check whether ``a`` intersects, shares interior with, contains or is within ``b``, using OGC semantics."""
    return to_struct_array(
        **planar.relate(_decode_shapes(a), _decode_shapes(b))._asdict()
    )


def _classify_boxes(
    box: pa.Array, area: pa.Array
) -> tuple[np.ndarray, np.ndarray, Shapes]:
    """Return a mask of boxes inside their area, plus the near-boundary rows that need an exact test and their areas.

    Many rows in a batch share an area, so each distinct area is decoded only once.
    """
    encoded = area.dictionary_encode()
    areas = _decode_shapes(encoded.dictionary)
    area_idx = integers(encoded.indices)
    xmin, ymin, xmax, ymax = map(numbers, box.flatten())
    boundary_rows = np.flatnonzero(
        planar.is_near_boundary(areas, area_idx, xmin + 1j * ymin, xmax + 1j * ymax)
    )
    return (
        planar.locate(areas, xmin + 1j * ymin, area_idx)[0],
        boundary_rows,
        areas.take(area_idx[boundary_rows]),
    )


@column_function(
    "struct<intersects:boolean,is_contained:boolean,centroid_inside:boolean>"
)
def placement(
    footprint: pa.Array, area: pa.Array, box: pa.Array | None = None
) -> pa.Array:
    """Return the spatial relationship of a footprint to an area. Unusable footprints intersect nothing.

    Pass the footprint's ``box`` to skip decoding it unless it is near the area's boundary.
    """
    is_inside, boundary_rows, areas = _classify_boxes(
        BOX.compute(DecodedBatch(footprint)) if box is None else box, area
    )
    footprints = _decode_shapes(footprint.take(boundary_rows))
    flags = np.tile(is_inside, (3, 1))
    relations = planar.relate(footprints, areas)
    flags[:, boundary_rows] = (
        relations.intersects,
        relations.within,
        planar.locate(areas, footprints.centroid)[0],
    )
    return to_struct_array(
        intersects=flags[0], is_contained=flags[1], centroid_inside=flags[2]
    )


@column_function("boolean")
def meets_box(shape: pa.Array, box: pa.Array) -> pa.Array:
    shapes = _decode_shapes(shape)
    rectangles = Shapes.from_bounds(*map(numbers, box.flatten())).only(shapes.present)
    return pa.array(planar.relate(shapes, rectangles).intersects)


@column_function("struct<centroid_lon:double,centroid_lat:double>")
def centroid_coordinates(centroid: pa.Array) -> pa.Array:
    """Decode a stored WKB centroid into longitude and latitude."""
    points = wkb.decode_points(centroid)
    return to_struct_array(
        np.isfinite(points), centroid_lon=points.real, centroid_lat=points.imag
    )


@column_function("string")
def as_text(geometry: pa.Array) -> pa.Array:
    """Format points and usable polygons as WKT. Intended for displaying a small number of rows."""

    def format_list(items) -> str:
        return f"({', '.join(items)})"

    shapes = wkb.decode_usable_polygons(geometry)
    points = wkb.decode_points(geometry).tolist()
    polygons = {}
    wkts = [
        f"POINT ({point.real} {point.imag})" if np.isfinite(point) else None
        for point in points
    ]
    for row, part, ring in zip(
        shapes.ring_row,
        shapes.ring_part,
        np.split(shapes.points, shapes.ring_start[1:]),
    ):
        polygons.setdefault(row, {}).setdefault(part, []).append(
            format_list(f"{p.real} {p.imag}" for p in ring)
        )
    for row, parts in polygons.items():
        part_texts = [format_list(rings) for rings in parts.values()]
        wkts[row] = (
            f"MULTIPOLYGON {format_list(part_texts)}"
            if shapes.is_multi[row]
            else f"POLYGON {part_texts[0]}"
        )
    return pa.array(wkts, pa.string())


@column_function("struct<is_inside:boolean,on_boundary:boolean>")
def point_position(shape: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    encoded = shape.dictionary_encode()
    points = points_from_lon_lat(lon, lat)
    is_inside, on_boundary = planar.locate(
        _decode_shapes(encoded.dictionary), points, integers(encoded.indices)
    )
    return to_struct_array(is_inside=is_inside, on_boundary=on_boundary)


@column_function("double")
def intersection_over_union(a: pa.Array, b: pa.Array) -> pa.Array:
    left = _decode_shapes(a).oriented()
    right = _decode_shapes(b).oriented()
    overlap_area = planar.intersection_area(left, right)
    return to_nullable_array(
        overlap_area / (left.area + right.area - overlap_area),
        left.present & right.present,
    )


@column_function("double")
def intersection_over_smaller(a: pa.Array, b: pa.Array) -> pa.Array:
    left = _decode_shapes(a).oriented()
    right = _decode_shapes(b).oriented()
    overlap_area = planar.intersection_area(left, right)
    return to_nullable_array(
        overlap_area / np.minimum(left.area, right.area), left.present & right.present
    )


@column_function("double")
def fraction_in_patch(footprint: pa.Array, patch: pa.Array, box: pa.Array) -> pa.Array:
    """Return the fraction of a footprint's area that lies within a patch from ``cut_patch``."""
    is_inside, boundary_rows, patches = _classify_boxes(box, patch)
    footprints = _decode_shapes(footprint.take(boundary_rows)).oriented()
    fraction = is_inside.astype(float)
    fraction[boundary_rows] = (
        planar.intersection_area(footprints, patches) / footprints.area
    )
    return pa.array(fraction)


@column_function("double")
def distance_in_metres(shape: pa.Array, lon: pa.Array, lat: pa.Array) -> pa.Array:
    """Return the minimum distance from a point to a shape, measured in the point's UTM zone."""
    encoded = shape.dictionary_encode(null_encoding="encode")
    points = points_from_lon_lat(lon, lat)
    epsg = utm.get_zone_epsg(points)
    # Project each shape once per zone, regardless of how many points it is paired with.
    _, first_idx, inverse = np.unique(
        integers(encoded.indices) * 100_000 + epsg,
        return_index=True,
        return_inverse=True,
    )
    shapes = utm.project(_decode_shapes(shape.take(first_idx)), epsg[first_idx])
    return to_nullable_array(
        planar.distance(shapes, utm.to_metres(points, epsg), inverse),
        shapes.present[inverse],
    )


@column_function("boolean")
def same_vertices(a: pa.Array, b: pa.Array) -> pa.Array:
    """Check whether polygons, rings and vertices match in stored order. All unusable geometries compare equal."""

    def to_canonical_wkb(column: pa.Array) -> pa.Array:
        shapes = wkb.decode_usable_polygons(column)
        normalised = replace(
            shapes, points=shapes.points + 0, is_multi=np.ones(shapes.size, bool)
        )
        return wkb.encode(normalised).fill_null(b"")

    return pc.equal(to_canonical_wkb(a), to_canonical_wkb(b))


@column_function("struct<patch:binary,has_boundary:boolean,is_covered:boolean>")
def cut_patch(shape: pa.Array, window: pa.Array, orient: bool = False) -> pa.Array:
    """Reduce a large polygon to a patch with few vertices that is equivalent within ``window``.

    ``has_boundary`` is false if no edge is near the window; ``is_covered`` then indicates whether the window
    is inside the polygon. Set ``orient`` for a full polygon and leave it unset when subdividing a patch.
    """
    shapes = _decode_shapes(shape)
    xmin, ymin, xmax, ymax = box = [numbers(side) for side in window.flatten()]
    patch = (shapes.oriented() if orient else shapes).thinned(*box)
    has_boundary = indices_to_mask(patch.edges.row[patch.edges.reach(*box)], patch.size)
    is_covered = planar.locate(patch, (xmin + xmax + 1j * (ymin + ymax)) / 2)[0]
    return to_struct_array(
        patch=wkb.encode(patch), has_boundary=has_boundary, is_covered=is_covered
    )
