"""Exact planar predicates and intersection areas for shapes that Spark has paired row by row."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from parapet.kernels.arrays import (
    chunk_runs,
    expand_runs,
    indices_to_mask,
    offsets,
    sum_by,
)
from parapet.kernels.shapes import Edges, Shapes, cross

# Relative error bound of the floating-point orientation test, from Shewchuk, "Adaptive Precision
# Floating-Point Arithmetic and Fast Robust Geometric Predicates" (1997).
_ORIENTATION_ERROR_BOUND = 3.4e-16
_SPLITTER = 2**27 + 1
# Relative tolerance for the residual area that rounding error leaves between non-overlapping shapes.
_AREA_TOLERANCE = 1e-11

IndexPairs = Iterator[tuple[np.ndarray, np.ndarray]]


def _product_rounding_error(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the exact rounding error of ``a * b``, using Dekker's split into high and low parts."""
    a_high, b_high = (
        factor * _SPLITTER - (factor * _SPLITTER - factor) for factor in (a, b)
    )
    a_low, b_low = a - a_high, b - b_high
    return a_high * b_high - a * b + a_high * b_low + a_low * b_high + a_low * b_low


def _exact_orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return determinants with the exact sign for near-collinear points, which are common on shared edges."""
    u, v = b - a, p - a
    det = cross(u, v)
    det = np.where(
        det == 0,
        _product_rounding_error(u.real, v.imag)
        - _product_rounding_error(u.imag, v.real),
        det,
    )
    # The above requires exact subtraction, which is only guaranteed for coordinates within a factor of two.
    maybe_inexact = [
        2 * np.abs(axis(delta)) > np.abs(axis(a))
        for delta in (u, v)
        for axis in (np.real, np.imag)
    ]
    for i in np.flatnonzero(np.any(maybe_inexact, axis=0)):
        ax, ay, bx, by, px, py = (
            Fraction(c)
            for point in (a[i], b[i], p[i])
            for c in (point.real, point.imag)
        )
        det[i] = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
    return det


def orientation(a: np.ndarray, b: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Return the exact orientation: 1, 0 or -1 if ``p`` is left of, on or right of the line from ``a`` to ``b``."""
    u, v = b - a, p - a
    det_left = u.real * v.imag
    det_right = u.imag * v.real
    det = det_left - det_right
    if len(
        uncertain := np.flatnonzero(
            (np.abs(det) < _ORIENTATION_ERROR_BOUND * np.abs(det_left + det_right))
            & (p != b)
        )
    ):
        det[uncertain] = _exact_orientation(a[uncertain], b[uncertain], p[uncertain])
    return np.sign(det)


def _get_y_ranges(edges: Edges) -> tuple[np.ndarray, np.ndarray]:
    return np.minimum(edges.start.imag, edges.end.imag), np.maximum(
        edges.start.imag, edges.end.imag
    )


def _find_edges_spanning_y(
    edges: Edges, row: np.ndarray, y: np.ndarray, skip_bottom: bool = False
) -> IndexPairs:
    """Yield index pairs matching each edge to the ``y`` values of the same row within its y-range."""
    ymin, ymax = _get_y_ranges(edges)
    keys = row + 1j * y  # NumPy orders complex numbers by real, then imaginary part.
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first_match = np.searchsorted(
        keys, edges.row + 1j * ymin, "right" if skip_bottom else "left"
    )
    match_count = np.searchsorted(keys, edges.row + 1j * ymax, "right") - first_match
    for chunk in chunk_runs(match_count):
        run, position = expand_runs(match_count[chunk])
        yield chunk[run], order[first_match[chunk][run] + position]


def _find_y_overlapping_edges(a: Edges, b: Edges) -> IndexPairs:
    """Yield the distinct index pairs of same-row edges in ``a`` and ``b`` whose y-ranges overlap."""
    yield from _find_edges_spanning_y(a, b.row, _get_y_ranges(b)[0])
    yield from (
        (i, j)
        for j, i in _find_edges_spanning_y(
            b, a.row, _get_y_ranges(a)[0], skip_bottom=True
        )
    )


def find_edge_intersections(a: Edges, b: Edges) -> tuple[np.ndarray, ...]:
    """Return the indexes of intersecting edges, and whether each pair crosses properly (not at an endpoint)."""
    intersections = []
    for i, j in _find_y_overlapping_edges(a, b):
        a0, a1, b0, b1 = a.start[i], a.end[i], b.start[j], b.end[j]
        ranges_overlap = (np.minimum(a0, a1) <= np.maximum(b0, b1)) & (
            np.minimum(b0, b1) <= np.maximum(a0, a1)
        )
        i, j, a0, a1, b0, b1 = (
            values[ranges_overlap] for values in (i, j, a0, a1, b0, b1)
        )
        separation = np.maximum(
            orientation(a0, a1, b0) * orientation(a0, a1, b1),
            orientation(b0, b1, a0) * orientation(b0, b1, a1),
        )
        intersections.append(
            (i[separation <= 0], j[separation <= 0], separation[separation <= 0] < 0)
        )
    return tuple(map(np.concatenate, zip(*intersections)))


def is_in_edge_interior(edges: Edges, points: np.ndarray) -> np.ndarray:
    """Return whether each point lies on its edge, excluding the endpoints."""
    between = (np.minimum(edges.start, edges.end) < points) & (
        points < np.maximum(edges.start, edges.end)
    )
    return between & (orientation(edges.start, edges.end, points) == 0)


def add_split_segments(edges: Edges, touched_edges: Edges, points: np.ndarray) -> Edges:
    """Return ``edges`` plus the segment from each interior split point to the end of its touched edge."""
    split_segments = touched_edges._replace(start=points).where(
        is_in_edge_interior(touched_edges, points)
    )
    return Edges(*map(np.concatenate, zip(edges, split_segments)))


def winding_number(
    edges: Edges, row: np.ndarray, points: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the winding number of a row's edges around each point, and whether the point is on an edge.

    Each point is perturbed infinitesimally towards its entry in ``targets``, unless the two are equal.
    The winding number is evaluated just left of that path, so it is also defined on the boundary.
    """
    winding = np.zeros(len(points))
    on_edge = np.zeros(len(points), bool)
    for i, j in _find_edges_spanning_y(edges, row, points.imag):
        a, b, p, q = edges.start[i], edges.end[i], points[j], targets[j]
        side = orientation(a, b, p)
        collinear = np.flatnonzero(side == 0)
        side[collinear] = orientation(a[collinear], b[collinear], q[collinear])
        collinear = collinear[side[collinear] == 0]
        edge_min = np.minimum(a[collinear], b[collinear])
        edge_max = np.maximum(a[collinear], b[collinear])
        point = p[collinear]
        target = q[collinear]
        exits_edge = ((point == edge_min) & (target < point)) | (
            (point == edge_max) & (target > point)
        )
        on_edge[
            j[collinear[(edge_min <= point) & (point <= edge_max) & ~exits_edge]]
        ] = True
        side[collinear] = np.where(
            (b[collinear] > a[collinear]) == (target > point), 1, -1
        )

        perturbed_down = (q.imag < p.imag) | ((q.imag == p.imag) & (q.real < p.real))
        a_above, b_above = (
            (endpoint.imag > p.imag) | ((endpoint.imag == p.imag) & perturbed_down)
            for endpoint in (a, b)
        )
        crosses_ray = (a_above != b_above) & (b_above == (side > 0))
        winding += sum_by(j[crosses_ray], side[crosses_ray], len(points))
    return winding.astype(int), on_edge


def _crossing_point(*ends: complex) -> complex:
    """Compute the exact intersection and round it once, so all edges through a point give the same result."""
    ratios = [
        coordinate.as_integer_ratio()
        for endpoint in ends
        for coordinate in (endpoint.real, endpoint.imag)
    ]
    scale = max(denominator for _, denominator in ratios)
    px, py, qx, qy, rx, ry, sx, sy = (
        numerator * (scale // denominator) for numerator, denominator in ratios
    )
    t_num = (rx - px) * (sy - ry) - (ry - py) * (sx - rx)
    t_denom = (qx - px) * (sy - ry) - (qy - py) * (sx - rx)
    return complex(
        *(
            (p * t_denom + t_num * (q - p)) / (t_denom * scale)
            for p, q in ((px, qx), (py, qy))
        )
    )


def winding_changes(
    paths: Edges, edges: Edges
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the path index, point and change in ``winding_number`` at each path's start and intersections."""
    i, j, is_crossing = find_edge_intersections(paths, edges)
    a, b = paths.where(i), edges.where(j)
    start_side = orientation(a.start, a.end, b.start)
    end_side = orientation(a.start, a.end, b.end)
    points = np.where(start_side == 0, b.start, b.end)
    deltas = (start_side > 0).astype(int) - (end_side > 0)
    in_path_interior = is_crossing | is_in_edge_interior(a, points)
    points[is_crossing] = list(
        map(
            _crossing_point,
            *(endpoint[is_crossing].tolist() for endpoint in (*a[:2], *b[:2])),
        )
    )
    start_events = (
        np.arange(len(paths.row)),
        paths.start,
        winding_number(edges, paths.row, paths.start, paths.end)[0],
    )
    return tuple(
        np.append(start_values, values[in_path_interior])
        for start_values, values in zip(start_events, (i, points, deltas))
    )


def locate(
    shapes: Shapes, points: np.ndarray, row: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Run a point-in-polygon test against each point's row and return the interior and boundary masks."""
    is_finite = np.isfinite(points)
    row = np.where(is_finite, np.arange(shapes.size) if row is None else row, -1)
    points = np.where(is_finite, points, 0)
    winding, on_edge = winding_number(shapes.edges, row, points, points)
    return (winding % 2 == 1) & ~on_edge, on_edge


def is_near_boundary(
    shapes: Shapes, row: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> np.ndarray:
    """Return whether each box may intersect the boundary of its row's shape. False guarantees that it does not."""
    edges = shapes.edges
    is_near = np.zeros(len(row), bool)
    valid_idx = np.flatnonzero(np.isfinite(box_min) & (row >= 0))
    box_centre = (box_min + box_max) / 2
    half_extent = (box_max - box_min) / 2 + (1e-11 + 1e-11j)
    for i, j in _find_y_overlapping_edges(
        edges, Edges(box_min, box_max, row, row).where(valid_idx)
    ):
        box_idx = valid_idx[j]
        edge_vector = edges.end[i] - edges.start[i]
        offset = box_centre[box_idx] - edges.start[i]
        half_width = half_extent.real[box_idx]
        half_height = half_extent.imag[box_idx]
        overlaps_x = (
            np.abs(offset.real - edge_vector.real / 2)
            <= half_width + np.abs(edge_vector.real) / 2
        )
        intersects_line = (
            np.abs(cross(edge_vector, offset))
            <= np.abs(edge_vector.real) * half_height
            + np.abs(edge_vector.imag) * half_width
        )
        is_near[box_idx[overlaps_x & intersects_line]] = True
    return is_near


class SpatialRelation(NamedTuple):
    """Spatial predicates for pairs of shapes. Containment allows the boundaries to touch."""

    intersects: np.ndarray
    interiors_meet: np.ndarray
    contains: np.ndarray
    within: np.ndarray


def relate(a: Shapes, b: Shapes) -> SpatialRelation:
    """Compute the spatial relation between the two shapes in each row.

    A proper boundary crossing determines the result. Otherwise each boundary section between two
    intersections is entirely inside, outside or on the other shape's boundary, and is classified by its start.
    """
    size, edges = a.size, (a.edges, b.edges)
    overlaps_box = a.edges.reach(*b.bounds), b.edges.reach(*a.bounds)
    candidates = a.edges.where(overlaps_box[0]), b.edges.where(overlaps_box[1])
    i, j, is_crossing = find_edge_intersections(*candidates)
    intersecting = candidates[0].where(i), candidates[1].where(j)
    has_contact = indices_to_mask(intersecting[0].row, size)
    has_crossing = indices_to_mask(intersecting[0].row[is_crossing], size)
    interiors_intersect = has_crossing.copy()
    extends_outside = [
        has_crossing | indices_to_mask(edges[k].row[~overlaps_box[k]], size)
        for k in (0, 1)
    ]
    for own, other in (0, 1), (1, 0):
        segments = add_split_segments(
            candidates[own], intersecting[own], intersecting[other].start
        )
        segments = segments.where(
            ~has_crossing[segments.row]
            & (has_contact[segments.row] | (np.diff(segments.ring, prepend=-1) != 0))
        )
        winding, on_boundary = winding_number(
            edges[other], segments.row, segments.start, segments.end
        )
        inside = winding % 2 == 1
        shared = segments.where(on_boundary)
        own_edges = edges[own].where(indices_to_mask(shared.row, size)[edges[own].row])
        same_side = (
            winding_number(own_edges, shared.row, shared.start, shared.end)[0] % 2 == 1
        ) == inside[on_boundary]
        interiors_intersect[segments.row[inside & ~on_boundary]] = interiors_intersect[
            shared.row[same_side]
        ] = True
        extends_outside[own][segments.row[~inside & ~on_boundary]] = extends_outside[
            own
        ][shared.row[~same_side]] = True
        extends_outside[other][segments.row[inside & ~on_boundary]] = True
    within, contains = (interiors_intersect & ~outside for outside in extends_outside)
    return SpatialRelation(
        interiors_intersect | has_contact, interiors_intersect, contains, within
    )


def intersection_area(a: Shapes, b: Shapes) -> np.ndarray:
    """Return the intersection area of the two shapes in each row. Both must be ``oriented``.

    On a horizontal scanline the overlap length is a signed sum of the gaps between the two shapes'
    edges. Integrating each gap avoids building the intersection polygon, so shared edges need no special case.
    """
    edges = a.edges, b.edges
    (ymin_a, ymax_a), (ymin_b, ymax_b) = map(_get_y_ranges, edges)
    total = np.zeros(a.size)
    for i, j in _find_y_overlapping_edges(*edges):
        ymin, ymax = np.maximum(ymin_a[i], ymin_b[j]), np.minimum(ymax_a[i], ymax_b[j])
        i, j, ymin, ymax = (values[ymax > ymin] for values in (i, j, ymin, ymax))
        p, q = a.edges.start[i], b.edges.start[j]
        u, v = a.edges.end[i] - p, b.edges.end[j] - q
        bottom_gap, top_gap = (
            p.real
            - q.real
            + (y - p.imag) / u.imag * u.real
            - (y - q.imag) / v.imag * v.real
            for y in (ymin, ymax)
        )
        gaps = np.abs(bottom_gap) + np.abs(top_gap)
        is_crossing = bottom_gap * top_gap < 0
        gaps[is_crossing] = (
            bottom_gap[is_crossing] ** 2 + top_gap[is_crossing] ** 2
        ) / gaps[is_crossing]
        total -= sum_by(
            a.edges.row[i],
            np.sign(u.imag) * np.sign(v.imag) * (ymax - ymin) * gaps / 4,
            a.size,
        )
    return np.where(total > _AREA_TOLERANCE * a.area, np.minimum(total, a.area), 0)


def distance(shapes: Shapes, points: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Return the distance from each point to the shape in its ``row``: 0 if inside, infinite if the shape is missing."""
    min_distance = np.where(np.logical_or(*locate(shapes, points, row)), 0, np.inf)
    edge_count = np.bincount(shapes.edges.row, minlength=shapes.size)
    candidate_count = np.where(min_distance > 0, edge_count[row], 0)
    for chunk in chunk_runs(candidate_count):
        run, position = expand_runs(candidate_count[chunk])
        point_idx = chunk[run]
        start, end, _, _ = shapes.edges.where(
            offsets(edge_count)[row[point_idx]] + position
        )
        offset = points[point_idx] - start
        edge_vector = end - start
        np.minimum.at(
            min_distance,
            point_idx,
            np.abs(offset - np.clip((offset / edge_vector).real, 0, 1) * edge_vector),
        )
    return min_distance
