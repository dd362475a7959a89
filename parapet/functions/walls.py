"""Column functions that find the boundary edges of a union of footprints and polygonise them.

A wall is a directed edge with its own footprint on the right. It is on the union boundary wherever no footprint covers
the area immediately to its left. This test uses only the stored coordinates, so rounding cannot create or close gaps.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parapet.functions.arrow import (
    column_function,
    integers,
    to_list_array,
    numbers,
    to_struct_array,
)
from parapet.kernels import planar, validity, wkb
from parapet.kernels.shapes import Edges

WALL_COLUMNS = ("x0", "y0", "x1", "y1")


def _edges(geometry: pa.Array) -> Edges:
    return wkb.decode(geometry)[0].oriented().edges


@column_function(
    "array<struct<x0:double,y0:double,x1:double,y1:double,x:double,y:double,change:bigint>>"
)
def cover_events(own: pa.Array, other: pa.Array) -> pa.Array:
    """Return the points where ``other`` intersects the walls of ``own``, with the winding number change at each.

    A footprint paired with itself yields the start point of every wall.
    """
    walls = _edges(own).reversed()
    is_self_pair = pc.equal(own, other).to_numpy(zero_copy_only=False)
    wall_idx, point, change = planar.winding_changes(walls, _edges(other))
    event_idx = np.flatnonzero(
        (change != 0)
        | (point != walls.start[wall_idx])
        | is_self_pair[walls.row[wall_idx]]
    )
    event_idx = event_idx[np.argsort(wall_idx[event_idx])]
    (start, end, row_idx, _), point = walls.where(wall_idx[event_idx]), point[event_idx]
    endpoints = dict(zip(WALL_COLUMNS, (start.real, start.imag, end.real, end.imag)))
    return to_list_array(
        row_idx,
        to_struct_array(
            **endpoints, x=point.real, y=point.imag, change=change[event_idx]
        ),
        np.ones(len(own), bool),
    )


@column_function("binary")
def enclosed_by(rims: pa.Array) -> pa.Array:
    """Build the polygon or multipolygon enclosed by each list of boundary segments."""
    x0, y0, x1, y1 = map(numbers, rims.flatten().flatten())
    row_idx = np.repeat(np.arange(len(rims)), integers(pc.list_value_length(rims)))
    return wkb.encode(
        validity.enclosed(
            Edges(x0 + 1j * y0, x1 + 1j * y1, row_idx, row_idx).reversed(), len(rims)
        )
    )


def _get_union_boundary(footprints: pa.Array) -> dict[tuple[complex, complex], int]:
    """Map each boundary segment of the union of a few footprints to the index of one footprint it belongs to."""
    edges = _edges(footprints)
    walls = (combined_edges := edges._replace(row=np.zeros_like(edges.row))).reversed()
    wall_idx, point, change = planar.winding_changes(walls, combined_edges)
    direction = (walls.end - walls.start)[wall_idx]
    order = np.lexsort(
        (
            point.imag * np.sign(direction.imag),
            point.real * np.sign(direction.real),
            wall_idx,
        )
    )
    wall_idx = wall_idx[order]
    point = point[order]
    winding_sum = np.append(0, np.cumsum(change[order]))
    next_point = np.where(
        np.diff(wall_idx, append=-1) == 0, np.roll(point, -1), walls.end[wall_idx]
    )
    is_boundary = (
        winding_sum[1:] == winding_sum[np.searchsorted(wall_idx, wall_idx)]
    ) & (point != next_point)
    return dict(
        zip(
            zip(point[is_boundary], next_point[is_boundary]),
            edges.row[wall_idx[is_boundary]],
        )
    )


@column_function("array<binary>")
def outermost(lots: pa.Array) -> pa.Array:
    """Filter each small group of footprints to those on the boundary of its union.

    Keep the whole group if dropping the interior footprints would leave a hole.
    """
    results = []
    for footprints in (group.values for group in lots):
        boundary = _get_union_boundary(footprints)
        outer = footprints.take(sorted(set(boundary.values())))
        results.append(
            (
                outer
                if _get_union_boundary(outer).keys() == boundary.keys()
                else footprints
            ).to_pylist()
        )
    return pa.array(results, pa.list_(pa.binary()))
