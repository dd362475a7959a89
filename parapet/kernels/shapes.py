"""Batches of polygons stored as flat arrays, with planar measurements."""

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from parapet.kernels.arrays import expand_runs, indices_to_mask, offsets, sum_by

NAN_POINT = complex(np.nan, np.nan)


def cross(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.real * b.imag - a.imag * b.real


def in_lon_lat_range(points: np.ndarray) -> np.ndarray:
    return (np.abs(points.real) <= 180) & (np.abs(points.imag) <= 90)


class Edges(NamedTuple):
    """Directed line segments, each with its row and ring index."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    ring: np.ndarray

    def where(self, indexer: np.ndarray) -> "Edges":
        return Edges(*(field[indexer] for field in self))

    def reversed(self) -> "Edges":
        return self._replace(start=self.end, end=self.start)

    def reach(self, xmin, ymin, xmax, ymax) -> np.ndarray:
        """Return whether each edge's bounding box intersects the box given for its row."""
        a, b, row = self.start, self.end, self.row
        overlaps_x = (np.maximum(a.real, b.real) >= xmin[row]) & (
            np.minimum(a.real, b.real) <= xmax[row]
        )
        return (
            overlaps_x
            & (np.maximum(a.imag, b.imag) >= ymin[row])
            & (np.minimum(a.imag, b.imag) <= ymax[row])
        )


@dataclass
class Shapes:
    """One polygon or multipolygon per row. A row with no rings represents a missing shape.

    ``points`` stores the closed rings contiguously; the ``ring_*`` arrays have one entry per
    ring. The first ring of each part is its shell and the others are its holes.
    """

    points: np.ndarray
    ring_length: np.ndarray
    ring_row: np.ndarray
    ring_part: np.ndarray
    is_multi: np.ndarray

    @classmethod
    def from_corners(cls, corners: np.ndarray) -> "Shapes":
        """Build a single-ring polygon from each row of a vertex matrix."""
        row_count, vertex_count = corners.shape
        closed_rings = np.column_stack([corners, corners[:, 0]]).ravel()
        return cls(
            closed_rings,
            np.full(row_count, vertex_count + 1),
            np.arange(row_count),
            np.zeros(row_count, int),
            np.zeros(row_count, bool),
        )

    @classmethod
    def from_bounds(cls, xmin, ymin, xmax, ymax) -> "Shapes":
        x = np.column_stack([xmin, xmin, xmax, xmax])
        y = np.column_stack([ymin, ymax, ymax, ymin])
        return cls.from_corners(x + 1j * y)

    @property
    def size(self) -> int:
        return len(self.is_multi)

    @cached_property
    def present(self) -> np.ndarray:
        return indices_to_mask(self.ring_row, self.size)

    @cached_property
    def ring_start(self) -> np.ndarray:
        return offsets(self.ring_length)[:-1]

    @cached_property
    def is_shell(self) -> np.ndarray:
        return (np.diff(self.ring_row, prepend=-1) != 0) | (
            np.diff(self.ring_part, prepend=-1) != 0
        )

    @cached_property
    def point_ring(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ring_length)), self.ring_length)

    @cached_property
    def point_row(self) -> np.ndarray:
        return np.repeat(self.ring_row, self.ring_length)

    @cached_property
    def point_count(self) -> np.ndarray:
        return self.per_row(self.ring_length).astype(int)

    @cached_property
    def edges(self) -> Edges:
        """All edges of positive length."""
        ring, points = self.point_ring, self.points
        start_idx = np.flatnonzero(
            (ring[:-1] == ring[1:]) & (points[:-1] != points[1:])
        )
        return Edges(
            points[start_idx],
            points[start_idx + 1],
            self.point_row[start_idx],
            ring[start_idx],
        )

    def per_row(self, ring_values: np.ndarray) -> np.ndarray:
        return sum_by(self.ring_row, ring_values, self.size)

    def moved(self, points: np.ndarray) -> "Shapes":
        return replace(self, points=points)

    def with_rings(self, mask: np.ndarray) -> "Shapes":
        if mask.all():
            return self
        points = self.points[np.repeat(mask, self.ring_length)]
        return Shapes(
            points,
            self.ring_length[mask],
            self.ring_row[mask],
            self.ring_part[mask],
            self.is_multi,
        )

    def only(self, mask: np.ndarray) -> "Shapes":
        """Return the same rows, with the shape set to missing where ``mask`` is false."""
        return self.with_rings(mask[self.ring_row])

    def take(self, rows: np.ndarray) -> "Shapes":
        """Return a new batch of the given rows. Row indexes may repeat."""
        ring_count = np.bincount(self.ring_row, minlength=self.size)
        new_row, position = expand_runs(ring_count[rows])
        rings = offsets(ring_count)[rows][new_row] + position
        new_ring, position = expand_runs(self.ring_length[rings])
        points = self.points[self.ring_start[rings][new_ring] + position]
        return Shapes(
            points,
            self.ring_length[rings],
            new_row,
            self.ring_part[rings],
            self.is_multi[rows],
        )

    @cached_property
    def _triangles(self) -> tuple[np.ndarray, np.ndarray]:
        # Use coordinates relative to the ring's first vertex. With raw degrees, catastrophic
        # cancellation in the shoelace formula shifts a building's centroid by tens of metres.
        vertices = self.points - np.repeat(
            self.points[self.ring_start], self.ring_length
        )
        next_vertices = np.roll(vertices, -1)
        return cross(vertices, next_vertices) / 2, vertices + next_vertices

    @cached_property
    def signed_ring_area(self) -> np.ndarray:
        return np.add.reduceat(self._triangles[0], self.ring_start)

    @cached_property
    def ring_sense(self) -> np.ndarray:
        """Orientation of each ring: 1 if the polygon's interior is on its left, -1 if on its right."""
        return np.where(self.is_shell, 1, -1) * np.sign(self.signed_ring_area)

    @cached_property
    def area(self) -> np.ndarray:
        """Area of each shape (shells minus holes), regardless of winding order."""
        return self.per_row(self.signed_ring_area * self.ring_sense)

    @cached_property
    def perimeter(self) -> np.ndarray:
        return sum_by(
            self.edges.row, np.abs(self.edges.end - self.edges.start), self.size
        )

    @cached_property
    def first_point(self) -> np.ndarray:
        first_points = np.full(self.size, NAN_POINT)
        first_points[self.present] = self.points[
            offsets(self.point_count)[:-1][self.present]
        ]
        return first_points

    @cached_property
    def centroid(self) -> np.ndarray:
        areas, vertex_sums = self._triangles
        ring_offset = self.points[self.ring_start] - self.first_point[self.ring_row]
        moment = (
            np.add.reduceat(areas * vertex_sums, self.ring_start) / 3
            + self.signed_ring_area * ring_offset
        )
        return self.first_point + self.per_row(moment * self.ring_sense) / np.where(
            self.present, self.area, 1
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Bounding boxes as a ``(4, size)`` array of xmin, ymin, xmax and ymax."""
        bounds = np.full((4, self.size), np.nan)
        row_starts = offsets(self.point_count)[:-1][self.present]
        axes = self.points.real, self.points.imag
        bounds[:, self.present] = [
            ufunc.reduceat(axis, row_starts)
            for ufunc in (np.minimum, np.maximum)
            for axis in axes
        ]
        return bounds

    def oriented(self) -> "Shapes":
        """Return the shapes with shells counter-clockwise and holes clockwise."""
        ring, position = expand_runs(self.ring_length)
        position = np.where(
            self.ring_sense[ring] < 0, self.ring_length[ring] - 1 - position, position
        )
        return self.moved(self.points[self.ring_start[ring] + position])

    def thinned(self, xmin, ymin, xmax, ymax) -> "Shapes":
        """Simplify the rings outside the box given for each row, preserving the geometry inside it.

        Each run of vertices outside one side of the box is reduced to its endpoints. No new coordinates
        are computed, so exact predicates inside the box give the same results as on the full shape.
        """
        shapes = self
        for axis, limit, sign in (
            (np.imag, ymin, -1),
            (np.imag, ymax, 1),
            (np.real, xmin, -1),
            (np.real, xmax, 1),
        ):
            outside = sign * axis(shapes.points) > sign * limit[shapes.point_row]
            keep = ~(outside & np.roll(outside, 1) & np.roll(outside, -1))
            keep[shapes.ring_start] = keep[
                shapes.ring_start + shapes.ring_length - 1
            ] = True
            length = np.bincount(
                shapes.point_ring[keep], minlength=len(shapes.ring_length)
            )
            shapes = replace(
                shapes, points=shapes.points[keep], ring_length=length
            ).with_rings(length > 2)
        return shapes
