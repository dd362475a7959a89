"""Find the H3 cells that cover one block of a shape."""

from functools import cached_property

import numpy as np

from parapet.kernels import hexgrid, icosahedron, planar
from parapet.kernels.arrays import chunk_runs, expand_runs, offsets
from parapet.kernels.shapes import Shapes, cross

# Lower bound on the scale factor when projecting a face onto the sphere.
_MIN_SCALE = 0.6
# Bounding box padding, so that rounding error cannot exclude a hexagon that only touches the box.
_PADDING = 1e-12 + 1e-12j


def min_edge_length(resolution: int) -> float:
    """Return a lower bound on the cell edge length at a resolution, in degrees of arc."""
    return float(
        np.degrees(abs(hexgrid.SPACING[resolution]) * icosahedron.INRADIUS)
        * _MIN_SCALE
        / np.sqrt(3)
    )


def _get_covering_disks(
    box_min: np.ndarray, box_max: np.ndarray, resolution: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, cell) pairs of a grid disk guaranteed to cover each bounding box."""
    max_lon_scale = np.cos(np.radians(np.clip(0, box_min.imag, box_max.imag)))
    half_diagonal = (
        np.hypot((box_max - box_min).real * max_lon_scale, (box_max - box_min).imag) / 2
    )
    radii = np.ceil((half_diagonal / min_edge_length(resolution) + 0.5) / 1.5)
    centre_cells = hexgrid.points_to_cells((box_min + box_max) / 2, resolution)
    pairs = [np.empty((2, 0), int)]
    for radius in np.unique(radii[np.isfinite(radii)]):
        rows = np.flatnonzero(radii == radius)
        origins, origin_idx = np.unique(centre_cells[rows], return_inverse=True)
        disk_idx, cells, _ = hexgrid.grid_disk(origins, int(radius))
        run, position = expand_runs(np.bincount(disk_idx)[origin_idx])
        pairs.append(
            [
                rows[run],
                cells[offsets(np.bincount(disk_idx))[origin_idx[run]] + position],
            ]
        )
    row, cells = np.concatenate(pairs, axis=1)
    order = np.argsort(row, kind="stable")
    return row[order], cells[order]


class CellCover:
    """Candidate (``row``, ``cell``) pairs, with exact spatial tests evaluated on demand.

    Each shape's bounding box is partitioned into a square grid of blocks, with one row per block.
    A cell is assigned to the block nearest its centre, so a shape's blocks produce no duplicate cells.
    """

    def __init__(
        self,
        shapes: Shapes,
        resolution: int,
        blocks_per_side: np.ndarray,
        block: np.ndarray,
    ):
        xmin, ymin, xmax, ymax = shapes.bounds
        box_centre = (xmin + xmax + 1j * (ymin + ymax)) / 2
        half_extent = (xmax - xmin + 1j * (ymax - ymin)) / 2 + _PADDING
        width = (xmax - xmin) / blocks_per_side
        height = (ymax - ymin) / blocks_per_side
        block_min = (
            xmin
            + block % blocks_per_side * width
            + 1j * (ymin + block // blocks_per_side * height)
        )
        row, cell = _get_covering_disks(
            block_min, block_min + width + 1j * height, resolution
        )

        # Keep the cells assigned to this block whose bounding circle intersects that of the bounding box.
        cells, cell_idx = np.unique(cell, return_inverse=True)
        centres = hexgrid.cell_centres(cells)
        corners = hexgrid.corners(cells)
        radius = np.abs(
            hexgrid.unwrap_longitudes(corners, centres.real[:, None]) - centres[:, None]
        ).max(axis=1)
        centre = hexgrid.unwrap_longitudes(
            centres[cell_idx], (block_min.real + width / 2)[row]
        )
        block_x = np.clip(
            np.floor((centre.real - xmin[row]) / width[row]),
            0,
            blocks_per_side[row] - 1,
        )
        block_y = np.clip(
            np.floor((centre.imag - ymin[row]) / height[row]),
            0,
            blocks_per_side[row] - 1,
        )
        in_range = (
            np.abs(centre - box_centre[row])
            <= radius[cell_idx] + np.abs(half_extent)[row]
        )
        keep = in_range & (block_y * blocks_per_side[row] + block_x == block[row])
        row = row[keep]
        cell = cell[keep]
        centre = centre[keep]
        cell_idx = cell_idx[keep]

        # Half-plane test: a box fully outside any side of a hexagon is disjoint; one inside all six is contained.
        corners = hexgrid.unwrap_longitudes(corners[cell_idx], centre.real[:, None])
        sides = np.roll(corners, -1, axis=1) - corners
        projected_centre = cross(sides, box_centre[row, None] - corners)
        projected_radius = (
            np.abs(sides.real) * half_extent.imag[row, None]
            + np.abs(sides.imag) * half_extent.real[row, None]
        )
        keep = (projected_centre >= -projected_radius).all(axis=1)
        self.shapes = shapes
        self.row = row[keep]
        self.cell = cell[keep]
        self._centre = centre[keep]
        self._corners = corners[keep]
        self._holds_box = (projected_centre > projected_radius).all(axis=1)[keep]

    @cached_property
    def _straddlers(self) -> np.ndarray:
        return np.flatnonzero(~self._holds_box)

    def _exactly(self, func, dtype) -> np.ndarray:
        """Evaluate ``func`` per pair, short-circuiting to 1 where the hexagon contains the bounding box."""
        result = np.ones(len(self.row), dtype)
        for chunk in chunk_runs(self.shapes.point_count[self.row[self._straddlers]]):
            pairs = self._straddlers[chunk]
            result[pairs] = func(
                self.shapes.take(self.row[pairs]),
                Shapes.from_corners(self._corners[pairs]),
            )
        return result

    def centre_inside(self) -> np.ndarray:
        return planar.locate(self.shapes, self._centre, self.row)[0]

    def intersects(self) -> np.ndarray:
        return self._exactly(
            lambda shapes, hexagons: planar.relate(shapes, hexagons).intersects, bool
        )

    def fraction(self) -> np.ndarray:
        """Return the fraction of the shape's area inside the hexagon, for each pair."""
        return self._exactly(
            lambda shapes, hexagons: planar.intersection_area(
                shapes.oriented(), hexagons
            )
            / shapes.area,
            float,
        )
