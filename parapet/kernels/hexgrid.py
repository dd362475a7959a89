"""Standard 64-bit H3 cell indexes, worldwide and at every resolution."""

import numpy as np

from parapet.kernels import icosahedron as solid
from parapet.kernels.icosahedron import SIXTH_ROOTS, nearest_direction_index

MAX_RESOLUTION = 15

# The home face of each base cell, which defines the orientation of its digits. The H3 standard
# numbers its 122 base cells from north to south.
HOME_FACE = np.array(
    [
        1,
        2,
        1,
        2,
        0,
        1,
        1,
        2,
        0,
        2,
        1,
        1,
        3,
        3,
        11,
        4,
        0,
        6,
        0,
        2,
        7,
        2,
        0,
        6,
        10,
        6,
        3,
        11,
        4,
        3,
        0,
        4,
        5,
        0,
        7,
        11,
        7,
        10,
        12,
        6,
        7,
        4,
        3,
        3,
        4,
        6,
        11,
        8,
        5,
        14,
        5,
        12,
        10,
        4,
        12,
        7,
        11,
        10,
        13,
        10,
        11,
        9,
        8,
        6,
        8,
        9,
        14,
        5,
        16,
        8,
        5,
        12,
        7,
        12,
        10,
        9,
        13,
        16,
        15,
        15,
        16,
        14,
        13,
        5,
        8,
        14,
        9,
        14,
        17,
        12,
        16,
        17,
        15,
        16,
        9,
        15,
        13,
        8,
        13,
        17,
        19,
        14,
        19,
        17,
        13,
        17,
        16,
        9,
        15,
        15,
        18,
        18,
        19,
        17,
        19,
        18,
        18,
        19,
        19,
        18,
        19,
        18,
    ]
)
# The H3 digit for each direction in SIXTH_ROOTS, followed by the centre digit.
DIGITS = np.array([4, 6, 2, 3, 1, 5, 0])
CENTRE_DIRECTION = 6
# The five neighbour directions of a pentagon, counter-clockwise from its home face.
PENTAGON_DIRECTIONS = np.array([3, 5, 0, 1, 2])

_DIRECTION_OF_DIGIT = np.append(np.argsort(DIGITS), CENTRE_DIRECTION)
_STEPS = np.append(SIXTH_ROOTS, 0)
_LEVELS = np.arange(MAX_RESOLUTION + 1)
# Vector from a cell's centre to its first neighbour's. Area shrinks 7x per level; odd levels are rotated.
SPACING = 7 ** (-_LEVELS / 2) * np.exp(1j * np.arcsin(np.sqrt(3 / 28)) * (_LEVELS % 2))


def _snap_to_lattice(position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coordinates of the nearest unit lattice point ``i + j * SIXTH_ROOTS[2]``."""
    j = position.imag / SIXTH_ROOTS[2].imag
    i = position.real + j / 2
    rounded_i, rounded_j = np.rint(i), np.rint(j)
    i, j = i - rounded_i, j - rounded_j
    along_i = np.abs(i) >= np.abs(j)
    return (rounded_i + along_i * np.rint(i - j / 2)).astype(int), (
        rounded_j + ~along_i * np.rint(j - i / 2)
    ).astype(int)


def _lattice_distance(i: np.ndarray, j: np.ndarray) -> np.ndarray:
    return np.maximum(np.maximum(np.abs(i), np.abs(j)), np.abs(i - j))


def _lattice_disk(radius: int) -> tuple[np.ndarray, np.ndarray]:
    i, j = np.mgrid[-radius : radius + 1, -radius : radius + 1]
    in_disk = _lattice_distance(i, j) <= radius
    return i[in_disk], j[in_disk]


def _build_base_cell_tables() -> tuple[np.ndarray, ...]:
    """Build lookup tables of base cell positions and per-face digit rotations from the icosahedron."""
    i, j = _lattice_disk(2)
    vectors = solid.to_sphere(
        *solid.traverse_faces(np.arange(20)[:, None], 0j, i + j * SIXTH_ROOTS[2])
    )
    _, first_idx, base_cells = np.unique(
        np.round(-vectors[:, 2], 8), return_index=True, return_inverse=True
    )
    base_lookup = np.zeros((20, 5, 5), int)
    base_lookup[:, i, j] = base_cells.reshape(20, -1)
    base_position = np.zeros((20, 122), complex)
    base_position[np.arange(20)[:, None], base_lookup[:, i, j]] = i + j * SIXTH_ROOTS[2]

    rotation = np.zeros((20, 122, 7), int)
    for face, edge in np.ndindex(20, 3):
        rotation[face, HOME_FACE == solid.BEYOND[face, edge]] = nearest_direction_index(
            solid.HINGE_TURN[face, edge]
        )
    leading_face = np.repeat(HOME_FACE[:, None], 7, axis=1)
    leading_rotation = np.zeros((122, 7), int)
    for base in np.unique(
        base_lookup[:, 2, 0]
    ):  # Pentagons are centred on the icosahedron's vertices.
        face, leading_dir = HOME_FACE[base], np.arange(6)
        for sector, direction in enumerate(PENTAGON_DIRECTIONS):
            inward_dir = nearest_direction_index(-base_position[face, base])
            rotation[face, base, :6] = (
                PENTAGON_DIRECTIONS[
                    (sector + (leading_dir - inward_dir + 3) % 6 - 3) % 5
                ]
                - leading_dir
            ) % 6
            leading_face[base, direction], leading_rotation[base, direction] = (
                face,
                rotation[face, base, inward_dir],
            )
            face = solid.BEYOND[face, (inward_dir + 2) % 6 // 2]
    return base_lookup, base_position, rotation, leading_face, leading_rotation


_BASE_AT, _SEAT, _TURN, _LEAD_FACE, _LEAD_TURN = _build_base_cell_tables()
_DIRECTION_AT = np.zeros((3, 3), int)
_DIRECTION_AT[_snap_to_lattice(_STEPS)] = np.arange(7)
_ROTATED_DIGIT = np.array(
    [[*np.roll(DIGITS[:CENTRE_DIRECTION], -rotation), 0] for rotation in range(6)]
)


def _index(face: np.ndarray, position: np.ndarray, resolution: int) -> np.ndarray:
    i, j = _snap_to_lattice(position / SPACING[resolution])
    leading_dir = np.full(len(face), CENTRE_DIRECTION)
    directions = {}
    for level in range(resolution, 0, -1):
        if level % 2:
            parent_i = (3 * i - j + 3) // 7
            parent_j = (i + 2 * j + 3) // 7
            direction = _DIRECTION_AT[
                i - 2 * parent_i - parent_j, j - 3 * parent_j + parent_i
            ]
        else:
            parent_i = (2 * i + j + 3) // 7
            parent_j = (3 * j - i + 3) // 7
            direction = _DIRECTION_AT[
                i - 3 * parent_i + parent_j, j - parent_i - 2 * parent_j
            ]
        i, j, directions[level], leading_dir = (
            parent_i,
            parent_j,
            direction,
            np.where(direction == CENTRE_DIRECTION, leading_dir, direction),
        )
    base = _BASE_AT[face, i, j]
    rotation = _TURN[face, base, leading_dir]
    cells = (
        1 << 59 | resolution << 52 | base << 45 | 8 ** (MAX_RESOLUTION - resolution) - 1
    )
    for level, direction in directions.items():
        cells |= _ROTATED_DIGIT[rotation, direction] << 3 * (MAX_RESOLUTION - level)
    return cells


def _position(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    base = cells >> 45 & 127
    leading_dir = np.full(len(cells), CENTRE_DIRECTION)
    offset = np.zeros(len(cells), complex)
    for level in range(get_resolution(cells).max(initial=0), 0, -1):
        direction = _DIRECTION_OF_DIGIT[cells >> 3 * (MAX_RESOLUTION - level) & 7]
        offset += _STEPS[direction] * SPACING[level]
        leading_dir = np.where(direction == CENTRE_DIRECTION, leading_dir, direction)
    face = _LEAD_FACE[base, leading_dir]
    return solid.traverse_faces(
        face,
        0j,
        _SEAT[face, base] + offset / SIXTH_ROOTS[_LEAD_TURN[base, leading_dir]],
    )


def _positions_to_cells(
    face: np.ndarray, position: np.ndarray, resolution: np.ndarray
) -> np.ndarray:
    cells = np.zeros(len(face), np.int64)
    for level in np.flatnonzero(np.bincount(resolution)):
        mask = resolution == level
        cells[mask] = _index(face[mask], position[mask], int(level))
    return cells


def get_resolution(cells: np.ndarray) -> np.ndarray:
    return cells >> 52 & 15


def is_valid_cell(values: np.ndarray) -> np.ndarray:
    """Return whether each value is a valid H3 cell index."""
    valid = (values >> 56 == 8) & (values >> 45 & 127 < 122)
    valid[valid] = (
        _positions_to_cells(*_position(values[valid]), get_resolution(values[valid]))
        == values[valid]
    )
    return valid


def points_to_cells(points: np.ndarray, resolution: np.ndarray | int) -> np.ndarray:
    """Return the cell containing each lon/lat point. NaN is treated as 0, so callers must mask those rows."""
    points = np.nan_to_num(points)
    vectors = solid.unit_vectors(np.radians(points.real), np.radians(points.imag))
    face = solid.nearest_face(vectors)
    return _positions_to_cells(
        face, solid.to_plane(face, vectors), np.broadcast_to(resolution, len(face))
    )


def cell_centres(cells: np.ndarray) -> np.ndarray:
    return solid.to_degrees(*_position(cells))


def corners(cells: np.ndarray) -> np.ndarray:
    """Return six lon/lat vertices per cell, counter-clockwise. Pentagons repeat their last vertex."""
    face, centre = _position(cells)
    vertex_offset = SPACING[get_resolution(cells)] * np.exp(1j * np.pi / 6) / np.sqrt(3)
    is_pentagon = np.abs(centre) > 2 - 1e-9
    # Unfolding the five faces around an icosahedron vertex leaves an angular gap; start just after it.
    vertex_offset[is_pentagon] *= SIXTH_ROOTS[
        nearest_direction_index(
            centre[is_pentagon] / vertex_offset[is_pentagon] * np.exp(1.1j)
        )
    ]
    vertices = centre[:, None] + vertex_offset[:, None] * SIXTH_ROOTS
    points = solid.to_degrees(
        *solid.traverse_faces(face[:, None], centre[:, None], vertices)
    ).reshape(-1, 6)
    points[is_pentagon, 5] = points[is_pentagon, 4]
    return points


def unwrap_longitudes(points: np.ndarray, reference_lon: np.ndarray) -> np.ndarray:
    """Shift longitudes by multiples of 360 to within 180 degrees of ``reference_lon``."""
    return points - 360 * np.rint((points.real - reference_lon) / 360)


def grid_disk(
    cells: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the origin row, index and grid distance of every cell within ``radius`` steps, nearest first."""
    face, centre = _position(cells)
    i, j = _lattice_disk(radius)
    order = np.argsort(_lattice_distance(i, j), kind="stable")
    spacing = SPACING[get_resolution(cells)]
    targets = centre[:, None] + spacing[:, None] * (i + j * SIXTH_ROOTS[2])[order]
    row = np.repeat(np.arange(len(cells)), len(i))
    distances = np.tile(_lattice_distance(i, j)[order], len(cells))
    disk_cells = _positions_to_cells(
        *solid.traverse_faces(face[:, None], centre[:, None], targets),
        get_resolution(cells)[row]
    )
    # Paths on either side of a pentagon can reach the same cell; deduplicate, keeping the shortest.
    keep = (np.abs(centre) + radius * np.abs(spacing) < 2 - 1e-9)[row]
    dedup_idx = np.flatnonzero(~keep)
    keep[
        dedup_idx[
            np.unique(
                np.stack([row[dedup_idx], disk_cells[dedup_idx]]),
                axis=1,
                return_index=True,
            )[1]
        ]
    ] = True
    return row[keep], disk_cells[keep], distances[keep]


def grid_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the grid distance between same-resolution cells, along the shortest straight path across faces."""
    (face_a, start), (face_b, end), spacing = (
        _position(a),
        _position(b),
        SPACING[get_resolution(a)],
    )
    distances = _lattice_distance(*_snap_to_lattice((end - start) / spacing))
    for source_face, target_face in np.unique(
        np.stack([face_a, face_b])[:, face_a != face_b], axis=1
    ).T:
        rows = np.flatnonzero((face_a == source_face) & (face_b == target_face))
        distances[rows] = np.iinfo(np.int32).max
        for rotation, translation in zip(*solid.unfoldings(source_face, target_face)):
            unfolded_end = end[rows] * rotation + translation
            reaches_target = (
                _positions_to_cells(
                    *solid.traverse_faces(source_face, start[rows], unfolded_end),
                    get_resolution(b[rows])
                )
                == b[rows]
            )
            path_length = _lattice_distance(
                *_snap_to_lattice((unfolded_end - start[rows]) / spacing[rows])
            )
            distances[rows[reaches_target]] = np.minimum(distances[rows], path_length)[
                reaches_target
            ]
    return distances
