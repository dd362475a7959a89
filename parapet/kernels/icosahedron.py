"""Geometry of the twenty icosahedron faces underlying the H3 grid.

A position is a face and a complex number in that face's gnomonic plane, in units of the distance
between two adjacent resolution-0 cells. Each face is a triangle with inradius 1 centred on the origin.
"""

from functools import cache

import numpy as np

# The H3 standard's orientation, in radians: latitude and longitude of each face's centre, and the
# azimuth of its first axis.
FACES = np.array(
    [
        (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
        (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
        (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
        (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
        (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
        (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
        (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
        (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
        (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
        (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
        (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
        (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
        (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
        (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
        (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
        (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
        (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
        (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
        (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
        (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
    ]
)
INRADIUS = (3 - np.sqrt(5)) / 2

SIXTH_ROOTS = np.exp(1j * np.pi / 3 * np.arange(6))
_EDGE_MIDPOINTS = SIXTH_ROOTS[1::2]
# Upper bound on the face edges crossed by a shortest path between two cells, even antipodal ones.
_MAX_CHAIN_LENGTH = 8


def unit_vectors(lon: np.ndarray, lat: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
    )


def nearest_direction_index(direction: np.ndarray) -> np.ndarray:
    """Round each direction to a multiple of 60 degrees and return its index into ``SIXTH_ROOTS``."""
    return np.rint(np.angle(direction) * 3 / np.pi).astype(int) % 6


def _build_face_frames() -> tuple[np.ndarray, np.ndarray]:
    lat, lon, azimuth = FACES.T
    centre = unit_vectors(lon, lat)
    north = unit_vectors(lon, lat + np.pi / 2)
    first_axis = np.cos(azimuth)[:, None] * north + np.sin(azimuth)[:, None] * np.cross(
        north, centre
    )
    return centre, first_axis + 1j * np.cross(centre, first_axis)


CENTRES, _AXES = _build_face_frames()


def nearest_face(vectors: np.ndarray) -> np.ndarray:
    return (vectors @ CENTRES.T).argmax(axis=1)


def to_plane(face: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    normal_component = np.einsum("...k,...k", vectors, CENTRES[face])
    return np.einsum("...k,...k", vectors, _AXES[face]) / (normal_component * INRADIUS)


def to_sphere(face: np.ndarray, position: np.ndarray) -> np.ndarray:
    vectors = (
        CENTRES[face] + INRADIUS * (np.conj(position)[..., None] * _AXES[face]).real
    )
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def to_degrees(face: np.ndarray, position: np.ndarray) -> np.ndarray:
    x, y, z = to_sphere(face, position).T
    return np.degrees(np.arctan2(y, x)) + 1j * np.degrees(np.arctan2(z, np.hypot(x, y)))


def _build_face_adjacency() -> tuple[np.ndarray, np.ndarray]:
    """Return the adjacent face and the rotation into its plane, for each face and edge."""
    face = np.arange(20)[:, None]
    neighbours = nearest_face(
        to_sphere(face, 2 * _EDGE_MIDPOINTS).reshape(-1, 3)
    ).reshape(20, 3)
    return (
        neighbours,
        SIXTH_ROOTS[
            nearest_direction_index(
                -to_plane(neighbours, to_sphere(face, _EDGE_MIDPOINTS))
                / _EDGE_MIDPOINTS
            )
        ],
    )


BEYOND, HINGE_TURN = _build_face_adjacency()


def traverse_faces(
    face: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Trace straight lines from ``start`` to ``end`` across face edges and return the final faces and positions."""
    face, start, end = (
        values.flatten() for values in np.broadcast_arrays(face, start, end)
    )
    rows = np.arange(len(face))
    while len(rows):
        end_proj = (end[rows, None] * np.conj(_EDGE_MIDPOINTS)).real
        exits_face = end_proj.max(axis=1) > 1 + 1e-12
        rows = rows[exits_face]
        end_proj = end_proj[exits_face]
        start_proj = (start[rows, None] * np.conj(_EDGE_MIDPOINTS)).real
        exit_edge = np.where(
            end_proj > 1 + 1e-12,
            (1 - start_proj) / np.maximum(end_proj - start_proj, 1e-15),
            np.inf,
        ).argmin(axis=1)
        for position in start, end:
            position[rows] = (
                position[rows] - 2 * _EDGE_MIDPOINTS[exit_edge]
            ) * HINGE_TURN[face[rows], exit_edge]
        face[rows] = BEYOND[face[rows], exit_edge]
    return face, end


@cache
def unfoldings(home: int, other: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rotations and translations that unfold face ``other`` into the plane of ``home``, one per face chain."""
    transforms, stack = [], [((home,), 1 + 0j, 0j)]
    while stack:
        chain, rotation, translation = stack.pop()
        if chain[-1] == other:
            transforms.append((rotation, translation))
        elif len(chain) <= _MAX_CHAIN_LENGTH:
            for neighbour, edge_rotation, midpoint in zip(
                BEYOND[chain[-1]], HINGE_TURN[chain[-1]], _EDGE_MIDPOINTS
            ):
                if neighbour not in chain:
                    stack.append(
                        (
                            (*chain, neighbour),
                            rotation / edge_rotation,
                            translation + 2 * midpoint * rotation,
                        )
                    )
    return tuple(np.array(transforms).T)
