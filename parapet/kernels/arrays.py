"""Indexing helpers for ragged arrays, which store variable-length rows in one flat array."""

from collections.abc import Iterator

import numpy as np

CHUNK_ITEMS = 500_000


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each item's run index and position within that run."""
    run_idx = np.repeat(np.arange(len(counts)), counts)
    return run_idx, np.arange(len(run_idx)) - offsets(counts)[run_idx]


def chunk_runs(counts: np.ndarray) -> Iterator[np.ndarray]:
    """Split the runs into chunks of about ``CHUNK_ITEMS`` items to limit memory usage per task."""
    split_indices = np.flatnonzero(np.diff(offsets(counts)[:-1] // CHUNK_ITEMS)) + 1
    return iter(np.split(np.arange(len(counts)), split_indices))


def sum_by(group_ids: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    if np.iscomplexobj(values):
        return sum_by(group_ids, values.real, size) + 1j * sum_by(
            group_ids, values.imag, size
        )
    return np.bincount(group_ids, values, size).astype(float, copy=False)


def indices_to_mask(rows: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask that is true at the given row indices."""
    return np.bincount(rows, minlength=size) > 0


def smallest_connected(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each of ``size`` nodes with the smallest node in its connected component, given edges ``src``-``dst``."""
    parent = np.arange(size)
    while (unmerged := parent[src] != parent[dst]).any():
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
    return parent
