"""Distance transform on H3 cells: the grid distance from each cell in a set to the nearest cell outside it."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.functions.cells import cell_disk
from parapet.functions.names import quoted
from parapet.kernels.hexgrid import MAX_RESOLUTION
from parapet.session import checkpoint_observing

# A block contains the cells that share an ancestor this many levels up: at most 7 ** 5, or 16,807.
BLOCK_LEVELS = 5
_UNKNOWN_DEPTH = 1 << 30


def _compute_block_depths(block: pa.Table) -> pa.Table:
    """Compute the minimum depth of each cell a block owns, given the depths of the adjacent halo cells."""
    block = block.sort_by("h3_cell")
    cells = block["h3_cell"].to_numpy()
    owned = np.flatnonzero(block["_is_own"].to_numpy())
    adjacency = block["_around"].take(owned).combine_chunks()
    neighbours = adjacency.flatten().to_numpy()
    offsets = adjacency.offsets.to_numpy()[:-1]
    neighbour_indices = np.where(
        np.isin(neighbours, cells), np.searchsorted(cells, neighbours), -1
    )
    depth = np.append(
        block["depth"].to_numpy(), np.int32(0)
    )  # Trailing sentinel for all cells outside the set.
    previous_depth = depth[owned]
    while (
        (new_depth := np.minimum.reduceat(depth[neighbour_indices], offsets) + 1)
        < depth[owned]
    ).any():
        depth[owned] = np.minimum(depth[owned], new_depth)
    result = block.drop_columns(["depth", "_changed", "_block", "_is_own"]).take(owned)
    return result.append_column("depth", [depth[owned]]).append_column(
        "_changed", [depth[owned] < previous_depth]
    )


def with_depth(
    cells: DataFrame, resolution: int, block_levels: int = BLOCK_LEVELS
) -> DataFrame:
    """Add ``depth`` to a table with one row per ``h3_cell``. Cells with a neighbour outside the set have depth 1.

    Each iteration solves whole blocks of bounded size and propagates their boundary depths, until convergence.
    The number of iterations therefore scales with the depth in blocks rather than in cells.
    """
    shift = 3 * (MAX_RESOLUTION - max(resolution - block_levels, 0))
    neighbours = cell_disk("h3_cell", radius=1).neighbour_cell
    state = cells.withColumns(
        {"_around": neighbours, "depth": F.lit(_UNKNOWN_DEPTH), "_changed": F.lit(True)}
    )
    schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in state.dtypes)
    while True:
        exploded = state.selectExpr(
            "*",
            f"explode(array_distinct(transform(_around, cell -> cell >> {shift}))) AS _block",
        )
        blocks = exploded.selectExpr(
            "*", f"_block = shiftright(h3_cell, {shift}) AS _is_own"
        ).groupBy("_block")
        updated = blocks.applyInArrow(_compute_block_depths, schema)
        state, metrics = checkpoint_observing(updated, changed=F.count_if("_changed"))
        if not metrics["changed"]:
            return state.drop("_around", "_changed")
