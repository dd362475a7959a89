"""Join two tables on bounding box intersection, implemented as an equi-join on grid tiles.

Each box is assigned to the finest grid level in which it spans a bounded number of tiles, and a pair
is joined at the coarser of its two levels. One table can therefore mix small and large boxes without
small ones producing too many candidates or large ones being replicated too often. A pair is kept only in
the tile containing the lower left corner of the intersection, so no deduplication is needed.

To handle skew, rows are counted per tile and hot tiles are subdivided on both sides. The joins also read
directly from their shuffles, which lets adaptive query execution split any remaining skewed partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions import boxes
from parapet.functions.boxes import Box
from parapet.operators.sizing import broadcast_limit, estimate_row_bytes
from parapet.operators.skew import join_summary
from parapet.session import checkpoint_observing

# Tile sizes in degrees. Powers of two, so that dividing by them is exact.
FOOTPRINT_TILE_SIZES = (2.0**-10, 2.0**-5, 1.0)
ZONE_TILE_SIZES = (2.0**-3, 4.0)
MAX_TILES_ACROSS = 32
# Finest-level tiles with more points or tiny boxes than this are subdivided to avoid an all-pairs comparison.
HOT_TILE_ROWS = 2_000
ROWS_PER_PIECE, MAX_CUTS = 16, 256
_TILE_SPLIT_BYTES = 40

TILE_KEY_EXPR = "xxhash64(_lane, _size, _column, _line) AS _tile"
_TILE_COLUMNS = ("_lane", "_size", "_column", "_line", "_tile")


def _explode_grids(df: DataFrame, tile_sizes: Sequence[float]) -> DataFrame:
    """Replicate each row per grid, adding the grid index ``_lane`` and the tile size ``_size``."""
    grids = ", ".join(
        f"named_struct('_lane', {i}, '_size', {size!r}D)"
        for i, size in enumerate(tile_sizes)
    )
    return df.selectExpr("*", f"inline(array({grids}))")


def _tile_index(coordinate: str) -> str:
    return f"floor(least(greatest({coordinate}, -360D), 360D) / _size)"


def _pack_tile_key(tile_x: str, tile_y: str) -> str:
    return f"shiftleft({tile_x}, 32) + {tile_y}"


def explode_tiles(df: DataFrame, box: str, explode_when: str = "true") -> DataFrame:
    """Replicate each row for every ``_tile`` of its grid that its box intersects.

    Rows where ``explode_when`` is false get only the tile containing their lower left corner.
    """
    for name, axis in ("_column", "x"), ("_line", "y"):
        first = _tile_index(f"{box}.{axis}min")
        last = _tile_index(f"if({explode_when}, {box}.{axis}max, {box}.{axis}min)")
        df = df.selectExpr("*", f"explode(sequence({first}, {last})) AS {name}")
    return df.selectExpr("*", TILE_KEY_EXPR)


class _Cuts(NamedTuple):
    """Hot tiles of the finest grid: each tile key (``_address``) with its split factor per axis (``_cuts``)."""

    table: DataFrame
    tiles: int
    most: int

    def united(self, other: "_Cuts") -> "_Cuts":
        table = (
            self.table.union(other.table)
            .groupBy("_address")
            .agg(F.max("_cuts").alias("_cuts"))
        )
        return (
            self
            if other is self
            else _Cuts(table, self.tiles + other.tiles, max(self.most, other.most))
        )


def _subdivide(
    tiled: DataFrame, box: str, tile_size: float, splits: _Cuts
) -> DataFrame:
    """Replace each tile of ``tile_size`` listed in ``splits`` with subtiles, using its split factor on both axes."""
    tile_key = f"if(_size = {tile_size}D, {_pack_tile_key('_column', '_line')}, NULL) AS _address"
    hot_tiles = splits.table.hint(
        "broadcast"
        if splits.tiles * _TILE_SPLIT_BYTES <= broadcast_limit(tiled.sparkSession)
        else "merge"
    )
    subtiles = join_summary(
        tiled.drop("_tile").selectExpr("*", tile_key), hot_tiles, ["_address"], "left"
    )
    subtiles = subtiles.drop("_address").withColumn("_cuts", F.expr("nvl(_cuts, 1)"))
    subtiles = subtiles.withColumn("_size", F.expr("_size / _cuts"))
    for name, axis in ("_column", "x"), ("_line", "y"):
        first = f"greatest({_tile_index(f'{box}.{axis}min')}, {name} * _cuts)"
        last = f"least({_tile_index(f'{box}.{axis}max')}, ({name} + 1) * _cuts - 1)"
        subtiles = subtiles.withColumn(
            name, F.expr(f"explode(sequence({first}, {last}))")
        )
    return subtiles.drop("_cuts").selectExpr("*", TILE_KEY_EXPR)


def join_tiles(
    left: DataFrame, left_box: str, right: DataFrame, right_box: str
) -> DataFrame:
    """Join two tiled tables, returning each pair of intersecting boxes once."""
    corner = ", ".join(
        _tile_index(f"greatest({left_box}.{axis}min, {right_box}.{axis}min)")
        for axis in "xy"
    )
    same_tile = F.expr(
        f"_tile = _right_tile AND _tile = xxhash64(_lane, _size, {corner})"
    )
    right = right.withColumnRenamed("_tile", "_right_tile").drop(*_TILE_COLUMNS)
    return left.join(right, boxes.intersects(left_box, right_box) & same_tile).drop(
        *_TILE_COLUMNS, "_right_tile"
    )


def extent_aggregates(box: str) -> dict[str, Column]:
    return {
        side: (F.min if side.endswith("min") else F.max)(f"{box}.{side}")
        for side in boxes.SIDES
    }


def observed_extent(metrics: dict) -> Box:
    return Box(*(metrics[side] or 0.0 for side in boxes.SIDES))


def _grid_level(box: str, tile_sizes: Sequence[float]) -> Column:
    longest_side = boxes.longest_side(box)
    return sum(
        (
            (longest_side > MAX_TILES_ACROSS * size).cast("int")
            for size in tile_sizes[:-1]
        ),
        F.lit(0),
    )


def _find_hot_tiles(small_boxes: DataFrame, box: str, tile_size: float) -> _Cuts | None:
    """Find tiles containing the lower left corners of more than ``HOT_TILE_ROWS`` small boxes, if any."""
    tile_key = F.expr(
        _pack_tile_key(*(f"floor({box}.{axis}min / {tile_size}D)" for axis in "xy"))
    ).alias("_address")
    hot_tiles = (
        small_boxes.groupBy(tile_key).count().where(F.col("count") > HOT_TILE_ROWS)
    )
    split_factor = f"int(least(pow(2, ceil(log(4, count / {ROWS_PER_PIECE}))), {MAX_CUTS})) AS _cuts"
    table, metrics = checkpoint_observing(
        hot_tiles.selectExpr("_address", split_factor),
        tiles=F.count("*"),
        most=F.max("_cuts"),
    )
    return _Cuts(table, **metrics) if metrics["tiles"] else None


class _JoinGrid(NamedTuple):
    """The box levels from each side that are joined on the grid at ``level``."""

    level: int
    left: list[int]
    right: list[int]


@dataclass(frozen=True)
class BoxIndex:
    """One side of a box join, checkpointed with a size estimate for each grid level.

    Index the side that is likely to be smaller. If it fits the session's broadcast limit, it is
    broadcast and the other side avoids a shuffle; otherwise both sides are shuffled by tile.
    """

    rows: DataFrame
    box: str
    grids: Sequence[float]
    level_bytes: dict[
        int, float
    ]  # Estimated size after tiling, for each non-empty grid level.
    extent: Box
    longest_side: float
    cuts: _Cuts | None

    @classmethod
    def build(
        cls,
        df: DataFrame,
        box: str = "box",
        grids: Sequence[float] = FOOTPRINT_TILE_SIZES,
    ) -> "BoxIndex":
        """Checkpoint and index ``df``. Rows with a null box stay in ``rows`` but never match."""
        box_level = _grid_level(box, grids)
        row_bytes = estimate_row_bytes(df)
        size_aggs = {}
        for level, tile_size in enumerate(grids):
            spans = (
                f"(abs(floor({box}.{axis}max / {tile_size}D) - floor({box}.{axis}min / {tile_size}D)) + 1)"
                for axis in "xy"
            )
            size_aggs[f"level_{level}"] = F.sum(
                F.when(box_level == level, row_bytes * F.expr(" * ".join(spans)))
            )
        is_small = boxes.longest_side(box) < grids[0] / 16
        box_aggs = {
            "small": F.count_if(is_small),
            "longest": F.max(boxes.longest_side(box)),
        }
        rows, metrics = checkpoint_observing(
            df, **size_aggs, **box_aggs, **extent_aggregates(box)
        )
        level_bytes = {
            level: metrics[name]
            for level, name in enumerate(size_aggs)
            if metrics[name]
        }
        splits = (
            _find_hot_tiles(rows.where(is_small), box, grids[0])
            if metrics["small"] > HOT_TILE_ROWS
            else None
        )
        return cls(
            rows,
            box,
            grids,
            level_bytes or {0: 0},
            observed_extent(metrics),
            metrics["longest"] or 0,
            splits,
        )

    def with_suffix(self, suffix: str) -> "BoxIndex":
        """Return this index with ``suffix`` appended to every column name, for self-joins."""
        rows = self.rows.toDF(*(name + suffix for name in self.rows.columns))
        return replace(self, rows=rows, box=self.box + suffix)

    def join(self, other: DataFrame, box: str = "box") -> DataFrame:
        """Join on boxes that overlap or touch, keeping all columns. The tables must not share column names."""
        if other.isStreaming or sum(self.level_bytes.values()) <= broadcast_limit(
            other.sparkSession
        ):
            unknown_sizes = dict.fromkeys(range(len(self.grids)), float("inf"))
            return self.join_index(
                replace(self, rows=other, box=box, level_bytes=unknown_sizes)
            )
        return self.join_index(BoxIndex.build(other, box, self.grids))

    def join_index(self, other: "BoxIndex") -> DataFrame:
        """Like ``join``, for a side that is already indexed."""
        join_grids = [
            _JoinGrid(level, [level], [k for k in other.level_bytes if k <= level])
            for level in self.level_bytes
        ]
        join_grids += [
            _JoinGrid(level, [k for k in self.level_bytes if k < level], [level])
            for level in other.level_bytes
        ]
        splits = (
            self.cuts.united(other.cuts)
            if self.cuts and other.cuts
            else self.cuts or other.cuts
        )
        left, right = (replace(side, cuts=splits) for side in (self, other))

        # Broadcast a few oversized boxes separately to avoid shuffling the other side on a coarse grid.
        max_bytes = broadcast_limit(self.rows.sparkSession)
        grids_by_hints = {}
        for grid in (grid for grid in join_grids if grid.left and grid.right):
            if left._bytes_in_lane(grid.level, grid.left) <= max_bytes:
                hints = "broadcast", None
            elif right._bytes_in_lane(grid.level, grid.right) <= max_bytes:
                hints = None, "broadcast"
            else:
                hints = "merge", None
            grids_by_hints.setdefault(hints, []).append(grid)

        joins = []
        for (left_hint, right_hint), group in grids_by_hints.items():
            levels, left_levels, right_levels = zip(*group)
            tiled = left._tiled(levels, left_levels, left_hint), right._tiled(
                levels, right_levels, right_hint
            )
            joins.append(join_tiles(tiled[0], left.box, tiled[1], right.box))
        return reduce(DataFrame.unionByName, joins)

    def _bytes_in_lane(self, level: int, box_levels: list[int]) -> float:
        """Return an upper bound on the tiled size, assuming every box lies in the most subdivided tile."""
        split_factor = self.cuts.most if self.cuts and level == 0 else 1
        subtiles_per_axis = min(
            math.ceil(self.longest_side / self.grids[0] * split_factor) + 1,
            split_factor,
        )
        return subtiles_per_axis**2 * sum(
            self.level_bytes[box_level] for box_level in box_levels
        )

    def _tiled(
        self, levels: Sequence[int], box_levels: Sequence[list[int]], hint: str | None
    ) -> DataFrame:
        level_keys = [
            i * len(self.grids) + level
            for i, group in enumerate(box_levels)
            for level in group
        ]
        exploded = _explode_grids(self.rows, [self.grids[level] for level in levels])
        exploded = exploded.where(
            (F.col("_lane") * len(self.grids) + _grid_level(self.box, self.grids)).isin(
                level_keys
            )
        )
        tiled = explode_tiles(exploded, self.box)
        if self.cuts:
            tiled = _subdivide(tiled, self.box, self.grids[0], self.cuts)
        return tiled.hint(hint) if hint else tiled
