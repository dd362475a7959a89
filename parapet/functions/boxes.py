"""Lon/lat bounding boxes, stored in tables as a struct of ``xmin``, ``ymin``, ``xmax`` and ``ymax``."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SIDES = ("xmin", "ymin", "xmax", "ymax")
BOX_TYPE = "struct<xmin:double,ymin:double,xmax:double,ymax:double>"

_NUMBER_PATTERN = r"\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*"


class Box(NamedTuple):
    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @property
    def corners(self) -> list[tuple[float, float]]:
        return [
            (self.xmin, self.ymin),
            (self.xmin, self.ymax),
            (self.xmax, self.ymax),
            (self.xmax, self.ymin),
        ]


def box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    return F.struct(
        *(value.alias(side) for value, side in zip((xmin, ymin, xmax, ymax), SIDES))
    )


def point_box(lon: str = "lon", lat: str = "lat") -> Column:
    return box(F.col(lon), F.col(lat), F.col(lon), F.col(lat))


def valid_box(xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """Return a box, or null if it has a missing bound or is degenerate, inverted or out of lon/lat range."""
    is_valid = (
        (xmin >= -180)
        & (xmin < xmax)
        & (xmax <= 180)
        & (ymin >= -90)
        & (ymin < ymax)
        & (ymax <= 90)
    )
    return F.when(is_valid, box(xmin, ymin, xmax, ymax))


def parse_extent(extent_col: str) -> Column:
    """Parse an 'xmin,ymin,xmax,ymax' string into a box, or return null if it is invalid."""
    bounds = (
        F.split_part(extent_col, F.lit(","), F.lit(i)).try_cast("double")
        for i in (1, 2, 3, 4)
    )
    return F.when(
        F.col(extent_col).rlike(f"^{_NUMBER_PATTERN}(,{_NUMBER_PATTERN}){{3}}$"),
        valid_box(*bounds),
    )


def is_valid_lon_lat(lon: str = "lon", lat: str = "lat") -> Column:
    return F.col(lon).between(-180, 180) & F.col(lat).between(-90, 90)


def has_finite_bounds(box_col: str) -> Column:
    """Check whether all four bounds of a box are finite."""
    return F.expr(
        " AND ".join(
            f"(abs({box_col}.{side}) < double('inf')) IS TRUE" for side in SIDES
        )
    )


def intersects(a: str, b: str) -> Column:
    """Check whether two boxes overlap or touch."""
    return F.expr(
        " AND ".join(
            f"{a}.{v}min <= {b}.{v}max AND {b}.{v}min <= {a}.{v}max" for v in "xy"
        )
    )


def holds(outer: str, inner: str) -> Column:
    """Check whether the ``outer`` box covers the ``inner`` box, boundary included."""
    return F.expr(
        " AND ".join(
            f"{outer}.{v}min <= {inner}.{v}min AND {inner}.{v}max <= {outer}.{v}max"
            for v in "xy"
        )
    )


def longest_side(box_col: str) -> Column:
    return F.expr(
        f"greatest(abs({box_col}.xmax - {box_col}.xmin), abs({box_col}.ymax - {box_col}.ymin))"
    )


def may_intersect(extents: Sequence[Box], box_col: str = "bbox") -> Column:
    """Return a prefilter that is false only if the stored box proves a row is outside all ``extents``.

    It uses only simple comparisons, so Parquet can prune row groups before any geometry is read.
    """
    literals = [[f"{bound}D" for bound in extent] for extent in extents]
    return F.expr(may_intersect_sql([f"{box_col}.{side}" for side in SIDES], literals))


def may_intersect_sql(bounds: Sequence[str], extents: Sequence[Sequence[str]]) -> str:
    """Build the ``may_intersect`` predicate as a SQL string, with bounds given as SQL expressions."""
    xmin, ymin, xmax, ymax = bounds
    overlap_conditions = [
        f"{xmin} <= {east} AND {xmax} >= {west} AND {ymin} <= {north} AND {ymax} >= {south}"
        for west, south, east, north in extents
    ]
    missing_conditions = [
        f"{side} IS NULL OR {side} >= double('inf') OR {side} <= double('-inf')"
        for side in bounds
    ]
    return " OR ".join(overlap_conditions + missing_conditions)


def merged(extents: Sequence[Box], count: int) -> list[Box]:
    """Merge ``extents`` into at most ``count`` covering boxes, greedily picking the split that saves the most area."""

    def cumulative_areas(group: np.ndarray) -> np.ndarray:
        return np.prod(
            np.maximum.accumulate(group[:, 2:]) - np.minimum.accumulate(group[:, :2]),
            axis=1,
        )

    def find_best_split(group: np.ndarray) -> tuple[float, list[np.ndarray]]:
        best = 0.0, [group]
        for axis in range(2 * (len(group) > 1)):
            sorted_boxes = group[np.argsort(group[:, axis] + group[:, axis + 2])]
            prefix_areas = cumulative_areas(sorted_boxes)
            suffix_areas = cumulative_areas(sorted_boxes[::-1])[::-1]
            if (
                area_saved := prefix_areas[-1] - prefix_areas[:-1] - suffix_areas[1:]
            ).max() > best[0]:
                best = area_saved.max(), np.split(
                    sorted_boxes, [area_saved.argmax() + 1]
                )
        return best

    groups = [np.array(extents)] if extents else []
    for _ in range((count - 1) * len(groups)):
        splits = [find_best_split(group) for group in groups]
        best_idx = np.argmax([area_saved for area_saved, _ in splits])
        groups[best_idx : best_idx + 1] = splits[best_idx][1]
    return [
        Box(*group[:, :2].min(axis=0).tolist(), *group[:, 2:].max(axis=0).tolist())
        for group in groups
    ]
