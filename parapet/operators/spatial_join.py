"""Spatial joins between two large layers: a bounding-box join finds candidates, then an exact test refines them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions import boxes, measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.geometry import intersection_over_union, point_position, relation
from parapet.functions.names import all_columns
from parapet.operators.box_join import BoxIndex
from parapet.operators.footprints import footprints

PREDICATES = ("intersects", "contains", "within")
JOIN_KINDS = ("inner", "left", "left_semi", "left_anti")


def spatial_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    predicate: str = "intersects",
    how: str = "inner",
) -> DataFrame:
    """Join two polygon layers where the left ``geometry`` 'intersects', 'contains' or is 'within' the right one.

    ``key`` must be unique on the left, and the other column names must differ. ``how`` is 'inner', 'left',
    'left_semi' or 'left_anti'. Matched pairs keep the left geometry and gain ``interiors_meet``, ``contains`` and
    ``within``. Unusable geometries never match. Put the smaller layer on the left.
    """
    if predicate not in PREDICATES or how not in JOIN_KINDS:
        raise ValueError(
            f"The predicate must be one of {PREDICATES}, and the kind of join one of {JOIN_KINDS}"
        )
    index = BoxIndex.build(measures.with_measures(left, _box=measures.BOX), "_box")
    probes = footprints(
        right,
        *all_columns(right, "geometry"),
        F.col("geometry").alias("_other"),
        _reach=measures.BOX,
    )
    pairs = with_struct_fields(
        index.join(probes, "_reach"), relation("geometry", "_other")
    ).where(predicate)
    pairs = pairs.drop("_box", "_other", "_reach", "intersects")
    left_rows = index.rows.drop("_box")
    if how == "inner":
        return pairs
    matches = (
        pairs.drop(*left_rows.drop(key).columns)
        if how == "left"
        else pairs.select(key).distinct()
    )
    return left_rows.join(matches, key, how)


def intersecting_pairs(candidates: DataFrame, a: str, b: str) -> DataFrame:
    """Keep rows whose geometries ``a`` and ``b`` intersect, adding ``interiors_meet``, ``contains`` and ``within``."""
    return (
        with_struct_fields(candidates, relation(a, b))
        .where("intersects")
        .drop("intersects")
    )


def similar_pairs(
    candidates: DataFrame,
    a: str,
    b: str,
    min_ratio: float,
    ratio: Callable[..., Column] = intersection_over_union,
) -> DataFrame:
    """Add ``overlap_ratio`` (``ratio`` rounded to six decimals) and keep rows where it is at least ``min_ratio``."""
    overlap_ratio = F.round(ratio(a, b), 6).alias("overlap_ratio")
    return with_struct_fields(candidates, F.struct(overlap_ratio)).where(
        F.col("overlap_ratio") >= min_ratio
    )


def points_on_shapes(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """Join each point (``lon``, ``lat``) to every shape (``geometry``, ``box``) that it intersects.

    ``is_inside`` is false for a point on the boundary.
    """
    index = BoxIndex.build(
        points.where(boxes.is_valid_lon_lat()).withColumn("_point", boxes.point_box()),
        "_point",
    )
    pairs = with_struct_fields(
        index.join(shapes), point_position("geometry", "lon", "lat")
    )
    return pairs.where("is_inside OR on_boundary").drop("_point", "on_boundary")
