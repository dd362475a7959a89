"""Spatial joins and filters that match footprints to rectangles or a single polygon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from parapet.functions import boxes, measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.geometry import get_bounds, meets_box, placement
from parapet.functions.measures import Measure
from parapet.functions.names import all_columns
from parapet.operators.area_join import AreaIndex
from parapet.operators.box_join import ZONE_TILE_SIZES, BoxIndex, extent_aggregates
from parapet.operators.footprints import footprints
from parapet.session import create_small_df

# Up to this size, testing a shape directly is cheaper than tiling it.
MAX_INLINE_SHAPE_BYTES = 512
MAX_INLINE_RECTANGLES = 24
_CLUSTER_GRID = 256


def zone_rectangle() -> Column:
    """Build a zone's ``rectangle`` from its four bound columns, or null if the bounds are invalid."""
    return boxes.valid_box(*map(F.col, boxes.SIDES)).alias("rectangle")


class Rectangles:
    """A table of labelled rectangles, such as cities or zones, to match rows against.

    A small table is inlined as a literal, which avoids a join and prunes the scan by each rectangle. A larger one
    is indexed for a box join, and prunes the scan by the bounding boxes of up to ``MAX_INLINE_RECTANGLES`` clusters.
    """

    def __init__(self, table: DataFrame, box: str):
        self.table, self.box = table, box
        head = (
            table.where(F.col(box).isNotNull())
            .select(box, F.to_json(F.struct("*")))
            .take(MAX_INLINE_RECTANGLES + 1)
        )
        self._index = (
            BoxIndex.build(table, box, ZONE_TILE_SIZES)
            if len(head) > MAX_INLINE_RECTANGLES
            else None
        )
        self._literal = f"[{','.join(row_json for _, row_json in head)}]"
        self.extents = (
            self._clusters()
            if self._index
            else [boxes.Box(*extent) for extent, _ in head]
        )

    def _clusters(self) -> list[boxes.Box]:
        """Cluster the rectangles, pre-aggregating on a fixed grid to limit the rows collected to the driver."""
        west, south, east, north = self._index.extent
        cell_size = max(east - west, north - south) / _CLUSTER_GRID or 1.0
        cell_key = (
            F.floor(F.col(f"{self.box}.{side}") / cell_size)
            for side in ("xmin", "ymin")
        )
        cells = (
            self._index.rows.dropna(subset=self.box)
            .groupBy(*cell_key)
            .agg(*extent_aggregates(self.box).values())
        )
        return boxes.merged(
            [boxes.Box(*row[2:]) for row in cells.collect()], MAX_INLINE_RECTANGLES
        )

    def join(self, df: DataFrame, box: str) -> DataFrame:
        """Join each row to every rectangle that its bounding box overlaps or touches."""
        if self._index:
            return self._index.join(df, box)
        match_exprs = [
            f"if(_xmin <= {east}D AND _xmax >= {west}D AND _ymin <= {north}D AND _ymax >= {south}D, {i}, -1)"
            for i, (west, south, east, north) in enumerate(self.extents)
        ]
        flat = df.selectExpr("*", *(f"{box}.{side} AS _{side}" for side in boxes.SIDES))
        matches = flat.selectExpr(
            "*", f"explode(array({', '.join(match_exprs) or -1})) AS _match"
        ).where("_match >= 0")
        rectangle = F.get(
            F.from_json(F.lit(self._literal), ArrayType(self.table.schema)), "_match"
        )
        labelled = matches.withColumn("_match", rectangle).select("*", "_match.*")
        return labelled.drop("_match", *(f"_{side}" for side in boxes.SIDES))


def index_zones(zones: DataFrame, *columns: str) -> Rectangles:
    return Rectangles(zones.select(*columns, zone_rectangle()), "rectangle")


def footprints_in_zones(
    buildings: DataFrame, zones: Rectangles, *columns: str, **extra_measures: Measure
) -> DataFrame:
    """Join each footprint to every zone whose rectangle it intersects, adding an ``is_contained`` flag.

    Only footprints that cross a zone's boundary need an exact geometry test.
    """
    candidates = prune_by_bbox(buildings, *zones.extents)
    pairs = zones.join(
        footprints(
            candidates, "geometry", *columns, box=measures.BOX, **extra_measures
        ),
        "box",
    )
    pairs = pairs.withColumn("is_contained", boxes.holds(zones.box, "box"))
    crossing_geom = F.when(~F.col("is_contained"), F.col("geometry"))
    return pairs.where(
        F.col("is_contained") | meets_box(crossing_geom, zones.box)
    ).drop("geometry", "box", zones.box)


def prune_by_bbox(buildings: DataFrame, *extents: boxes.Box) -> DataFrame:
    """Filter out rows whose stored ``bbox`` is outside all ``extents``. No-op if there is no ``bbox`` column."""
    return (
        buildings.where(boxes.may_intersect(extents))
        if "bbox" in buildings.columns
        else buildings
    )


def match_polygon(buildings: DataFrame, polygon_wkb: bytes) -> DataFrame:
    """Add ``intersects``, ``is_contained`` and ``centroid_inside``, each row's spatial relation to a WKB polygon.

    Only rows for which at least one flag is true are returned.
    """
    candidates = prune_by_bbox(buildings, get_bounds(polygon_wkb))
    if len(polygon_wkb) <= MAX_INLINE_SHAPE_BYTES:
        flagged = with_struct_fields(
            candidates, placement("geometry", F.lit(polygon_wkb))
        )
    else:
        index = AreaIndex.build(
            create_small_df(buildings.sparkSession, [(polygon_wkb,)], "geometry binary")
        )
        flagged = index.placing(
            footprints(candidates, *all_columns(buildings), box=measures.BOX)
        ).drop("box")
    return flagged.where("intersects OR centroid_inside")


def filter_intersecting(buildings: DataFrame, polygon_wkb: bytes) -> DataFrame:
    """Return the rows whose footprint intersects a WKB polygon, including its boundary."""
    return (
        match_polygon(buildings, polygon_wkb)
        .where("intersects")
        .select(*all_columns(buildings))
    )
