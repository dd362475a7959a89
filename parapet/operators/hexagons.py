"""H3 cell aggregates, heat scores, neighbourhood sums and cell coverings of shapes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions import boxes, measures
from parapet.functions.cells import cell_disk
from parapet.kernels.cover import min_edge_length
from parapet.operators.footprints import footprints

# Block width in cell edges, chosen so that one row never produces more than a few hundred cells.
BLOCK_EDGES = 32


def heat_score(count: str = "building_count", total_sqm: str = "total_sqm") -> Column:
    """Compute the urban heat proxy: building count times total footprint area in square kilometres."""
    return F.col(count) * F.col(total_sqm).cast("double") / 1_000_000


def score_cells(measured: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the building count, ``area_sqm`` statistics and heat score per group and ``h3_cell``."""
    totals = measured.groupBy(*group_columns, "h3_cell").agg(
        F.count("*").alias("building_count"),
        F.sum("area_sqm").alias("total_sqm"),
        F.avg("area_sqm").alias("avg_sqm"),
        F.max("area_sqm").alias("max_sqm"),
    )
    return totals.withColumn("heat_proxy_score", heat_score())


def cell_totals(buildings: DataFrame, resolution: int) -> DataFrame:
    """Apply ``score_cells`` to raw rows, assigning each footprint's whole area to the cell of its centroid."""
    return score_cells(
        footprints(buildings, h3_cell=measures.cell(resolution), area_sqm=measures.AREA)
    )


def cell_counts(buildings: DataFrame, resolution: int) -> DataFrame:
    """Return the ``building_count`` of each non-empty cell."""
    cells = footprints(buildings, h3_cell=measures.cell(resolution))
    return cells.groupBy("h3_cell").agg(F.count("*").alias("building_count"))


def heat_report(scored: DataFrame, *group_columns: str) -> DataFrame:
    """Round the ``score_cells`` metrics to the precision used for display and ranking."""
    return scored.select(
        *group_columns,
        "h3_cell",
        "building_count",
        F.round("total_sqm", 0).alias("total_footprint_sqm"),
        F.round("avg_sqm", 1).alias("avg_building_sqm"),
        F.round("heat_proxy_score", 2).alias("heat_proxy_score"),
    )


def heat_rank_order() -> list[Column]:
    return [F.desc_nulls_last("heat_proxy_score"), F.asc_nulls_last("h3_cell")]


def hottest_cells(
    buildings: DataFrame,
    resolution: int = 7,
    crs: str | None = "EPSG:32756",
    top_n: int = 15,
) -> DataFrame:
    """Return the ``heat_report`` of the top-scoring cells, measuring area in ``crs`` or else each footprint's own zone.

    Rows with unusable geometry are grouped under a null cell. An existing cell column at that resolution is reused.
    """
    cell_column = f"h3_r{resolution}"
    named_measures = {"area_sqm": measures.area_in_crs(crs) if crs else measures.AREA}
    if cell_column not in buildings.columns:
        named_measures[cell_column] = measures.cell(resolution)
    measured = measures.with_measures(buildings, **named_measures).withColumn(
        "h3_cell", F.col(cell_column)
    )
    return heat_report(score_cells(measured)).orderBy(*heat_rank_order()).limit(top_n)


def with_neighbours(cells: DataFrame, radius: int) -> DataFrame:
    """Explode each ``h3_cell`` to one row per ``neighbour_cell`` within ``radius`` ``grid_steps``, including itself."""
    return cells.select("*", F.inline(cell_disk("h3_cell", radius=radius)))


def neighbourhood_sums(cells: DataFrame, radius: int, **sums: str) -> DataFrame:
    """Add ``nearby_cells`` and, for each entry in ``sums``, a column's sum over the table's cells within ``radius``.

    Each cell's values are replicated to its neighbours, which needs one aggregation and no join.
    """
    is_centre = F.col("grid_steps") == 0
    centre_aggs = [
        F.max(F.when(is_centre, F.col(name))).alias(name) for name in cells.columns
    ]
    sum_aggs = [F.sum(column).alias(name) for name, column in sums.items()]
    grouped = with_neighbours(cells, radius).groupBy("neighbour_cell")
    totals = grouped.agg(
        *centre_aggs, F.count("*").cast("int").alias("nearby_cells"), *sum_aggs
    )
    return totals.where(F.col("h3_cell").isNotNull()).drop("neighbour_cell")


def cover_with_cells(
    df: DataFrame,
    key: str,
    resolution: int,
    cover_block: Callable[..., Column],
    **named_measures: measures.Measure,
) -> DataFrame:
    """Explode each ``key`` with usable geometry into one row per cell returned by ``cover_block``.

    Large shapes are first split into blocks. A single shuffle both deduplicates rows and redistributes the blocks.
    """
    block_size = BLOCK_EDGES * min_edge_length(measures.check_resolution(resolution))
    shapes = footprints(df, key, "geometry", box=measures.BOX, **named_measures)
    blocks = shapes.withColumn(
        "_across", F.ceil(boxes.longest_side("box") / block_size)
    ).drop("box")
    for axis in "_line", "_column":
        blocks = blocks.withColumn(axis, F.expr("explode(sequence(0, _across - 1))"))
    blocks = blocks.dropDuplicates([key, "geometry", "_line", "_column"])
    cells = cover_block(
        "geometry",
        "_across",
        F.expr("_line * _across + _column"),
        resolution=resolution,
    )
    return blocks.select(key, *named_measures, F.inline(cells))
