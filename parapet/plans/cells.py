"""H3 indexing and aggregation of buildings and points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.cities.config import parse_city_extents, city_footprints
from parapet.functions import boxes, measures
from parapet.functions.cells import (
    cell_area,
    cell_corners,
    cell_fractions,
    cell_to_string,
    cells_touching,
    grid_steps,
    point_cell,
)
from parapet.functions.measures import with_measures
from parapet.functions.values import finite_or_null, normalise_text
from parapet.operators.depth import with_depth
from parapet.operators.footprints import (
    CELL_MEASURES,
    CELL_RESOLUTIONS,
    distinct_footprints,
    footprints,
)
from parapet.operators.hexagons import (
    cell_counts,
    cell_totals,
    cover_with_cells,
    neighbourhood_sums,
    with_neighbours,
)
from parapet.operators.ranking import most_frequent
from parapet.operators.zones import Rectangles, prune_by_bbox, zone_rectangle
from parapet.sources.tables import read_table


def place_cell_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index places by H3 cell, the join key for per-cell building data."""
    cell_columns = {
        name: point_cell("lon", "lat", resolution=resolution)
        for name, resolution in CELL_RESOLUTIONS.items()
    }
    indexed = read_table(spark, data_dir, "places").withColumns(cell_columns)
    return indexed.select(
        "place_id", *cell_columns, cell_to_string("h3_r9").alias("h3_r9_text")
    )


def cell_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per H3 cell at resolutions 7, 8 and 9. Rows with unusable geometry are grouped under a null cell."""
    base_counts = (
        with_measures(read_table(spark, data_dir, "buildings"), **CELL_MEASURES)
        .groupBy(*CELL_MEASURES)
        .count()
    )
    stack_args = ", ".join(
        f"{resolution}, {name}" for name, resolution in CELL_RESOLUTIONS.items()
    )
    stacked = base_counts.selectExpr(
        f"stack({len(CELL_RESOLUTIONS)}, {stack_args}) AS (resolution, h3_cell)",
        "count",
    )
    return stacked.groupBy("resolution", "h3_cell").agg(
        F.sum("count").alias("building_count")
    )


def cell_footprint_stats(
    spark: SparkSession, data_dir: str, resolution: int = 7
) -> DataFrame:
    """Compute the building count and the total, mean and maximum footprint area per H3 cell."""
    return cell_totals(read_table(spark, data_dir, "buildings"), resolution).selectExpr(
        "h3_cell",
        "building_count",
        "total_sqm AS total_footprint_sqm",
        "avg_sqm AS avg_building_sqm",
        "max_sqm AS max_building_sqm",
    )


def cell_class_mix(
    spark: SparkSession, data_dir: str, resolution: int = 8
) -> DataFrame:
    """Compute the most frequent building class, its share and the class entropy per H3 cell."""
    buildings = read_table(spark, data_dir, "buildings")
    indexed = distinct_footprints(
        buildings,
        normalise_text("class").alias("class"),
        h3_cell=measures.cell(resolution),
    )
    count = F.when(F.col("class").isNotNull(), F.col("count"))
    grouped = indexed.groupBy("h3_cell", "class").count().groupBy("h3_cell")
    # With n = sum(count), the entropy is ln(n) - sum(count * ln(count)) / n, which avoids a second pass.
    entropy = (
        F.sum(count) * F.log(F.sum(count)) - F.sum(count * F.log(count))
    ) / F.sum(count)
    return grouped.agg(
        F.sum("count").alias("building_count"),
        F.zeroifnull(F.sum(count)).alias("classified_count"),
        most_frequent("class", "count").alias("main_class"),
        (F.max(count) / F.sum(count)).alias("main_share"),
        entropy.alias("entropy"),
    )


def cell_kring(
    spark: SparkSession, data_dir: str, resolution: int = 9, radius: int = 2
) -> DataFrame:
    """Expand each occupied H3 cell into its k-ring neighbours."""
    return with_neighbours(
        cell_counts(read_table(spark, data_dir, "buildings"), resolution).select(
            "h3_cell"
        ),
        radius,
    )


def cell_boundary(spark: SparkSession, data_dir: str, resolution: int = 8) -> DataFrame:
    """Return the boundary vertices of each occupied H3 cell, for maps and spatial filters."""
    cells = cell_counts(read_table(spark, data_dir, "buildings"), resolution)
    vertices = cells.select("h3_cell", F.posexplode(cell_corners("h3_cell")))
    return vertices.select("h3_cell", (F.col("pos") + 1).alias("corner_no"), "col.*")


def cell_neighbourhood(
    spark: SparkSession, data_dir: str, resolution: int = 9, radius: int = 2
) -> DataFrame:
    """Smooth building count and footprint area by summing over each H3 cell's k-ring."""
    cells = cell_totals(read_table(spark, data_dir, "buildings"), resolution)
    kring_totals = neighbourhood_sums(
        cells, radius, nearby_buildings="building_count", nearby_sqm="total_sqm"
    )
    return kring_totals.select(
        "h3_cell", "building_count", "nearby_cells", "nearby_buildings", "nearby_sqm"
    )


def builtup_depth(spark: SparkSession, data_dir: str, resolution: int = 9) -> DataFrame:
    """Compute each occupied H3 cell's distance to open land, a source of cooling air."""
    return with_depth(
        cell_counts(read_table(spark, data_dir, "buildings"), resolution), resolution
    )


def footprint_cell_cover(
    spark: SparkSession, data_dir: str, resolution: int = 9
) -> DataFrame:
    """List all H3 cells that each footprint intersects."""
    return cover_with_cells(
        read_table(spark, data_dir, "buildings"), "id", resolution, cells_touching
    )


def cell_built_cover(
    spark: SparkSession, data_dir: str, resolution: int = 9
) -> DataFrame:
    """Compute building coverage per H3 cell, apportioning each footprint's area across the cells it intersects."""
    buildings = read_table(spark, data_dir, "buildings")
    intersections = cover_with_cells(
        buildings, "id", resolution, cell_fractions, area_sqm=measures.AREA
    )
    cells = intersections.groupBy("h3_cell").agg(
        F.sum(F.col("area_sqm") * F.col("fraction")).alias("built_sqm")
    )
    return cells.where("built_sqm >= 1").withColumn(
        "cover_ratio", F.try_divide("built_sqm", cell_area("h3_cell"))
    )


def _cbd_origins(spark: SparkSession, data_dir: str, resolution: int) -> DataFrame:
    cbds = read_table(spark, data_dir, "zones").where(
        (F.col("kind") == "cbd") & zone_rectangle().isNotNull()
    )
    centre_cell = point_cell(
        F.expr("(xmin + xmax) / 2"), F.expr("(ymin + ymax) / 2"), resolution=resolution
    )
    return cbds.select("zone_id", "city", centre_cell.alias("origin"))


def cbd_cell_distance(
    spark: SparkSession, data_dir: str, resolution: int = 8
) -> DataFrame:
    """Compute the H3 grid distance from each building to its city's central business district."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    origins = _cbd_origins(spark, data_dir, resolution).join(extents, "city")
    city_buildings = city_footprints(
        read_table(spark, data_dir, "buildings"),
        origins,
        h3_cell=measures.cell(resolution),
    )
    deduplicated = city_buildings.select(
        "zone_id", "id", "h3_cell", "origin"
    ).dropDuplicates(["zone_id", "id"])
    return deduplicated.withColumn(
        "grid_steps", grid_steps("origin", "h3_cell").cast("int")
    ).drop("origin")


def _ring_extents(ring_cells: DataFrame) -> list[boxes.Box]:
    """Return the bounding box of each zone's cells, padded to allow for curved cell edges.

    Zones whose cells cross the antimeridian fall back to the global extent.
    """
    zone_vertices = ring_cells.select(
        "zone_id", F.inline(cell_corners("neighbour_cell"))
    ).groupBy("zone_id")
    west = F.min("lon")
    south = F.min("lat")
    east = F.max("lon")
    north = F.max("lat")
    pad = (east - west + north - south) / 20
    padded_box = boxes.box(west - pad, south - pad, east + pad, north + pad)
    global_bounds = (-180.0, -90.0, 180.0, 90.0)
    extent = F.when(east - west < 180, padded_box).otherwise(
        boxes.box(*map(F.lit, global_bounds))
    )
    return Rectangles(zone_vertices.agg(extent.alias("extent")), "extent").extents


def cbd_density_gradient(
    spark: SparkSession, data_dir: str, resolution: int = 8, rings: int = 30
) -> DataFrame:
    """Compute building density and mean height per H3 ring around each central business district."""
    ring_cells = with_neighbours(
        _cbd_origins(spark, data_dir, resolution).withColumnRenamed(
            "origin", "h3_cell"
        ),
        rings,
    )
    buildings = prune_by_bbox(
        read_table(spark, data_dir, "buildings"), *_ring_extents(ring_cells)
    )
    measured = footprints(
        buildings,
        "height",
        neighbour_cell=measures.cell(resolution),
        area_sqm=measures.AREA,
    )
    cells = measured.groupBy("neighbour_cell").agg(
        F.count("*").alias("buildings"),
        F.sum("area_sqm").alias("area_sqm"),
        F.sum(finite_or_null("height")).alias("height_sum"),
        F.count(finite_or_null("height")).alias("height_count"),
    )
    building_count = F.zeroifnull(F.sum("buildings"))
    per_ring = ring_cells.join(cells, "neighbour_cell", "left").groupBy(
        "zone_id", F.col("grid_steps").alias("ring_no")
    )
    gradient = per_ring.agg(
        building_count.alias("building_count"),
        F.zeroifnull(F.sum("area_sqm")).alias("total_sqm"),
        (building_count / F.count("*")).alias("buildings_per_cell"),
        F.try_divide(F.sum("height_sum"), F.sum("height_count")).alias("avg_height"),
    )
    ring_window = Window.partitionBy("zone_id").orderBy("ring_no")
    return gradient.withColumn(
        "running_count", F.sum("building_count").over(ring_window)
    )
