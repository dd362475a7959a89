"""Urban heat analysis. An H3 cell's heat proxy score is building count * total roof area / 1,000,000."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.cities.config import parse_city_extents, city_footprints
from parapet.cities.store import CityStore, Layer
from parapet.functions import measures
from parapet.functions.arrow import with_struct_fields
from parapet.functions.cells import cell_corners, cell_to_string, point_cell
from parapet.functions.values import normalise_text, normalise_or_unknown
from parapet.operators.components import connected_components, with_component
from parapet.operators.footprints import deduplicate, footprints
from parapet.operators.hexagons import (
    cell_totals,
    heat_report,
    heat_score,
    hottest_cells,
    heat_rank_order,
    neighbourhood_sums,
    score_cells,
    with_neighbours,
)
from parapet.operators.ranking import with_ordered_window, top_per_group
from parapet.session import checkpoint, checkpoint_observing, new_work_folder
from parapet.sources import geojson
from parapet.sources.tables import read_table

SENSITIVE_CATEGORIES = ("school", "childcare", "aged_care", "hospital")
HEAT_CLASSES = 5


def heat_proxy(
    spark: SparkSession,
    data_dir: str,
    resolution: int = 7,
    crs: str | None = "EPSG:32756",
    top: int = 15,
) -> DataFrame:
    """Rank the full layer's H3 cells by heat score. If ``crs`` is None, each footprint uses its own UTM zone."""
    return hottest_cells(read_table(spark, data_dir, "buildings"), resolution, crs, top)


def city_heat_ranking(
    spark: SparkSession, data_dir: str, out: str | None = None, top: int = 15
) -> DataFrame:
    """Build city layers as needed and rank each city's H3 cells by heat score, with areas comparable across cities."""
    store = CityStore.over(spark, data_dir, out)
    store.build(store.cities)
    enriched = store.scan(Layer.ENRICHED, store.cities)
    measured = footprints(
        enriched, "city_key", F.col("h3_r7").alias("h3_cell"), area_sqm=measures.AREA
    )
    report = heat_report(store.labelled(score_cells(measured, "city_key")), "city")
    ranked = top_per_group(report, ["city"], heat_rank_order(), top, "heat_rank")
    return ranked.select("city", "heat_rank", *report.drop("city").columns)


def hot_cell_roof_mix(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Break down roof area by material in each city's hottest H3 cells, to target cool-roof work."""
    buildings = read_table(spark, data_dir, "buildings")
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    city_buildings = city_footprints(
        buildings, extents, h3_cell=measures.cell(7), area_sqm=measures.AREA
    )
    roofs = city_buildings.groupBy(
        "city", "h3_cell", normalise_or_unknown("roof_material").alias("roof_material")
    ).agg(F.count("*").alias("building_count"), F.sum("area_sqm").alias("roof_sqm"))
    cell_window = Window.partitionBy("city", "h3_cell")
    totals = {
        "cell_count": F.sum("building_count").over(cell_window),
        "cell_sqm": F.sum("roof_sqm").over(cell_window),
    }
    scored = roofs.withColumns(totals).withColumn(
        "heat_proxy_score", F.round(heat_score("cell_count", "cell_sqm"), 2)
    )
    ranked = scored.withColumn(
        "heat_rank",
        F.dense_rank().over(Window.partitionBy("city").orderBy(*heat_rank_order())),
    )
    share = F.try_divide("roof_sqm", "cell_sqm").alias("area_share")
    return ranked.where(F.col("heat_rank") <= top).select(*roofs.columns, share)


def heat_map_export(
    spark: SparkSession, data_dir: str, out: str | None = None, resolution: int = 7
) -> DataFrame:
    """Export each H3 cell's boundary, score and class as GeoJSON, overwriting ``<out>/features``, and read it back."""
    output_path = f"{out or new_work_folder(spark, 'heat-map')}/features"
    cells = cell_totals(read_table(spark, data_dir, "buildings"), resolution)
    ranked = with_ordered_window(cells, [], ["heat_proxy_score", "h3_cell"])
    features = ranked.withColumns(
        {
            "h3_text": cell_to_string("h3_cell"),
            "heat_class": F.ceil(HEAT_CLASSES * F.col("running") / F.col("total")),
            "corners": cell_corners("h3_cell", continuous=True),
        }
    )
    properties = {
        "building_count": "bigint",
        "heat_proxy_score": "double",
        "heat_class": "int",
    }
    geojson.write_features(
        features, output_path, "h3_text", "corners", list(properties), replace=True
    )

    exported = geojson.read_features(
        spark,
        output_path,
        ", ".join(f"{name}: {dtype}" for name, dtype in properties.items()),
    )
    bounds = (
        f"array_{agg}(transform(rings[0], corner -> corner[{index}])) AS {axis}{agg}"
        for agg in ("min", "max")
        for index, axis in enumerate("xy")
    )
    return exported.selectExpr("id AS h3_text", *properties, *bounds)


def heat_hotspots(
    spark: SparkSession, data_dir: str, resolution: int = 8, critical_z: float = 1.96
) -> DataFrame:
    """Classify H3 cells as significant hot spots, cold spots or neutral using the Getis-Ord Gi* statistic."""
    score_column = "heat_proxy_score"
    cells = cell_totals(read_table(spark, data_dir, "buildings"), resolution).select(
        "h3_cell", score_column
    )
    cells, stats = checkpoint_observing(
        cells,
        n=F.count("*"),
        mean=F.avg(score_column),
        spread=F.stddev_pop(score_column),
    )
    n, mean, stddev = (
        F.lit(stats[name]).cast("double") for name in ("n", "mean", "spread")
    )
    w = F.col("nearby_cells")
    z_score = F.try_divide(
        F.col("nearby_score") - mean * w,
        stddev * F.sqrt(F.try_divide(n * w - w * w, n - 1)),
    )
    spot_type = (
        F.when(z_score > critical_z, "hot")
        .when(z_score < -critical_z, "cold")
        .otherwise("neutral")
    )
    kring_totals = neighbourhood_sums(cells, 1, nearby_score=score_column)
    return kring_totals.select(
        "h3_cell",
        score_column,
        "nearby_cells",
        z_score.alias("z_score"),
        spot_type.alias("spot"),
    )


def heat_islands(spark: SparkSession, data_dir: str, resolution: int = 9) -> DataFrame:
    """Summarise heat islands: connected components of adjacent H3 cells that score above the mean."""
    score = F.col("heat_proxy_score")
    cells = cell_totals(read_table(spark, data_dir, "buildings"), resolution).select(
        "h3_cell", "building_count", score
    )
    # Clamp the mean to the minimum: floating-point rounding can put the mean of equal scores below all of them.
    cells, stats = checkpoint_observing(
        cells, mean=F.greatest(F.avg(score), F.min(score))
    )
    hot_cells = cells.where(score > F.lit(stats["mean"]))
    hot_neighbours = hot_cells.selectExpr(
        "h3_cell AS neighbour_cell", "true AS is_inner"
    )
    edges = checkpoint(
        with_neighbours(hot_cells, 1)
        .where("grid_steps = 1")
        .join(hot_neighbours, "neighbour_cell", "left")
    )
    inner_edges = edges.where("is_inner AND h3_cell < neighbour_cell").select(
        "h3_cell", "neighbour_cell"
    )
    components = connected_components(inner_edges)
    border_counts = edges.groupBy(*hot_cells.columns).agg(
        F.count_if(F.col("is_inner").isNull()).alias("border_edges")
    )
    return (
        with_component(border_counts, "h3_cell", components, "island_id")
        .groupBy("island_id")
        .agg(
            F.count("*").alias("cell_count"),
            F.sum("building_count").alias("building_count"),
            F.sum(score).alias("total_score"),
            F.min_by("h3_cell", F.struct(-score, "h3_cell")).alias("peak_cell"),
            F.sum("border_edges").alias("border_edges"),
        )
    )


def heat_exposed_places(
    spark: SparkSession,
    data_dir: str,
    categories: Sequence[str] = SENSITIVE_CATEGORIES,
    resolution: int = 8,
) -> DataFrame:
    """List heat-sensitive places, such as schools and hospitals, in the top decile of H3 cells by heat score."""
    cells = cell_totals(read_table(spark, data_dir, "buildings"), resolution).select(
        "h3_cell", "heat_proxy_score"
    )
    ranked = with_ordered_window(cells, [], [-F.col("heat_proxy_score"), "h3_cell"])
    top_decile = ranked.where("running <= (total + 9) div 10").withColumnRenamed(
        "running", "heat_rank"
    )
    places = read_table(spark, data_dir, "places").withColumn(
        "category", normalise_text("category")
    )
    sensitive = places.where(F.col("category").isin(*categories))
    indexed = with_struct_fields(
        sensitive,
        F.struct(point_cell("lon", "lat", resolution=resolution).alias("h3_cell")),
    )
    deduplicated = deduplicate(
        indexed.select("place_id", "category", "h3_cell"), "place_id"
    )
    return deduplicated.join(top_decile, "h3_cell").select(
        "place_id", "category", "h3_cell", "heat_proxy_score", "heat_rank"
    )
