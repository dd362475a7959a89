"""Common queries over cities, central business districts and other rectangular zones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.cities.config import (
    City,
    parse_city_extents,
    city_footprints,
    assign_rows_to_cities,
)
from parapet.cities.store import CityStore
from parapet.cities.views import CityViews
from parapet.functions import measures
from parapet.functions.boxes import Box
from parapet.functions.geometry import polygon_wkb
from parapet.functions.measures import with_measures
from parapet.functions.names import quoted
from parapet.functions.values import TALL_THRESHOLD_M, above, finite_or_null
from parapet.operators.footprints import with_primary_name
from parapet.operators.ranking import top_per_group
from parapet.operators.zones import (
    footprints_in_zones,
    index_zones,
    filter_intersecting,
    zone_rectangle,
)
from parapet.plans.landmarks import CBDS, SYDNEY
from parapet.session import new_work_folder, create_small_df
from parapet.sources.tables import read_table, table_path

ZONE_CORNERS_SQL = """
    SELECT zone_id, unnest([1, 2, 3, 4, 5]) AS vertex_no,
           unnest([xmin, xmin, xmax, xmax, xmin]) AS lon, unnest([ymin, ymax, ymax, ymin, ymin]) AS lat
    FROM zones
    WHERE -180 <= xmin AND xmin < xmax AND xmax <= 180 AND -90 <= ymin AND ymin < ymax AND ymax <= 90
"""


def cbd_building_count(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    city: City = SYDNEY,
    cbd: Box = CBDS["sydney"],
) -> DataFrame:
    """Load a city if needed and query its view to count the buildings in its central business district."""
    store = CityStore(
        spark,
        out or new_work_folder(spark, "cities"),
        table_path(data_dir, "buildings"),
        [city],
    )
    view = CityViews(store).load(city.name)
    in_cbd = filter_intersecting(
        spark.table(quoted(view.name)), polygon_wkb(cbd.corners)
    )
    return in_cbd.agg(
        F.lit(view.row_count).cast("bigint").alias("city_count"),
        F.count("*").alias("building_count"),
    )


def cbd_comparison(
    spark: SparkSession, data_dir: str, cbds: Mapping[str, Box] = CBDS
) -> DataFrame:
    """Rank central business districts by building count."""
    schema = "city string, xmin double, ymin double, xmax double, ymax double"
    zones = create_small_df(
        spark, [(city, *bbox) for city, bbox in cbds.items()], schema
    )
    matches = footprints_in_zones(
        read_table(spark, data_dir, "buildings"), index_zones(zones, "city")
    )
    counts = zones.join(matches.groupBy("city").count(), "city", "left")
    counts = counts.select("city", F.zeroifnull("count").alias("building_count"))
    # There is only one row per requested district, so an unpartitioned window is safe.
    return counts.withColumn(
        "count_rank", F.rank().over(Window.orderBy(F.desc("building_count")))
    )


def cbd_tall_buildings(
    spark: SparkSession,
    data_dir: str,
    cbd: Box = CBDS["perth"],
    min_height: float = TALL_THRESHOLD_M,
) -> DataFrame:
    """List the buildings taller than ``min_height`` in a central business district."""
    tall_buildings = read_table(spark, data_dir, "buildings").where(
        above("height", min_height)
    )
    in_cbd = filter_intersecting(
        with_primary_name(tall_buildings), polygon_wkb(cbd.corners)
    )
    return in_cbd.select("id", "primary_name", "class", "height", "num_floors")


def city_building_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows per city, to estimate the size of a load before running it."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    counts = (
        assign_rows_to_cities(read_table(spark, data_dir, "buildings"), extents)
        .groupBy("city")
        .count()
    )
    return extents.join(counts, "city", "left").select(
        "city", F.zeroifnull("count").alias("building_count")
    )


def city_preview(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows per city, ordered by id so that the preview is deterministic."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    buildings = assign_rows_to_cities(
        with_primary_name(read_table(spark, data_dir, "buildings")), extents
    )
    preview = buildings.select(
        "city", "id", "primary_name", "class", "height", "geometry"
    )
    return with_measures(
        top_per_group(preview, ["city"], ["id"], limit), h3_r7=measures.cell(7)
    ).drop("geometry")


def densest_cells(
    spark: SparkSession, data_dir: str, resolution: int = 7, top_n: int = 20
) -> DataFrame:
    """Find the ``top_n`` H3 cells by building count in each city."""
    extents = parse_city_extents(read_table(spark, data_dir, "cities"))
    buildings = city_footprints(
        read_table(spark, data_dir, "buildings"),
        extents,
        h3_cell=measures.cell(resolution),
    )
    counts = buildings.groupBy("city", "h3_cell").agg(
        F.count("*").alias("building_count")
    )
    top_cells = top_per_group(
        counts, ["city"], [F.desc("building_count"), "h3_cell"], top_n, "density_rank"
    )
    return top_cells.select("city", "density_rank", "h3_cell", "building_count")


def zone_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare any number of rectangular zones by building count, footprint area and height."""
    buildings = read_table(spark, data_dir, "buildings")
    zones = read_table(spark, data_dir, "zones")
    matches = footprints_in_zones(
        buildings, index_zones(zones, "zone_id"), "height", area_sqm=measures.AREA
    )
    metrics = matches.groupBy("zone_id").agg(
        F.count("*").alias("building_count"),
        F.count_if("is_contained").alias("contained_count"),
        F.count_if(above("height", TALL_THRESHOLD_M)).alias("tall_count"),
        F.sum("area_sqm").alias("total_sqm"),
        F.avg(finite_or_null("height")).alias("avg_height"),
    )
    report = zones.select("zone_id", "zone_name").join(metrics, "zone_id", "left")
    return report.fillna(
        0, ["building_count", "contained_count", "tall_count", "total_sqm"]
    )


def zone_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid zone into the five vertices of a closed ring."""
    zones = read_table(spark, data_dir, "zones").where(zone_rectangle().isNotNull())
    corners = Box(*map(F.col, Box._fields)).corners
    ring = (
        F.struct(
            F.lit(vertex_no).alias("vertex_no"), lon.alias("lon"), lat.alias("lat")
        )
        for vertex_no, (lon, lat) in enumerate([*corners, corners[0]], start=1)
    )
    return zones.select("zone_id", F.inline(F.array(*ring)))
