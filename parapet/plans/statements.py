"""Jobs that run queries supplied as SQL text."""

from concurrent.futures import ThreadPoolExecutor
from itertools import batched

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.cities.sql import ReadOnlySql
from parapet.functions.spatial_sql import register_spatial_functions
from parapet.plans.landmarks import CBDS, SYDNEY
from parapet.plans.loading import publish_city_views
from parapet.session import create_batched_df
from parapet.sources.geoparquet import read_geoparquet
from parapet.sources.tables import read_table, table_path

CONCURRENT_STATEMENTS = 8

BY_HEIGHT_STATEMENT = """
    SELECT id, height, class, names.primary AS primary_name
    FROM buildings
    WHERE abs(height) < CAST('inf' AS DOUBLE)
    ORDER BY height DESC, id
"""
TALLEST_THOUSAND_SQL = """
    SELECT id, height, class, names."primary" AS primary_name
    FROM buildings WHERE isfinite(height) ORDER BY height DESC, id LIMIT 1000
"""

CELL_PROFILE_STATEMENT = """
    WITH footprints AS (
        SELECT element_at(ST_H3CellIDs(ST_Centroid(geometry), 7, true), 1) AS cell,
               ST_Contains({cbd}, geometry) AS in_cbd,
               ST_Area(ST_Transform(geometry, 'EPSG:4326', 'EPSG:32756')) AS area_sqm
        FROM {{buildings}}
        WHERE box_may_meet(bbox.xmin, bbox.ymin, bbox.xmax, bbox.ymax, {extent})
          AND ST_Intersects(geometry, ST_PolygonFromEnvelope({extent})) AND ST_Area(geometry) > 0
    ), cells AS (
        SELECT cell, count(*) AS building_count, count_if(in_cbd) AS cbd_count, sum(area_sqm) AS total_sqm
        FROM footprints
        GROUP BY cell
    ), surroundings AS (
        SELECT h3_cell,
               max(building_count) FILTER (WHERE cell = h3_cell) AS building_count,
               max(cbd_count) FILTER (WHERE cell = h3_cell) AS cbd_count,
               max(total_sqm) FILTER (WHERE cell = h3_cell) AS total_sqm,
               count_if(cell != h3_cell) AS occupied_neighbours
        FROM cells LATERAL VIEW explode(ST_H3KRing(cell, 1, false)) ring AS h3_cell
        GROUP BY h3_cell
    )
    SELECT h3_cell, building_count, cbd_count, total_sqm,
           int(ST_H3CellDistance(h3_cell, element_at(ST_H3CellIDs(ST_Centroid({cbd}), 7, true), 1))) AS cbd_steps,
           int(occupied_neighbours) AS occupied_neighbours,
           ST_Area(ST_Transform(element_at(ST_H3ToGeom(array(h3_cell)), 1), 'EPSG:4326', 'EPSG:32756')) AS cell_sqm
    FROM surroundings
    WHERE building_count IS NOT NULL
"""


def sql_request_log(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run user queries against the city views and report each outcome, with the reason for any rejection or failure.

    Queries are read-only, so each distinct query runs once and duplicate requests share its result.
    """
    publish_city_views(spark, data_dir, out)
    runner = ReadOnlySql(spark)
    requests = read_table(spark, data_dir, "sql_requests")
    queries = (
        requests.select("query_text")
        .distinct()
        .toLocalIterator(prefetchPartitions=True)
    )

    @inheritable_thread_target(spark)
    def run_query(query):
        return query.query_text, *runner.answer(query.query_text)

    with ThreadPoolExecutor(CONCURRENT_STATEMENTS) as pool:
        rows = (
            row
            for batch in batched(queries, 16 * CONCURRENT_STATEMENTS)
            for row in pool.map(run_query, batch)
        )
        results = create_batched_df(
            spark,
            rows,
            "answered string, outcome string, row_count bigint, reason string",
        )
    request_log = requests.select("request_id", "query_text").join(
        results, F.expr("query_text <=> answered"), "left"
    )
    return request_log.drop("query_text", "answered")


def readonly_sql_requests(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run user queries against the city views, rejecting writes and applying a row limit to each result."""
    return sql_request_log(spark, data_dir, out).drop("reason")


def capped_sql_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query buildings by descending height with no LIMIT; the runner caps the result at 1,000 rows."""
    read_table(spark, data_dir, "buildings").createOrReplaceTempView("buildings")
    return ReadOnlySql(spark).run(BY_HEIGHT_STATEMENT)


def spatial_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile Sydney's H3 cells in one SQL statement that uses all ten spatial functions."""
    register_spatial_functions(spark)
    extent = ", ".join(map(str, SYDNEY.extent))
    cbd = f"ST_PolygonFromEnvelope{tuple(CBDS['sydney'])}"
    buildings = read_geoparquet(spark, table_path(data_dir, "buildings"))
    return spark.sql(
        CELL_PROFILE_STATEMENT.format(extent=extent, cbd=cbd), buildings=buildings
    )
