"""Jobs that load cities from the source layer into the store and publish them as views."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.cities import compaction
from parapet.cities.config import with_row_box
from parapet.cities.requests import assign_sessions, iter_session_loads
from parapet.cities.store import CityStore, Layer
from parapet.cities.views import CityViews, LoadOutcome
from parapet.operators.footprints import CELL_RESOLUTIONS
from parapet.operators.skew import join_summary
from parapet.session import create_batched_df
from parapet.sources.tables import read_table

_LOAD_FIELDS = "session_no bigint, city string, first_request bigint"


def publish_city_views(
    spark: SparkSession, data_dir: str, out: str | None
) -> CityViews:
    views = CityViews(CityStore.over(spark, data_dir, out))
    views.publish(views.store.cities)
    return views


def city_extract(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Extract each city's raw layer from the source, and return the stored rows with their bounding boxes."""
    store = CityStore.over(spark, data_dir, out)
    store.extract(store.cities)
    return with_row_box(store.union(Layer.RAW, store.cities)).select(
        "city", "id", "row_box.*"
    )


def city_load(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract, enrich, store and publish every city, and return summary counts for each view."""
    overview = publish_city_views(spark, data_dir, out).overview()
    return overview.select(
        "city",
        "view_name",
        "building_count",
        "located_count",
        "cells_r7",
        "cells_r8",
        "cells_r9",
    )


def city_load_restart(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Resume an interrupted load of all cities, and report the stage each one resumed from."""
    overview = publish_city_views(spark, data_dir, out).overview()
    return overview.select(
        "city", "action", "building_count", "distinct_ids", "cells_r9"
    )


def city_publish(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process load requests in order. Each user session starts with no views but reuses the persisted store."""
    views = CityViews(CityStore.over(spark, data_dir, out))
    requests = assign_sessions(read_table(spark, data_dir, "load_requests"))

    def iter_load_results() -> Iterator[tuple]:
        for loads in iter_session_loads(requests, views.store.cities):
            views.close()
            for load, (outcome, view) in zip(
                loads, views.serve([load.city for load in loads])
            ):
                yield *load, str(outcome), view.name, view.row_count
        views.close()

    schema = f"{_LOAD_FIELDS}, outcome string, view_name string, building_count bigint"
    responses = requests.join(
        create_batched_df(spark, iter_load_results(), schema),
        ["session_no", "city"],
        "left",
    )
    is_unsupported = F.isnull("view_name")
    is_repeat = F.col("request_id") > F.col("first_request")
    outcome = F.when(is_unsupported, str(LoadOutcome.UNSUPPORTED)).when(
        is_repeat, str(LoadOutcome.ALREADY_LOADED)
    )
    return responses.select(
        "request_id",
        outcome.otherwise(F.col("outcome")).alias("outcome"),
        "view_name",
        "building_count",
        F.when(is_unsupported, views.known_cities).alias("known_cities"),
    )


def city_status_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Report the load status of each city in the store at ``out``, and which requested names are unsupported."""
    return CityViews(CityStore.over(spark, data_dir, out)).status(
        read_table(spark, data_dir, "load_requests")
    )


def city_status_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Process load requests in order, and report the requested city's load status before and after each one."""
    store = CityStore.over(spark, data_dir, out)
    requests = assign_sessions(read_table(spark, data_dir, "load_requests"))

    def iter_load_statuses() -> Iterator[tuple]:
        for loads in iter_session_loads(requests, store.cities):
            CityViews(store).close()
            for load in loads:
                before = CityViews(store).status_of(load.city)
                CityViews(store).load(load.city)
                after = CityViews(store).status_of(load.city)
                loaded_cities = ", ".join(
                    city.name for city in CityViews(store).published()
                )
                yield *load, before.state, after.state, after.view_name, after.building_count, loaded_cities

    schema = f"{_LOAD_FIELDS}, before string, after string, view_name string, building_count bigint, loaded string"
    statuses = create_batched_df(spark, iter_load_statuses(), schema)
    # Each list of loaded cities is valid until the next load in the same session.
    next_request = F.lead("first_request").over(
        Window.partitionBy("session_no").orderBy("first_request")
    )
    intervals = statuses.select(
        "session_no", "first_request", next_request, "loaded"
    ).toDF("during", "since", "until", "loaded")
    in_interval = F.expr(
        "session_no = during AND request_id >= since AND (until IS NULL OR request_id < until)"
    )
    responses = requests.join(
        statuses.drop("loaded"), ["session_no", "city"], "left"
    ).join(intervals, in_interval, "left")
    return responses.selectExpr(
        "request_id",
        "city",
        "coalesce(if(request_id > first_request, after, before), 'unsupported') AS state_before",
        "coalesce(after, 'unsupported') AS state_after",
        "view_name",
        "building_count",
        "coalesce(loaded, '') AS loaded_cities",
    )


def city_raw_import(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    raw_paths: dict[str, str] | None = None,
    enriched_paths: dict[str, str] | None = None,
) -> DataFrame:
    """Load every city, using user-supplied raw GeoParquet where available, and return the published rows.

    ``raw_paths`` and ``enriched_paths`` are keyed by city name. Cities without an entry use the store in ``out``.
    """
    raw, enriched, store = (
        raw_paths or {},
        enriched_paths or {},
        CityStore.over(spark, data_dir, out),
    )
    cities = [
        replace(
            city, raw_path=raw.get(city.name), enriched_path=enriched.get(city.name)
        )
        for city in store.cities
    ]
    store = CityStore(spark, store.root, store.source, cities, one_pass=True)
    CityViews(store).publish(cities)
    is_supplied = F.col("city").isin(
        [city.name for city in cities if store.was_supplied(city)]
    )
    origin = F.when(is_supplied, "supplied").otherwise("extracted").alias("origin")
    return store.union(Layer.ENRICHED, cities).select(
        "city", origin, "id", "height", "class", *CELL_RESOLUTIONS
    )


def view_schema_report(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """List the city views with their row counts, columns and types."""
    return publish_city_views(spark, data_dir, out).columns()


def city_union(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Union the stored cities into one table. ``city_count`` is the number of cities each building appears in."""
    store = CityStore.over(spark, data_dir, out)
    store.build(store.cities)
    buildings = store.union(Layer.ENRICHED, store.cities)
    city_counts = buildings.groupBy("id").agg(
        F.count_distinct("city").cast("int").alias("city_count")
    )
    return join_summary(buildings, city_counts, ["id"]).select(
        "city", "id", "class", "height", "h3_r7", "city_count"
    )


def store_compaction(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    rows_per_file: int = compaction.ROWS_PER_FILE,
) -> DataFrame:
    """Compact the store's enriched files in place, clustering by H3 cell, and return the cell-to-file mapping."""
    store = CityStore.over(spark, data_dir, out)
    store.build(store.cities)
    compacted = compaction.compact(store, rows_per_file)
    cells = compacted.groupBy(
        "city_key", F.col("h3_r7").alias("h3_cell"), "file_no"
    ).agg(F.count("*").alias("row_count"), F.count_distinct("id").alias("distinct_ids"))
    return store.labelled(cells).select(
        "city", "h3_cell", "row_count", "distinct_ids", "file_no"
    )
