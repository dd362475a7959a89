"""Publish stored cities as cached views named ``buildings_<city>`` and report their status.

Each has a companion ``cover_<city>`` view with one row per footprint and resolution-9 ``h3_cell`` it intersects.
Intersecting footprints share a cell, so SQL queries can find them with an equi-join.
"""

import json
from collections.abc import Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.cities.config import City, normalise_name
from parapet.cities.store import BuildAction, CityStore, Layer
from parapet.functions.names import quoted
from parapet.functions.spatial_sql import register_spatial_functions
from parapet.functions.values import normalise_text
from parapet.session import create_small_df
from parapet.sources import folders

# Each view's identity and row count are stored in the session config under this prefix, so lookups need no scan.
_VIEW_KEY_PREFIX = "parapet.view."
_STATUS_SCHEMA = """
    city string, state string, supported boolean, in_spark boolean, on_disk boolean, enriched_location string,
    needs_download boolean, view_name string, building_count bigint, size_mb double
"""


class LoadOutcome(StrEnum):
    UNSUPPORTED = "unsupported"
    ALREADY_LOADED = "already_loaded"
    RELOADED = "reloaded"
    BUILT = "built"


class PublishedView(NamedTuple):
    """A published city view and the build action that was needed to load it."""

    name: str
    rows: DataFrame
    row_count: int
    action: BuildAction


class CityStatus(NamedTuple):
    """``state`` is the first match among 'unsupported', 'loaded', 'enriched', 'raw_only' and 'needs_download'."""

    city: str | None
    state: str
    supported: bool
    in_spark: bool | None = None
    on_disk: bool | None = None
    enriched_location: str | None = None
    needs_download: bool | None = None
    view_name: str | None = None
    building_count: int | None = None
    size_mb: float | None = None


class UnknownCityError(LookupError):
    pass


class CityViews:
    """Manages a store's views in a Spark session, whichever caller published them. ``close`` drops only the views.

    Set ``cache=False`` for cities that are too large to cache on the executors.
    """

    def __init__(self, store: CityStore, cache: bool = True):
        self.store = store
        self.spark = store.spark
        self.cache = cache
        self._by_name = {city.name: city for city in store.cities}
        self._views: dict[str, PublishedView] = {}

    @property
    def known_cities(self) -> str:
        return ", ".join(sorted(self._by_name))

    def published(
        self, cities: Sequence[City] | None = None
    ) -> dict[City, PublishedView]:
        """Return the session catalog's views backed by this store, keyed by city. Checks all cities by default."""
        views = {
            city: self._find(city)
            for city in (self.store.cities if cities is None else cities)
        }
        return {city: view for city, view in views.items() if view}

    def publish(self, cities: Sequence[City]) -> list[City]:
        """Build, cache, count and publish any unpublished cities, and return them."""
        published = self.published(cities)
        if new_cities := [
            city for city in dict.fromkeys(cities) if city not in published
        ]:
            actions = self.store.build(new_cities)
            register_spatial_functions(self.spark)
            tables = {
                city: self.store.read(Layer.ENRICHED, city) for city in new_cities
            }
            for city, df in tables.items():
                df.createOrReplaceTempView(quoted(city.view_name))
                cover_df = df.selectExpr(
                    "*", "explode(ST_H3CellIDs(geometry, 9, true)) AS h3_cell"
                )
                cover_df.createOrReplaceTempView(quoted(city.cover_view_name))
                if self.cache:
                    df.cache()
            counts = dict(
                _union_city_tables(list(tables.items()))
                .groupBy("city")
                .count()
                .collect()
            )
            for city, df in tables.items():
                metadata = [
                    self._identity(city, df),
                    counts.get(city.name, 0),
                    actions[city],
                ]
                self.spark.conf.set(
                    _VIEW_KEY_PREFIX + city.view_name, json.dumps(metadata)
                )
        return new_cities

    def city(self, name: str) -> City:
        """Look up a configured city by name, ignoring case and surrounding whitespace."""
        if (city := self._by_name.get(normalise_name(name))) is None:
            raise UnknownCityError(
                f"Unknown city {name!r}. Configured: {self.known_cities}"
            )
        return city

    def load(self, name: str) -> PublishedView:
        """Return a city's view, publishing it first if needed."""
        city = self.city(name)
        self.publish([city])
        return self._find(city)

    def serve(
        self, names: Sequence[str | None]
    ) -> list[tuple[LoadOutcome, PublishedView | None]]:
        """Process city load requests in order, building all unpublished cities in one batch."""
        cities = [self._by_name.get(normalise_name(name)) for name in names]
        new_cities = set(self.publish([city for city in cities if city]))
        results = []
        for city in cities:
            view = city and self._find(city)
            if city in new_cities:
                new_cities.remove(city)
                results.append(
                    (
                        (
                            LoadOutcome.RELOADED
                            if view.action == BuildAction.REUSED
                            else LoadOutcome.BUILT
                        ),
                        view,
                    )
                )
            else:
                results.append(
                    (
                        LoadOutcome.ALREADY_LOADED if view else LoadOutcome.UNSUPPORTED,
                        view,
                    )
                )
        return results

    def close(self) -> None:
        for city, view in self.published().items():
            self.spark.catalog.dropTempView(view.name)
            self.spark.catalog.dropTempView(city.cover_view_name)
            self.spark.conf.unset(_VIEW_KEY_PREFIX + view.name)
            view.rows.unpersist()
        self._views = {}

    def overview(self) -> DataFrame:
        """Return one row per published view with its build action and counts of rows, ids, centroids and cells."""
        views = self.published()
        load_records = [
            (city.name, view.name, str(view.action), view.row_count)
            for city, view in views.items()
        ]
        loads_df = create_small_df(
            self.spark,
            load_records,
            "city string, view_name string, action string, building_count bigint",
        )
        tables = [(city, view.rows) for city, view in views.items()]
        buildings_df = (
            _union_city_tables(tables)
            if tables
            else self.store.union(Layer.ENRICHED, [])
        )
        stats_df = buildings_df.groupBy("city").agg(
            F.count_distinct("id").alias("distinct_ids"),
            F.count("centroid").alias("located_count"),
            *(
                F.count_distinct(f"h3_r{resolution}").alias(f"cells_r{resolution}")
                for resolution in (7, 8, 9)
            ),
        )
        return loads_df.join(stats_df, "city", "left").fillna(0)

    def columns(self) -> DataFrame:
        """Return the schemas of the published views from the session catalog, one row per view and column."""
        rows = [
            (city.name, column, view.name, view.row_count, data_type)
            for city, view in self.published().items()
            for column, data_type in self.spark.table(quoted(view.name)).dtypes
        ]
        schema = "city string, column_name string, view_name string, row_count bigint, data_type string"
        return create_small_df(self.spark, rows, schema)

    def status(self, requests: DataFrame | None = None) -> DataFrame:
        """Report each city's load status and any unsupported names in ``requests.city``, without loading any city."""
        status_df = create_small_df(
            self.spark, self._statuses(self.store.cities), _STATUS_SCHEMA
        )
        if requests is None:
            return status_df
        requested_df = (
            requests.select(normalise_text("city").alias("city")).dropna().distinct()
        )
        unsupported_df = requested_df.join(status_df, "city", "left_anti").selectExpr(
            "*", "'unsupported' state", "false supported"
        )
        return status_df.unionByName(unsupported_df, allowMissingColumns=True)

    def status_of(self, name: str | None) -> CityStatus:
        """Return a city's status without loading it. The name lookup ignores case and surrounding whitespace."""
        city = self._by_name.get(normalise_name(name))
        return (
            self._statuses([city])[0]
            if city
            else CityStatus(normalise_name(name), "unsupported", False)
        )

    def _statuses(self, cities: Sequence[City]) -> list[CityStatus]:
        cities_by_stage = {
            "loaded": (views := self.published(cities)),
            "enriched": (on_disk := self.store.finished(Layer.ENRICHED, cities)),
            "raw_only": self.store.finished(
                Layer.RAW, [city for city in cities if city not in on_disk]
            ),
        }
        statuses = []
        for city in cities:
            state = next(
                (
                    stage
                    for stage, members in cities_by_stage.items()
                    if city in members
                ),
                "needs_download",
            )
            details = {"needs_download": state == "needs_download"}
            if city in views:
                details |= {
                    "view_name": views[city].name,
                    "building_count": views[city].row_count,
                }
            if city in on_disk:
                folder = self.store.folder(Layer.ENRICHED, city)
                details["enriched_location"] = folders.storage_kind(self.spark, folder)
                details["size_mb"] = (
                    folders.size_in_bytes(self.spark, folder) / 1_000_000
                )
            statuses.append(
                CityStatus(
                    city.name, state, True, city in views, city in on_disk, **details
                )
            )
        return statuses

    def _identity(self, city: City, df: DataFrame) -> str:
        return f"{df.semanticHash()} {self.store.folder(Layer.ENRICHED, city)}"

    def _find(self, city: City) -> PublishedView | None:
        """Return the city's view, or None if it was never published from this store or has been dropped or replaced."""
        metadata_json = self.spark.conf.get(_VIEW_KEY_PREFIX + city.view_name, None)
        name = quoted(city.view_name)
        if not metadata_json or not self.spark.catalog.tableExists(name):
            return None
        (identity, row_count, action), df = json.loads(metadata_json), self.spark.table(
            name
        )
        if identity != self._identity(city, df):
            return None
        return self._views.setdefault(
            metadata_json,
            PublishedView(city.view_name, df, row_count, BuildAction(action)),
        )


def _union_city_tables(tables: list[tuple[City, DataFrame]]) -> DataFrame:
    """Add a ``city`` column to each table and union them as a balanced tree to keep the query plan shallow."""
    if len(tables) == 1:
        ((city, df),) = tables
        return df.withColumn("city", F.lit(city.name))
    mid = len(tables) // 2
    return _union_city_tables(tables[:mid]).unionByName(
        _union_city_tables(tables[mid:]), allowMissingColumns=True
    )
