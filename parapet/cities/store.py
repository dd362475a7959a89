"""GeoParquet storage for building footprints, with raw and enriched layers partitioned by city.

    <root>/raw/city_key=port_averil/
    <root>/enriched/city_key=port_averil/

A partition is valid only once it has a completion marker. Each stage processes all pending cities in a
single pass with no shuffle, so the source is scanned once regardless of how many cities are extracted.
"""

from collections.abc import Sequence
from enum import StrEnum
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parapet.cities.config import (
    MAX_CITIES,
    City,
    assign_rows_to_cities,
    load_city_configs,
    create_extents_df,
)
from parapet.functions.names import quoted
from parapet.operators.footprints import ENRICHMENT_MEASURES, enrich
from parapet.session import new_work_folder, create_small_df
from parapet.sources import folders
from parapet.sources.geoparquet import (
    OutputCopy,
    resolve_executor_uris,
    read_geoparquet,
    write_geoparquet_folders,
)
from parapet.sources.tables import ID_TYPES, read_table, require_columns, table_path

# Markers in a city's directory. The underscore prefix stops Spark from reading them as data.
_EXTRACTED = "_extracted"
_SUPPLIED = "_supplied"
_COMPACTED = "_compacted"


class Layer(StrEnum):
    RAW = "raw"
    ENRICHED = "enriched"


class BuildAction(StrEnum):
    """The earliest stage that a build had to run for a city."""

    EXTRACTED = "extracted"
    ENRICHED = "enriched"
    REUSED = "reused"


class _LayerLocation(NamedTuple):
    """The directory and schema used to read one layer of a city."""

    folder: str
    schema: StructType


class CityStore:
    """Per-city footprints extracted from ``source`` and stored under ``root``, a local or remote directory.

    Existing data at a city's ``raw_path`` is user-managed: it is read unfiltered, needs no marker and is never overwritten.

    With ``one_pass``, a build enriches cities during extraction instead of reading the raw layer back. If that pass is
    interrupted, neither layer is marked complete and the next build rescans the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str,
        cities: Sequence[City],
        one_pass: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.source = source
        self.cities = list(cities)
        self.one_pass = one_pass
        self._found: dict[tuple[Layer, City], _LayerLocation] = {}

    @classmethod
    def over(
        cls,
        spark: SparkSession,
        data_dir: str,
        root: str | None = None,
        max_cities: int = MAX_CITIES,
    ) -> "CityStore":
        """Open a store for ``buildings`` and ``cities`` in ``data_dir``. Without ``root``, create a new, empty one."""
        cities = load_city_configs(read_table(spark, data_dir, "cities"), max_cities)
        return cls(
            spark,
            root or new_work_folder(spark, "cities"),
            table_path(data_dir, "buildings"),
            cities,
        )

    def folder(self, layer: Layer, city: City) -> str:
        return (
            _get_path_override(layer, city)
            or f"{self.root}/{layer}/city_key={city.key}"
        )

    def finished(self, layer: Layer, cities: Sequence[City] | None = None) -> set[City]:
        """Return the cities for which the layer is complete. Checks all configured cities by default."""
        cities = self.cities if cities is None else cities
        completed_dirs = folders.list_completed_subfolders(
            self.spark, f"{self.root}/{layer}"
        )
        is_complete = folders.holds_data if layer == Layer.RAW else folders.is_finished
        return {
            city
            for city in cities
            if (
                is_complete(self.spark, path)
                if (path := _get_path_override(layer, city))
                else f"city_key={city.key}" in completed_dirs
            )
        }

    def extract(self, cities: Sequence[City], enriching: bool = False) -> list[City]:
        """Write any missing or incomplete raw extracts and return the affected cities.

        With ``enriching``, also write the enriched layer, unless that would overwrite a column the raw layer must keep.
        """
        if missing := self._lacking(Layer.RAW, cities):
            source = require_columns(
                read_geoparquet(self.spark, self.source), id=ID_TYPES, bbox=StructType
            )
            extents = create_extents_df(self.spark, missing)
            if enriching and ENRICHMENT_MEASURES.keys().isdisjoint(
                name.lower() for name in source.columns
            ):
                self.write(
                    Layer.ENRICHED,
                    assign_rows_to_cities(source, extents, **ENRICHMENT_MEASURES),
                    missing,
                    raw_too=True,
                )
            else:
                self.write(Layer.RAW, assign_rows_to_cities(source, extents), missing)
        return missing

    def build(self, cities: Sequence[City]) -> dict[City, BuildAction]:
        """Build the enriched layer for the cities, running only the stages whose output is missing or incomplete."""
        actions = dict.fromkeys(cities, BuildAction.REUSED)
        if missing := self._lacking(Layer.ENRICHED, cities):
            resolve_executor_uris(
                self.spark, list({city.enriched_path or self.root for city in missing})
            )
            extracted = self.extract(missing, enriching=self.one_pass)
            actions |= dict.fromkeys(missing, BuildAction.ENRICHED) | dict.fromkeys(
                extracted, BuildAction.EXTRACTED
            )
            if raw_only := self._lacking(Layer.ENRICHED, missing):
                self.write(
                    Layer.ENRICHED, enrich(self.scan(Layer.RAW, raw_only)), raw_only
                )
        return actions

    def was_supplied(self, city: City) -> bool:
        """Return whether the city was enriched from user-supplied raw data."""
        return folders.exists(
            self.spark, f"{self.folder(Layer.ENRICHED, city)}/{_SUPPLIED}"
        )

    def write(
        self,
        layer: Layer,
        rows: DataFrame,
        cities: Sequence[City],
        raw_too: bool = False,
    ) -> None:
        """Write ``rows`` partitioned by ``city_key``. City directories under the store's root are overwritten.

        With ``raw_too``, the same pass also writes the raw layer by dropping the enrichment columns.
        """
        layers = [Layer.RAW, layer] if raw_too else [layer]
        paths_by_layer = {
            target: {city.key: self.folder(target, city) for city in cities}
            for target in layers
        }
        overwrite_paths = [
            self.folder(target, city)
            for target in layers
            for city in cities
            if not _get_path_override(target, city)
        ]
        copies = (
            [OutputCopy(paths_by_layer[Layer.RAW], list(ENRICHMENT_MEASURES))]
            if raw_too
            else []
        )
        # The writer already sorts by city. Also sorting by cell gives row groups tight bounding boxes for pruning.
        order_by = ["h3_r9"] * (layer == Layer.ENRICHED)
        write_geoparquet_folders(
            rows, "city_key", paths_by_layer[layer], overwrite_paths, order_by, copies
        )
        if raw_too:
            self._finish(
                Layer.RAW, cities, rows.drop("city_key", *ENRICHMENT_MEASURES).schema
            )
        self._finish(layer, cities, rows.drop("city_key").schema)

    def generation_folder(self, generation: str) -> str:
        return f"{self.root}/compacted/{generation}"

    def generation(self, city: City) -> str | None:
        """Return the city's latest compacted generation, if any. It is read instead of the original enriched files."""
        pointers = folders.list_completed_subfolders(
            self.spark, f"{self.folder(Layer.ENRICHED, city)}/{_COMPACTED}"
        )
        return max(pointers, default=None)

    def switch_to(self, generation: str, cities: Sequence[City]) -> None:
        """Point readers to a completed compaction. Re-enriching a city replaces its directory and clears the pointers."""
        for city in cities:
            folders.mark_finished(
                self.spark,
                f"{self.folder(Layer.ENRICHED, city)}/{_COMPACTED}/{generation}",
            )
            self._found.pop((Layer.ENRICHED, city), None)

    def read(self, layer: Layer, city: City) -> DataFrame:
        if layer == Layer.RAW and city.raw_path:
            return read_geoparquet(self.spark, city.raw_path)
        folder, schema = self._stored(layer, city)
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(folder)
        )

    def scan(self, layer: Layer, cities: Sequence[City]) -> DataFrame:
        """Union the cities' data by column name and add ``city_key``. Missing columns are filled with nulls."""
        if not cities:
            empty_df = (
                read_geoparquet(self.spark, self.source)
                .limit(0)
                .withColumn("city_key", F.lit(""))
            )
            return empty_df if layer == Layer.RAW else enrich(empty_df)
        scans, path_groups = [], {}
        for city in cities:
            if _get_path_override(layer, city):
                scans.append(
                    self.read(layer, city).withColumn("city_key", F.lit(city.key))
                )
            else:
                folder, schema = self._stored(layer, city)
                path_groups.setdefault((folder.rpartition("/")[0], schema), []).append(
                    folder
                )
        for (base_path, schema), paths in path_groups.items():
            read_schema = StructType([*schema]).add("city_key", "string")
            df = (
                self.spark.read.schema(read_schema)
                .option("basePath", base_path)
                .parquet(*paths)
            )
            scans.append(df.select(*map(quoted, read_schema.names)))
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def union(self, layer: Layer, cities: Sequence[City]) -> DataFrame:
        """Like ``scan``, but with the ``city`` name instead of ``city_key``."""
        return self.labelled(self.scan(layer, cities))

    def labelled(self, rows: DataFrame) -> DataFrame:
        """Replace ``city_key`` with the ``city`` name."""
        names = create_small_df(
            self.spark,
            ((city.key, city.name) for city in self.cities),
            "city_key string, city string",
        )
        return rows.drop("city").join(names, "city_key").drop("city_key")

    def _finish(self, layer: Layer, cities: Sequence[City], schema: StructType) -> None:
        for city in cities:
            folder = self.folder(layer, city)
            self._found[layer, city] = _LayerLocation(folder, schema)
            if layer == Layer.RAW and city.raw_path:
                folders.write_bytes(self.spark, f"{city.raw_path}/{_EXTRACTED}", b"")
            elif city.raw_path and not folders.exists(
                self.spark, f"{city.raw_path}/{_EXTRACTED}"
            ):
                folders.write_bytes(self.spark, f"{folder}/{_SUPPLIED}", b"")
            folders.mark_finished(self.spark, folder)

    def _lacking(self, layer: Layer, cities: Sequence[City]) -> list[City]:
        completed = self.finished(layer, cities)
        return [city for city in cities if city not in completed]

    def _stored(self, layer: Layer, city: City) -> _LayerLocation:
        if (layer, city) not in self._found:
            folder = self.folder(layer, city)
            if layer == Layer.ENRICHED and (generation := self.generation(city)):
                folder = f"{self.generation_folder(generation)}/city_key={city.key}"
            df = self.spark.read.option("recursiveFileLookup", True).parquet(folder)
            self._found[layer, city] = _LayerLocation(folder, df.schema)
        return self._found[layer, city]


def _get_path_override(layer: Layer, city: City) -> str | None:
    return city.raw_path if layer == Layer.RAW else city.enriched_path
