"""Persistent table of enriched footprints, updated incrementally by merging changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.operators.changes import as_initial_versions, as_versions, newer_versions
from parapet.operators.footprints import deduplicate, enrich
from parapet.sources.geoparquet import write_geoparquet
from parapet.sources.keyed_table import KeyedTable, with_batch_id


class FootprintTable:
    """One enriched row per ``id``, stored as GeoParquet under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = KeyedTable(spark, root, ["id"], write_geoparquet, by_key=True)

    def start(self, buildings: DataFrame) -> None:
        """Load the published layer, unless the table is already initialised."""
        self._table.upsert(as_initial_versions(enrich(deduplicate(buildings))), 0)

    def merge(self, changes: DataFrame) -> None:
        """Enrich and upsert changes that are newer than the stored rows, ignoring stale and duplicate ones."""
        batch_id = self._table.batches[-1] + 1
        schema = self._table.read().schema
        incoming = changes.withColumn("update_time", F.col("changed_at"))
        data_columns = [
            name
            for name in incoming.drop("id", "change_id", "changed_at").columns
            if name in schema.names
        ]
        updates = newer_versions(
            self._table, with_batch_id(as_versions(incoming, *data_columns), batch_id)
        )
        self._table.upsert(enrich(updates).to(schema), batch_id)

    def read(self) -> DataFrame:
        """Return the current, non-deleted buildings. ``change_id`` is the last applied change, or null."""
        return (
            self._table.read()
            .where(~F.col("is_deleted"))
            .drop("is_deleted", "changed_at")
        )
