"""A merge-on-read Parquet table that supports upserts in numbered batches.

    <root>/full=0/     full snapshot as of batch 0
    <root>/delta=1/    rows inserted or updated by batch 1
    <root>/merged=30/  compacted deltas up to batch 30

A folder is committed once it has a completion marker. The cost of a batch is proportional to the rows it changes,
an interrupted batch leaves the table unchanged, and the committed folders record which batches have been applied.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions.arrow import column_function
from parapet.operators.ranking import top_per_group
from parapet.sources import folders
from parapet.sources.tables import overwrite_partitions, write_parquet

BATCH = "_batch"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))


@column_function("bigint")
def _range_of(keys: pa.Array, *, starts: list) -> pa.Array:
    """Return each key's range index, given the boundaries in ``starts``. Null keys map to the first range."""
    indices = np.zeros(len(keys), np.int64)
    not_null = keys.is_valid().to_numpy(zero_copy_only=False)
    indices[not_null] = np.searchsorted(
        starts, keys.drop_null().to_numpy(zero_copy_only=False), "right"
    )
    return pa.array(indices)


class KeyedTable:
    """A table that keeps the row from the latest batch for each ``key``. Concurrent writers are not supported.

    Deltas are compacted after ``max_deltas`` batches to keep reads fast. The full snapshot is rewritten only once they
    reach a quarter of its size. With ``by_key``, the snapshot is range-partitioned on the first key column, so
    ``lookup`` can skip files that cannot contain the requested keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str],
        write: Callable[..., None] = write_parquet,
        max_deltas: int = 30,
        by_key: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.key = list(key)
        self._write = write
        self._max_deltas = max_deltas
        self._by_key = by_key
        self._schema = None
        self._finished = {"full": set(), "merged": set(), "delta": set()}
        for layer_type, _, batch_id in (
            name.partition("=")
            for name in folders.list_completed_subfolders(spark, root)
        ):
            if layer_type in self._finished:
                self._finished[layer_type].add(int(batch_id))

    @property
    def batches(self) -> list[int]:
        """The committed batch IDs, in ascending order."""
        return sorted(self._finished["full"] | self._finished["delta"])

    def pending(self, batch_ids: Sequence[int]) -> list[int]:
        """Return the ``batch_ids`` that have not been committed yet, in ascending order."""
        committed = self.batches
        new = sorted(set(batch_ids) - set(committed))
        if new and committed and new[0] < committed[-1]:
            raise ValueError(
                f"Batch {new[0]} comes before batch {committed[-1]}, which {self.root} already holds"
            )
        return new

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have unique keys. Batches that are already committed are skipped."""
        if self.pending([batch_id]):
            self._store(
                with_batch_id(df, batch_id),
                "delta" if self.batches else "full",
                batch_id,
            )
            self._compact_if_due()

    def upsert_backlog(self, df: DataFrame, batch_ids: Sequence[int]) -> None:
        """Upsert batches into an initialised table in one pass, as plain Parquet. ``df`` needs a ``BATCH`` column."""
        if pending_ids := self.pending(batch_ids):
            deltas_df = df.where(F.col(BATCH).isin(pending_ids)).withColumn(
                "delta", F.col(BATCH)
            )
            overwrite_partitions(deltas_df, self.root, "delta", pending_ids)
            for batch_id in pending_ids:
                folders.mark_finished(self.spark, f"{self.root}/delta={batch_id}")
                self._finished["delta"].add(batch_id)
            self._compact_if_due()

    def read(self) -> DataFrame:
        return self._current().drop(BATCH)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the latest rows matching ``keys``, including ``BATCH``. Only matching rows are deduplicated."""
        snapshot, *deltas = self._layers()
        snapshot_paths = (
            self._files_holding(snapshot, keys) if self._by_key else [snapshot]
        )
        return self._latest(
            self._match(self._scan(snapshot_paths + deltas), keys, "left_semi")
        )

    def written_by(self, batches: Sequence[int]) -> DataFrame:
        """Return the rows upserted by the given batches, including the ``BATCH`` column."""
        return self._scan(
            [
                f"{'delta' if batch in self._finished['delta'] else 'full'}={batch}"
                for batch in batches
            ]
        )

    def _store(self, df: DataFrame, layer_type: str, batch_id: int) -> None:
        if layer_type == "full" and self._by_key:
            df = df.repartitionByRange(self.key[0]).sortWithinPartitions(*self.key)
        self._write(
            df, f"{self.root}/{layer_type}={batch_id}", replace=True
        )  # Can only overwrite uncommitted data.
        self._finished[layer_type].add(batch_id)
        self._schema = df.schema

    def _compact_if_due(self) -> None:
        layers = self._layers()
        if sum(layer.startswith("delta") for layer in layers) >= self._max_deltas:
            full_size, *delta_sizes = (
                folders.size_in_bytes(self.spark, f"{self.root}/{layer}")
                for layer in layers
            )
            if 4 * sum(delta_sizes) >= full_size:
                self._store(self._current(), "full", self.batches[-1])
            else:
                self._store(
                    self._latest(self._scan(layers[1:])), "merged", self.batches[-1]
                )

    def _layers(self) -> list[str]:
        """Return the latest snapshot folder, the latest merged folder if newer, and all subsequent deltas."""
        if not self._finished["full"]:
            raise FileNotFoundError(f"{self.root} holds no finished batch")
        snapshot_id = max(self._finished["full"])
        merged_id = max([snapshot_id, *self._finished["merged"]])
        deltas = (
            f"delta={batch_id}"
            for batch_id in self._finished["delta"]
            if batch_id > merged_id
        )
        return [
            f"full={snapshot_id}",
            *[f"merged={merged_id}"] * (merged_id > snapshot_id),
            *deltas,
        ]

    def _files_holding(self, layer: str, keys: DataFrame) -> list[str]:
        """Return the files whose key range covers any of ``keys``, or the first file. The index is built lazily."""
        index_path = f"{self.root}/{layer}/_index/ranges"
        key = self.key[0]
        if not folders.is_finished(self.spark, index_path):
            by_file = self._scan([layer]).groupBy(
                F.col("_metadata.file_name").alias("file")
            )
            write_parquet(
                by_file.agg(F.min(F.struct(key))[key].alias("start")), index_path
            )
        ranges = sorted(
            self.spark.read.parquet(index_path).collect(),
            key=lambda r: (r.start is not None, r.start),
        )
        if len(ranges) < 2:
            return [layer]
        indices = (
            keys.select(_range_of(key, starts=[r.start for r in ranges[1:]]))
            .distinct()
            .collect()
        )
        return [f"{layer}/{ranges[i].file}" for (i,) in indices or [(0,)]]

    def _current(self) -> DataFrame:
        snapshot, *deltas = self._layers()
        if not deltas:
            return self._scan([snapshot])
        updates_df = self._latest(self._scan(deltas))
        return self._match(self._scan([snapshot]), updates_df, "left_anti").unionByName(
            updates_df
        )

    def _scan(self, layers: list[str]) -> DataFrame:
        paths = [f"{self.root}/{layer}" for layer in layers]
        self._schema = self._schema or self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, df: DataFrame) -> DataFrame:
        return top_per_group(df, self.key, [F.desc(BATCH)], 1)

    def _match(self, df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        join_keys_df = keys.select(
            *(F.col(name).alias(f"_wanted_{name}") for name in self.key)
        )
        return df.join(
            join_keys_df,
            [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in self.key],
            how,
        )
