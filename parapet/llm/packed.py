"""Aggregate large numbers of small records with high-cardinality, nearly unique keys.

As individual rows, these records cost far more to shuffle and group than to compute. Instead, each batch is packed
into one row per key bucket. Spark shuffles and sorts the packed rows, and each task merges one bucket at a time.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from parapet.llm.frames import Columns, map_batches
from parapet.llm.words import run_start_mask

PACKED_FIELDS = "bucket INT, records BINARY"


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, min_buckets: int) -> int:
    """Round ``min_buckets`` up to a positive multiple of the shuffle partition count, so buckets distribute evenly."""
    return -(
        -max(min_buckets, 1) // _get_shuffle_partitions(spark)
    ) * _get_shuffle_partitions(spark)


@dataclass(frozen=True)
class PackedAggregate:
    """Aggregates records of ``dtype`` by ``key``, a uniformly distributed unsigned 64-bit hash.

    ``merge`` receives records sorted by key and must preserve that order. It must also be associative, since it runs on
    each batch before the shuffle and again whenever ``waiting_bytes`` are buffered. As a result, hot keys need no extra
    memory, and a task holds little more than the distinct keys of a single bucket.
    """

    dtype: np.dtype
    key: Callable[[np.ndarray], np.ndarray]
    merge: Callable[[np.ndarray], np.ndarray]
    buckets: int
    waiting_bytes: int = 32 << 20

    def pack(self, **fields: np.ndarray | int) -> Columns:
        """Build records from ``fields``, pre-aggregate them and pack them into one ``PACKED_FIELDS`` row per bucket."""
        records = np.empty(np.broadcast(*fields.values()).shape, self.dtype)
        for name in self.dtype.names:
            records[name] = fields[name]
        records = self._merged(records)
        bucket_ids = (self.key(records) >> 32) * self.buckets >> 32
        bucket_starts = np.flatnonzero(run_start_mask(bucket_ids))
        bounds = (np.append(bucket_starts, len(records)) * records.itemsize).astype(
            np.int32
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(records.view(np.uint8))]
        return {
            "bucket": bucket_ids[bucket_starts],
            "records": pa.Array.from_buffers(pa.binary(), len(bucket_starts), buffers),
        }

    def finish(
        self,
        packed_df: DataFrame,
        compute: Callable[[np.ndarray], Columns],
        schema: str,
    ) -> DataFrame:
        """Shuffle by bucket and apply ``compute`` to each bucket's merged records, returning rows with ``schema``."""

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            rows = (
                row
                for batch in batches
                for row in zip(
                    batch["bucket"].to_pylist(), batch["records"].to_pylist()
                )
            )
            for _, bucket_rows in groupby(rows, itemgetter(0)):
                yield compute(self._gathered(records for _, records in bucket_rows))

        partitioned_df = packed_df.repartitionById(
            _get_shuffle_partitions(packed_df.sparkSession), "bucket"
        )
        return map_batches(
            partitioned_df.sortWithinPartitions("bucket"), aggregate_partition, schema
        )

    def _gathered(self, chunks: Iterable[bytes]) -> np.ndarray:
        buffer = bytearray()
        merge_threshold = self.waiting_bytes
        for chunk in chunks:
            buffer += chunk
            if len(buffer) > merge_threshold:
                buffer = bytearray(
                    self._merged(np.frombuffer(buffer, self.dtype)).view(np.uint8)
                )
                merge_threshold = len(buffer) + self.waiting_bytes
        return self._merged(np.frombuffer(buffer, self.dtype))

    def _merged(self, records: np.ndarray) -> np.ndarray:
        return self.merge(records.take(np.argsort(self.key(records))))
