from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from parapet.llm.frames import map_chunks
from parapet.llm.packed import PACKED_FIELDS, PackedAggregate, bucket_count
from parapet.llm.words import mix64, run_start_mask
from tests.compare import assert_rows_equal


@pytest.mark.parametrize(("rows", "buckets"), [(0, 1), (1, 1), (6000, 1), (6000, 100)])
def test_counts_are_exact_and_batch_size_is_bounded_under_key_skew(
    spark, rows, buckets
):
    def sum_counts(records):
        assert len(records) < 150
        group_starts = np.flatnonzero(run_start_mask(records["number"]))
        sums = records.take(group_starts)
        sums["count"] = np.add.reduceat(records["count"], group_starts)
        return sums

    dtype = np.dtype([("number", "<u8"), ("count", "<i4")])
    aggregator = PackedAggregate(
        dtype,
        lambda records: mix64(records["number"]),
        sum_counts,
        bucket_count(spark, buckets),
        240,
    )
    numbers = spark.range(rows, numPartitions=3).select(
        F.expr("string(IF(id % 3 = 0, 0, id % 500))")
    )
    packed = map_chunks(
        numbers,
        lambda chunk: aggregator.pack(number=chunk.cast("int64").to_numpy(), count=1),
        PACKED_FIELDS,
        40,
    )
    counts = aggregator.finish(
        packed,
        lambda sums: {name: sums[name].copy() for name in dtype.names},
        "number INT, count INT",
    )
    assert_rows_equal(
        counts, Counter(n % 500 if n % 3 else 0 for n in range(rows)).items()
    )
