"""Skew-tolerant joins between rows and their group-level aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate on its grouping columns, so that a skewed key can be split across tasks.

    A plain join would reuse the aggregate's partitioning, which prevents adaptive query execution from
    splitting skewed partitions. An extra derived join key forces a separate shuffle of the aggregate.
    """
    left, right = (side.withColumn("_hash", F.xxhash64(*on)) for side in (df, summary))
    return left.join(right, ["_hash", *on], how).drop("_hash")
