"""Sessionize and deduplicate load requests. Only the first per supported city and user session has any effect."""

from collections.abc import Iterator, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from parapet.cities.config import City
from parapet.functions.values import normalise_text
from parapet.session import checkpoint, create_small_df


def assign_sessions(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, normalised ``city`` and a ``session_no`` that increments when ``session_id`` changes.

    Range partitions are numbered independently, so the single-task global window sees only one row per partition.
    """
    requests_df = requests.select(
        "request_id", "session_id", normalise_text("city").alias("city")
    )
    requests_df = checkpoint(
        requests_df.repartitionByRange("request_id").withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    local_window = Window.partitionBy("range_no").orderBy("request_id")
    global_window = Window.orderBy("range_no")
    is_change = (F.row_number().over(local_window) > 1) & ~F.lag("session_id").over(
        local_window
    ).eqNullSafe(F.col("session_id"))
    changes_df = requests_df.withColumn("is_change", is_change).withColumn(
        "changes", F.count_if("is_change").over(local_window)
    )
    boundaries_df = changes_df.groupBy("range_no").agg(
        F.min_by("session_id", "request_id").alias("first"),
        F.max_by("session_id", "request_id").alias("last"),
        F.max("changes").alias("changes"),
    )
    is_new_session = ~F.lag("last").over(global_window).eqNullSafe(F.col("first"))
    increments_df = boundaries_df.withColumn(
        "step",
        F.lag("changes", default=0).over(global_window) + is_new_session.cast("long"),
    )
    offsets_df = increments_df.select(
        "range_no", F.sum("step").over(global_window).alias("earlier")
    )
    joined_df = changes_df.join(F.broadcast(offsets_df), "range_no")
    return joined_df.selectExpr("request_id", "city", "earlier + changes AS session_no")


def iter_session_loads(
    requests: DataFrame, cities: Sequence[City]
) -> Iterator[list[Row]]:
    """Yield each session's loads (``session_no``, ``city``, ``first_request``) in order, from ``assign_sessions`` rows.

    Sessions with no loads are skipped, except for the last one, because starting it still drops the views.
    """
    supported_df = create_small_df(
        requests.sparkSession, {(city.name,) for city in cities}, "city string"
    )
    grouped_requests = requests.join(supported_df, "city", "left_semi").groupBy(
        "session_no", "city"
    )
    loads_df = grouped_requests.agg(F.min("request_id").alias("first_request"))
    last_session_df = requests.agg(F.max("session_no").alias("session_no")).dropna()
    rows = (
        loads_df.unionByName(last_session_df, allowMissingColumns=True)
        .orderBy("session_no", "first_request")
        .toLocalIterator()
    )
    for _, session_rows in groupby(rows, lambda row: row.session_no):
        yield [load for load in session_rows if load.city]
