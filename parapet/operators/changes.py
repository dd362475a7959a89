"""Apply a change log to the building layer.

Each change contains the full new row. Only the latest change per id takes effect, ordered by ``changed_at``
and then ``change_id``, so duplicates and out-of-order arrival do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.functions.names import all_columns, quoted
from parapet.functions.values import utc_date
from parapet.operators.footprints import deduplicate
from parapet.operators.ranking import with_ordered_window, top_per_group
from parapet.session import checkpoint, create_small_df
from parapet.sources.keyed_table import BATCH, KeyedTable

VERSION_COLUMNS = ("change_id", "changed_at", "is_deleted")


def as_versions(
    changes: DataFrame, *columns: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Convert changes to rows of ``id``, the version columns, ``columns`` (null for deletes) and ``also``."""
    is_deleted = F.col("change_kind") == "delete"
    data_columns = (
        F.when(~is_deleted, F.col(quoted(name))).alias(name) for name in columns
    )
    return changes.select(
        "id",
        "change_id",
        "changed_at",
        is_deleted.alias("is_deleted"),
        *data_columns,
        *also,
    )


def as_initial_versions(df: DataFrame) -> DataFrame:
    """Convert published rows to initial versions that any change supersedes."""
    defaults = F.lit(None).cast("bigint"), F.lit(None).cast("timestamp"), F.lit(False)
    return df.withColumns(dict(zip(VERSION_COLUMNS, defaults)))


def latest_versions(versions: DataFrame, *group_columns: str) -> DataFrame:
    return top_per_group(
        versions, ["id", *group_columns], [F.desc("changed_at"), F.desc("change_id")], 1
    )


def monthly_batches(
    changes: DataFrame, batch_log: KeyedTable, applied_ids: Sequence[int]
) -> tuple[Column, list[int]]:
    """Batch changes by the UTC month they were received. Return the ``BATCH`` column and the pending batch ids.

    ``batch_log``, keyed by ``month``, stores a fingerprint of each month's changes as of its last batch id. Any month
    whose fingerprint has changed gets a new batch id, regardless of its age. Duplicate changes have no effect.
    """
    month = F.date_format(utc_date("received_at"), "yyyyMM").cast("bigint")
    fingerprint = F.concat_ws(" ", F.count("*"), F.bit_xor(F.xxhash64("change_id")))
    months = (
        changes.select(month.alias("month"), "change_id")
        .distinct()
        .groupBy("month")
        .agg(fingerprint)
        .collect()
    )
    logged = batch_log.read().collect() if batch_log.batches else []
    applied = {(row.month, row.content) for row in logged if row.number in applied_ids}
    next_id = max([0, *batch_log.batches, *applied_ids]) + 1
    pending = [
        (*entry, batch_id)
        for batch_id, entry in enumerate(
            sorted(set(map(tuple, months)) - applied), next_id
        )
    ]
    if pending:
        batch_log.upsert(
            create_small_df(
                changes.sparkSession,
                pending,
                "month bigint, content string, number bigint",
            ),
            pending[-1][2],
        )
    batch_ids = {key: batch_id for key, _, batch_id in pending}
    lookup = F.map_from_arrays(
        *(
            F.lit(list(items)).cast("array<bigint>")
            for items in (batch_ids, batch_ids.values())
        )
    )
    return lookup[month].alias(BATCH), list(batch_ids.values())


def newer_versions(table: KeyedTable, versions: DataFrame) -> DataFrame:
    """Return the latest version per ``id`` and ``BATCH`` if it supersedes the prior row, added as ``previous``.

    Deleted ids stay in the table as tombstones, so a late-arriving older change cannot restore them.
    """
    stored = table.lookup(versions.select("id").distinct()).select(
        *all_columns(versions)
    )
    incoming = latest_versions(versions, BATCH).withColumn("_is_new", F.lit(True))
    history = incoming.unionByName(stored, allowMissingColumns=True)
    preceding_window = (
        Window.partitionBy("id")
        .orderBy(BATCH)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    version_key = F.struct("changed_at", "change_id")
    row = F.struct(*all_columns(versions, BATCH))
    history = history.withColumn(
        "previous", F.max_by(row, version_key).over(preceding_window)
    )
    is_newer = version_key > F.struct("previous.changed_at", "previous.change_id")
    return history.where(F.col("_is_new") & is_newer).drop("_is_new")


def version_history(published: DataFrame, versions: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ``id``, with ``version_no``, ``valid_from`` and ``valid_to``.

    ``published`` must have one row per id and the same data columns as ``versions``.
    """
    changed_ids = versions.select("id", F.lit(True).alias("_edited")).distinct()
    initial_versions = checkpoint(
        as_initial_versions(published).join(changed_ids, "id", "left")
    )
    # Most buildings never change, and their single version needs no sorting.
    unchanged = initial_versions.where("_edited IS NULL").withColumn(
        "running", F.lit(1)
    )
    events = (
        initial_versions.where("_edited")
        .drop("_edited")
        .unionByName(deduplicate(versions, "change_id"))
    )
    is_upsert = ~F.col("is_deleted")
    windowed = with_ordered_window(
        events,
        ["id"],
        ["changed_at", "change_id"],
        is_upsert.cast("int"),
        following="changed_at",
    )
    return (
        windowed.where(is_upsert)
        .unionByName(unchanged, allowMissingColumns=True)
        .select(
            "id",
            F.col("running").cast("int").alias("version_no"),
            "change_id",
            F.col("changed_at").alias("valid_from"),
            F.col("following").alias("valid_to"),
            *published.drop("id").columns,
        )
    )


def valid_at(timestamp: Column) -> Column:
    """Return whether a ``version_history`` row was valid as of ``timestamp``."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    return (valid_from.isNull() | (valid_from <= timestamp)) & (
        valid_to.isNull() | (timestamp < valid_to)
    )
