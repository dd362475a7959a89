"""Ranks, running totals and exact percentiles that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.session import checkpoint, checkpoint_observing

MAX_TASK_ROWS = 500_000


def top_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their row number in ``rank_col`` if given.

    Spark applies the limit in every task before the shuffle, so a skewed group costs ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    top = df.withColumn("_position", row_number).where(F.col("_position") <= k)
    return (
        top.withColumnRenamed("_position", rank_col)
        if rank_col
        else top.drop("_position")
    )


def most_frequent(value_col: str, count: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, breaking ties by smallest value."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(count), value_col))
    )[value_col]


def with_ordered_window(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    weight: Column | None = None,
    following: str | None = None,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Apply window functions to groups of any size, including the whole table.

    Adds ``running``, the cumulative weight including the current row (by default its rank), and ``total``, the
    group's total weight. If ``following`` names a column, its lead value is added as the column ``following``.
    ``order_by`` must be ascending and have no ties.

    A table with more than ``max_task_rows`` rows is range-partitioned into even slices. Each slice is scanned
    independently, and only the groups that span slices exchange their subtotals.
    """
    keyed = df.withColumns(
        {
            "_group": F.struct(F.lit(0), *group_by),
            "_order": F.struct(*order_by),
            "_weight": F.lit(1) if weight is None else weight,
            "_value": F.struct(following or F.lit(0)),
            "_slice": F.lit(0),
        }
    )
    rows, metrics = checkpoint_observing(keyed, count=F.count("*"))
    window = Window.partitionBy("_slice", "_group")
    running = F.sum("_weight").over(
        window.orderBy("_order").rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum("_weight").over(window)
    next_value = F.lead("_value").over(window.orderBy("_order"))
    if metrics["count"] > max_task_rows:
        # Range bounds come from a sample, so checkpoint to keep the slices stable across both reads.
        rows = checkpoint(
            rows.repartitionByRange("_group", "_order").withColumn(
                "_slice", F.spark_partition_id()
            )
        )
        rows = rows.join(
            F.broadcast(_compute_slice_carries(rows)), ["_slice", "_group"], "left"
        )
        running = running + F.zeroifnull("_before")
        total = total + F.zeroifnull("_elsewhere")
        next_value = F.coalesce(next_value, "_next")
    window_cols = [running.alias("running"), total.alias("total")]
    return rows.select(
        *df.columns,
        *window_cols,
        *([next_value[following].alias("following")] if following else []),
    )


def _compute_slice_carries(sliced: DataFrame) -> DataFrame:
    """Compute cross-slice subtotals and lead values for groups that span slices: at most two rows per slice."""
    subtotals = sliced.groupBy("_slice", "_group").agg(
        F.sum("_weight").alias("_weight"), F.min_by("_value", "_order").alias("_value")
    )
    window = Window.partitionBy("_group")
    return subtotals.select(
        "_slice",
        "_group",
        (F.sum("_weight").over(window.orderBy("_slice")) - F.col("_weight")).alias(
            "_before"
        ),
        (F.sum("_weight").over(window) - F.col("_weight")).alias("_elsewhere"),
        F.lead("_value").over(window.orderBy("_slice")).alias("_next"),
        F.count("*").over(window).alias("_slices"),
    ).where("_slices > 1")


def exact_percentiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    interpolate: bool = True,
) -> DataFrame:
    """Return ``value_count`` and one percentile column per fraction for each group, ignoring nulls.

    A fraction ``p`` maps to position ``p * (n - 1)``. A position between two values is linearly
    interpolated, or takes the lower value if ``interpolate`` is false.
    """
    counts = (
        df.where(F.col(value_col).isNotNull()).groupBy(*group_by, value_col).count()
    )
    cumulative = with_ordered_window(
        counts, group_by, [value_col], weight=F.col("count")
    )

    def percentile(fraction: float) -> Column:
        position = fraction * (F.col("total") - 1)
        lower, upper = (
            F.min(F.when(F.col("running") > fn(position), F.col(value_col)))
            for fn in (F.floor, F.ceil)
        )
        return (
            lower + (upper - lower) * F.max(position - F.floor(position))
            if interpolate
            else lower
        )

    columns = (percentile(fraction).alias(name) for name, fraction in fractions.items())
    return cumulative.groupBy(*group_by).agg(
        F.max("total").alias("value_count"), *columns
    )
