"""Persisted building aggregates, updated incrementally from batches of edits."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parapet.operators.changes import as_initial_versions, newer_versions
from parapet.sources.keyed_table import BATCH, KeyedTable


class RunningTotals:
    """Incremental sums per ``key``: each edit retracts the old row's contribution and adds the new row's.

    ``contributions`` maps building rows with a ``sign`` of 1 or -1 to rows of ``key``, ``BATCH`` and
    signed amounts. Amounts should be integers or decimals, so retractions leave no floating-point error.

    Each batch first stores the accepted rows with their previous versions, then derives the totals from
    them. To recover from a failure between the two steps, rerun the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        contributions: Callable[[DataFrame], DataFrame],
    ):
        self.key, self._contributions = key, contributions
        self.buildings = KeyedTable(spark, f"{root}/buildings", ["id"], by_key=True)
        self.totals = KeyedTable(spark, f"{root}/totals", [key])

    def start(self, published: DataFrame) -> None:
        """Write batch 0 from the published rows, one per ``id``, unless it already exists."""
        initial = as_initial_versions(published)
        self.buildings.upsert(
            initial.withColumn("previous", F.lit(None).cast(initial.schema)), 0
        )
        self.totals.upsert(self._moves([0]), 0)

    def apply(self, versions: DataFrame, batches: Sequence[int]) -> None:
        """Apply edits by ``BATCH``. Each batch is applied once and rewrites only the totals it affects.

        A backlog of batches shares a single scan of the stored files that cover its ids.
        """
        if pending := self.buildings.pending(batches):
            self.buildings.upsert_backlog(
                newer_versions(
                    self.buildings, versions.where(F.col(BATCH).isin(pending))
                ),
                pending,
            )
        if pending := self.totals.pending(self.buildings.batches):
            deltas = self._moves(pending)
            window = Window.partitionBy(self.key).orderBy(BATCH)
            totals = {
                name: F.sum(name).over(window)
                for name in deltas.drop(self.key, BATCH).columns
            }
            deltas_with_baseline = deltas.unionByName(self.totals.lookup(deltas))
            self.totals.upsert_backlog(
                deltas_with_baseline.withColumns(totals).to(deltas.schema), pending
            )

    def start_and_now(self) -> DataFrame:
        """Return the current totals, with the batch 0 totals in the struct column ``start``."""
        initial = self.totals.written_by([0]).select(
            self.key, F.struct("*").alias("start")
        )
        return self.totals.read().join(initial, self.key, "left")

    def _moves(self, batches: Sequence[int]) -> DataFrame:
        """Compute the delta that each batch applies to each total."""
        accepted = self.buildings.written_by(batches)
        columns = accepted.drop("previous", BATCH).columns
        new = F.struct(*columns, F.lit(1).alias("sign"))
        old = F.struct(
            *(f"previous.{name}" for name in columns), F.lit(-1).alias("sign")
        )
        amounts = self._contributions(
            accepted.select(BATCH, F.inline(F.array(new, old))).where("NOT is_deleted")
        )
        sums = (
            F.sum(name).alias(name) for name in amounts.drop(self.key, BATCH).columns
        )
        return amounts.groupBy(self.key, BATCH).agg(*sums)
