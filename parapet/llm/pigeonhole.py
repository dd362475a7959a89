"""Inverted index for the Jaccard join, built by partitioning the shingle universe into segments per size band.

If two sets differ in at most H shingles, and each segment is allocated a budget of 0, 1 or 2 with a total of H + 1,
then by the pigeonhole principle some segment differs in fewer shingles than its budget. A set therefore finds all its
matches by probing some segments exactly (1) and some within one deletion (2), allocating the H + 1 to the cheapest probes.
See Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins" (2015).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.kernels.arrays import expand_runs, offsets
from parapet.llm.frames import (
    Columns,
    get_list_offsets,
    map_chunks,
    checkpoint_and_release,
)
from parapet.llm.words import mix64, spread
from parapet.operators.skew import join_summary


def get_size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band of each set size, defined as the bit length of the size."""
    return np.frexp(sizes)[1].astype(np.int64)


@dataclass(frozen=True)
class SegmentedSets:
    """A batch of segmented sets. A set has one *placement* in each band that may contain a match of smaller or equal size."""

    owner: np.ndarray  # Per placement: set index.
    band: np.ndarray  # Per placement: size band.
    at_home: np.ndarray  # Per placement: whether this is the set's own size band.
    placement: np.ndarray  # Per segment: placement index.
    number: np.ndarray  # Per segment: position within the placement.
    signature: np.ndarray  # Per segment: hash of the band, position and content.
    segment: np.ndarray  # Per placed shingle: segment index.
    shingle: (
        np.ndarray
    )  # Per placed shingle: its hash, which is summed into the segment signature.


@dataclass(frozen=True)
class PartitionScheme:
    """Size bounds and segmentation for a Jaccard threshold of ``percent`` / 100, using integer arithmetic."""

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent")

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        return -(-size * self.percent // 100)

    def largest_partner(self, size: np.ndarray) -> np.ndarray:
        return size * 100 // self.percent

    def max_difference(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference, in shingles, between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def max_difference_in_band(self, size_expr: str, band_expr: str) -> Column:
        """Return ``max_difference`` between a set and its largest possible match in the given band."""
        size_expr = f"bigint({size_expr})"
        band_max = f"(shiftleft(1L, {band_expr}) - 1)"
        max_match_size = f"IF({size_expr} <= {band_max}, {size_expr} * 100 div {self.percent}, {band_max})"
        return F.expr(
            f"({size_expr} + {max_match_size}) * {100 - self.percent} div {100 + self.percent}"
        )

    def band_count(self, size_expr: str) -> Column:
        """Return the number of bands a set is placed in."""
        return F.expr(
            f"length(bin({size_expr})) - length(bin((bigint({size_expr}) * {self.percent} + 99) div 100)) + 1"
        )

    def is_enough(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether sets of these sizes meet the Jaccard threshold when they share ``overlap`` shingles."""
        return 100 * overlap.cast("long") >= self.percent * (
            size.cast("long") + other_size - overlap
        )

    def segment_count(self, band: np.ndarray) -> np.ndarray:
        """Return the number of segments per band, with 20% headroom so even its largest set can skip frequent segments."""
        band_max = (1 << band) - 1
        return (
            (self.max_difference(band_max, self.largest_partner(band_max)) + 1) * 6 // 5
        )

    def cut(self, shingles: np.ndarray, bounds: np.ndarray) -> SegmentedSets:
        sizes = np.diff(bounds)
        set_idx, band = spread(
            np.maximum(get_size_band(self.smallest_partner(sizes)), 1),
            get_size_band(sizes) + 1,
        )
        counts = self.segment_count(band)
        placement, position = expand_runs(counts)
        placement_idx, shingle_idx = spread(bounds[set_idx], bounds[set_idx + 1])
        shingle = shingles[shingle_idx]
        segment = offsets(counts)[placement_idx] + (
            (shingle >> 33).astype(np.int64) * counts[placement_idx] >> 31
        )
        signature = mix64((position << 6 | band[placement]).astype(np.uint64))
        np.add.at(signature, segment, shingle)
        return SegmentedSets(
            set_idx,
            band,
            band == get_size_band(sizes)[set_idx],
            placement,
            position,
            signature,
            segment,
            shingle,
        )

    def _entries(self, sets: pa.Array, node: pa.Array, component: pa.Array) -> Columns:
        """Build index entries for each segment's subset and all of its single-deletion variants."""
        bounds = get_list_offsets(sets)
        batch = self.cut(sets.flatten().to_numpy().view(np.uint64), bounds)
        size = np.diff(bounds)[batch.owner]
        probe_budget = (
            self.max_difference(size, np.minimum(size, (1 << batch.band) - 1)) + 1
        )
        segment = np.concatenate((np.arange(len(batch.signature)), batch.segment))
        placement = batch.placement[segment]
        return {
            "signature": np.concatenate(
                (batch.signature, batch.signature[batch.segment] - batch.shingle)
            ).view(np.int64),
            "deleted": np.arange(len(segment)) >= len(batch.signature),
            "node": node.take(batch.owner[placement]),
            "component": component.take(batch.owner[placement]),
            "size": size[placement],
            "band": batch.band[placement],
            "at_home": batch.at_home[placement],
            "spare": (2 * self.segment_count(batch.band) - probe_budget)[placement],
            "segment": batch.number[segment],
        }

    def postings(self, sets_df: DataFrame) -> DataFrame:
        """Build posting lists from (``shingles``, ``node``, ``component``) rows, along with each set's cheapest probes.

        Each list is keyed by ``signature`` and ``deleted``. Rows with ``probe`` set are lookups; the rest are postings.
        For any two similar sets in different components, the larger probes a list that contains the smaller. A
        signature found in only one component cannot produce such a pair and is not considered shared.
        """
        schema = """
            signature BIGINT, deleted BOOLEAN, node BIGINT, component BIGINT,
            size INT, band INT, at_home BOOLEAN, spare INT, segment INT
        """
        entries = map_chunks(
            sets_df.select("shingles", "node", "component"),
            self._entries,
            schema,
            1 << 20,
        )
        posting_counts = entries.groupBy("signature").agg(
            F.count_if(F.expr("at_home AND NOT deleted")).alias("subsets"),
            F.count_if(F.expr("at_home AND deleted")).alias("deletions"),
            F.expr("min(component) < max(component) AND NOT bool_and(deleted)").alias(
                "shared"
            ),
        )
        posting_counts = checkpoint_and_release(
            posting_counts.where("shared").drop("shared")
        )
        return checkpoint_and_release(
            _allocate_probes(join_summary(entries, posting_counts, ["signature"]))
        )


def _allocate_probes(entries: DataFrame) -> DataFrame:
    """Allocate probes greedily, skipping each set's most expensive lookup steps.

    Each segment has two steps: an exact lookup, then lookups within one deletion. The second requires the first, so it
    is ranked by the higher of the two costs. Segments on no shared list are free and never skipped, so they need no row.
    """
    segment_window = Window.partitionBy("node", "band", "segment")
    exact_cost = F.sum(F.expr("IF(deleted, 0, subsets - int(at_home))")).over(
        segment_window
    )
    deletion_cost = F.sum("one_apart").over(segment_window)
    entries = entries.withColumn("one_apart", F.expr("IF(deleted, subsets, deletions)"))
    costs_df = entries.repartition("node", "band").withColumns(
        {"exact": exact_cost, "near": deletion_cost}
    )
    steps_df = costs_df.selectExpr(
        "*", "posexplode(array(exact, greatest(exact, near))) AS (step, cost)"
    )

    cost_desc_window = Window.partitionBy("node", "band").orderBy(
        F.desc("cost"), F.desc("step"), "segment"
    )
    ranked_df = steps_df.withColumn(
        "taken", F.dense_rank().over(cost_desc_window) > F.col("spare")
    )
    roles_expr = """stack(3,
        false, deleted,     step = 0 AND at_home,
        true,  false,       step = 0 AND taken AND NOT deleted AND cost > 0,
        true,  NOT deleted, step = 1 AND taken AND one_apart > 0
    ) AS (probe, deleted, applies)"""
    return (
        ranked_df.selectExpr("signature", "node", "component", "size", roles_expr)
        .where("applies")
        .drop("applies")
    )
