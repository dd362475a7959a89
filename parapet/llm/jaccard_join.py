"""An exact Jaccard self-join on word shingles, and the groups of near duplicates that it links.

``pigeonhole`` finds the candidates. Three things keep the work in proportion to the corpus:

* A first pass counts segment subsets only. A set with enough segments that nobody shares has an allocation that
  costs nothing and so has no partner. Only the other sets are stored.
* Each of those is verified against a few central sets that share a subset with it. That joins a group of near copies
  with a few comparisons per member. A set with enough segments or shingles that no other group shares has no further
  partner, and only the rest are indexed with their deletions.
* What remains are pairs from different groups. All of them are verified, except those that two exact bounds rule
  out: how many shingles a set shares with any other group, and in how many bits two sets' parity bitmaps differ.

Shingles are compared by their 64-bit hashes, and the holders of subsets by their number, their first and such a hash.
"""

from functools import cached_property, partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.kernels.arrays import offsets
from parapet.llm.frames import (
    Columns,
    id_sort_key,
    get_list_offsets,
    map_chunks,
    lists_from_offsets,
    checkpoint_and_release,
    unpack_row,
)
from parapet.llm.packed import PACKED_FIELDS, PackedAggregate, bucket_count
from parapet.llm.pigeonhole import PartitionScheme
from parapet.llm.words import (
    TokenizedBatch,
    mix64,
    run_start_mask,
    spread,
    window_hashes,
)
from parapet.operators.components import connected_components, with_component
from parapet.operators.skew import join_summary

_TEXT_KEY_COLUMNS = ["text_hash", "text_check"]
_POSTING_KEY_COLUMNS = ["signature", "deleted"]
_SUBSET_FIELDS = "signature BIGINT, size INT, band INT"
_PLACEMENT_DTYPES = {
    "text_hash": "<i8",
    "text_check": "<i4",
    "size": "<i4",
    "band": "i1",
}
_SUBSET_DTYPE = np.dtype([("signature", "<u8"), *_PLACEMENT_DTYPES.items()])
_COUNT_DTYPE = np.dtype([*_PLACEMENT_DTYPES.items(), ("count", "<i4")])
_TEXT_BYTES_PER_BUCKET = 12 << 20
_PARITY_WORDS = 8
BLOCK_ROWS = 64


def _text_key() -> tuple[Column, Column]:
    """96 bits that stand for a text, so that exact copies are handled once."""
    return F.xxhash64("text").alias("text_hash"), F.hash("text").alias("text_check")


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, and their bounds. A shorter text is one shingle."""
    words = TokenizedBatch(texts, fold_case=True)
    starts = words.bounds[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(words) + len(texts) * (width - 1), np.uint64)
    padded[spread(starts, starts + words.counts)[1]] = words.hashes
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    row, window = spread(starts, starts + counts)
    shingles = mix64(window_hashes(padded, width)[window])
    for own in np.split(shingles, offsets(counts)[1:-1]):
        own.sort()
    distinct = run_start_mask(row, shingles)
    return shingles[distinct], offsets(np.bincount(row[distinct], minlength=len(texts)))


def _get_non_empty_segments(
    shingles: np.ndarray, bounds: np.ndarray, scheme: PartitionScheme, **keys
) -> Columns:
    """Every subset that isn't empty, with its set's ``keys`` and the number of such subsets that it has in the band."""
    cut = scheme.cut(shingles, bounds)
    filled = np.flatnonzero(np.bincount(cut.segment))
    placement = cut.placement[filled]
    owner = cut.owner[placement]
    return {name: key.take(owner) for name, key in keys.items()} | {
        "signature": cut.signature[filled].view(np.int64),
        "size": np.diff(bounds)[owner],
        "band": cut.band[placement],
        "filled": np.bincount(placement)[placement],
    }


def _find_prunable_sets(
    own: DataFrame, keys: list[str], scheme: PartitionScheme
) -> DataFrame:
    """The sets whose ``count`` of unshared segments is, in each of their bands, more than a partner may differ in."""
    bands = (
        own.where(F.col("count") > scheme.max_difference_in_band("size", "band"))
        .groupBy(*keys, "size")
        .count()
    )
    return checkpoint_and_release(
        bands.where(F.col("count") == scheme.band_count("size")).select(*keys, "size")
    )


def _merge_by_signature(subsets: np.ndarray) -> np.ndarray:
    """One record per signature. Its ``size`` is 0 if different texts hold it."""
    is_first = run_start_mask(subsets["signature"])
    is_rival = ~is_first & run_start_mask(
        *(subsets[name] for name in _PLACEMENT_DTYPES)
    )
    holders = subsets.take(np.flatnonzero(is_first))
    holders["size"][np.cumsum(is_first)[is_rival] - 1] = 0
    return holders


def _count_key(tallies: np.ndarray) -> np.ndarray:
    return (tallies["text_hash"] ^ tallies["band"]).view(np.uint64)


def _sum_counts(tallies: np.ndarray) -> np.ndarray:
    first = np.flatnonzero(
        run_start_mask(*(tallies[name] for name in _PLACEMENT_DTYPES))
    )
    sums = tallies.take(first)
    sums["count"] = np.add.reduceat(tallies["count"], first)
    return sums


def _find_isolated_texts(
    texts: DataFrame, width: int, scheme: PartitionScheme, buckets: int
) -> DataFrame:
    """The texts that have so many segments to themselves that no other text can be similar.

    This pass has a record for about every second word of the corpus, so its records travel packed.
    """
    by_signature = PackedAggregate(
        _SUBSET_DTYPE, itemgetter("signature"), _merge_by_signature, buckets
    )
    by_placement = PackedAggregate(_COUNT_DTYPE, _count_key, _sum_counts, buckets)

    def subsets(lot: pa.Array, text_hash: pa.Array, text_check: pa.Array) -> Columns:
        keys = {"text_hash": text_hash.to_numpy(), "text_check": text_check.to_numpy()}
        return by_signature.pack(
            **_get_non_empty_segments(*build_shingle_sets(lot, width), scheme, **keys)
        )

    def unshared(holders: np.ndarray) -> Columns:
        sole = holders.take(np.flatnonzero(holders["size"]))
        return by_placement.pack(
            count=1, **{name: sole[name] for name in _PLACEMENT_DTYPES}
        )

    def as_rows(tallies: np.ndarray) -> Columns:
        return {name: tallies[name].copy() for name in _COUNT_DTYPE.names}

    tallies = by_signature.finish(
        map_chunks(texts, subsets, PACKED_FIELDS), unshared, PACKED_FIELDS
    )
    own = by_placement.finish(
        tallies,
        as_rows,
        "text_hash BIGINT, text_check INT, size INT, band INT, count INT",
    )
    # Placements whose keys collide may still be in several rows.
    return _find_prunable_sets(
        own.groupBy(*_PLACEMENT_DTYPES).agg(F.sum("count").alias("count")),
        _TEXT_KEY_COLUMNS,
        scheme,
    )


def _select_representative_docs(docs: DataFrame, first_ids: DataFrame) -> DataFrame:
    """One row for each text of ``first_ids``. Joining by id too spreads the copies of a hot text over the tasks."""
    key = [*_TEXT_KEY_COLUMNS, "copy"]
    copy = F.hash("doc_id").alias("copy")
    firsts = docs.select("text", *_text_key(), copy).join(
        first_ids.select(*_TEXT_KEY_COLUMNS, copy), key, "semi"
    )
    return firsts.dropDuplicates(key).select("text", *_TEXT_KEY_COLUMNS)


def _find_shared_subsets(sets: DataFrame, scheme: PartitionScheme) -> DataFrame:
    """The subsets that several sets hold. A set's ``weight`` tells how common its subsets are, so how central it is.

    Near copies have many subsets with the very same holders. One of these stands for all, and counts ``times`` over.
    """

    def subsets(lot: pa.Array, node: pa.Array) -> Columns:
        return _get_non_empty_segments(
            lot.flatten().to_numpy().view(np.uint64),
            get_list_offsets(lot),
            scheme,
            node=node,
        )

    segments = map_chunks(
        sets.select("shingles", "node"),
        subsets,
        f"{_SUBSET_FIELDS}, node BIGINT, filled INT",
    )
    held = segments.groupBy("signature").agg(
        F.count("*").alias("count"),
        F.min("node").alias("first"),
        F.bit_xor(F.xxhash64("node", "band")).alias("digest"),
    )
    by_holders = held.where("count > 1").groupBy("count", "first", "digest")
    alike = by_holders.agg(
        F.min("signature").alias("signature"), F.count("*").alias("times")
    )
    shared = join_summary(
        segments, alike.select("signature", "count", "times"), ["signature"]
    )
    weight = F.sum(F.col("count") * F.col("times")).over(
        Window.partitionBy("node", "band")
    ) / F.col("size")
    return checkpoint_and_release(shared.withColumn("weight", weight).drop("count"))


def _sets(
    texts: pa.Array, text_hash: pa.Array, text_check: pa.Array, width: int
) -> Columns:
    """Each text's shingles, and a ``parity`` bitmap in which every shingle flips one bit."""
    shingles, bounds = build_shingle_sets(texts, width)
    parity = np.zeros((len(bounds) - 1, _PARITY_WORDS), np.uint64)
    place = (
        np.repeat(np.arange(len(parity)), np.diff(bounds)),
        (shingles >> 6) % _PARITY_WORDS,
    )
    np.bitwise_xor.at(parity, place, np.uint64(1) << shingles % 64)
    return {
        "text_hash": text_hash,
        "text_check": text_check,
        "shingles": lists_from_offsets(bounds, shingles.view(np.int64)),
        "parity": lists_from_offsets(
            np.arange(len(bounds)) * _PARITY_WORDS, parity.ravel().view(np.int64)
        ),
    }


class JaccardJoin:
    """Links the documents whose sets of ``shingle_words``-word shingles have a similarity of ``percent`` or more.

    Words are separated by ASCII white space, with A-Z lower-cased. A text of fewer words is one shingle. A null text
    or one without words has an empty set and is linked with nothing, not even with its copies. Repeated rows get
    equal results. A row with a null ``doc_id`` is linked like any other but never names a group or class.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        percent: int = 80,
        block_rows: int = BLOCK_ROWS,
    ):
        if shingle_words < 1:
            raise ValueError("shingle_words must be at least 1")
        self._docs = docs
        self._scheme = PartitionScheme(percent)
        self._block_rows = block_rows
        texts = docs.select("text", *_text_key())
        copies = docs.select(
            "doc_id", F.octet_length("text").alias("bytes"), *_text_key()
        ).groupBy(_TEXT_KEY_COLUMNS)
        distinct = checkpoint_and_release(
            copies.agg(*(F.min(name).alias(name) for name in ("doc_id", "bytes")))
        )
        text_bytes = distinct.agg(F.sum("bytes")).first()[0] or 0
        buckets = bucket_count(docs.sparkSession, text_bytes // _TEXT_BYTES_PER_BUCKET)
        self._first_ids = distinct.drop("bytes")
        self._lone = _find_isolated_texts(texts, shingle_words, self._scheme, buckets)
        others = _select_representative_docs(
            docs, self._first_ids.join(self._lone, _TEXT_KEY_COLUMNS, "anti")
        )
        fields = "text_hash BIGINT, text_check INT, shingles ARRAY<BIGINT>, parity ARRAY<BIGINT>"
        sets = map_chunks(others, partial(_sets, width=shingle_words), fields)
        numbered = sets.withColumns(
            {"size": F.size("shingles"), "node": F.monotonically_increasing_id()}
        )
        self._sets = checkpoint_and_release(numbered.where("size > 0"))

    def groups(self) -> DataFrame:
        """Every row with ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead to.

        Columns of these names are replaced, and all others pass through.
        """
        return self._documents(self._named(self._components), "component_id")

    def representatives(self) -> DataFrame:
        """One row of each group: that with the smallest ``doc_id``, ties going by a hash of the text.

        Rows without words are in no group, and all of them stay.
        """
        key = [*_TEXT_KEY_COLUMNS, "rank"]
        firsts = (
            self._named(self._components)
            .where("is_first")
            .select(*_TEXT_KEY_COLUMNS, id_sort_key("name").alias("rank"))
        )
        rows = self._docs.select(
            F.struct("*").alias("row"),
            *_text_key(),
            id_sort_key("doc_id").alias("rank"),
        )
        wordless = self._docs.where(
            F.isnull("text") | ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
        )
        return (
            rows.join(firsts, key, "semi")
            .dropDuplicates(key)
            .select("row.*")
            .union(wordless)
        )

    def classes(self) -> DataFrame:
        """Every row with ``n_shingles`` and ``class_id``, the smallest ``doc_id`` that has the same text."""
        return self._documents(self._named(self._each_alone(self._sets)), "class_id")

    def pairs(self) -> DataFrame:
        """Every link between two ``classes``: ``class_a``, ``class_b`` and their ``similarity``.

        Unlike ``groups``, this result is by nature quadratic in the size of a group of near copies.
        """
        links = self._links_between(self._each_alone(self._sets))
        names = self._sets.join(self._first_ids, _TEXT_KEY_COLUMNS)
        for end in "a", "b":
            links = links.join(
                names.selectExpr(f"node AS {end}", f"doc_id AS name_{end}"), end
            )
        ends = F.array_sort(F.array("name_a", "name_b"))
        return links.select(
            ends[0].alias("class_a"), ends[1].alias("class_b"), "similarity"
        )

    @cached_property
    def _components(self) -> DataFrame:
        subsets = _find_shared_subsets(self._sets, self._scheme)
        compared = checkpoint_and_release(_pivot_pairs(subsets))
        first_links = self._verified(_with_shingles(compared, self._sets)).select(
            "a", "b"
        )
        first_groups = connected_components(first_links)
        last_links = self._links_between(
            self._unsettled(subsets, first_groups, compared)
        ).select("a", "b")
        return with_component(
            self._sets,
            "node",
            connected_components(first_links.union(last_links)),
            "component",
        )

    def _unsettled(
        self, subsets: DataFrame, groups: DataFrame, compared: DataFrame
    ) -> DataFrame:
        """The sets that share so many segments with another ``component`` that they may have a partner there.

        A subset whose only two holders were ``compared`` leads to no new partner, so it counts as unshared.
        """
        holders = with_component(subsets, "node", groups, "component").groupBy(
            "signature"
        )
        only_pair = F.min("node").alias("a"), F.when(
            F.count("*") == 2, F.max("node")
        ).alias("b")
        mixed = holders.agg(
            F.expr("min(component) < max(component)").alias("mixed"), *only_pair
        ).where("mixed")
        mixed = mixed.join(compared, ["a", "b"], "anti").drop("a", "b")
        placements = join_summary(subsets, mixed, ["signature"], "left").groupBy(
            "node", "size", "band", "filled"
        )
        own = placements.agg(F.expr("filled - sum(IF(mixed, times, 0))").alias("count"))
        unsettled = self._sets.drop(*_TEXT_KEY_COLUMNS).join(
            _find_prunable_sets(own, ["node"], self._scheme), "node", "anti"
        )
        return checkpoint_and_release(
            with_component(unsettled, "node", groups, "component")
        )

    @staticmethod
    def _each_alone(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("component", F.col("node"))

    def _links_between(self, sets: DataFrame) -> DataFrame:
        """Every link between two of the ``sets`` that are in different components."""
        sets = self._within_reach(sets)
        return self._verified(_with_shingles(self._pairs_between(sets), sets))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """The links among ``pairs``, which carry the shingles of both ends."""
        # A one-row generator keeps the intersection from being repeated in each term of the condition.
        overlap = F.explode(F.array(F.size(F.array_intersect("set_a", "set_b")))).alias(
            "overlap"
        )
        counted = pairs.select(
            "a",
            "b",
            F.size("set_a").alias("size_a"),
            F.size("set_b").alias("size_b"),
            overlap,
        )
        links = counted.where(
            self._scheme.is_enough(counted.overlap, counted.size_a, counted.size_b)
        )
        return checkpoint_and_release(
            links.selectExpr(
                "a", "b", "overlap / (size_a + size_b - overlap) AS similarity"
            )
        )

    def _pairs_between(self, sets: DataFrame) -> DataFrame:
        """All candidate pairs from different components. The largest component of a list is never paired with itself."""
        postings = self._scheme.postings(sets)
        members = postings.groupBy(*_POSTING_KEY_COLUMNS, "component").agg(
            F.count("*").alias("n"),
            F.expr("min(size) FILTER (WHERE probe)").alias("smallest_probe"),
            F.expr("min(size) FILTER (WHERE NOT probe)").alias("smallest_listed"),
        )
        lists = members.groupBy(_POSTING_KEY_COLUMNS).agg(
            F.max(F.struct("n", "component"))["component"].alias("main"),
            F.expr(
                "count(*) > 1 AND count(smallest_probe) > 0 AND count(smallest_listed) > 0"
            ).alias("is_open"),
            *(
                F.min(name).alias(name)
                for name in ("smallest_probe", "smallest_listed")
            ),
        )
        smallest = F.expr("IF(probe, smallest_listed, smallest_probe) AS smallest")
        opposed = join_summary(
            postings, lists.where("is_open"), _POSTING_KEY_COLUMNS
        ).select(*postings.columns, "main", smallest)
        bounded = opposed.join(sets.select("node", "shared", "parity"), "node")
        is_possible = self._scheme.is_enough(
            F.col("shared"), F.col("size"), F.col("smallest")
        )
        return self._meet(checkpoint_and_release(bounded.where(is_possible)))

    def _within_reach(self, sets: DataFrame) -> DataFrame:
        """Add ``shared``, how many of a set's shingles another component has, and drop the sets that it rules out."""
        shingles = sets.select(
            "node", "component", F.explode("shingles").alias("shingle")
        )
        common = shingles.groupBy("shingle").agg(
            F.expr("min(component) < max(component)").alias("common")
        )
        shared = join_summary(shingles, common.where("common"), ["shingle"]).groupBy(
            "node"
        )
        counted = sets.join(shared.agg(F.count("*").alias("shared")), "node")
        return checkpoint_and_release(
            counted.where(
                100 * F.col("shared")
                >= self._scheme.percent * F.col("size").cast("long")
            )
        )

    def _meet(self, postings: DataFrame) -> DataFrame:
        """Pair probes with the smaller sets on their lists. A long list is cut into blocks that are joined apart.

        Probes from a list's main component meet only the sets outside it, in a part of their own.
        """
        parts = "CASE WHEN probe THEN array(component = main) ELSE array_distinct(array(false, component != main)) END"
        postings, part = postings.withColumn("for_main", F.explode(F.expr(parts))), [
            *_POSTING_KEY_COLUMNS,
            "for_main",
        ]
        blocks = postings.groupBy(part).agg(
            F.ceil(F.count_if("probe") / self._block_rows).alias("rows"),
            F.ceil(F.count_if(~F.col("probe")) / self._block_rows).alias("columns"),
        )
        postings = join_summary(
            postings, blocks.where("rows > 0 AND columns > 0"), part
        )

        def in_blocks(side: str, own: str, other: str, name: str) -> DataFrame:
            return postings.where(side).select(
                *part,
                F.pmod(F.xxhash64("node"), own).alias(own),
                F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other),
                F.struct("size", "node", "component", "shared", "parity").alias(name),
            )

        a, b = F.col("a"), F.col("b")
        probes = in_blocks("probe", "rows", "columns", "a")
        listed = in_blocks("NOT probe", "columns", "rows", "b")
        flipped = sum(
            F.bit_count(a.parity[word].bitwiseXOR(b.parity[word]))
            for word in range(_PARITY_WORDS)
        )
        most_overlap = F.least(
            a.shared, b.shared, (a["size"] + b["size"] - flipped) / 2
        )
        is_possible = (a.component != b.component) & self._scheme.is_enough(
            most_overlap, a["size"], b["size"]
        )
        pairs = probes.join(listed, [*part, "rows", "columns"]).where(
            is_possible & (b < a)
        )
        return pairs.select(a.node.alias("a"), b.node.alias("b")).distinct()

    def _named(self, sets: DataFrame) -> DataFrame:
        """Per text with words: the ``name`` of its component, and whether it ``is_first`` there."""
        lone = self._lone.join(self._first_ids, _TEXT_KEY_COLUMNS).selectExpr(
            *_TEXT_KEY_COLUMNS, "size", "doc_id AS name", "true AS is_first"
        )
        order = F.struct(id_sort_key("doc_id"), *_TEXT_KEY_COLUMNS, "doc_id").alias(
            "order"
        )
        texts = sets.join(self._first_ids, _TEXT_KEY_COLUMNS).select(
            *_TEXT_KEY_COLUMNS, "size", "component", order
        )
        texts = join_summary(
            texts,
            texts.groupBy("component").agg(F.min("order").alias("first")),
            ["component"],
        )
        return checkpoint_and_release(
            lone.union(
                texts.selectExpr(
                    *_TEXT_KEY_COLUMNS, "size", "first.doc_id", "order = first"
                )
            )
        )

    def _documents(self, named: DataFrame, name: str) -> DataFrame:
        rows = self._docs.select(F.struct("*").alias("row"), *_text_key()).join(
            named, _TEXT_KEY_COLUMNS, "left"
        )
        size = F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles")
        return unpack_row(
            rows.select("row", size, F.coalesce("name", "row.doc_id").alias(name))
        )


def _with_shingles(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``set_a`` and ``set_b``, the shingles of the nodes ``a`` and ``b``."""
    for end in "a", "b":
        pairs = pairs.join(
            sets.selectExpr(f"node AS {end}", f"shingles AS set_{end}"), end
        )
    return pairs


def _pivot_pairs(subsets: DataFrame) -> DataFrame:
    """Each subset votes for its most central holder. A set meets the winner of each band and ``scale`` of holders.

    So rare subsets lead it to its closest kin, and common ones to the core of its group, even beside a larger group.
    Which pivot wins a tie changes only how much is left for the exact search.
    """
    scale = F.floor(F.log2(F.count("*"))).alias("scale")
    pivots = subsets.groupBy("signature").agg(
        F.max_by("node", "weight").alias("pivot"), scale
    )
    offers = join_summary(subsets, pivots, ["signature"]).where(
        F.col("node") != F.col("pivot")
    )
    votes = offers.groupBy("node", "band", "scale", "pivot").agg(
        F.sum("times").alias("count")
    )
    pairs = votes.groupBy("node", "band", "scale").agg(
        F.max_by("pivot", "count").alias("pivot")
    )
    return pairs.select(
        F.least("node", "pivot").alias("a"), F.greatest("node", "pivot").alias("b")
    ).distinct()
