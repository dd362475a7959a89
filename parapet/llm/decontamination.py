"""Detect benchmark contamination in training text using one FM-index per corpus shard.

A shard is a few megabytes of whole documents within a task. Its index exists only while it is searched for the
benchmark's n-gram windows, so the corpus is never shuffled and a failed task can simply be retried.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.llm.fm_index import FmIndex
from parapet.llm.frames import (
    Columns,
    lists_from_offsets,
    checkpoint_and_release,
    unpack_row,
    with_computed_columns,
)
from parapet.llm.spans import SPANS_TYPE, remove_spans, spans_to_word_ranges
from parapet.llm.words import ALPHANUMERIC, TokenizedBatch, spread

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 4 << 20
_ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class _Windows:
    """The n-gram windows of a block of benchmark items.

    Window ``i`` is ``codes[starts[i]:ends[i]]`` and belongs to ``item_ids[item[i]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    item: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, width: int) -> "_Windows":
        tokens = TokenizedBatch(
            items["text"].combine_chunks(), ALPHANUMERIC, fold_case=True
        )
        lengths = np.minimum(tokens.counts, width)
        item_idx, starts = spread(
            tokens.bounds[:-1], tokens.bounds[1:] - np.maximum(lengths, 1) + 1
        )
        return cls(
            tokens.vocabulary,
            tokens.codes,
            starts,
            starts + lengths[item_idx],
            item_idx,
            items["item_id"].combine_chunks(),
        )


def _scan_shard(texts: pa.Array, earlier_spans: pa.Array, block: Broadcast) -> Columns:
    windows: _Windows = block.value
    tokens = TokenizedBatch(texts, ALPHANUMERIC, fold_case=True)
    index = FmIndex(tokens.codes)
    shard_codes = (
        pc.index_in(windows.vocabulary, tokens.vocabulary).fill_null(-1).to_numpy()
    )
    low, high = index.search(shard_codes[windows.codes], windows.starts, windows.ends)

    # Items may share a window, so deduplicate to locate each distinct n-gram only once.
    matched_windows = np.flatnonzero(low < high)
    ranges = np.stack((low, high, windows.ends - windows.starts))[:, matched_windows]
    (low, high, lengths), window_to_ngram = np.unique(
        ranges, axis=1, return_inverse=True
    )
    ngram_idx, starts = index.locate(low, high)
    doc_idx = tokens.text_of(starts)
    ends = starts + lengths[ngram_idx]
    in_bounds = ends <= tokens.bounds[doc_idx + 1]

    matches = (
        pa.table({"phrase": ngram_idx[in_bounds], "text": doc_idx[in_bounds]})
        .group_by(["phrase", "text"])
        .aggregate([])
    )
    ngram_items = pa.table(
        {"phrase": window_to_ngram, "item": windows.item[matched_windows]}
    )
    doc_items = matches.join(
        ngram_items.group_by(["phrase", "item"]).aggregate([]),
        "phrase",
        use_threads=False,
    )
    doc_items = doc_items.group_by(["text", "item"]).aggregate([]).sort_by("text")
    item_offsets = np.searchsorted(
        doc_items["text"].to_numpy(), np.arange(len(texts) + 1)
    )

    earlier_starts, earlier_ends = spans_to_word_ranges(tokens, earlier_spans)
    cleaned = remove_spans(
        texts,
        tokens,
        np.append(starts[in_bounds], earlier_starts),
        np.append(ends[in_bounds], earlier_ends),
    )
    return {
        "n_words": tokens.counts,
        "n_hit": cleaned["n_cut"],
        "hit_spans": cleaned["spans"],
        "clean_text": cleaned["left"],
        "new_items": lists_from_offsets(
            item_offsets, windows.item_ids.take(doc_items["item"].combine_chunks())
        ),
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    contaminated_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Annotate each row of ``docs`` with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is ``window_words``
    consecutive words of an item, or the whole item if it is shorter. The added columns are ``n_words``, ``n_hit``
    (words covered by a matching window), the merged ``hit_spans``, ``clean_text`` (the text with those spans removed),
    ``item_ids`` (as sorted strings) and ``contaminated`` (true when ``n_hit`` is positive and at least
    ``contaminated_percent`` percent of ``n_words``).

    The benchmark's size is computed first. It is then broadcast in blocks of about ``block_bytes``, each requiring one
    pass over ``docs``.

    A null text has no words and stays null. Rows are processed independently, so duplicates get identical results.
    Benchmark rows that share an id count as one item; an item with a null id still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing. Input columns with the same name as an output column are
    overwritten, and all others pass through.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items_df = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .where("text IS NOT NULL")
        .distinct()
    )
    item_bytes = (
        F.octet_length(F.concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    )
    num_blocks = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1

    empty_cols = F.array().cast(SPANS_TYPE).alias("hit_spans"), F.array().cast(
        "ARRAY<STRING>"
    ).alias("item_ids")
    df = docs.select(F.struct("*").alias("row"), *empty_cols)
    scan_schema = f"n_words BIGINT, n_hit BIGINT, hit_spans {SPANS_TYPE}, clean_text STRING, new_items ARRAY<STRING>"
    for block_idx in range(num_blocks):
        block = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        ).toArrow()
        scan_fn = partial(
            _scan_shard,
            block=docs.sparkSession.sparkContext.broadcast(
                _Windows.of(block, window_words)
            ),
        )
        input_cols = F.col("row.text"), F.col("hit_spans")
        df = with_computed_columns(
            checkpoint_and_release(df) if block_idx else df,
            scan_fn,
            scan_schema,
            *input_cols,
            lot_bytes=shard_bytes,
        )
        merged_item_ids = F.array_sort(
            F.array_union("item_ids", F.array_compact("new_items"))
        )
        df = df.withColumn("item_ids", merged_item_ids).drop("new_items")
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= contaminated_percent * F.col("n_words")
    )
    result_cols = {
        "clean_text": F.coalesce("clean_text", "row.text"),
        "contaminated": is_contaminated,
    }
    return unpack_row(df.withColumns(result_cols))
