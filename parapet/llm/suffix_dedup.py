"""Deduplicate passages across documents using a word-level sparse suffix array.

Every window of ``min_words`` words selects an *anchor*: the start of its minimiser, the phrase (n-gram) with the
smallest hash. Equal windows select the same phrase at the same offset, so only the suffixes at anchors have to be
sorted (Grabowski and Raniszewski, "Sampling the suffix array with minimizers", 2015). The job runs in four steps:

1. Count the anchor phrases. A phrase that occurs once cannot anchor a duplicate, so its text is never shuffled.
2. Sort the suffixes at the remaining anchors. Frequent phrases are salted across several tasks to limit skew.
3. Compare adjacent suffixes and extend their match left and right. Where they share a window, mark all but the
   earliest occurrence as duplicates.
4. Comparing adjacent suffixes can miss an equal window in another task or further away in the sort order. These few
   unresolved windows are compared by a 128-bit fingerprint, which makes the result exact.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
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
    with_computed_columns,
)
from parapet.llm.spans import (
    SPANS_TYPE,
    remove_spans,
    merge_spans,
    spans_to_word_ranges,
)
from parapet.llm.words import (
    TokenizedBatch,
    reduce_windows,
    mix64,
    run_start_mask,
    spread,
    window_hashes,
)
from parapet.operators.skew import join_summary

_DOCUMENT_KEY_COLUMNS = ["_rank", "_text_hash"]
_DOCUMENT_KEY_FIELDS = "_rank BIGINT, _text_hash BIGINT"


@dataclass(frozen=True)
class _SparseSuffixes:
    """Batch kernels that run on executors. An anchor's *context* is the words of all windows that select it."""

    min_words: int
    phrase_words: int
    within_documents: bool

    @property
    def choices(self) -> int:
        return self.min_words - self.phrase_words + 1

    def anchors(self, texts: pa.Array, rank: pa.Array, text_hash: pa.Array) -> Columns:
        words = TokenizedBatch(texts)
        phrase_hashes = window_hashes(words.hashes, self.phrase_words)
        # Pack the position into the low bits, so the minimum carries its own index and the leftmost wins ties.
        packed = mix64(phrase_hashes) >> 32 << 32 | np.arange(
            len(phrase_hashes), dtype=np.uint64
        )
        row, window = spread(words.bounds[:-1], words.bounds[1:] - self.min_words + 1)
        minimisers = (
            reduce_windows(packed, self.choices, np.minimum)[window] & 0xFFFFFFFF
        ).astype(np.int64)
        run_starts = np.flatnonzero(run_start_mask(minimisers))
        window_counts = np.diff(run_starts, append=len(minimisers))
        row = row[run_starts]
        anchor = minimisers[run_starts]
        return {
            "phrase": phrase_hashes[anchor].view(np.int64),
            "_rank": rank.take(row),
            "_text_hash": text_hash.take(row),
            "position": anchor - words.bounds[row],
            "before": anchor - window[run_starts],
            "length": window_counts + self.min_words - 1,
        }

    def suffixes(
        self, texts: pa.Array, rank: pa.Array, text_hash: pa.Array, anchors: pa.Array
    ) -> Columns:
        words = TokenizedBatch(texts)
        row = np.repeat(np.arange(len(texts)), np.diff(get_list_offsets(anchors)))
        is_first = run_start_mask(rank.to_numpy(), text_hash.to_numpy())[
            row
        ]  # Duplicate rows are adjacent after the join.
        row, anchors = row[is_first], anchors.flatten().filter(is_first)
        position, before, length = (
            anchors.field(name).to_numpy() for name in ("position", "before", "length")
        )
        anchor = words.bounds[row] + position

        def join_words(start: np.ndarray, end: np.ndarray) -> pa.Array:
            # Append a space to every word so that sorting by bytes compares word by word.
            word_lists = lists_from_offsets(
                offsets(end - start), words.spelled.take(spread(start, end)[1])
            )
            return pc.binary_join_element_wise(
                pc.binary_join(word_lists, b" "), b"", b" "
            ).view(pa.string())

        return {
            name: anchors.field(name)
            for name in ("phrase", "occurrences", "position", "before")
        } | {
            "_rank": rank.take(row),
            "_text_hash": text_hash.take(row),
            "prefix": join_words(anchor - before, anchor),
            "suffix": join_words(anchor, anchor - before + length),
        }

    def compare(self, contexts: pa.Array, *columns: pa.Array) -> Columns:
        """Compare sorted suffixes and return duplicate spans, plus unresolved windows with their fingerprints."""
        phrase, occurrences, rank, text_hash, position, before = (
            column.to_numpy() for column in columns
        )
        words = TokenizedBatch(contexts)
        rows = np.arange(len(contexts))
        anchor = words.bounds[:-1] + before
        group = np.cumsum(run_start_mask(phrase))
        has_all_occurrences = np.bincount(group)[group] == occurrences
        right_lcp = _common_prefix_lengths(
            words.codes, anchor, 1, np.minimum(words.counts - before, self.min_words)
        )
        left_lcp = _common_prefix_lengths(words.codes, anchor - 1, -1, before)
        precedence = _dense_ranks(rank, text_hash, *[position] * self.within_documents)

        is_duplicate, is_unresolved = np.zeros((2, self.choices, len(rows)), bool)
        for offset in range(self.choices):
            new_suffix = right_lcp < self.min_words - offset
            new_window = new_suffix | (left_lcp < offset)
            interval = np.cumsum(new_suffix) - 1
            run = np.cumsum(new_window) - 1
            is_duplicate[offset] = (
                precedence > np.minimum.reduceat(precedence, rows[new_window])[run]
            )
            # If a suffix interval has only two runs, they are adjacent and therefore known to differ.
            is_resolved = has_all_occurrences & (
                np.bincount(interval, new_window)[interval] <= 2
            )
            in_bounds = (offset <= before) & (
                self.min_words - offset <= words.counts - before
            )
            is_unresolved[offset] = in_bounds & ~is_duplicate[offset] & ~is_resolved

        offset, row = np.nonzero(is_duplicate)
        start, end, row = merge_spans(
            position[row] - offset, position[row] - offset + self.min_words, row
        )
        offset, unresolved_row = np.nonzero(is_unresolved)
        fingerprints = window_hashes(words.hashes, self.min_words)[
            anchor[unresolved_row] - offset
        ].view(np.int64)
        unresolved_start = position[unresolved_row] - offset
        all_rows = np.concatenate((row, unresolved_row))
        return {
            "_rank": rank[all_rows],
            "_text_hash": text_hash[all_rows],
            "first_word": np.concatenate((start, unresolved_start)),
            "end_word": np.concatenate((end, unresolved_start + self.min_words)),
            "phrase": phrase[all_rows],
            "fingerprint": pa.concat_arrays(
                [pa.nulls(len(row), pa.int64()), pa.array(fingerprints)]
            ),
        }


def _common_prefix_lengths(
    codes: np.ndarray, start: np.ndarray, direction: int, max_lengths: np.ndarray
) -> np.ndarray:
    """Return each row's longest common prefix (LCP) with the previous row, in words from ``start`` in ``direction``."""
    lengths = np.zeros(len(start), np.int64)
    limit = np.minimum(max_lengths, np.append(0, max_lengths[:-1]))
    rows, step = np.flatnonzero(limit), 0
    while len(rows):
        rows = rows[
            codes[start[rows] + direction * step]
            == codes[start[rows - 1] + direction * step]
        ]
        lengths[rows] = step = step + 1
        rows = rows[limit[rows] > step]
    return lengths


def _dense_ranks(*columns: np.ndarray) -> np.ndarray:
    order = np.lexsort(columns[::-1])
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(run_start_mask(*(column[order] for column in columns)))
    return ranks


def _find_duplicate_anchors(docs: DataFrame, kernels: _SparseSuffixes) -> DataFrame:
    """Return each document's anchors whose phrase is anchored more than once in the corpus."""
    schema = (
        f"phrase BIGINT, {_DOCUMENT_KEY_FIELDS}, position INT, before INT, length INT"
    )
    anchors = checkpoint_and_release(map_chunks(docs, kernels.anchors, schema))
    duplicate_phrases = (
        anchors.groupBy("phrase")
        .agg(F.count("*").alias("occurrences"))
        .where("occurrences > 1")
    )
    anchor = F.struct("position", "before", "length", "phrase", "occurrences")
    candidates = join_summary(anchors, duplicate_phrases, ["phrase"]).distinct()
    return checkpoint_and_release(
        candidates.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list(anchor).alias("anchors")
        )
    )


def _compare_suffixes(
    docs: DataFrame, anchors: DataFrame, kernels: _SparseSuffixes, task_suffixes: int
) -> DataFrame:
    suffixes = map_chunks(
        docs.join(anchors, _DOCUMENT_KEY_COLUMNS).select(
            "text", *_DOCUMENT_KEY_COLUMNS, "anchors"
        ),
        kernels.suffixes,
        f"phrase BIGINT, occurrences BIGINT, {_DOCUMENT_KEY_FIELDS}, position INT, before INT, prefix STRING, suffix STRING",
        lot_bytes=256
        << 10,  # Keep batches small: a text of one repeated word emits an anchor and a context per word.
    )
    salt = F.pmod(
        F.xxhash64(*_DOCUMENT_KEY_COLUMNS, "position"),
        F.ceil(F.col("occurrences") / task_suffixes),
    )
    sorted_suffixes = suffixes.repartition("phrase", salt).sortWithinPartitions(
        "phrase", "suffix"
    )
    columns = (
        F.concat("prefix", "suffix"),
        "phrase",
        "occurrences",
        *_DOCUMENT_KEY_COLUMNS,
        "position",
        "before",
    )
    schema = f"{_DOCUMENT_KEY_FIELDS}, first_word INT, end_word INT, phrase BIGINT, fingerprint BIGINT"
    return checkpoint_and_release(
        map_chunks(sorted_suffixes.select(*columns), kernels.compare, schema)
    )


def _collect_duplicate_spans(matches: DataFrame, within_documents: bool) -> DataFrame:
    """Collect each document's confirmed duplicate spans and its unresolved windows that have an earlier occurrence."""
    window_keys = ["phrase", "fingerprint"]
    location = F.struct(*_DOCUMENT_KEY_COLUMNS, *["first_word"] * within_documents)
    unresolved = matches.where("fingerprint IS NOT NULL")
    earliest = (
        unresolved.groupBy(window_keys)
        .agg(F.min(location).alias("earliest"), F.count("*").alias("n"))
        .where("n > 1")
    )
    later_occurrences = join_summary(unresolved, earliest, window_keys).where(
        location != F.col("earliest")
    )
    duplicates = matches.where("fingerprint IS NULL").unionByName(
        later_occurrences.select(matches.columns)
    )
    spans = duplicates.select(
        *_DOCUMENT_KEY_COLUMNS, "first_word", "end_word"
    ).distinct()
    return checkpoint_and_release(
        spans.groupBy(_DOCUMENT_KEY_COLUMNS).agg(
            F.collect_list(F.struct("first_word", "end_word")).alias("_lost")
        )
    )


def _remove_duplicate_spans(texts: pa.Array, lost: pa.Array) -> Columns:
    words = TokenizedBatch(texts)
    result = remove_spans(texts, words, *spans_to_word_ranges(words, lost))
    return {
        "n_words": words.counts,
        "n_removed": result["n_cut"],
        "removed_spans": result["spans"],
        "clean_text": result["left"],
    }


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    within_documents: bool = False,
    task_suffixes: int = 500,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``clean_text`` to every row of ``docs``.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs in an earlier document, so the
    first occurrence of a passage is kept. With ``within_documents``, earlier occurrences in the same text also count.
    Words are split on ASCII whitespace and compared without normalisation. Frequent phrases are salted into groups of
    about ``task_suffixes`` suffixes, which does not affect the result.

    Documents are ordered by ``doc_id`` with nulls last, and ties are broken by a hash of ``text``. Duplicate rows count
    as one document and get identical results. A null text has no words and stays null. Existing columns with the output
    names are replaced, and all others pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    kernels = _SparseSuffixes(min_words, max(1, min_words // 4), within_documents)
    key_exprs = id_sort_key("doc_id"), F.xxhash64("text")
    keyed_docs = docs.select("text", *key_exprs).toDF("text", *_DOCUMENT_KEY_COLUMNS)
    matches = _compare_suffixes(
        keyed_docs, _find_duplicate_anchors(keyed_docs, kernels), kernels, task_suffixes
    )

    packed_docs = docs.select(F.struct("*"), *key_exprs).toDF(
        "row", *_DOCUMENT_KEY_COLUMNS
    )
    packed_docs = packed_docs.join(
        _collect_duplicate_spans(matches, within_documents),
        _DOCUMENT_KEY_COLUMNS,
        "left",
    )
    schema = f"n_words BIGINT, n_removed BIGINT, removed_spans {SPANS_TYPE}, clean_text STRING"
    cleaned = with_computed_columns(
        packed_docs, _remove_duplicate_spans, schema, F.col("row.text"), F.col("_lost")
    )
    return unpack_row(
        cleaned.withColumn("clean_text", F.coalesce("clean_text", "row.text")).drop(
            *_DOCUMENT_KEY_COLUMNS, "_lost"
        )
    )
