import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parapet.llm.decontamination import find_contamination
from parapet.llm.fm_index import FmIndex, build_suffix_array
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

CODE_LIST_STRATEGY = st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=90)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id BIGINT, text STRING")


@given(CODE_LIST_STRATEGY)
def test_suffix_array_sorts_all_suffixes(codes):
    symbols = [code + 1 for code in codes] + [0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@given(CODE_LIST_STRATEGY, st.lists(st.integers(0, 2), min_size=1, max_size=4))
def test_index_locates_every_occurrence(codes, phrase):
    index = FmIndex(np.array(codes, np.int32), sample_every=5)
    query_codes = np.array([code if code in codes else -1 for code in phrase])
    _, positions = index.locate(
        *index.search(query_codes, np.array([0]), np.array([len(phrase)]))
    )
    assert sorted(positions) == [
        i for i in range(len(codes)) if codes[i : i + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 500, "block_bytes": 400}])
def test_hits_match_brute_force_for_any_shard_and_block_size(spark, options):
    long_text = prose(1, 40)
    words = prose(1, 40).split()
    items = [
        (2, long_text),
        (10, " ".join(words[20:])),
        (3, "Où est-ce?"),
        (3, "one two"),
        (3, "one two"),
        (4, None),
    ]
    items += [(5, "..."), (None, "nameless item"), (6, "again " * 20)]
    texts = [
        long_text.upper().replace(" ", ", "),
        " ".join(words[:12]),
        " ".join(words[12:25]),
        f"é {long_text} x {long_text}",
    ]
    texts += [
        "oÙ est ce",
        "où EST ce",
        "ends with one",
        "two starts",
        "a nameless item",
        f"{prose(2, 30_000)} {long_text}",
    ]
    texts += [f"one two {prose(3, 38)}", f"one two {prose(3, 39)}"]
    rows = list(enumerate(texts + EDGE_CASE_TEXTS))
    actual = (
        find_contamination(
            documents(spark, rows, 1), benchmark(spark, items), **options
        )
        .sort("doc_id")
        .collect()
    )
    for row, (_, n_words, hit_positions, item_ids) in zip(
        actual, brute.contamination(rows, items), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert row.contaminated == (0 < n_words <= 20 * len(hit_positions))
        tokens = brute.tokenize_for_decontamination(row.text)
        assert brute.tokenize_for_decontamination(row.clean_text) == [
            word for i, word in enumerate(tokens) if i not in hit_positions
        ]
        removed = [
            word
            for span in row.hit_spans
            for word in brute.tokenize_for_decontamination(
                row.text[span.start : span.end]
            )
        ]
        assert removed == [tokens[i] for i in sorted(hit_positions)]
    assert [row.contaminated for row in actual[10:12]] == [True, False]


def test_handles_null_ids_duplicate_rows_column_collisions_and_empty_benchmark(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, None)]
    docs = documents(spark, rows).withColumns(
        {name: F.lit(7) for name in ("hit_spans", "row", "new_items")}
    )
    actual = find_contamination(docs, benchmark(spark, [(1, "b")])).select(
        "doc_id", "clean_text", "row", "new_items"
    )
    assert_rows_equal(actual, [(doc_id, text and "a ", 7, 7) for doc_id, text in rows])
    assert_rows_equal(
        find_contamination(docs, benchmark(spark, [])).select("doc_id", "clean_text"),
        rows,
    )
