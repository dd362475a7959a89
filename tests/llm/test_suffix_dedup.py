import random

import pytest
from pyspark.sql import functions as F

from parapet.llm.suffix_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def assert_equals_brute_force(
    spark, rows, min_words, within_documents=False, **options
):
    repeated_positions = brute.find_repeated_word_positions(
        rows, min_words, within_documents
    )
    result_rows = remove_repeated_passages(
        documents(spark, rows), min_words, within_documents, **options
    ).collect()
    assert len(result_rows) == len(rows) and any(repeated_positions.values())
    for row in result_rows:
        words = brute.words(row.text)
        assert {
            pos
            for span in row.removed_spans
            for pos in range(span.first_word, span.end_word)
        } == repeated_positions[row.doc_id]
        assert (row.n_words, row.n_removed) == (
            len(words),
            len(repeated_positions[row.doc_id]),
        )
        assert brute.words(row.clean_text) == [
            word
            for pos, word in enumerate(words)
            if pos not in repeated_positions[row.doc_id]
        ]
        assert repeated_positions[row.doc_id] or row.clean_text == row.text
        for span in row.removed_spans:
            assert (
                brute.words(row.text[span.start : span.end])
                == words[span.first_word : span.end_word]
            )


def test_repeated_passages_around_min_words_threshold(spark):
    texts = [prose(0, 20_000)]
    for length in 49, 50, 51, 300:
        passage = prose(length, length).replace("a", "ä")
        texts += [
            f"{prose(1000 * length + n, n * 7)}\n{passage}  {prose(n - length, 30 - n)}"
            for n in range(12)
        ]
    texts += [apply_random_edits(texts[0], 1, 150), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, list(enumerate(texts)), 50, task_suffixes=5)


@pytest.mark.parametrize("within_documents", [False, True])
def test_removes_non_adjacent_repeats_with_two_word_vocabulary(spark, within_documents):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices(["a", "a\x01"], k=rng.randrange(60))))
        for doc_id in range(120)
    ]
    assert_equals_brute_force(spark, rows, 12, within_documents)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = prose(1, 60)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (9, f"own {text}"),
        (9, f"own {text}"),
        (9, "short"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit(1) for name in ("_rank", "row", "_lost", "N_removed")}
    )
    expected = [(3, 0), (3, 0), (None, 60), (9, 60), (9, 60), (9, 0)]
    result_df = remove_repeated_passages(docs_df).select(
        "doc_id", "n_removed", "_rank", "row", "_lost"
    )
    assert_rows_equal(result_df, [(*row, 1, 1, 1) for row in expected])
