import random

import pytest
from pyspark.sql import functions as F

from parapet.llm import jaccard_join
from parapet.llm.jaccard_join import JaccardJoin
from parapet.llm.pigeonhole import PartitionScheme
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


def generate_near_duplicate_texts():
    """Generate texts of many sizes, each with variants above and below the threshold and a chain of small edits."""
    texts = []
    for size in 6, 9, 20, 36, 68, 70, 131, 260, 700:
        base = edited = prose(size, size)
        texts += [
            base,
            base,
            base.upper(),
            *(
                apply_random_edits(base, size + n, 1 + n * size // 250)
                for n in range(12)
            ),
        ]
        texts += [
            edited := apply_random_edits(edited, n, 1 + size // 80) for n in range(8)
        ]
        texts += [
            " ".join(base.split()[: size * percent // 100])
            for percent in (75, 80, 82, 90)
        ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts + EDGE_CASE_TEXTS * 2))


def test_groups_pairs_and_representatives_match_brute_force(spark):
    rows = generate_near_duplicate_texts()
    join = JaccardJoin(documents(spark, rows), block_rows=3)
    expected = brute.find_near_duplicate_groups(rows)
    assert_rows_equal(join.groups().drop("text"), expected)
    assert_rows_equal(
        join.representatives(),
        [rows[doc_id] for doc_id, _, group_id in expected if doc_id == group_id],
    )

    first_id_by_text = {
        text: doc_id for doc_id, text in reversed(rows) if brute.words(text)
    }
    assert_rows_equal(
        join.classes().select("doc_id", "class_id"),
        [(i, first_id_by_text.get(text, i)) for i, text in rows],
    )
    ids = list(first_id_by_text.values())
    similarities = brute.links([brute.shingles(text) for text in first_id_by_text])
    assert 0.8 in similarities.values()
    assert_rows_equal(
        join.pairs(),
        [
            (*sorted((ids[i], ids[j])), similarity)
            for (i, j), similarity in similarities.items()
        ],
    )


@pytest.mark.parametrize("percent", [40, 80])
def test_finds_all_pairs_when_every_segment_is_frequent(spark, percent):
    rng = random.Random(percent)
    texts = {
        " ".join(map(str, sorted(rng.sample(range(22), rng.randint(1, 20)))))
        for _ in range(250)
    }
    rows = list(enumerate(sorted(texts)))
    similarities = brute.links([brute.shingles(text, 1) for _, text in rows], percent)
    join = JaccardJoin(
        documents(spark, rows), shingle_words=1, percent=percent, block_rows=20
    )
    assert_rows_equal(
        join.pairs(), [(*pair, similarity) for pair, similarity in similarities.items()]
    )


def test_large_groups_need_few_comparisons_per_document(spark, monkeypatch):
    base, template = prose(1, 200), prose(2, 170)
    variant = " ".join(base.split()[:160]) + " " + prose(3, 40)
    texts = [
        apply_random_edits(text, n, 1) + f" tail{n}"
        for text in (base, variant)
        for n in range(400)
    ]
    texts += [f"{template} {prose(100 + n, 30)}" for n in range(400)] + [
        prose(4, 90)
    ] * 600
    comparison_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs):
        comparison_counts.append(pairs.count())
        return original_verified(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    groups = (
        JaccardJoin(documents(spark, enumerate(texts)))
        .groups()
        .select("doc_id", "component_id")
    )
    assert_rows_equal(
        groups,
        enumerate([0] * 400 + [400] * 400 + list(range(800, 1200)) + [1200] * 600),
    )
    assert sum(comparison_counts) < 10 * len(texts)


def test_documents_just_below_threshold_emit_one_row_per_band_and_are_not_indexed(
    spark, monkeypatch
):
    bases = [prose(n, 164) for n in range(10)]
    rows = list(
        enumerate(f"{base} {prose(100 + n, 26)}" for n, base in enumerate(bases * 2))
    )
    pivot_inputs = []
    index_inputs = []
    pivot_pairs = jaccard_join._pivot_pairs
    postings = PartitionScheme.postings
    monkeypatch.setattr(
        jaccard_join,
        "_pivot_pairs",
        lambda subsets: pivot_inputs.append(subsets) or pivot_pairs(subsets),
    )
    monkeypatch.setattr(
        PartitionScheme,
        "postings",
        lambda scheme, sets: index_inputs.append(sets) or postings(scheme, sets),
    )
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).groups().drop("text"),
        brute.find_near_duplicate_groups(rows),
    )
    assert (pivot_inputs[0].count(), index_inputs[0].count()) == (len(rows), 0)


def test_pairs_missed_by_pivots_are_still_grouped(spark, monkeypatch):
    rows, pivot_pairs = generate_near_duplicate_texts(), jaccard_join._pivot_pairs
    rows += [
        *rows[:40],
        *((None, text) for _, text in rows[30:60]),
        *((7, text) for _, text in rows[60:70]),
    ]
    monkeypatch.setattr(
        jaccard_join,
        "_pivot_pairs",
        lambda subsets: pivot_pairs(subsets).where("hash(a, b) % 3 = 0"),
    )
    assert_rows_equal(
        JaccardJoin(documents(spark, rows)).groups().drop("text"),
        brute.find_near_duplicate_groups(rows),
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    a, b, c = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [
        (None, a),
        (5, a + " more"),
        (7, b),
        (7, b),
        (7, a),
        (None, c),
        (None, c + " more"),
        (8, None),
        (8, None),
    ]
    colliding_columns = {
        name: F.lit("mine")
        for name in ("node", "size", "row", "text_hash", "name", "Component_ID")
    }
    join = JaccardJoin(documents(spark, rows).withColumns(colliding_columns))
    assert_rows_equal(
        join.groups().select("doc_id", "n_shingles", "component_id"),
        brute.find_near_duplicate_groups(rows),
    )
    assert_rows_equal(
        join.groups().select("node", "size", "row", "text_hash", "name").distinct(),
        [["mine"] * 5],
    )
    assert_rows_equal(
        join.representatives().select("doc_id", "Component_ID"),
        [(i, "mine") for i in (5, 7, None, 8, 8)],
    )
