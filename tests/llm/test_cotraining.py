import random

from pyspark.sql import functions as F

from parapet.llm.cotraining import CoTraining
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, quality INT")


def test_pseudo_label_exchange_generalises_both_views_to_unseen_features(spark):
    """Labels cover only old words on old sites. Classifying new words on new sites requires a pseudo-label exchange."""
    rng, rows = random.Random(0), []
    for doc_id in range(2000):
        vocabulary, site = [
            ("old", "old"),
            ("old", "new"),
            ("new", "old"),
            ("new", "new"),
        ][doc_id // 500]
        quality = ("junk", "fine")[doc_id % 2]
        text = f"{prose(doc_id, 30)} {vocabulary}{quality}1 {vocabulary}{quality}2"
        rows.append(
            (doc_id, text, rng.choice(["en", None]), f"{site}-{quality}", len(text))
        )
    docs = create_small_df(spark, rows, DOCUMENTS_SCHEMA)
    seed_labels = labels(spark, [(n, n % 2) for n in range(500)])

    def compute_accuracy(model, column):
        unseen = model.scores().where("doc_id >= 1500")
        return unseen.agg(
            F.avg(F.expr(f"int(({column} > 0.5) = (doc_id % 2 = 1))"))
        ).first()[0]

    assert (
        compute_accuracy(CoTraining(docs, seed_labels, exchanges=0), "quality_score")
        < 0.65
    )
    trained = CoTraining(docs, seed_labels, exchanges=2, per_exchange=200)
    assert min(trained.pseudo_labels().values()) >= 400
    assert all(
        compute_accuracy(trained, f"quality_{view}") > 0.95
        for view in ("score", "by_content", "by_metadata")
    )


def test_classifies_documents_by_rare_words_and_unseen_inflections(spark):
    def make_positive_word(doc_id):
        """Return a word that indicates label 1: one of many rare words, or a known stem with a unique suffix."""
        return f"zq{doc_id // 20 % 13}x" if doc_id % 20 else f"grumbl{doc_id}"

    texts = {
        n: f"{prose(n, 40)} {make_positive_word(n) if n % 10 == 0 else f'plain{n}'}"
        for n in range(1600)
    }
    docs = create_small_df(
        spark,
        [(n, text, "en", "site", 100) for n, text in texts.items()],
        DOCUMENTS_SCHEMA,
    )
    seed_labels = labels(spark, [(n, int(n % 10 == 0)) for n in range(1200)])
    positives = (
        CoTraining(docs, seed_labels, exchanges=0)
        .scores()
        .where("doc_id >= 1200 AND quality_score > 0.5")
    )
    assert_rows_equal(positives.select("doc_id"), [(n,) for n in range(1200, 1600, 10)])


def test_handles_edge_case_rows_and_labels(spark):
    rows = [(n, text, None, None, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "a", "en", "s", -1)
    ] * 2
    docs = create_small_df(spark, rows + rows[:2], DOCUMENTS_SCHEMA).withColumns(
        {"key": F.lit(1), "content": F.lit(1)}
    )
    single_class_labels = labels(
        spark, [(0, 1), (0, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 0), (4, 7)]
    )
    scores = (
        CoTraining(docs, single_class_labels, exchanges=1)
        .scores()
        .select("doc_id", "quality_score")
    )
    assert_rows_equal(scores, [(row[0], 0.75) for row in rows + rows[:2]])
    scores = CoTraining(
        docs, labels(spark, [(n, n % 2) for n in range(10)]), exchanges=1
    ).scores()
    assert scores.where("quality_score BETWEEN 0 AND 1").count() == docs.count()
