import math
import random
from fractions import Fraction

from pyspark.sql import functions as F

from parapet.llm.quality_rules import LEVELS, RULES, QualityRules, binomial_tail
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, quality INT")


def exact_binomial_cdf(successes, trials, p=Fraction(1, 20)):
    return float(
        sum(
            math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
            for k in range(successes + 1)
        )
    )


def test_metrics_match_brute_force_and_rules_are_disabled_without_labels(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "A ", "#\n", "é\t", " "], k=rng.randrange(90)))
        for _ in range(200)
    ]
    # The 250,000-word text has enough windows to cause 32-bit hash collisions.
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        prose(1, 250_000, 10**6),
        "$$$ ".join(prose(2, 80).split()),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (None, texts[-1])]
    docs_df = documents(spark, rows).withColumns(
        {name: F.lit(None) for name in ("lang", "level", "row", "N_WORDS")}
    )
    verdicts_df = QualityRules(docs_df, labels(spark, [])).verdicts()
    expected = [
        (
            doc_id,
            *(metrics := brute.compute_quality_metrics(text)),
            not metrics[-1],
            None,
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(
        verdicts_df.select("doc_id", *METRIC_COLUMNS, "kept", "level"), expected
    )


def test_binomial_tail_is_accurate_when_individual_terms_underflow(spark):
    cases = [(0, 1), (0, 90), (3, 200), (10, 10), (60, 1500)]
    cases_df = create_small_df(
        spark, [*cases, (50_000, 1_000_000)], "k BIGINT, n BIGINT"
    )
    *tails, large_n_tail = [
        row[0]
        for row in cases_df.select(
            binomial_tail(F.col("k"), F.col("n"), 0.05)
        ).collect()
    ]
    assert all(
        math.isclose(tail, exact_binomial_cdf(*case), rel_tol=1e-9)
        for tail, case in zip(tails, cases)
    )
    assert 0.5 < large_n_tail < 0.502


def test_selects_strictest_cutoff_supported_by_labels_per_stratum(spark):
    rng = random.Random(0)
    strata = {"prose": (600, 3), "maths": (1600, 30), "rare": (120, 3), None: (120, 3)}
    good_cases = [
        (lang, rng.randint(0, max_symbols))
        for lang, (count, max_symbols) in strata.items()
        for _ in range(count)
    ]
    cases = list(
        enumerate(
            good_cases
            + [(lang, n_symbols) for lang in strata for n_symbols in (20, 90)]
        )
    )
    rows = [
        (doc_id, prose(doc_id, 100) + "%" * n_symbols, lang)
        for doc_id, (lang, n_symbols) in cases
    ]
    good_labels = [(doc_id, 1) for doc_id in range(0, len(good_cases), 2)]
    noisy_labels = [(0, 1), (1, None), (None, 1), (3, 0), (3, 1), (len(good_cases), 0)]
    docs_df = create_small_df(
        spark, rows + rows[:1] * 50, "doc_id BIGINT, text STRING, lang STRING"
    )
    rules = QualityRules(docs_df, labels(spark, good_labels + noisy_labels))

    def count_rejected(level):
        cutoff = RULES[0].lenient + (RULES[0].strict - RULES[0].lenient) * (
            level - 1
        ) / (LEVELS - 1)
        return sum(
            n_symbols / 100 > cutoff
            for lang, n_symbols in good_cases[::2]
            if lang == "maths"
        )

    level = max(
        level
        for level in range(1, LEVELS + 1)
        if exact_binomial_cdf(count_rejected(level), 800) <= 0.05 / 4
    )
    expected = [
        ("prose", LEVELS, 300, 0),
        ("maths", level, 800, count_rejected(level)),
        (None, LEVELS, 120, 0),
    ]
    assert 1 < level < LEVELS
    assert_rows_equal(
        rules.cutoffs().select("stratum", "level", "n_good", "n_rejected"), expected
    )

    kept_by_id = dict(rules.verdicts().select("doc_id", "kept").collect())
    held_out_kept = [
        kept_by_id[doc_id]
        for doc_id in range(1, len(good_cases), 2)
        if good_cases[doc_id][0] == "maths"
    ]
    assert sum(held_out_kept) >= 0.95 * len(held_out_kept)
    assert [
        case for doc_id, case in cases[len(good_cases) :] if kept_by_id[doc_id]
    ] == [("maths", 20)]
