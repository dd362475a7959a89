"""Rule-based quality filtering with a statistical bound on false rejections, using only DataFrame functions.

Each rule has ``LEVELS`` thresholds, ranging from lenient to strict. For each stratum, calibration on the documents
labelled good selects the strictest level at which an exact binomial test still shows a low false rejection rate.
Levels are tested from lenient to strict until one fails (fixed-sequence testing, which needs no correction), and the
significance level is split across strata (Bonferroni). See Angelopoulos et al., "Learn then test" (2021).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parapet.llm.frames import evaluate_once, checkpoint_and_release, unpack_row
from parapet.operators.sizing import broadcast_limit, estimate_row_bytes
from parapet.operators.skew import join_summary
from parapet.session import checkpoint_observing

LEVELS = 20
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
_WORD = r"[^\x20\x09-\x0D]+"


class Rule(NamedTuple):
    """Rejects a document whose ``signal`` (a SQL expression over its counts) is past the cutoff, away from ``strict``."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, level: Column) -> Column:
        """Interpolate the cutoff from ``lenient`` (level 1) to ``strict`` (level ``LEVELS``). Level 0 disables the rule."""
        return F.when(
            level > 0,
            self.lenient + (self.strict - self.lenient) * (level - 1) / (LEVELS - 1),
        )

    def rejects(self, level: Column) -> Column:
        signal = F.expr(self.signal)
        cutoff = self.cutoff(level)
        return F.coalesce(
            signal > cutoff if self.lenient > self.strict else signal < cutoff,
            F.lit(False),
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.5, 0.1),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.6, 0.25),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.8, 0.45),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.5, 3.0),
    Rule("long_words", "try_divide(word_chars, n_words)", 25.0, 10.0),
)


def _filter_duplicate_elements(sorted_array: Column, key) -> Column:
    """Return the elements of a sorted array that have the same ``key`` as an adjacent element."""

    def keep_duplicates(items: Column) -> Column:
        return F.filter(
            items,
            lambda item, i: key(item).isin(
                key(F.get(items, i - 1)), key(F.get(items, i + 1))
            ),
        )

    return evaluate_once(sorted_array, keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting hashes, with the position packed into the low bits, rules out most trigrams. Only the rest are compared as text.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(3)]

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*get_trigram(start)).cast("long"), 32) + start,
    )
    candidates = _filter_duplicate_elements(
        F.sort_array(hashed), lambda key: F.shiftright(key, 32)
    )
    candidates = F.transform(
        candidates, lambda key: key.bitwiseAND(0x7FFFFFFF).cast("int")
    )
    trigrams = F.transform(
        candidates,
        lambda i: F.struct(
            F.concat_ws(" ", *get_trigram(i)).alias("words"), i.alias("start")
        ),
    )
    repeated_starts = _filter_duplicate_elements(
        F.sort_array(trigrams), lambda trigram: trigram["words"]
    )["start"]
    return F.when(
        F.size(words) > 3,
        evaluate_once(F.sort_array(repeated_starts), count_covered_words),
    ).otherwise(0)


def text_counts(text: Column) -> Column:
    """Return a struct of the counts used by the rules. Words are split on ASCII whitespace; null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))

    def build_counts(words: Column, lines: Column) -> Column:
        count_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in count_exprs.items())
        )

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_counts(words, lines)
        ),
    )


def binomial_tail(events: Column, trials: Column, probability: float) -> Column:
    """Return the exact probability of at most ``events`` in ``trials``, summed in log space to avoid underflow."""

    def add_term(acc: Column, i: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - i + 1) / i)
            + math.log(probability / (1 - probability))
        )
        log_total = F.greatest(log_term, acc["total"]) + F.log1p(
            F.exp(-F.abs(log_term - acc["total"]))
        )
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    log_p_zero = trials * math.log1p(-probability)
    indices = F.slice(F.sequence(F.lit(0), events), 2, events.cast("int"))
    return F.exp(
        F.aggregate(
            indices,
            F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
            add_term,
        )["total"]
    )


def _get_failed_rules(rules: Sequence[Rule], level: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(rule.rejects(level), rule.name) for rule in rules))
    )


class QualityRules:
    """Evaluates ``docs`` (``doc_id``, ``text``, the ``stratum`` column) using ``labels`` (``doc_id``, ``quality`` 0 or 1).

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of the good documents in every
    stratum simultaneously. This applies to documents that pass the fixed base check (at least ``MIN_WORDS`` words, at
    most ``MAX_REPEATED_PERCENT`` of them in repeated trigrams), and assumes the labelled sample is representative.

    Strata with too few good labels to pass any test are pooled with the null stratum, and the guarantee applies to the
    pool as a whole. If the pool also has too few, its rules are disabled. Labelled documents are deduplicated, and null
    or conflicting labels are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        labels: DataFrame,
        stratum: str = "lang",
        max_false_rejection: float = 0.05,
        confidence: float = 0.95,
        rules: Sequence[Rule] = RULES,
        keep_text: bool = True,
    ):
        if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
            raise ValueError(
                "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
            )
        self._rules = rules
        self._risk = max_false_rejection
        self._error = 1 - confidence
        row = F.struct("*") if keep_text else F.struct("*").dropFields("text")
        base_cols = row.alias("row"), F.col(stratum).cast("string").alias("stratum")
        counts_df = docs.select(
            *base_cols, F.inline(F.array(text_counts(F.col("text"))))
        )
        base_failed = F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
        )
        self._counted = checkpoint_and_release(
            counts_df.withColumn("base_failed", base_failed)
        )
        levels = self._calibrate(labels)
        self._levels, metrics = checkpoint_observing(
            levels,
            size=F.sum(estimate_row_bytes(levels)),
            pooled=F.max(F.when(F.isnull("stratum"), F.col("level"))),
        )
        self._is_small = (metrics["size"] or 0) <= broadcast_limit(docs.sparkSession)
        self._pooled_level = metrics["pooled"] or 0

    def cutoffs(self) -> DataFrame:
        """Return the selected ``level``, rule cutoffs and holdout metrics for each stratum (null for the pool)."""
        return self._levels.withColumns(
            {rule.name: rule.cutoff(F.col("level")) for rule in self._rules}
        )

    def verdicts(self) -> DataFrame:
        """Return every row with its ``text_counts`` fields, ``base_failed``, ``failed_rules`` and ``kept``.

        Existing columns with these names are replaced, and all others pass through. A signal equal to its cutoff passes.
        """
        levels = self._levels.select("stratum", "level")
        df = self._counted.join(
            F.broadcast(levels) if self._is_small else levels, "stratum", "left"
        )
        df = df.withColumn(
            "failed_rules",
            _get_failed_rules(
                self._rules, F.coalesce("level", F.lit(self._pooled_level))
            ),
        )
        is_kept = F.expr("NOT base_failed AND size(failed_rules) = 0")
        return unpack_row(df.withColumn("kept", is_kept).drop("stratum", "level"))

    def _holdout(self, labels: DataFrame) -> DataFrame:
        """Count the documents labelled good, grouped by stratum and the strictest level they pass."""
        good_labels = (
            labels.groupBy("doc_id")
            .agg(F.min("quality").alias("quality"))
            .where("quality = 1")
        )
        passed = F.filter(
            F.sequence(F.lit(1), F.lit(LEVELS)),
            lambda level: F.size(_get_failed_rules(self._rules, level)) == 0,
        )
        eligible_df = self._counted.where("NOT base_failed").select(
            "row.doc_id", "stratum", F.size(passed).alias("kept_to")
        )
        deduped_df = eligible_df.groupBy("doc_id", "stratum").agg(
            F.min("kept_to").alias("kept_to")
        )
        return checkpoint_and_release(
            deduped_df.join(good_labels, "doc_id", "semi")
            .groupBy("stratum", "kept_to")
            .count()
        )

    def _calibrate(self, labels: DataFrame) -> DataFrame:
        def get_min_sample_size(n_tests: int) -> float:
            return math.log(self._error / n_tests) / math.log1p(-self._risk)

        holdout = self._holdout(labels)
        sample_sizes = (
            holdout.where("stratum IS NOT NULL")
            .groupBy("stratum")
            .agg(F.sum("count").alias("size"))
        )
        n_tests = (
            sample_sizes.where(F.col("size") >= get_min_sample_size(1)).count() + 1
        )
        test_stratum = F.when(
            F.col("size") >= get_min_sample_size(n_tests), F.col("stratum")
        ).alias("stratum")
        level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
        outcomes = join_summary(holdout, sample_sizes, ["stratum"], "left").select(
            test_stratum, level, "kept_to", "count"
        )
        outcomes = outcomes.groupBy("stratum", "level").agg(
            F.sum("count").alias("n_good"),
            F.sum(F.expr("IF(kept_to < level, count, 0)")).alias("n_rejected"),
        )
        n_rejected = F.col("n_rejected")
        n_good = F.col("n_good")
        # Above the mean the CDF exceeds 0.5 and the test cannot pass, so skip the summation.
        p_value = F.when(
            n_rejected <= self._risk * n_good,
            binomial_tail(n_rejected, n_good, self._risk),
        ).otherwise(1.0)
        test_passed = (F.col("level") == 0) | (
            F.col("p_value") <= self._error / n_tests
        )
        cumulative_pass = F.bool_and(test_passed).over(
            Window.partitionBy("stratum").orderBy("level")
        )
        valid_levels = (
            outcomes.withColumn("p_value", p_value)
            .withColumn("safe", cumulative_pass)
            .where("safe")
        )
        strictest = F.max(F.struct("level", "n_good", "n_rejected", "p_value")).alias(
            "strictest"
        )
        return (
            valid_levels.groupBy("stratum")
            .agg(strictest)
            .select("stratum", "strictest.*")
        )
