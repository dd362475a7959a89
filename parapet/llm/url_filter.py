"""Classify URLs by explicit rules with a logistic regression fallback, using only built-in DataFrame functions.

Rules and weights are embedded in the query plan as literals, so classification is a single projection with no shuffle
and no skew from hot hosts.
"""

import json
import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.llm.frames import deterministic_sample, evaluate_once, unpack_row

GRAM_LENGTHS = (3, 4, 5)
BUCKETS = 1 << 15
MAX_TRAINING_URLS = 20_000
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """A rule that matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), F.lit(""))


def _features(host: Column, path: Column, num_buckets: int) -> Column:
    """Return distinct character n-gram hash buckets. Host and path are hashed separately, with punctuation collapsed."""

    def hash_ngrams(part: Column, namespace: str) -> Column:
        normalised = F.regexp_replace(
            F.concat(F.lit("."), F.lower(part), F.lit(".")), r"\p{Punct}+", "."
        )
        ngrams = F.concat(
            *(
                F.regexp_extract_all(normalised, F.lit(f"(?s)(?=(.{{{n}}}))"))
                for n in GRAM_LENGTHS
            )
        )
        return F.transform(
            ngrams,
            lambda ngram: F.pmod(F.hash(F.lit(namespace), ngram), F.lit(num_buckets)),
        )

    return F.array_distinct(
        F.concat(hash_ngrams(host, "host"), hash_ngrams(path, "path"))
    )


@dataclass(frozen=True)
class UrlModel:
    weights: Sequence[float]
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_urls: DataFrame,
        max_urls: int = MAX_TRAINING_URLS,
        num_buckets: int = BUCKETS,
        l2_penalty: float = 1.0,
        num_iterations: int = 200,
    ) -> "UrlModel":
        """Train on a table of ``url`` and boolean ``blocked``, deterministically sampled to at most ``max_urls`` rows.

        Rows with a null in either column are ignored, and duplicates count once. With no rows, every score is 0.5.
        """
        sample = deterministic_sample(
            labelled_urls.select("url", F.col("blocked").cast("int")).dropna(), max_urls
        )
        url = F.col("url")
        examples = sample.select(
            _features(extract_host(url), extract_path(url), num_buckets), "blocked"
        ).collect()
        # Model the intercept as an extra bucket that is present in every URL.
        bucket = np.array(
            [bucket for features, _ in examples for bucket in (*features, num_buckets)],
            np.int64,
        )
        row = np.repeat(
            np.arange(len(examples)), [len(features) + 1 for features, _ in examples]
        )
        labels = np.array([blocked for _, blocked in examples], float)

        weights = np.zeros(num_buckets + 1)
        squared_gradient_sum = np.ones(num_buckets + 1)
        for _ in range(
            num_iterations
        ):  # Use AdaGrad, since some n-grams occur in every URL while most are rare.
            probabilities = (1 + np.tanh(np.bincount(row, weights[bucket]) / 2)) / 2
            gradient = (
                np.bincount(bucket, (probabilities - labels)[row], num_buckets + 1)
                + l2_penalty * weights
            )
            squared_gradient_sum += gradient**2
            weights -= 0.2 * gradient / np.sqrt(squared_gradient_sum)
        return cls(weights[:-1].round(5).tolist(), float(weights[-1]))

    def score(self, host: Column, path: Column) -> Column:
        """Return the probability that the URL should be blocked."""

        def logit(weights: Column) -> Column:
            features = _features(host, path, len(self.weights))
            return F.aggregate(
                features,
                F.lit(self.intercept),
                lambda acc, bucket: acc + weights[bucket],
            )

        return 1 / (
            1
            + F.exp(
                -evaluate_once(
                    F.from_json(F.lit(json.dumps(list(self.weights))), "ARRAY<DOUBLE>"),
                    logit,
                )
            )
        )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(
            f"A rule's verdict is 'allow' or 'block', not {sorted(invalid_verdicts)}"
        )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_json = json.dumps(
        [rule._asdict() | {"host": rule.host.lower()} for rule in sorted_rules]
    )

    def matches_url(rule: Column) -> Column:
        in_domain = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return in_domain & path.startswith(rule["path"])

    rules_array = F.from_json(
        F.lit(rules_json), "ARRAY<STRUCT<verdict: STRING, host: STRING, path: STRING>>"
    )
    return F.get(F.filter(rules_array, matches_url), 0)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, its ``rule``, ``verdict`` and the model's ``block_score``.

    The longest matching rule applies; ties go to the longer host and then to 'block'. If no rule matches, ``rule`` is
    null and the verdict is 'block' if the score is above ``threshold``, else 'allow'. Every row is tested against every
    rule, so ``rules`` should be a short list of exceptions.

    A URL that is null or lacks ``://`` is scored with an empty host and path. Rows are classified independently.
    Existing columns with the output names are replaced, and all others pass through.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    url_parts = F.struct(
        extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    df = pages.select(F.struct("*").alias("row"), F.inline(F.array(url_parts)))
    df = df.withColumns(
        {
            "best": _longest_matching_rule(host, path, rules),
            "block_score": model.score(host, path),
        }
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    rule = F.concat("best.host", "best.path")
    verdict = F.coalesce("best.verdict", model_verdict)
    return unpack_row(
        df.select(
            "row",
            host,
            path,
            rule.alias("rule"),
            verdict.alias("verdict"),
            "block_score",
        )
    )
