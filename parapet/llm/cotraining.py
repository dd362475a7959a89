"""Semi-supervised document classification with co-training (Blum and Mitchell, 1998).

One classifier uses a document's content and another its metadata. In each round (exchange), both score all unlabelled
documents, and each one's most confident predictions become pseudo-labels for the other. Both views are calibrated on
held-out labels, and their log-odds are then combined into one score.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions.names import quoted
from parapet.kernels.arrays import offsets
from parapet.llm.boosting import logistic
from parapet.llm.frames import (
    Columns,
    top_n_per_group,
    deterministic_sample,
    get_list_offsets,
    lists_from_offsets,
    checkpoint_and_release,
    with_computed_columns,
)
from parapet.llm.words import ALPHANUMERIC, TokenizedBatch, run_start_mask

VIEWS = ("content", "metadata")
_TOKEN_BITS = 20
_MAX_SELECTED_TOKENS = 256
_MIN_CHI_SQUARE = 15.0
_MIN_CUE_CHI_SQUARE = 4.0
_STEM_BYTES = 6
_HOLDOUT_INTERVAL = 4
# Uppercase letters, digits, punctuation, "!" and "?", symbols and whitespace; all other bytes count as letters.
_BYTE_CLASSES = (
    bytes(range(65, 91)),
    b"0123456789",
    b".,;:'\"()-",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b" \t\r\n",
)
_CLASS_OF_BYTE = np.array(
    [
        sum(n * (byte in members) for n, members in enumerate(_BYTE_CLASSES, 1))
        for byte in range(256)
    ],
    "u1",
)


def _extract_content_features(texts: pa.Array) -> Columns:
    """Extract hashed distinct words and stems, plus byte class, word length and word repetition ratios."""
    words = TokenizedBatch(texts, ALPHANUMERIC, fold_case=True)
    num_rows = len(texts)
    row = np.repeat(np.arange(num_rows), words.counts)

    def pack_keys(hashes: np.ndarray) -> np.ndarray:
        return row << _TOKEN_BITS | (hashes >> 64 - _TOKEN_BITS).astype(np.int64)

    keys = np.sort(pack_keys(words.hashes))
    run_starts = np.flatnonzero(run_start_mask(keys))
    tokens = np.sort(
        np.append(keys[run_starts], pack_keys(words.stem_hashes(_STEM_BYTES)))
    )
    tokens = tokens[run_start_mask(tokens)]
    term_row = keys[run_starts] >> _TOKEN_BITS
    term_counts = np.diff(run_starts, append=len(keys))
    num_distinct = np.bincount(term_row, minlength=num_rows)
    max_term_count = np.zeros(num_rows)
    np.maximum.at(max_term_count, term_row, term_counts.astype(float))

    byte_arrays = (
        np.frombuffer(text or b"", np.uint8)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    class_counts = np.array(
        [
            np.bincount(
                _CLASS_OF_BYTE.take(text_bytes), minlength=len(_BYTE_CLASSES) + 1
            )
            for text_bytes in byte_arrays
        ]
    )
    length_counts = np.bincount(
        row * 6 + np.minimum((words.ends - words.starts) // 2, 5),
        minlength=num_rows * 6,
    ).reshape(-1, 6)
    word_ratios = (
        np.column_stack((length_counts, num_distinct, max_term_count))
        / np.maximum(words.counts, 1)[:, None]
    )
    byte_ratios = class_counts / np.maximum(class_counts.sum(axis=1), 1)[:, None]
    numeric_features = np.column_stack(
        (byte_ratios, word_ratios, np.log1p(num_distinct))
    )
    fields = {
        "tokens": lists_from_offsets(
            offsets(np.bincount(tokens >> _TOKEN_BITS, minlength=num_rows)),
            tokens & (1 << _TOKEN_BITS) - 1,
        ),
        "numbers": lists_from_offsets(
            np.arange(num_rows + 1) * numeric_features.shape[1],
            numeric_features.ravel(),
        ),
    }
    return {"content": pa.StructArray.from_arrays(list(fields.values()), list(fields))}


def _extract_metadata_features(
    categorical_cols: Sequence[str], size_cols: Sequence[Column]
) -> Column:
    """Hash the categorical columns and log-transform the size columns. Null sizes are treated as 0."""
    tokens = [
        F.pmod(F.hash(F.lit(name), name), F.lit(1 << _TOKEN_BITS))
        for name in categorical_cols
    ]
    numeric_features = [
        F.log1p(F.greatest(size.cast("double"), F.lit(0.0))) for size in size_cols
    ]
    fields = F.array(*tokens).cast("ARRAY<INT>").alias("tokens"), F.array(
        *numeric_features
    ).cast("ARRAY<FLOAT>").alias("numbers")
    return F.struct(*fields)


def _fit_logistic(design: np.ndarray, target: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a logistic regression using Newton's method with step halving. The last weight is the intercept."""
    design = np.column_stack((design, np.ones(len(design))))
    penalty = np.append(np.full(design.shape[1] - 1, ridge), 1e-3)
    weights = np.zeros(design.shape[1])

    def loss(candidate: np.ndarray) -> float:
        logit = design @ candidate
        return (
            np.sum(np.logaddexp(0, logit) - target * logit) + penalty @ candidate**2 / 2
        )

    for _ in range(30):
        prob = logistic(design @ weights)
        hessian = (design.T * (prob * (1 - prob))) @ design + np.diag(penalty)
        step = np.linalg.solve(hessian, design.T @ (target - prob) - penalty * weights)
        while loss(weights + step) > loss(weights) + 1e-9:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-2:
            break
    return weights


class _Features:
    """Token and numeric features of one view for a batch of rows."""

    def __init__(self, view: pa.StructArray):
        self.size = len(view)
        tokens = view.field("tokens")
        numeric_features = view.field("numbers")
        self.row = np.repeat(
            np.arange(self.size, dtype=np.int32), np.diff(get_list_offsets(tokens))
        )
        self.token = tokens.flatten().to_numpy()
        self.numbers = (
            numeric_features.flatten()
            .to_numpy()
            .astype(float)
            .reshape(self.size, -1 if self.size else 0)
        )

    def holders(self, row_mask: np.ndarray | None = None) -> np.ndarray:
        """Return each token's document frequency, optionally restricted to the rows in ``row_mask``."""
        counts = np.zeros(1 << _TOKEN_BITS, np.int32)
        np.add.at(
            counts,
            self.token if row_mask is None else self.token[row_mask[self.row]],
            np.int32(1),
        )
        return counts

    def strongest(self, token_strengths: np.ndarray) -> np.ndarray:
        """Return the maximum token strength in each row, or 0 if none is positive."""
        is_cue = (token_strengths > 0)[self.token]
        max_strength = np.zeros(self.size, np.float32)
        np.maximum.at(
            max_strength, self.row[is_cue], token_strengths[self.token[is_cue]]
        )
        return max_strength


def _build_token_lookup(tokens: np.ndarray, values: np.ndarray | float) -> np.ndarray:
    table = np.zeros(1 << _TOKEN_BITS, np.float32)
    table[tokens] = values
    return table


def _select_top_tokens(features: _Features, target: np.ndarray) -> np.ndarray:
    """Return the tokens with the highest chi-square against the label, sorted by token id."""
    doc_freq = features.holders()
    positive_rate = target.mean()
    chi_square = (features.holders(target == 1) - doc_freq * positive_rate) ** 2 / (
        doc_freq * positive_rate * (1 - positive_rate) + 1
    )
    tokens = np.flatnonzero(chi_square > _MIN_CHI_SQUARE)
    return np.sort(
        tokens[np.argsort(-chi_square[tokens], kind="stable")[:_MAX_SELECTED_TOKENS]]
    )


@dataclass(frozen=True)
class _Cues:
    """Tokens that indicate the minority class, each with a strength between 0 and 1.

    A single insult makes a text toxic, but most insults are too rare to fit individual weights. Using a row's maximum
    cue strength lets them share one weight and, unlike a sum, it does not grow with the length of a benign text.
    """

    tokens: np.ndarray
    strengths: np.ndarray

    @classmethod
    def fit(cls, features: _Features, target: np.ndarray) -> tuple["_Cues", np.ndarray]:
        """Return the cues and each row's maximum cue strength, computed leave-one-out to avoid label leakage."""
        is_minority = target == (target.mean() <= 0.5)
        minority_rate = is_minority.mean()
        minority_freq, doc_freq = features.holders(is_minority), features.holders()
        tokens = np.flatnonzero(minority_freq)
        minority_freq, doc_freq = minority_freq[tokens], doc_freq[tokens]

        def compute_strengths(
            minority_freq: np.ndarray, doc_freq: np.ndarray
        ) -> np.ndarray:
            excess = np.maximum(minority_freq - doc_freq * minority_rate, 0)
            is_cue = (
                excess**2 / (doc_freq * minority_rate * (1 - minority_rate) + 1)
                > _MIN_CUE_CHI_SQUARE
            )
            return is_cue * (excess / (doc_freq + 1) / (1 - minority_rate)) ** 2

        leave_one_out = (
            features.strongest(
                _build_token_lookup(
                    tokens, compute_strengths(minority_freq - self_count, doc_freq - 1)
                )
            )
            for self_count in (1, 0)
        )
        strengths = compute_strengths(minority_freq, doc_freq)
        return cls(tokens[strengths > 0], strengths[strengths > 0]), np.where(
            is_minority, *leave_one_out
        )

    def strongest(self, features: _Features) -> np.ndarray:
        return features.strongest(_build_token_lookup(self.tokens, self.strengths))


@dataclass(frozen=True)
class _ViewModel:
    """Logistic regression on a view's numeric features, maximum cue strength and most predictive tokens."""

    cues: _Cues
    tokens: np.ndarray
    token_weights: np.ndarray
    number_weights: np.ndarray | float
    intercept: float

    @classmethod
    def constant(cls, logit: float) -> "_ViewModel":
        return cls(
            _Cues(np.arange(0), np.zeros(0)), np.arange(0), np.zeros(0), 0.0, logit
        )

    @classmethod
    def fit(cls, features: _Features, target: np.ndarray) -> "_ViewModel":
        tokens = _select_top_tokens(features, target)
        has_token = np.zeros((features.size, len(tokens)), bool)
        is_selected = (_build_token_lookup(tokens, 1) > 0)[features.token]
        has_token[
            features.row[is_selected],
            np.searchsorted(tokens, features.token[is_selected]),
        ] = True
        cues, max_strength = _Cues.fit(features, target)
        numeric_features = np.column_stack((features.numbers, max_strength))
        mean = numeric_features.mean(axis=0)
        scale = 2 * numeric_features.std(axis=0) + 0.01
        weights = _fit_logistic(
            np.column_stack((has_token, (numeric_features - mean) / scale)),
            target,
            ridge=0.3,
        )
        number_weights = weights[len(tokens) : -1] / scale
        return cls(
            cues,
            tokens,
            weights[: len(tokens)],
            number_weights,
            weights[-1] - mean @ number_weights,
        )

    def calibration(self, features: _Features, target: np.ndarray) -> np.ndarray:
        """Fit the Platt scale and shift on held-out rows. Targets are smoothed to avoid overconfidence on small samples."""
        positives = target.sum()
        negatives = (1 - target).sum()
        smoothed_target = np.where(
            target, (positives + 1) / (positives + 2), 1 / (negatives + 2)
        )
        return _fit_logistic(self.logits(features)[:, None], smoothed_target, ridge=1.0)

    def scaled(self, scale: float, shift: float) -> "_ViewModel":
        weights = self.token_weights * scale, self.number_weights * scale
        return _ViewModel(
            self.cues, self.tokens, *weights, self.intercept * scale + shift
        )

    def logits(self, features: _Features) -> np.ndarray:
        token_logits = np.bincount(
            features.row,
            _build_token_lookup(self.tokens, self.token_weights)[features.token],
            features.size,
        )
        numeric_features = np.column_stack(
            (features.numbers, self.cues.strongest(features))
        )
        return (
            token_logits
            + (numeric_features * self.number_weights).sum(axis=1)
            + self.intercept
        )


@dataclass(frozen=True)
class _Learner:
    """Training set, calibration set and prior log-odds for one label and view."""

    label: str
    view: str
    training: pa.Table
    held_out: pa.Table
    prior: float
    lessons: pa.Table | None = None  # Pseudo-labels from the other view.

    @property
    def column(self) -> str:
        return f"{self.label}_by_{self.view}"

    def model(self, final: bool) -> _ViewModel:
        """Fit and calibrate a model. If ``final``, refit with the held-out rows included and reuse the calibration."""

        def build_dataset(*tables: pa.Table | None) -> tuple[_Features, np.ndarray]:
            view_tables = [
                table.select([self.view, "target"])
                for table in tables
                if table is not None
            ]
            rows = pa.concat_tables(view_tables, promote_options="permissive")
            return _Features(rows[self.view].combine_chunks()), rows[
                "target"
            ].to_numpy().astype(float)

        training = build_dataset(self.training, self.lessons)
        held_out = build_dataset(self.held_out)
        if len(np.unique(training[1])) < 2:
            return _ViewModel.constant(self.prior)
        model = _ViewModel.fit(*training)
        calibration = (
            model.calibration(*held_out)
            if len(np.unique(held_out[1])) == 2
            else (1.0, 0.0)
        )
        if final:
            del training, held_out
            model = _ViewModel.fit(
                *build_dataset(self.training, self.held_out, self.lessons)
            )
        return model.scaled(*calibration)


def _learners(sample: pa.Table, label: str) -> list[_Learner]:
    """Create one learner per view, holding out every fourth row of each class."""
    rows = sample.append_column("target", sample[label]).filter(
        pc.is_valid(sample[label])
    )
    target = rows["target"].to_numpy()
    is_held_out = (
        np.where(target, np.cumsum(target), np.cumsum(1 - target)) % _HOLDOUT_INTERVAL
        == 0
    )
    prior = float(np.log((target.sum() + 1) / ((1 - target).sum() + 1)))
    view_tables = ((view, rows.select([view, "target"])) for view in VIEWS)
    return [
        _Learner(
            label, view, table.filter(~is_held_out), table.filter(is_held_out), prior
        )
        for view, table in view_tables
    ]


def _predict_logits(
    *views: pa.Array, models: dict[tuple[str, str], _ViewModel]
) -> Columns:
    features = dict(zip(VIEWS, map(_Features, views)))
    return {
        column: model.logits(features[view]) for (view, column), model in models.items()
    }


class CoTraining:
    """Trains classifiers for the binary ``targets`` columns of ``labels``, joined to ``docs_df`` on ``doc_id``.

    The content view uses ``text``. The metadata view uses ``categorical_cols``, ``n_chars`` and the line count. Models
    are fitted on a deterministic sample of at most ``max_labelled`` labelled documents. Training runs for ``exchanges``
    rounds, each raising a view's pseudo-label quota by ``per_exchange``. Pseudo-labels are reselected every round,
    stratified by class, from all unlabelled documents with a calibrated probability of at least ``confidence``. A view
    rejects a pseudo-label if it predicts the opposite class at that same threshold.

    Null text is treated as empty, a null category as a distinct value, and a null size as 0. Null or conflicting labels
    are ignored, and duplicate rows count once. If a target is missing one of its classes, every document is scored
    with the smoothed positive rate, which is 0.5 when there are no labels.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        labels: DataFrame,
        targets: Sequence[str] = ("quality",),
        categorical_cols: Sequence[str] = ("source", "lang"),
        max_labelled: int = 8000,
        exchanges: int = 3,
        per_exchange: int = 300,
        confidence: float = 0.95,
    ):
        size_cols = F.col("n_chars"), F.regexp_count("text", F.lit("\n"))
        metadata = _extract_metadata_features(categorical_cols, size_cols).alias(
            "metadata"
        )
        keyed_df = docs_df.select("doc_id", "text", metadata).withColumn(
            "key", F.xxhash64("doc_id", "text", "metadata")
        )
        schema = "content STRUCT<tokens: ARRAY<INT>, numbers: ARRAY<FLOAT>>"
        self._features = checkpoint_and_release(
            with_computed_columns(
                keyed_df, _extract_content_features, schema, F.col("text")
            ).drop("text")
        )

        valid_labels = {
            name: F.when(F.col(name).cast("int").isin(0, 1), F.col(name).cast("int"))
            for name in targets
        }
        consistent_labels = [
            F.when(F.min(value) == F.max(value), F.min(value)).alias(name)
            for name, value in valid_labels.items()
        ]
        self._labels = checkpoint_and_release(
            labels.groupBy("doc_id")
            .agg(*consistent_labels)
            .dropna("all", subset=list(targets))
        )
        labelled_df = (
            self._features.select("doc_id", "key")
            .join(self._labels, "doc_id")
            .drop("doc_id")
        )
        sample = self._fetch(deterministic_sample(labelled_df, max_labelled))

        self._learners = [
            learner for name in targets for learner in _learners(sample, name)
        ]
        for exchange in range(1, exchanges + 1):
            pseudo_labels = self._fetch(
                self._most_confident(exchange * per_exchange, confidence)
            )
            # A target's two views are adjacent in the list, so index ^ 1 selects the other view's pseudo-labels.
            self._learners = [
                replace(
                    learner,
                    lessons=pseudo_labels.filter(pc.field("teacher") == index ^ 1),
                )
                for index, learner in enumerate(self._learners)
            ]

    def pseudo_labels(self) -> dict[tuple[str, str], int]:
        """Return the number of pseudo-labels each (target, view) pair received from the other view."""
        return {
            (learner.label, learner.view): len(learner.lessons or ())
            for learner in self._learners
        }

    def scores(self) -> DataFrame:
        """Return one row per input row, with ``doc_id`` and three positive-class probabilities per target.

        These are ``<target>_by_content``, ``<target>_by_metadata`` and the combined ``<target>_score``. Assuming the
        views are conditionally independent given the label, it sums their log-odds minus the double-counted prior.
        """
        logits = {}
        for content, metadata in zip(self._learners[::2], self._learners[1::2]):
            view_logits = {
                learner.column: F.col(quoted(learner.column))
                for learner in (content, metadata)
            }
            logits |= {
                f"{content.label}_score": sum(view_logits.values()) - content.prior
            } | view_logits
        probabilities = [
            (1 / (1 + F.exp(-logit))).alias(name) for name, logit in logits.items()
        ]
        return self._with_logits(final=True).select("doc_id", *probabilities)

    def _with_logits(self, final: bool = False) -> DataFrame:
        models = {
            (learner.view, learner.column): learner.model(final)
            for learner in self._learners
        }
        schema = ", ".join(f"{quoted(column)} DOUBLE" for _, column in models)
        return with_computed_columns(
            self._features,
            partial(_predict_logits, models=models),
            schema,
            *map(F.col, VIEWS),
        )

    def _most_confident(self, count: int, confidence: float) -> DataFrame:
        """Select roughly the top ``count`` pseudo-labels per learner. Log-odds within about 1% are treated as ties."""
        logits = F.array(*(quoted(learner.column) for learner in self._learners))
        candidates_df = self._with_logits().select(
            "*", F.posexplode(logits).alias("teacher", "logit")
        )
        threshold = np.log(confidence / (1 - confidence))
        student_logit = logits[F.col("teacher").bitwiseXOR(1)]
        is_eligible = (F.abs("logit") >= threshold) & (
            F.signum("logit") * student_logit > -threshold
        )
        candidates_df = candidates_df.where(is_eligible).join(
            self._labels.select("doc_id"), "doc_id", "anti"
        )
        candidates_df = candidates_df.selectExpr(
            "key",
            "teacher",
            "int(logit > 0) AS target",
            "floor(100 * log1p(abs(logit))) AS grade",
        )
        positive_rate = F.array(
            *(F.lit(logistic(learner.prior)) for learner in self._learners)
        )[F.col("teacher")]
        quota = F.ceil(
            count
            * F.when(F.col("target") == 1, positive_rate).otherwise(1 - positive_rate)
        )
        return top_n_per_group(
            candidates_df, ["teacher", "target"], "grade", quota
        ).drop("grade")

    def _fetch(self, selected_df: DataFrame) -> pa.Table:
        """Collect the selected rows' features in deterministic order. The constructor arguments bound the row count."""
        joined_df = self._features.select("key", *VIEWS).join(
            F.broadcast(checkpoint_and_release(selected_df)), "key"
        )
        return (
            joined_df.dropDuplicates(selected_df.columns)
            .toArrow()
            .sort_by([(name, "ascending") for name in selected_df.columns])
        )
