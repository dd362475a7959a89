"""Helpers for cleaning and comparing attribute values."""

import math
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from parapet.functions.arrow import make_arrow_udf, column_function
from parapet.kernels.arrays import indices_to_mask

WHITESPACE_CHARS = " \t\r\n"
TALL_THRESHOLD_M = 20.0
_MICROS_PER_DAY = 86_400_000_000


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(column) < math.inf, F.col(column))


def above(column: str, limit: float) -> Column:
    """Check for finite values greater than ``limit``, using a predicate that supports Parquet pushdown.

    The upper bound excludes NaN, which Spark orders above every number.
    """
    return (F.col(column) > limit) & (F.col(column) < math.inf)


def normalise_text(column: str) -> Column:
    """Trim and lowercase text, returning null if the result is empty."""
    return F.nullif(F.lower(F.btrim(column, F.lit(WHITESPACE_CHARS))), F.lit(""))


def normalise_or_unknown(column: str) -> Column:
    return F.coalesce(normalise_text(column), F.lit("unknown"))


def fold_case_and_accents(text: str) -> str:
    """Lowercase text and strip accents."""
    if text.isascii():
        return text.lower()
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        char for char in decomposed if not unicodedata.category(char).startswith("M")
    ).lower()


@column_function("array<string>")
def fold_each(texts: pa.Array) -> pa.Array:
    """Apply ``fold_case_and_accents`` to each string in a non-null array."""
    encoded = texts.values.dictionary_encode()
    folded = pa.array(
        [fold_case_and_accents(text) for text in encoded.dictionary.to_pylist()],
        pa.string(),
    )
    return pa.ListArray.from_arrays(texts.offsets, folded.take(encoded.indices))


def utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({column})"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) div {_MICROS_PER_DAY}))"
    )


def first_in_batch(key: str) -> Column:
    """Flag the first occurrence of each key within an Arrow batch. A cheap prefilter, not a full deduplication."""

    def flag_first_occurrences(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        return pa.array(
            indices_to_mask(np.unique(codes, return_index=True)[1], len(keys))
        )

    return make_arrow_udf(
        flag_first_occurrences, "boolean", "first_in_batch"
    ).asNondeterministic()(key)
