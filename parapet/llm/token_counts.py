"""Count tokens per section or field from a single encoding of the whole document.

Tokens can span section boundaries, so encoding each section separately would not give the tokens a model sees.
Instead, every token is mapped to its character span, the spans are joined to the section intervals, and tokens that
cross a boundary are assigned by a configurable rule. The counts therefore always add up to the document total.
"""

import base64
import re
from collections.abc import Sequence
from enum import StrEnum
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.kernels.arrays import offsets
from parapet.llm.frames import (
    Columns,
    get_list_offsets,
    lists_from_offsets,
    distribute_file,
    with_computed_columns,
)
from parapet.llm.words import run_start_mask, spread

SENTENCE_PATTERN = r"\S[^.!?\n]*[.!?]*"
LINE_PATTERN = r"[^\n]+"
# Pre-tokenization pattern for the byte-level rank files. The two groups do not affect what matches: the first avoids
# backtracking in its branches, and the second keeps a run of millions of spaces from overflowing the regex stack.
SPLIT_PATTERN = r"(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|(?:\s{128})*\s+(?!\S)|\s+"

_OUTPUT_FIELDS = """
    n_tokens BIGINT, n_crossing BIGINT, n_outside BIGINT, sections ARRAY<STRUCT<start: INT, end: INT, n_tokens: INT>>
"""


class BoundaryRule(StrEnum):
    """How to assign a token that crosses a section boundary."""

    LARGEST_OVERLAP = "largest_overlap"  # The section with most of its characters; ties go to the earlier section.
    FIRST_CHARACTER = "first_character"  # The section of its first character; unassigned if that is between sections.
    LAST_CHARACTER = "last_character"


class _OffsetEncoder:
    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "parapet", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._characters_begun, self._starts_inside = np.zeros(
            (2, max(ranks.values()) + 1), np.int16
        )
        for token, rank in ranks.items():
            self._characters_begun[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self._starts_inside[rank] = b"\x80" <= token < b"\xc0"

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token count per text and each token's start and end character offsets in the concatenated texts.

        If a multi-byte character is split across tokens, each of those tokens spans the whole character.
        """
        encoded = [
            self._encoding.encode_to_numpy(text, disallowed_special=())
            for text in texts
        ]
        ids = np.concatenate(encoded)
        bounds = offsets(self._characters_begun[ids])
        return (
            np.array([len(tokens) for tokens in encoded]),
            bounds[:-1] - self._starts_inside[ids],
            bounds[1:],
        )


@lru_cache(maxsize=1)
def _load_encoder(name: str, pattern: str) -> _OffsetEncoder:
    return _OffsetEncoder(Path(SparkFiles.get(name)).read_bytes(), pattern)


def _join_intervals(
    token_start, token_end, start, end, rule: BoundaryRule
) -> tuple[np.ndarray, np.ndarray]:
    """Join sorted tokens to sorted, disjoint sections. Return counts per section and boundary-crossing token indices."""
    first = np.searchsorted(token_end, start, "right")
    last = np.where(start < end, np.searchsorted(token_start, end), first)
    first_inside = np.minimum(np.searchsorted(token_start, start), last)
    last_inside = np.maximum(np.searchsorted(token_end, end, "right"), first_inside)

    section, token = spread(
        np.append(first, last_inside), np.append(first_inside, last)
    )
    section %= max(len(start), 1)
    low = np.maximum(token_start[token], start[section])
    high = np.minimum(token_end[token], end[section])
    if rule is BoundaryRule.LARGEST_OVERLAP:
        order = np.lexsort((section, low - high, token))
        assigned = order[run_start_mask(token[order])]
    else:
        assigned = (
            low == token_start[token]
            if rule is BoundaryRule.FIRST_CHARACTER
            else high == token_end[token]
        )
    token.sort()
    return (
        last_inside
        - first_inside
        + np.bincount(section[assigned], minlength=len(start)),
        token[run_start_mask(token)],
    )


def _count_section_tokens(
    texts: pa.Array,
    given: pa.Array | None = None,
    *,
    sections: str | None,
    rule: BoundaryRule,
    tokenizer
):
    texts = texts.fill_null("")
    strings = texts.to_pylist()
    text_bounds = offsets(pc.utf8_length(texts).to_numpy())
    if given is None:
        spans_per_text = [
            [match.span() for match in re.finditer(sections, text)] for text in strings
        ]
        bounds = offsets(np.array([len(spans) for spans in spans_per_text]))
        start, end = (
            np.array([span for spans in spans_per_text for span in spans], np.int64)
            .reshape(-1, 2)
            .T
        )
    else:
        bounds = get_list_offsets(given)
        start, end = (
            pc.struct_field(given.flatten(), name) for name in ("start", "end")
        )
        start, end = (
            pc.coalesce(start, end, 0).to_numpy(),
            pc.coalesce(end, start, 0).to_numpy(),
        )

    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    text_start = text_bounds[row]
    text_end = text_bounds[row + 1]
    start = np.clip(text_start + start, text_start, text_end)
    end = np.clip(text_start + end, start, text_end)
    order = np.argsort(start, kind="stable")
    end[order] = np.maximum.accumulate(end[order])
    start[order[1:]] = np.maximum(start[order[1:]], end[order[:-1]])

    n_tokens, token_start, token_end = _load_encoder(*tokenizer).spans(strings)
    counts = np.empty(len(order), np.int64)
    counts[order], crossing_tokens = _join_intervals(
        token_start, token_end, start[order], end[order], rule
    )
    return {
        "n_tokens": n_tokens,
        "n_crossing": np.diff(np.searchsorted(crossing_tokens, offsets(n_tokens))),
        "n_outside": n_tokens - np.diff(offsets(counts)[bounds]),
        "sections": lists_from_offsets(
            bounds, start=start - text_start, end=end - text_start, n_tokens=counts
        ),
    }


def count_by_section(
    docs: DataFrame,
    rank_path: str,
    sections: str | Column = SENTENCE_PATTERN,
    rule: BoundaryRule = BoundaryRule.LARGEST_OVERLAP,
    text: Column | None = None,
    split_pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Add ``n_tokens`` for the whole text, and ``sections`` with each section's ``start``, ``end`` and ``n_tokens``.

    ``rank_path`` is the path of a tiktoken rank file on the driver. ``sections`` is either a regular expression whose
    matches are the sections, or an array column of (``start``, ``end``) offsets in code points. ``n_crossing`` counts
    the boundary-crossing tokens resolved by ``rule``, and ``n_outside`` counts the tokens assigned to no section.

    Sections are clipped to the text, and overlaps belong to the section that starts first. A section with inverted or
    missing bounds is empty. A null text is treated as empty, and a null array as no sections. Rows are processed
    independently. Existing columns with the output names are replaced, and all others pass through.
    """
    tokenizer = (
        distribute_file(docs.sparkSession, Path(rank_path).read_bytes()),
        split_pattern,
    )
    pattern, section_columns = (
        (sections, []) if isinstance(sections, str) else (None, [sections])
    )
    count_tokens = partial(
        _count_section_tokens,
        sections=pattern,
        rule=BoundaryRule(rule),
        tokenizer=tokenizer,
    )
    return with_computed_columns(
        docs,
        count_tokens,
        _OUTPUT_FIELDS,
        F.col("text") if text is None else text,
        *section_columns
    )


def count_by_field(
    docs: DataFrame,
    rank_path: str,
    fields: Sequence[str],
    separator: str = "\n",
    **options
) -> DataFrame:
    """Concatenate ``fields`` into one text and apply ``count_by_section``, with field ``i`` as section ``i``.

    A null field is treated as empty. Tokens entirely within a separator count towards ``n_outside``.
    """
    values = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for value in values:
        end = start + F.length(value)
        sections.append(F.struct(start.alias("start"), end.alias("end")))
        start = end + len(separator)
    return count_by_section(
        docs,
        rank_path,
        F.array(*sections),
        text=F.concat_ws(separator, *values),
        **options
    )
