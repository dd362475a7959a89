"""Utilities for merging word spans and removing them from text."""

import numpy as np
import pyarrow as pa

from parapet.llm.frames import Columns, get_list_offsets, lists_from_offsets
from parapet.llm.words import TokenizedBatch

# Word indices are zero-based within each text; ``start`` and ``end`` are code point offsets. Both ranges are half-open.
SPANS_TYPE = "ARRAY<STRUCT<first_word: INT, end_word: INT, start: INT, end: INT>>"


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text. The result is sorted by text and position."""
    if not len(starts):
        return starts, ends, text_idx
    stride = int(ends.max()) + 1
    starts = np.sort(starts + text_idx * stride)
    ends = np.sort(ends + text_idx * stride)
    has_gap = starts[1:] > ends[:-1]
    text_idx, starts = np.divmod(starts[np.append(True, has_gap)], stride)
    return starts, ends[np.append(has_gap, True)] - text_idx * stride, text_idx


def spans_to_word_ranges(
    words: TokenizedBatch, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert per-text span lists to word index ranges relative to the whole batch."""
    base = np.repeat(words.bounds[:-1], np.diff(get_list_offsets(spans)))
    return tuple(
        base + spans.flatten().field(name).to_numpy()
        for name in ("first_word", "end_word")
    )


def remove_spans(
    texts: pa.Array, words: TokenizedBatch, starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Return each text's merged ``spans``, removed word count (``n_cut``) and remaining text (``left``, null if unchanged).

    Separators around a span are preserved, so the words on either side are never concatenated.
    """
    starts, ends, text_idx = merge_spans(starts, ends, words.text_of(starts))
    bounds = np.searchsorted(text_idx, np.arange(len(texts) + 1))
    cleaned = [None] * len(texts)
    binary_texts = texts.cast(pa.binary())
    for row in np.unique(text_idx).tolist():
        row_slice, content = (
            slice(bounds[row], bounds[row + 1]),
            binary_texts[row].as_py(),
        )
        byte_starts, byte_ends = (
            pos - words.text_starts[row]
            for pos in (
                words.starts[starts[row_slice]],
                words.ends[ends[row_slice] - 1],
            )
        )
        cleaned[row] = b"".join(
            content[a:b] for a, b in zip([0, *byte_ends], [*byte_starts, None])
        )
    start_char, end_char = words.character_span(starts, ends)
    base = words.bounds[text_idx]
    return {
        "spans": lists_from_offsets(
            bounds,
            first_word=starts - base,
            end_word=ends - base,
            start=start_char,
            end=end_char,
        ),
        "n_cut": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "left": pa.array(cleaned, pa.binary()).view(pa.string()),
    }
