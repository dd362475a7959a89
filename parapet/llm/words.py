"""Tokenize batches of texts into words stored as flat arrays."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parapet.kernels.arrays import expand_runs, offsets

# Lookup tables of the bytes that count as part of a word. Both include every byte of a non-ASCII character.
NOT_SPACE = np.array([byte not in b" \t\n\v\f\r" for byte in range(256)])
ALPHANUMERIC = np.array([byte > 0x7F or chr(byte).isalnum() for byte in range(256)])


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the texts, each followed by ``terminator``, and return the bytes and offsets. Null counts as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", terminator
    )
    bounds = offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


class TokenizedBatch:
    """Words indexed across a batch of texts; text ``i`` covers indices ``bounds[i]`` up to ``bounds[i + 1]``.

    A null text has no words. ``fold_case`` lower-cases A-Z only, so offsets are preserved.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: np.ndarray = NOT_SPACE,
        fold_case: bool = False,
    ):
        self.data, self.text_starts = flatten_to_bytes(
            pc.ascii_lower(texts) if fold_case else texts, terminator=b"\n"
        )
        self._edges = np.flatnonzero(np.diff(word_bytes.take(self.data), prepend=False))
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def spelled(self) -> pa.BinaryArray:
        offset_buffer = pa.py_buffer(np.concatenate(([0], self._edges), dtype=np.int32))
        gaps_and_words = pa.Array.from_buffers(
            pa.binary(),
            len(self._edges),
            [None, offset_buffer, pa.py_buffer(self.data)],
        )
        return gaps_and_words.take(np.arange(1, len(self._edges), 2))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.spelled.dictionary_encode()

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words in the batch."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """Each word's index in ``vocabulary``."""
        return self._encoded.indices.to_numpy()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return self._hashed(self.vocabulary)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Hash each word's first ``length`` bytes, which its inflections and compounds tend to share."""
        return self._hashed(pc.binary_slice(self.vocabulary, 0, length))

    def _hashed(self, terms: pa.BinaryArray) -> np.ndarray:
        term_bytes = terms.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, term_bytes), np.uint64, len(term_bytes)
        )[self.codes]

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    @cached_property
    def _continuation_bytes(self) -> np.ndarray:
        return np.flatnonzero(self.data & 0xC0 == 0x80)

    def character_span(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert the word ranges ``[start, end)`` to code point offsets within their texts."""

        def to_char_offset(byte_offset: np.ndarray) -> np.ndarray:
            return byte_offset - np.searchsorted(self._continuation_bytes, byte_offset)

        text_start = to_char_offset(self.text_starts[self.text_of(start)])
        return (
            to_char_offset(self.starts[start]) - text_start,
            to_char_offset(self.ends[end - 1]) - text_start,
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def reduce_windows(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values in about log2(width) passes. Combined subwindows may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    return reduce_windows(
        hashes, width, lambda left, right: mix64(left + np.uint64(1)) + right
    )


def spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, returning the range index and the value of every element."""
    range_index, offset = expand_runs(np.maximum(ends - starts, 0))
    return range_index, starts[range_index] + offset


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return mask
