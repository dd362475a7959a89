"""Word-level BPE tokenizer rules: pre-tokenize text into words, then merge each word's bytes into tokens."""

import heapq
import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from parapet.kernels.arrays import offsets
from parapet.llm.frames import lists_from_offsets
from parapet.llm.words import flatten_to_bytes

MAX_SHORT_WORD_LENGTH = 48
_NO_MERGE = np.iinfo(np.int32).max

# The only supported tokenizer configuration. The vocabulary, merges and added tokens may vary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin text is already in NFC, and its character classes and case mappings are stable across Unicode versions.
_LATIN_PATTERN = r"^[\x{21}-\x{7E}\x{A1}-\x{24F}]*$"


def _bytes_to_unicode() -> list[str]:
    """Return each byte's character in a byte-level vocabulary: itself if printable, otherwise one from U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    replacements = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(replacements)) for byte in range(256)
    ]


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    supported = (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and config["decoder"] is None
        and model["type"] == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )
    if not supported:
        raise ValueError(
            "Expected a lower-casing, byte-level BPE tokenizer that drops white space and marks word ends"
        )


class MergeRules:
    """BPE rules loaded from a ``tokenizers`` JSON definition, producing the same output as that library."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        _validate_tokenizer_config(config)
        vocab, merges = config["model"]["vocab"], config["model"]["merges"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self.tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        word_suffix = config["model"]["end_of_word_suffix"] or ""
        self._of_byte = np.array(
            [
                [vocab[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in merges]
        self._rank = {
            vocab[left] << 32 | vocab[right]: rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = np.array([vocab[left + right] for left, right in merges])
        self._pairs, self._pair_ranks = np.array(
            [*sorted(self._rank.items()), (2**63 - 1, _NO_MERGE)]
        ).T.copy()

        self._word = regex.compile(_WORD_PATTERN)
        self._added_token = regex.compile(
            r"(\L<added>)" if self._added else r"(?!)\L<added>", added=list(self._added)
        )
        overrides = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "pre_tokenizer": _PRE_TOKENIZERS[0],
        }
        self._unicode = Tokenizer.from_str(
            json.dumps(config | overrides | {"added_tokens": []})
        )

    def words_of(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk (text without ASCII whitespace) into normalised words. Each added token is a separate word."""
        plain_mask = pc.match_substring_regex(chunks, _LATIN_PATTERN)
        for token in self._added:
            plain_mask = pc.and_not(plain_mask, pc.match_substring(chunks, token))
        pairs = zip(
            chunks.to_numpy(zero_copy_only=False),
            plain_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        return pa.array(
            [self._split(chunk, is_plain_latin) for chunk, is_plain_latin in pairs],
            pa.list_(pa.string()),
        )

    def _split(self, chunk: str, is_plain_latin: bool) -> list[str]:
        if is_plain_latin:
            chunk = chunk.lower()
            return [chunk] if chunk.isalpha() else self._word.findall(chunk)
        words = []
        for i, part in enumerate(self._added_token.split(chunk)):
            if i % 2:
                words.append(part)
            else:  # The result depends on the Unicode version, so use the library's own tables.
                normalized = self._unicode.normalizer.normalize_str(part)
                words += [
                    word
                    for word, _ in self._unicode.pre_tokenizer.pre_tokenize_str(
                        normalized
                    )
                ]
        return words

    def merge(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as token ids by repeatedly merging its lowest-ranked pair, leftmost first."""
        is_added = pc.is_in(words, pa.array(list(self._added), pa.string()))
        use_fallback = pc.or_(
            pc.greater(pc.binary_length(words), MAX_SHORT_WORD_LENGTH), is_added
        ).to_numpy(zero_copy_only=False)
        fallback_ids = pa.array(
            [self._merge_one(word) for word in words.filter(use_fallback).to_pylist()],
            pa.list_(pa.int32()),
        )
        return interleave(
            use_fallback,
            fallback_ids,
            self._merge_together(words.filter(~use_fallback)),
        )

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = flatten_to_bytes(words)
        symbols = self._of_byte[0, data]
        symbols[bounds[1:] - 1] = self._of_byte[1, data[bounds[1:] - 1]]
        return symbols, bounds

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = np.searchsorted(self._pairs, pairs)
        return np.where(self._pairs[idx] == pairs, self._pair_ranks[idx], _NO_MERGE)

    def _merge_together(self, words: pa.Array) -> pa.ListArray:
        """Apply vectorised BPE to matrices of equal-length words. Each merge moves a row to the next shorter matrix."""
        symbols, bounds = self._symbols(words)
        lengths = np.diff(bounds)
        max_length = lengths.max(initial=1)
        rows, tokens, ranks = (
            np.arange(0),
            np.empty((0, max_length), np.int64),
            np.empty((0, max_length), np.int64),
        )
        rows_by_length = [
            np.flatnonzero(lengths == length) for length in range(max_length + 1)
        ]
        for length in range(max_length, 0, -1):
            new_tokens = symbols[
                bounds[rows_by_length[length], None] + np.arange(length)
            ]
            new_ranks = np.pad(
                self._ranks(new_tokens[:, :-1], new_tokens[:, 1:]),
                ((0, 0), (0, 1)),
                constant_values=_NO_MERGE,
            )
            rows, tokens = np.append(rows, rows_by_length[length]), np.vstack(
                (tokens, new_tokens)
            )
            ranks = np.vstack((ranks, new_ranks))
            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks[np.arange(len(rows)), merge_pos]
            done = best_ranks == _NO_MERGE
            (
                symbols[bounds[rows[done], None] + np.arange(length)],
                lengths[rows[done]],
            ) = (tokens[done], length)

            keep_mask = (np.arange(length) != merge_pos[:, None]) & ~done[:, None]
            rows, merge_pos = rows[~done], merge_pos[~done]
            tokens, ranks = (
                matrix[keep_mask].reshape(len(rows), length - 1)
                for matrix in (tokens, ranks)
            )
            tokens[np.arange(len(rows)), merge_pos] = self._merged[best_ranks[~done]]
            for pair_pos in merge_pos - 1, merge_pos:
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < length - 2))
                ranks[row, pair_pos[row]] = self._ranks(
                    tokens[row, pair_pos[row]], tokens[row, pair_pos[row] + 1]
                )
        output_mask = np.arange(len(symbols)) < np.repeat(
            bounds[:-1] + lengths, np.diff(bounds)
        )
        return lists_from_offsets(
            offsets(lengths), symbols[output_mask].astype(np.int32)
        )

    def _merge_one(self, word: str) -> list[int]:
        """Encode a single word of any length in O(n log n) time, using a heap over a linked list."""
        if word in self._added:
            return [self._added[word]]
        tokens = [None, *self._symbols(pa.array([word]))[0].tolist(), None]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int | None:
            left, right = tokens[pos], tokens[next_pos[pos]]
            return (
                None
                if left is None or right is None
                else self._rank.get(left << 32 | right)
            )

        heap = sorted(
            (rank, pos)
            for pos in range(1, len(tokens) - 1)
            if (rank := get_pair_rank(pos)) is not None
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                tokens[pos], tokens[next_pos[pos]] = int(self._merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in prev_pos[pos], pos:
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]


def interleave(
    mask: np.ndarray, true_values: pa.Array, false_values: pa.Array
) -> pa.Array:
    """Recombine arrays split by ``mask``, taking from ``true_values`` where it is true and ``false_values`` elsewhere."""
    indices = np.where(mask, np.cumsum(mask), len(true_values) + np.cumsum(~mask)) - 1
    return pa.concat_arrays([true_values, false_values]).take(indices)
