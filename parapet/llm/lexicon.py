"""A minimal acyclic finite-state transducer (FST) from words to token ids, stored as a flat file that tasks memory-map.

Arcs consume bytes and emit ids. Common output prefixes are pushed toward the start state, which lets words with a
common suffix share states (Mihov and Maurel, "Direct construction of minimal acyclic subsequential
transducers", 2001).
"""

import os
from collections.abc import Iterable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa

from parapet.kernels.arrays import offsets
from parapet.llm.frames import lists_from_offsets
from parapet.llm.words import flatten_to_bytes, spread

_END_OF_WORD = (
    0xFF  # This byte never occurs in valid UTF-8, so it is safe to use as a terminator.
)
_FINAL_STATE = 0


def compile_lexicon(entries: Iterable[tuple[bytes, Sequence[int]]]) -> bytes:
    """Compile (word, token ids) entries into a serialized FST.

    The format is a sequence of 32-bit integers: the start state, the arc count, the arc keys (state * 256 + byte) in
    ascending order, the arc targets, the offsets of the arc outputs, and the outputs themselves.
    """
    states: dict[tuple, int] = {(): _FINAL_STATE}

    def build_state(words: list[tuple[bytes, tuple]], depth: int) -> tuple[int, tuple]:
        """Build the state for words that share their first ``depth`` bytes. Return it with their common id prefix."""
        arcs = []
        for byte, group in groupby(words, lambda word: word[0][depth]):
            group = list(group)
            arcs.append(
                (byte, _FINAL_STATE, group[0][1])
                if byte == _END_OF_WORD
                else (byte, *build_state(group, depth + 1))
            )
        prefix = os.path.commonprefix([ids for _, _, ids in arcs]) if depth else ()
        signature = tuple(
            (byte, target, ids[len(prefix) :]) for byte, target, ids in arcs
        )
        return states.setdefault(signature, len(states)), prefix

    start, _ = build_state(
        sorted((word + bytes([_END_OF_WORD]), tuple(ids)) for word, ids in entries), 0
    )
    if len(states) >= 1 << 23:
        raise ValueError(
            "The lexicon has too many states for its file format; compile fewer words"
        )
    keys = [state << 8 | byte for arcs, state in states.items() for byte, _, _ in arcs]
    targets = [target for arcs in states for _, target, _ in arcs]
    outputs = [ids for arcs in states for _, _, ids in arcs]
    bounds = offsets(np.array([len(ids) for ids in outputs], np.int64))
    return np.array(
        [
            start,
            len(keys),
            *keys,
            *targets,
            *bounds,
            *(i for ids in outputs for i in ids),
        ],
        "<i4",
    ).tobytes()


class Lexicon:
    """A memory-mapped FST whose pages are shared by all Python workers on a host."""

    def __init__(self, path: str):
        data = np.memmap(path, "<i4", mode="r").view(np.ndarray)
        self._start, self.arc_count = data[:2].tolist()
        sections = np.split(
            data[2:], np.cumsum([self.arc_count, self.arc_count, self.arc_count + 1])
        )
        self._keys, self._targets, self._output_bounds, self._outputs = sections

    def look_up(self, words: pa.Array) -> tuple[np.ndarray, pa.ListArray]:
        """Look up a batch of words. Return a mask of those found and each word's token ids (empty if not found)."""
        data, bounds = flatten_to_bytes(words, terminator=bytes([_END_OF_WORD]))
        found = np.zeros(len(words), bool)
        path_words = [np.arange(0)]
        path_arcs = [np.arange(0)]
        active = np.arange(len(words) if self.arc_count else 0)
        states = np.full(len(active), self._start, np.int32)
        depth = 0
        while len(active):
            keys = states << 8 | data[bounds[active] + depth]
            arcs = np.minimum(np.searchsorted(self._keys, keys), self.arc_count - 1)
            has_arc = self._keys[arcs] == keys
            active, arcs = active[has_arc], arcs[has_arc]
            path_words.append(active)
            path_arcs.append(arcs)
            states, depth = self._targets[arcs], depth + 1
            found[active[states == _FINAL_STATE]] = True
            active = active[states != _FINAL_STATE]
            states = states[states != _FINAL_STATE]

        word_idx = np.concatenate(path_words)
        arc_idx = np.concatenate(path_arcs)
        emitting = np.flatnonzero(
            found[word_idx]
            & (self._output_bounds[arc_idx] < self._output_bounds[arc_idx + 1])
        )
        emitting = emitting[np.argsort(word_idx[emitting], kind="stable")]
        step, output_idx = spread(
            self._output_bounds[arc_idx[emitting]],
            self._output_bounds[arc_idx[emitting] + 1],
        )
        return found, lists_from_offsets(
            offsets(np.bincount(word_idx[emitting][step], minlength=len(words))),
            self._outputs[output_idx],
        )
