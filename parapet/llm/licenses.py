"""Detect license texts and notices anywhere in a document using patience alignment against templates.

Any alignment with sufficient coverage must contain one of a few *seed* words, so only spans extended from those
seeds are aligned (seed-and-extend). All other text is skipped after a single vectorised check of its words.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, product
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parapet.llm.frames import Columns, with_computed_columns
from parapet.llm.license_templates import TEMPLATES, LicenseTemplate
from parapet.llm.patience import Pair, align
from parapet.llm.words import ALPHANUMERIC, TokenizedBatch, spread

# Templates are ASCII, so any non-ASCII character, such as a curly quote, is treated as a word separator.
_WORD_BYTES = ALPHANUMERIC & (np.arange(256) < 0x80)
# Above this many seeds per text, it is cheaper to first prune those that cannot be extended into a match.
_SEED_COUNT_THRESHOLD = 4
_FIELDS = """
    license STRING, category STRING, coverage DOUBLE,
    matches ARRAY<STRUCT<license: STRING, category: STRING, coverage: DOUBLE, start: INT, end: INT>>
"""


class _Match(NamedTuple):
    merit: int  # Alignment score: aligned words minus unaligned words in both the span and the template.
    coverage: float
    first: int
    end: int
    pairs: list[Pair]
    pattern: "_Pattern"


class _ExtensionPoint(NamedTuple):
    """A candidate endpoint for extending a span in one direction."""

    aligned: int
    length: int

    @property
    def gain(self) -> int:
        """The change in alignment score from extending to this point."""
        return 3 * self.aligned - self.length


class _Pattern:
    """A template encoded with the vocabulary shared by all templates."""

    def __init__(
        self,
        template: LicenseTemplate,
        words: list[int],
        required: list[int],
        rarity: list,
        min_coverage: float,
        gap: int,
    ):
        if not words or not set(required) <= set(words):
            raise ValueError(
                f"The template for {template.license} must have words, among them its required ones"
            )
        self.template = template
        self.words = words
        self.required = set(required)
        self.bag = Counter(words)
        self.needed = math.ceil(min_coverage * len(words) - 1e-9)
        self.spare = len(words) - self.needed
        self.gap, self.long_gap = (
            (gap, gap + len(words) // 2)
            if template.max_gap is None
            else [template.max_gap] * 2
        )
        self.positions = {
            word: [i for i, code in enumerate(words) if code == word]
            for word in self.bag
        }
        self.triples = defaultdict(list)
        for position, trigram in enumerate(zip(words, words[1:], words[2:])):
            self.triples[1, *trigram].append(position)
            self.triples[-1, *trigram].append(position + 2)
        # A match omits at most `spare` words, so it must contain at least one of any `spare + 1` template words.
        rarest_first = sorted(required or words, key=rarity.__getitem__, reverse=True)
        seeds = set(rarest_first[: 1 if required else self.spare + 1])
        self.seeds = [
            (word, position) for position, word in enumerate(words) if word in seeds
        ]

    def may_match(self, word_counts: Counter) -> bool:
        return (
            self.required <= word_counts.keys()
            and (self.bag & word_counts).total() >= self.needed
        )

    def _chain_lengths(self, codes: np.ndarray, step: int) -> dict[Pair, int]:
        """Map each viable pair to the length of the longest chain ending at it (inclusive), scanning in direction ``step``."""
        text = np.append(codes[::step], [-1, -1])
        words = self.words[::step]
        lengths = {}
        longest = 0
        prev_lengths = np.zeros(len(text) + self.long_gap, np.int32)
        for consumed, template_pos in enumerate(range(len(words))[::step], 1):
            hits = np.flatnonzero(text == words[consumed - 1])
            hits = hits[consumed - prev_lengths[hits] - 1 <= self.spare]
            aligned = prev_lengths[hits] + 1
            if consumed - (longest := aligned.max(initial=longest)) > self.spare:
                return {}
            is_trigram = consumed > 2 and (text[hits - 1] == words[consumed - 2]) & (
                text[hits - 2] == words[consumed - 3]
            )
            hit_idx, reachable = spread(
                hits + 1, hits + 2 + np.where(is_trigram, self.long_gap, self.gap)
            )
            np.maximum.at(prev_lengths, reachable, aligned[hit_idx])
            text_positions = hits if step == 1 else len(codes) - 1 - hits
            lengths.update(
                zip(product(text_positions.tolist(), [template_pos]), aligned.tolist())
            )
        return lengths

    def find(self, codes: list[int], seeds: list[Pair]) -> Iterator[_Match]:
        """Yield the matches found by extending a text's seeds."""
        if len(seeds) > _SEED_COUNT_THRESHOLD:
            forward = self._chain_lengths(text := np.array(codes), 1)
            backward = forward and self._chain_lengths(text, -1)
            seeds = [
                seed
                for seed in seeds
                if forward.get(seed, 0) + backward.get(seed, 0) > self.needed
            ]

        def count_matching_neighbours(seed: Pair) -> int:
            (text_pos, template_pos), lookback = seed, min(*seed, 4)
            return sum(
                map(
                    eq,
                    codes[text_pos - lookback : text_pos + 5],
                    self.words[template_pos - lookback : template_pos + 5],
                )
            )

        # Try the most promising seeds first. Skip seeds inside a positive-scoring match, which would only duplicate it.
        covered = set()
        for seed in sorted(seeds, key=count_matching_neighbours, reverse=True):
            if seed[0] not in covered and (match := self.match(codes, seed)):
                yield match
                if match.merit > 0:
                    covered.update(range(match.first, match.end))

    def grow(self, codes: list[int], start: Pair, step: int) -> list[_ExtensionPoint]:
        """Extend an alignment from ``start`` in direction ``step`` (1 or -1) while words match within the gap limit."""
        # chains[n] holds the last pair of each chain of n words, as (text, template) offsets from the start.
        chains = [[(0, 0)]]
        extensions = [_ExtensionPoint(0, 0)]
        text_offset = 1
        last_offset = 0
        while text_offset - last_offset - 1 <= self.long_gap and 0 <= (
            text_pos := start[0] + step * text_offset
        ) < len(codes):
            if positions := self.positions.get(codes[text_pos]):
                trigram_positions = self.triples.get(
                    (step, *codes[max(text_pos + step - 1, 0) : text_pos + step + 2]),
                    (),
                )
                for template_pos in (
                    positions
                    if text_offset - last_offset - 1 <= self.gap
                    else trigram_positions
                ):
                    template_offset = step * (template_pos - start[1])
                    min_text_offset = (
                        text_offset
                        - 1
                        - (
                            self.long_gap
                            if template_pos in trigram_positions
                            else self.gap
                        )
                    )
                    if aligned := self._lengthen(
                        chains, min_text_offset, text_offset, template_offset
                    ):
                        last_offset = text_offset
                        if aligned == len(chains) - 1:
                            extensions.append(_ExtensionPoint(aligned, text_offset))
            text_offset += 1
        return extensions

    def _lengthen(
        self,
        chains: list[list[Pair]],
        min_text_offset: int,
        text_offset: int,
        template_offset: int,
    ) -> int:
        """Append a pair to the longest compatible chain and return its new length, or 0 if there is no such chain."""
        for aligned in range(
            min(len(chains), template_offset),
            max(template_offset - self.spare - 1, 0),
            -1,
        ):
            for prev_text_offset, prev_template_offset in reversed(chains[aligned - 1]):
                if prev_text_offset < min_text_offset:
                    break
                if (
                    prev_template_offset < template_offset
                    and prev_text_offset < text_offset
                ):
                    if aligned == len(chains):
                        chains.append([])
                    chains[aligned].append((text_offset, template_offset))
                    return aligned
        return 0

    def match(self, codes: list[int], seed: Pair) -> _Match | None:
        """Return the highest-scoring extension of a seed that meets the coverage threshold, or None."""
        extension_pairs = product(self.grow(codes, seed, -1), self.grow(codes, seed, 1))
        candidate_spans = {
            (-left.gain - right.gain, seed[0] - left.length, seed[0] + right.length + 1)
            for left, right in extension_pairs
            if left.aligned + 1 + right.aligned >= self.needed
        }
        for _, low, high in sorted(candidate_spans):
            if not self.required.issubset(span := codes[low:high]):
                continue
            pairs = [
                (low + span_pos, template_pos)
                for span_pos, template_pos in align(span, self.words)
            ]
            if len(pairs) >= self.needed and self.required.issubset(
                self.words[template_pos] for _, template_pos in pairs
            ):
                first, end = pairs[0][0], pairs[-1][0] + 1
                score = 3 * len(pairs) - len(self.words) - (end - first)
                return _Match(
                    score, len(pairs) / len(self.words), first, end, pairs, self
                )
        return None

    def complete(self, match: _Match, codes: list[int], covered: np.ndarray) -> _Match:
        """Extend a match across insertions to the template's leading and trailing words, stopping at ``covered`` words.

        An extension must align all remaining words or outscore the insertion, so incidental matches nearby don't count.
        """

        def find_best_extension(
            start: Pair, step: int, remaining: int
        ) -> _ExtensionPoint:
            covered_ahead = covered[start[0] :: step][1:]
            candidates = (
                point
                for point in self.grow(codes, start, step)
                if not covered_ahead[: point.length].any()
            )
            return max(
                candidates, key=lambda point: (point.aligned == remaining, point.gain)
            )

        left = find_best_extension(match.pairs[0], -1, match.pairs[0][1])
        right = find_best_extension(
            match.pairs[-1], 1, len(self.words) - 1 - match.pairs[-1][1]
        )
        coverage = (left.aligned + len(match.pairs) + right.aligned) / len(self.words)
        return match._replace(
            coverage=coverage,
            first=match.first - left.length,
            end=match.end + right.length,
        )


def _rank(match: _Match) -> tuple:
    return (
        -match.merit,
        -match.coverage,
        match.first,
        match.end,
        match.pattern.template.license,
    )


class _TemplateCatalogue:
    def __init__(
        self, templates: Sequence[LicenseTemplate], min_coverage: float, gap: int
    ):
        texts = pa.array(
            [part for t in templates for part in (t.text, t.required, t.opening)],
            pa.string(),
        )
        words = TokenizedBatch(texts, _WORD_BYTES, fold_case=True)
        self.vocabulary = words.vocabulary
        # Long words, and words that are rare in the templates, are the least likely to occur in ordinary text.
        word_counts = Counter(
            word
            for text in texts.to_pylist()
            for word in text.encode().split()
            if word.islower()
        )
        rarity = [
            (word.isalpha(), len(word) > 4 or word not in word_counts, len(word))
            for word in self.vocabulary.to_pylist()
        ]
        codes = [part.tolist() for part in np.split(words.codes, words.bounds[1:-1])]
        self.seeded, self.whole = defaultdict(list), {}
        for template, (full_text, required, opening) in zip(
            templates, batched(codes, 3)
        ):
            if full_text[: len(opening)] != opening:
                raise ValueError(
                    f"The template for {template.license} must start with its opening"
                )
            parts = [full_text, opening] if opening else [full_text]
            patterns = [
                _Pattern(template, part, required, rarity, min_coverage, gap)
                for part in parts
            ]
            for pattern in patterns:
                self.whole[pattern] = patterns[0]
                for word, position in pattern.seeds:
                    self.seeded[word].append((pattern, position))

    def matches(self, codes: list[int], seeds: list[int]) -> list[_Match]:
        """Return the matches in one text, best first, keeping only the best of any that overlap."""
        word_counts = Counter(codes)
        seeds_by_pattern = defaultdict(list)
        seeded_patterns = {
            pattern
            for word in word_counts.keys() & self.seeded.keys()
            for pattern, _ in self.seeded[word]
        }
        viable_patterns = {
            pattern for pattern in seeded_patterns if pattern.may_match(word_counts)
        }
        for seed in seeds:
            for pattern, position in self.seeded[codes[seed]]:
                if pattern in viable_patterns:
                    seeds_by_pattern[pattern].append((seed, position))
        candidates = [
            match
            for pattern, seed_pairs in seeds_by_pattern.items()
            for match in pattern.find(codes, seed_pairs)
        ]
        selected, covered = [], np.zeros(len(codes), bool)
        for match in sorted(candidates, key=_rank):
            if not covered[match.first : match.end].any():
                covered[match.first : match.end] = True
                selected.append(match)
        for i, match in enumerate(selected):
            selected[i] = match = self.whole[match.pattern].complete(
                match, codes, covered
            )
            covered[match.first : match.end] = True
        return selected


def _scan(texts: pa.Array, catalogue: _TemplateCatalogue) -> Columns:
    words = TokenizedBatch(texts, _WORD_BYTES, fold_case=True)
    codes = pc.index_in(words.spelled, catalogue.vocabulary).fill_null(-1).to_numpy()
    is_seed = np.isin(codes, list(catalogue.seeded))
    matches = [[] for _ in range(len(texts))]
    for row in np.unique(words.text_of(np.flatnonzero(is_seed))).tolist():
        row_slice = slice(*words.bounds[row : row + 2])
        for match in catalogue.matches(
            codes[row_slice].tolist(), np.flatnonzero(is_seed[row_slice]).tolist()
        ):
            span = words.character_span(
                row_slice.start + match.first, row_slice.start + match.end
            )
            template = match.pattern.template
            matches[row].append(
                (template.license, template.category, match.coverage, *span)
            )
    license, category, coverage = zip(
        *(
            row_matches[0][:3] if row_matches else (None, None, 0.0)
            for row_matches in matches
        )
    )
    return {
        "license": license,
        "category": category,
        "coverage": coverage,
        "matches": matches,
    }


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.8,
    gap: int = 16,
) -> DataFrame:
    """Scan ``text`` for licenses, adding all ``matches`` and the best one's ``license``, ``category`` and ``coverage``.

    Coverage is the fraction of a template's words that align, in order, with a span of the text, ignoring case,
    punctuation and line breaks. Up to ``gap`` words, enough for a clause, may separate two aligned words. The limit
    increases by half the template's length if three consecutive template words lie beyond the gap. A template's
    ``max_gap`` overrides both limits.

    A match must reach ``min_coverage`` and reports its ``start`` and ``end`` in code points. Matches are ranked by
    aligned words minus missing and inserted words, with ties broken by higher coverage, then earlier position, then
    license name. A truncated or modified license is still detected if it reaches ``min_coverage`` of the template's
    ``opening``. Its reported coverage is measured on the full template, so it may be lower.

    Null or unmatched texts get an empty list, a null license and category, and a coverage of 0. Rows are scanned
    independently. Existing columns with the output names are overwritten, and all others pass through.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    if gap < 0:
        raise ValueError("gap must not be negative")
    catalogue = _TemplateCatalogue(templates, min_coverage, gap)
    return with_computed_columns(
        docs, partial(_scan, catalogue=catalogue), _FIELDS, F.col("text")
    )
