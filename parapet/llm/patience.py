"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Given pairs sorted by their first element, return a longest subsequence that strictly increases in the second."""
    pile_tops, piles = [], []
    for pair in pairs:
        idx = bisect_left(pile_tops, pair[1])
        pile_tops[idx : idx + 1], piles[idx : idx + 1] = [pair[1]], [
            (pair, piles[idx - 1] if idx else None)
        ]
    chain, node = [], piles[-1] if piles else None
    while node:
        pair, node = node
        chain.append(pair)
    return chain[::-1]


def _find_anchors(
    text: Sequence[Hashable],
    text_gap: range,
    template: Sequence[Hashable],
    template_gap: range,
) -> list[Pair]:
    """Find ordered anchors among words that occur once on each side, falling back to all pairs of the rarest shared words."""
    text_index = defaultdict(list)
    template_index = defaultdict(list)
    for position in template_gap:
        template_index[template[position]].append(position)
    for position in text_gap:
        if text[position] in template_index:
            text_index[text[position]].append(position)
    pair_counts = {
        word: len(positions) * len(template_index[word])
        for word, positions in text_index.items()
    }
    min_count = min(pair_counts.values(), default=0)
    pairs = [
        (a, b)
        for word in pair_counts
        if pair_counts[word] == min_count
        for a in text_index[word]
        for b in template_index[word]
    ]
    return longest_increasing_subsequence(
        sorted(pairs, key=lambda pair: (pair[0], -pair[1]))
    )


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return increasing (text, template) positions of matching words, aligning anchors first and then each gap between them."""
    aligned = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        a, b = gaps.pop()
        # Extend aligned pairs over adjacent matching words.
        while a and b and b[0] > 0 and text[a[0]] == template[b[0]]:
            aligned.append((a[0], b[0]))
            a, b = a[1:], b[1:]
        while a and b and b.stop < len(template) and text[a[-1]] == template[b[-1]]:
            aligned.append((a[-1], b[-1]))
            a, b = a[:-1], b[:-1]
        if a and b and (anchors := _find_anchors(text, a, template, b)):
            aligned += anchors
            gap_bounds = zip(
                [(a.start - 1, b.start - 1), *anchors], [*anchors, (a.stop, b.stop)]
            )
            gaps += [
                (range(low[0] + 1, high[0]), range(low[1] + 1, high[1]))
                for low, high in gap_bounds
            ]
    return sorted(aligned)
