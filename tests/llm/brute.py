"""Brute-force reference implementations of the text operators in plain Python, without indexing or hashing."""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def sliding_windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shingles(text, width=5):
    tokens = words(lowercase_ascii(text))
    return (
        frozenset(sliding_windows(tokens, min(width, len(tokens))))
        if tokens
        else frozenset()
    )


def links(sets, percent=80):
    """Map index pairs in ``sets`` to their Jaccard similarity, for pairs at or above the ``percent`` threshold."""
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and 100 * len(a & b) >= percent * len(a | b)
    }


def find_near_duplicate_groups(rows, width=5, percent=80):
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for i, j in links(shingle_sets, percent):
        if groups[i] is not groups[j]:
            groups[i] |= groups[j]
            for index in groups[j]:
                groups[index] = groups[i]
    group_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    ]


def find_repeated_word_positions(rows, width=50, within_documents=False):
    """Return, for each doc_id, the word positions covered by a previously seen window."""
    seen, repeated_positions = set(), {}
    for doc_id, text in sorted(rows):
        windows, repeated_positions[doc_id] = sliding_windows(words(text), width), set()
        for start, window in enumerate(windows):
            if window in seen:
                repeated_positions[doc_id].update(range(start, start + width))
            if within_documents:
                seen.add(window)
        seen.update(windows)
    return repeated_positions


def tokenize_for_decontamination(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def contamination(rows, items, width=13):
    """Yield each row's doc_id, word count, matched word positions and sorted ids of matching benchmark items."""
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        if tokens := tokenize_for_decontamination(text):
            for window in sliding_windows(tokens, min(width, len(tokens))):
                item_ids_by_window[window].add(item_id)
    lengths = set(map(len, item_ids_by_window))
    for doc_id, text in rows:
        tokens = tokenize_for_decontamination(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, window in enumerate(sliding_windows(tokens, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_window[window]
        yield doc_id, len(tokens), hit_positions, sorted(map(str, matched_ids - {None}))


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(trigrams := sliding_windows(tokens, 3))
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    is_low_quality = len(tokens) < 50 or 100 * n_repeated > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        is_low_quality,
    )


def match_url_rule(url, rules):
    """Return the URL's host, path and longest matching rule."""
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = lowercase_ascii(host), slash + path
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )
