"""Small test corpora. All text is synthetic."""

import random

from parapet.session import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "one two three four",
    "Ünïcode ÉCOLE école 日本語 😀 a b c\x1cd e\x85f \x00",
    "x" * 30_000,
    "again " * 3_000,
    "line\nline\n\n \nline\r\nline",
]


def prose(seed, count, vocab_size=5000):
    """Generate ``count`` random words of two to four syllables, with occasional full stops."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]

    def make_word(word_id):
        return "".join(
            syllables[word_id // 60**position % 60 - position]
            for position in range(2 + word_id % 3)
        )

    return " ".join(
        make_word(rng.randrange(vocab_size)) + "." * (rng.random() < 0.08)
        for _ in range(count)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random words replaced, deleted or inserted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, rows, partitions=3):
    return create_small_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        partitions
    )
