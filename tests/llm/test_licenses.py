from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parapet.llm.license_templates import TEMPLATES, LicenseTemplate
from parapet.llm.licenses import scan_licenses
from parapet.llm.patience import align
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, apply_random_edits, prose


@given(
    st.lists(st.integers(0, 9), unique=True), st.lists(st.integers(0, 9), unique=True)
)
def test_unique_words_align_as_a_longest_common_subsequence(text, template):
    def is_template_subsequence(words):
        remaining = iter(template)
        return all(word in remaining for word in words)

    lcs_length = max(
        n
        for n in range(len(text) + 1)
        if any(map(is_template_subsequence, combinations(text, n)))
    )
    assert len(align(text, template)) == lcs_length


@given(st.text("abc"), st.text("abc"))
def test_alignment_pairs_equal_words_in_order(text, template):
    pairs = align(text, template)
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in pairwise(pairs))
    assert len(align(f"xy{template}z", template)) == len(template)


def test_identifies_each_template_embedded_in_long_text(spark):
    rows = [
        (n, f"é {prose(n, 2000)}\n{template.text.upper()} {prose(-n, 50)}")
        for n, template in enumerate(TEMPLATES)
    ]
    for row in scan_licenses(documents(spark, rows)).collect():
        (match,), template = row.matches, TEMPLATES[row.doc_id]
        assert (row.license, row.category, row.coverage) == (
            template.license,
            template.category,
            1.0,
        )
        assert row.text[match.start : match.end] == template.text.upper().rstrip("./")


def test_handles_edited_repeated_and_misleading_notices(spark):
    mit = TEMPLATES[0].opening
    cases = {
        apply_random_edits(mit, 1, 8).replace("\n", "\n * "): ["MIT"],
        " ".join(reversed(mit.split())): [],
        mit[: len(mit) // 2]: [],
        "Released under the Other License.": [],
        "Licensed under the MIT license": ["MIT"],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "All rights reserved. Licensed under CC BY-NC 4.0.": [
            "CC-BY-NC-4.0",
            "LicenseRef-All-Rights-Reserved",
        ],
        "Released under the MIT License. " * 3: ["MIT"] * 3,
        "The seats were all reserved, and the rights were sold.": [],
        "license reserved apache " * 2000: [],
    }
    assert_rows_equal(
        scan_licenses(documents(spark, enumerate(cases))).select(
            "doc_id", "matches.license"
        ),
        enumerate(cases.values()),
    )


def find_license_matches(spark, texts):
    """Return a list of (license, coverage, matched text) tuples for each text."""
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    return [
        [
            (match.license, match.coverage, row.text[match.start : match.end])
            for match in row.matches
        ]
        for row in rows
    ]


def test_notice_with_inserted_clause_matches_identically_at_every_offset(spark):
    notice = "under the terms of the GNU General Public License as published by the Free Software Foundation, version 3"
    header = f"This program is free software: you can redistribute it and/or modify it {notice}."
    texts = [f"{prose(offset, offset)} {header} {prose(0, 30)}" for offset in range(60)]
    assert find_license_matches(spark, texts) == [[("GPL-3.0", 8 / 9, notice)]] * 60


def test_match_span_includes_inserted_clauses_but_not_adjacent_notices(spark):
    # These notices are synthetic test data.
    clause = "as both of its authors agreed in writing last spring"
    notice_with_clauses = (
        f"Licensed, {clause}, under the Apache License, {clause}, Version 2.0"
    )
    cases = {
        notice_with_clauses: [("Apache-2.0", 1.0, notice_with_clauses)],
        f"Licensed under the Apache License {prose(1, 100)} Version 2.0": [],
        "Released under the MIT License. Fonts are under the BSD 2-Clause License.": [
            ("MIT", 1.0, "Released under the MIT License"),
            ("BSD-2-Clause", 6 / 7, "under the BSD 2-Clause License"),
        ],
        "All who came for the talk on fishing rights found that the seats in front were reserved.": [],
    }
    assert find_license_matches(spark, cases) == list(cases.values())


def test_span_and_coverage_are_computed_against_full_license_text(spark):
    grant = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
    hereby granted, provided that the above copyright notice and this permission notice appear in all copies"""
    partial_text = f"""{grant}. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS"""
    full_text = f"""{partial_text}. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL
    DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE"""
    word_counts = {full_text: 112, partial_text: 59, grant: 34}
    actual = find_license_matches(
        spark, [f"{prose(1, 20)} {text}. {prose(2, 100)}" for text in word_counts]
    )
    assert actual == [
        [("ISC", count / word_counts[full_text], text)]
        for text, count in word_counts.items()
    ]


def test_opening_text_identifies_license_with_partial_coverage(spark):
    templates = [template for template in TEMPLATES if template.opening]
    assert [template.license for template in templates] == [
        "MIT",
        "ISC",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "Unlicense",
    ]
    for template, ((license, coverage, matched_text),) in zip(
        templates, find_license_matches(spark, [t.opening for t in templates])
    ):
        assert (license, f"{matched_text}.") == (
            template.license,
            template.opening,
        ) and coverage < 0.6


def test_matches_full_licenses_when_adjacent_or_split_by_inserted_text(spark):
    mit = TEMPLATES[0]
    split_license = f"{mit.opening} {prose(1, 60)}{mit.text.removeprefix(mit.opening)}"
    full_match = ("MIT", 1.0, mit.text[:-1])
    assert find_license_matches(spark, [f"{mit.text} " * 3, split_license]) == [
        [full_match] * 3,
        [("MIT", 1.0, split_license[:-1])],
    ]


def test_handles_edge_case_texts_duplicate_rows_and_column_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "p q x s t"), (None, "p q x s t")]
    docs = documents(spark, rows).withColumn("License", F.lit(3))
    actual = scan_licenses(
        docs, [LicenseTemplate("Own", "permissive", "p q r s t")]
    ).select("doc_id", "license", "coverage")
    assert_rows_equal(
        actual, [(i, "Own", 0.8) if i is None else (i, None, 0.0) for i, _ in rows]
    )
    with pytest.raises(ValueError, match="required"):
        scan_licenses(docs, [LicenseTemplate("Own", "permissive", "a b", "c")])
