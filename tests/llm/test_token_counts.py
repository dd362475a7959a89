import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parapet.llm.queries import BYTE_BPE_RANKS, get_tokenizer_path
from parapet.llm.token_counts import (
    SENTENCE_PATTERN,
    BoundaryRule,
    count_by_field,
    count_by_section,
)
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

RESULT_COLUMNS = "n_tokens", "n_crossing", "n_outside", "sections.n_tokens"


@pytest.fixture(scope="module")
def attributed():
    """Return a reference counter that maps Hugging Face token offsets (same vocabulary) to sections per character."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True

    def count_section_tokens(text, sections, rule=BoundaryRule.LARGEST_OVERLAP):
        section_by_pos = {}
        counts = [0] * len(sections)
        n_crossing = 0
        for section_index, (start, end) in sorted(
            enumerate(sections), key=lambda section: max(section[1][0], 0)
        ):
            for pos in range(start, end):
                section_by_pos.setdefault(pos, section_index)
        offsets = tokenizer.encode(text or "", add_special_tokens=False).offsets
        for start, end in offsets:
            char_sections = [section_by_pos.get(pos) for pos in range(start, end)]
            max_overlap_section = max(
                (index for index in char_sections if index is not None),
                key=char_sections.count,
                default=None,
            )
            assigned_section = {
                BoundaryRule.FIRST_CHARACTER: char_sections[0],
                BoundaryRule.LAST_CHARACTER: char_sections[-1],
            }.get(rule, max_overlap_section)
            n_crossing += len(set(char_sections)) > 1
            if assigned_section is not None:
                counts[assigned_section] += 1
        return len(offsets), n_crossing, len(offsets) - sum(counts), counts

    return count_section_tokens


def test_sentence_token_counts_match_brute_force(spark, attributed):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1, 5000),
        "It's here.  Is it?\n\n<|endoftext|> Yes!",
    ]
    rows = [*enumerate(texts), (None, "Twice. Over."), (None, "Twice. Over.")]
    docs_df = documents(spark, rows).withColumn("sections", F.lit(0))
    expected = [
        (
            i,
            *attributed(
                text, [m.span() for m in re.finditer(SENTENCE_PATTERN, text or "")]
            ),
        )
        for i, text in rows
    ]
    assert_rows_equal(
        count_by_section(docs_df, get_tokenizer_path(BYTE_BPE_RANKS)).select(
            "doc_id", *RESULT_COLUMNS
        ),
        expected,
    )


@pytest.mark.parametrize("rule", BoundaryRule)
def test_boundary_rules_handle_split_tokens_and_overlapping_sections(
    spark, attributed, rule
):
    rng = random.Random(0)
    text = "International 😀 understanding 日本語 of everything"
    rows = [
        (
            text,
            [
                (start := rng.randint(-3, 50), start + rng.randint(-2, 9))
                for _ in range(rng.randrange(9))
            ],
        )
        for _ in range(200)
    ]
    docs_df = create_small_df(
        spark,
        [*rows, (text, None), (text, [(None, 4), None])],
        "text STRING, parts ARRAY<STRUCT<start: INT, end: INT>>",
    )
    counts_df = count_by_section(
        docs_df, get_tokenizer_path(BYTE_BPE_RANKS), F.col("parts"), rule
    )
    expected = [
        attributed(*row, rule) for row in [*rows, (text, []), (text, [(0, 0)] * 2)]
    ]
    assert_rows_equal(counts_df.select(*RESULT_COLUMNS), expected)


def test_attributes_tokens_of_concatenated_record_to_fields(spark):
    records_df = create_small_df(
        spark,
        [("under", "standing", None), ("a b", "", " c")],
        "x STRING, y STRING, z STRING",
    )
    counts_df = count_by_field(
        records_df, get_tokenizer_path(BYTE_BPE_RANKS), ["x", "y", "z"], separator=""
    )
    assert_rows_equal(
        counts_df.select(*RESULT_COLUMNS), [(2, 0, 0, [1, 1, 0]), (3, 0, 0, [2, 0, 1])]
    )


def test_handles_very_long_whitespace_run(spark):
    docs_df = documents(spark, [(1, "a" + " " * 1_200_000 + "b")])
    assert_rows_equal(
        count_by_section(docs_df, get_tokenizer_path(BYTE_BPE_RANKS)).select(
            "n_tokens"
        ),
        [[1_200_001]],
    )
