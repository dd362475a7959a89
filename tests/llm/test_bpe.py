from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parapet.llm.bpe import BpeCodec
from parapet.llm.lexicon import Lexicon, compile_lexicon
from parapet.llm.merges import MergeRules
from parapet.llm.queries import WORD_BPE, get_tokenizer_path
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

TOKENIZER_EDGE_CASES = [
    "It's 2024: we'll pay $1,234.50!!'s 'RE x'll''d",
    "<|startoftext|>a<|endoftext|> <|ENDOFTEXT|> <|endoftext|≯ </w> a</w>",
    "ΟΔΟΣ İstanbul STRAẞE é  ́x 각 ² ½ ﬁ a b​c",
    "ab" * 3000 + "é" * 40,
    "".join(map(chr, range(0x800))),
    " ".join(
        f"a{chr(code)}B {chr(code)}"
        for code in [
            *range(0x300),
            *range(0x300, 0xD800, 61),
            *range(0xE000, 0x32000, 97),
        ]
    ),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(get_tokenizer_path(WORD_BPE))


@pytest.fixture(scope="module")
def rules():
    return MergeRules(Path(get_tokenizer_path(WORD_BPE)).read_text("utf-8"))


def build_lexicon(entries, directory):
    (directory / "lexicon").write_bytes(
        compile_lexicon((word.encode(), ids) for word, ids in entries.items())
    )
    return Lexicon(directory / "lexicon")


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("abé", max_size=5), st.lists(st.integers(0, 3), max_size=4)
    ),
    st.lists(st.text("abé")),
)
def test_lexicon_lookup_returns_exactly_the_stored_entries(
    tmp_path_factory, entries, extra_words
):
    words = [*entries, *extra_words]
    is_known, ids = build_lexicon(entries, tmp_path_factory.mktemp("lexicon")).look_up(
        pa.array(words, pa.string())
    )
    assert list(zip(is_known, ids.to_pylist())) == [
        (word in entries, entries.get(word, [])) for word in words
    ]


def test_common_suffixes_share_states(tmp_path):
    entries = {
        stem + suffix: [i, 50 + j]
        for i, stem in enumerate("bcdfg")
        for j, suffix in enumerate(["ing", "ong"])
    }
    assert build_lexicon(entries, tmp_path).arc_count == 5 + 2 + len("ng") + 1


@settings(deadline=None)
@given(st.lists(st.text("aaeinght!", min_size=1, max_size=70), max_size=8))
def test_merge_matches_reference_tokenizer(library, rules, words):
    expected = [[token.id for token in library.model.tokenize(word)] for word in words]
    assert rules.merge(pa.array(words, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("max_words", [0, 300, 100_000])
def test_encode_and_decode_match_reference_tokenizer_for_any_lexicon_size(
    spark, library, max_words
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES, prose(1, 20_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs = documents(spark, rows).withColumns({"IDS": F.lit("old"), "word": F.lit(1)})
    codec = BpeCodec.load(spark, get_tokenizer_path(WORD_BPE)).with_lexicon(
        docs, max_words
    )
    encoded = [
        (doc_id, library.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    expected = [
        (doc_id, 1, ids, library.decode(ids, skip_special_tokens=False))
        for doc_id, ids in encoded
    ]
    assert_rows_equal(codec.encode(docs, with_decoded=True).drop("text"), expected)
    assert_rows_equal(codec.decode(codec.encode(docs)).drop("text"), expected)


def test_decode_skips_invalid_token_ids(spark):
    ids = create_small_df(
        spark, [(None,), ([],), ([0, None, -1, 10**6, 1],)], "ids ARRAY<INT>"
    )
    assert_rows_equal(
        BpeCodec.load(spark, get_tokenizer_path(WORD_BPE))
        .decode(ids)
        .select("decoded"),
        [[""], [""], ['! "']],
    )


def test_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="marks word ends"):
        BpeCodec.load(spark, get_tokenizer_path("byte_bpe_50k.json"))
