from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from parapet.llm.dom import TEXT, DomForest
from parapet.llm.html_extraction import MainTextExtractor, decode
from parapet.llm.starter_pages import generate_starter_pages
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import prose

# These pages, including their user comments, are synthetic test data.
A = prose(1, 60)
B = prose(2, 45)
C = prose(3, 70)
NOISE = prose(4, 40)
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li><li><a href="/a">About us</a></li></ul>'
ARTICLE_TEXT = f"Title\n{A}\n{B}\nShort.\n{C}"
HTML_LAYOUTS = [
    f"""<!DOCTYPE html><html><head><title>Site</title><script>var a = "</p>";</script></head><body>
    <header><h1>Site</h1><nav>{NAV_LINKS_HTML}</nav></header><div id="cookieBanner">{NOISE} <button>Accept</button></div>
    <main><article><h1>Title</h1><p>{A}<div class="ad-slot">{NOISE}</div><p>{B}<p>Short.<p>{C}</article>
    <section id="comments"><h2>Comments</h2><div class="comment"><p>{NOISE}</p></div></section></main>
    <aside><p>{NOISE}</p></aside><form><label>Your mail</label><input></form><footer>{NOISE}</footer>""",
    f"""<div class="top-menu">{NAV_LINKS_HTML}</div><div class="page"><div class="post-body"><h1>Title</h1>
    <div>{A}</div><div>{B}</div><div>Short.</div><div>{C}</div></div><div class="sidebar"><p>{NOISE}</p>{NAV_LINKS_HTML}</div>
    <div class="user-comments"><p>{NOISE} {NOISE} {NOISE}</p><p>{NOISE} {NOISE}</p></div></div><div id="footer">&copy; Site</div>""",
    f"""<table><tr><td colspan=2><a href="/">Home</a> | <a href="/n">News</a><tr><td>{NAV_LINKS_HTML}
    <td><h1>Title</h1>{A}<br><br>{B}<br><br>Short.<br><br>{C}<tr><td colspan=2>&copy; Site</table>""",
    f"""<div class="q1">{NAV_LINKS_HTML}</div><div class="q2"><div class="q3"><h1>Title</h1><p>{A}</p><p>{B}</p><p>Short.</p>
    <p>{C}</p></div><div class="q4"><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class="q5">&copy; Site. <a href="/t">Terms</a></div>""",
]


def extracted(spark, htmls, extractor=None):
    pages = create_small_df(
        spark, enumerate(htmls), "page_id BIGINT, html STRING"
    ).withColumn("Text", F.lit(1))
    return (
        (extractor or MainTextExtractor.starter())
        .extract(pages)
        .select("page_id", "text", "n_chars")
    )


def test_extracts_main_text_from_handwritten_layouts(spark):
    assert_rows_equal(
        extracted(spark, HTML_LAYOUTS),
        [(n, ARTICLE_TEXT, len(ARTICLE_TEXT)) for n in range(len(HTML_LAYOUTS))],
    )


def test_held_out_accuracy(spark):
    htmls, texts = zip(*generate_starter_pages(300, seed=1))
    actual = [
        set(row.text.split("\n"))
        for row in extracted(spark, htmls).sort("page_id").collect()
    ]
    expected = [set(text.split("\n")) for text in texts]
    n_matching_lines = sum(len(a & b) for a, b in zip(actual, expected))
    assert n_matching_lines > 0.98 * max(sum(map(len, actual)), sum(map(len, expected)))


def test_handles_html_entities_whitespace_and_edge_case_pages(spark):
    paragraphs = [prose(n, 40) for n in range(3000)]
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{NAV_LINKS_HTML}</nav><script>{A}</script><!-- {A} -->", ""),
        (
            f"<article><p> {A}\n\t&lt;b&gt; <i>a</i>b&nbsp;&#x1F600;&amp;amp; </p></article>",
            f"{A} <b> ab 😀&amp;",
        ),
        (
            f"<ARTICLE><![x[ y ]]><p>{A} &#{'9' * 5000};&#{'0' * 5000}65;</div></span><p",
            f"{A} �A",
        ),
        ("<article>" + "<div>" * 3000 + A, A),
        (f"<article><p>{'<p>'.join(paragraphs)}</article>", "\n".join(paragraphs)),
        (A, A),
        (A, A),
    ]
    assert_rows_equal(
        extracted(spark, [html for html, _ in cases]),
        [(n, text, len(text)) for n, (_, text) in enumerate(cases)],
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.floats(-5, 5), min_size=9, max_size=9))
def test_decode_finds_highest_scoring_consistent_labelling(logits):
    forest, logits = DomForest(
        ["<div><p>a</p><div>b<br>c</div></div><div></div>d"]
    ), np.array(logits)

    def is_consistent(keep_mask):
        has_child = np.isin(np.arange(9), forest.parent[1:][keep_mask[1:]])
        return (keep_mask == np.where(forest.kind == TEXT, keep_mask, has_child)).all()

    valid_masks = filter(is_consistent, map(np.array, product([False, True], repeat=9)))
    keep_mask = decode(forest, logits)
    assert is_consistent(keep_mask)
    assert logits[1:] @ keep_mask[1:] == pytest.approx(
        max(logits[1:] @ mask[1:] for mask in valid_masks), abs=1e-9
    )


def test_fit_on_custom_labelled_pages(spark):
    def make_page(n):
        return (
            f"<article>{prose(n, 30)}</article><aside>{prose(-n, 30)}x</aside>",
            prose(-n, 30) + "x",
        )

    labelled = create_small_df(
        spark,
        [*map(make_page, range(1, 60)), (None, "a"), ("a", None)],
        "html STRING, text STRING",
    )
    html, text = make_page(99)
    assert (
        extracted(spark, [html], MainTextExtractor.fit(labelled, max_pages=40))
        .first()
        .text
        == text
    )
    with pytest.raises(ValueError, match="no labelled page"):
        MainTextExtractor.fit(labelled.limit(0))
