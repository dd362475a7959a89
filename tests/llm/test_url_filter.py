import pytest
from pyspark.sql import functions as F

from parapet.llm.queries import URL_RULES
from parapet.llm.starter_urls import generate_starter_urls
from parapet.llm.url_filter import UrlModel, UrlRule, classify_urls
from parapet.session import create_small_df
from tests.compare import assert_rows_equal
from tests.llm import brute
from tests.llm.corpus import prose

# All URLs in this module are synthetic test data.
EDGE_CASE_URLS = [
    *(
        None,
        "",
        "example.net/en/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?x=/",
        "http://planet/",
    ),
    *(
        "HTTP://WWW.Example.NET/en/1",
        "http://example.net/EN/",
        "http://example.net/en",
        "http://badexample.net/en/",
    ),
    *(
        "x://a.example.com/de/#/x",
        "http://example.com:80/de/",
        "http://É.org/fr/é?u=http://b.net/",
        "a://b://c.net/",
    ),
    *("http://a\n.net/\n", "http://a.org/fr/" + "long/" * 40_000),
]


@pytest.fixture(scope="module")
def model(spark):
    return UrlModel.fit(generate_starter_urls(spark))


def pages(spark, urls):
    return create_small_df(spark, [(url,) for url in urls], "url STRING")


def test_hosts_paths_and_rules_match_brute_force(spark, model):
    pages_df = pages(spark, EDGE_CASE_URLS * 2).withColumns(
        {name: F.lit(1) for name in ("HOST", "best", "row")}
    )
    classified_rows = classify_urls(pages_df, model, URL_RULES).collect()
    assert [row.url for row in classified_rows] == EDGE_CASE_URLS * 2
    for row in classified_rows:
        host, path, rule = brute.match_url_rule(row.url, URL_RULES)
        assert (row.host, row.path, row.rule, row.best) == (
            host,
            path,
            rule and rule.host + rule.path,
            1,
        )
        assert row.verdict == (
            rule.verdict if rule else "block" if row.block_score > 0.5 else "allow"
        )


def test_held_out_accuracy(spark, model):
    classified_df = classify_urls(generate_starter_urls(spark, seed=1), model)
    assert (
        classified_df.agg(F.avg(F.expr("int(blocked = (verdict = 'block'))"))).first()[
            0
        ]
        > 0.95
    )
    unseen_urls = [
        f"https://{word.strip('.')}.example.com/en/{n}"
        for n, word in enumerate(prose(1, 300).split())
    ]
    assert (
        classify_urls(pages(spark, [None, *unseen_urls]), model)
        .where("verdict = 'block'")
        .count()
        <= 3
    )


def test_custom_labels_tied_rules_and_empty_training_data(spark):
    rows = [
        (f"http://{name}{n}.example/", name == "wombat")
        for name in ("wombat", "quokka")
        for n in range(20)
    ]
    training_df = create_small_df(
        spark, [*rows, (None, True), ("http://x/", None)], "url STRING, blocked BOOLEAN"
    )
    pages_df = pages(
        spark,
        [
            "http://my-wombat.example/a",
            "http://my-quokka.example/a",
            "http://tie.example/",
        ],
    )
    tied_rules = [UrlRule("allow", "tie.example"), UrlRule("block", "tie.example")]
    verdicts = classify_urls(pages_df, UrlModel.fit(training_df), tied_rules).collect()
    assert [row.verdict for row in verdicts] == ["block", "allow", "block"]
    assert_rows_equal(
        classify_urls(pages_df, UrlModel.fit(training_df.limit(0))).select(
            "verdict", "block_score"
        ),
        [("allow", 0.5)] * 3,
    )
