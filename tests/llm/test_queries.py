"""End-to-end tests for the LLM jobs and the corpus pipeline, run on directories of Parquet tables."""

import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from parapet.llm import queries
from parapet.llm.__main__ import main
from tests.compare import assert_rows_equal, get_executed_plan
from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_TEXTS, apply_random_edits, prose


@pytest.fixture(scope="module")
def sample(tables):
    return tables("sf0.01")


def read(folder, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def write_tables(folder, sample_dir, **rows_by_table):
    """Write the text tables using the sample schemas. Omitted tables are written empty."""
    for table in "documents", "labels", "benchmark", "pages":
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(table, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{table}.parquet")
    return str(folder)


def test_bpe_digests(spark, sample):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_BPE))
    doc_ids, texts = zip(*read(sample, "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(encoding),
            brute.sha256(" ".join(map(str, encoding.ids))),
            brute.sha256(tokenizer.decode(encoding.ids, False)),
        )
        for doc_id, encoding in zip(
            doc_ids, tokenizer.encode_batch(texts, add_special_tokens=False)
        )
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, sample), expected)


def test_benchmark_contamination(spark, sample):
    hits = brute.contamination(
        read(sample, "documents", "doc_id", "text"),
        read(sample, "benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            brute.sha256(",".join(item_ids)),
            0 < n_words <= 20 * len(hit_positions),
        )
        for doc_id, n_words, hit_positions, item_ids in hits
    ]
    assert_rows_equal(
        queries.benchmark_contamination(spark, sample).drop("hit_spans"), expected
    )


def test_main_text_extracts_article_content(spark, sample):
    def extract_article_text(page):
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (page_id, extract_article_text(page))
        for page_id, page in read(sample, "pages", "page_id", "html")
    ]
    assert_rows_equal(
        queries.main_text(spark, sample).select("page_id", "text"), expected
    )


def test_near_duplicate_groups(spark, sample):
    expected = brute.find_near_duplicate_groups(
        read(sample, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        result_df := queries.near_duplicate_groups(spark, sample), expected
    )
    connection = duckdb.connect()
    connection.sql(f"CREATE TABLE documents AS FROM '{sample}/documents.parquet'")
    assert_rows_equal(
        result_df, connection.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall()
    )


def test_url_rules_take_precedence_and_model_blocks_only_spam_sites(spark, sample, out):
    main(["url_verdicts", "--data", sample, "--save", str(out)])
    expected = []
    for page_id, url in read(sample, "pages", "page_id", "url"):
        host, path, rule = brute.match_url_rule(url, queries.URL_RULES)
        host_verdict = (
            "block"
            if re.search("casino-win|free-bets|ads-track|spam-farm|cheap-pills", host)
            else "allow"
        )
        expected.append(
            (
                page_id,
                host,
                path,
                rule and rule.host + rule.path,
                rule.verdict if rule else host_verdict,
            )
        )
    assert_rows_equal(spark.read.parquet(str(out)).drop("block_score"), expected)


def test_license_scan_finds_all_notices_without_false_positives(spark, sample):
    licenses_by_notice = {
        "General Public License, version 3": "GPL-3.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
        "under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "under the MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
    }
    docs = [
        (doc_id, " ".join(text.lower().split()))
        for doc_id, text in read(sample, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, name)
        for doc_id, text in docs
        for notice, name in licenses_by_notice.items()
        if notice.lower() in text
    ]
    result_df = queries.license_scan(spark, sample).selectExpr(
        "doc_id", "explode(array_distinct(matches.license))"
    )
    assert len(expected) > 20
    assert_rows_equal(result_df, expected)


def test_repeated_passages(spark, sample):
    repeated_positions = brute.find_repeated_word_positions(
        read(sample, "documents", "doc_id", "text")
    )
    assert_rows_equal(
        queries.repeated_passages(spark, sample).select("doc_id", "n_removed"),
        [(i, len(repeated_positions[i])) for i in repeated_positions],
    )


def test_quality_accuracy_on_held_out_labels(spark, tables, tmp_path):
    data_dir = tables("sf0.1")
    labels = read(data_dir, "labels", "doc_id", "quality", "toxic")
    docs = read(data_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    held_out = labels[1::2]
    folder = write_tables(tmp_path, data_dir, documents=docs, labels=labels[::2])
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, folder).collect()
    }
    assert sum(scores[i].is_good == is_good for i, is_good, _ in held_out) > 0.97 * len(
        held_out
    )
    assert sum(
        scores[i].is_toxic == is_toxic for i, _, is_toxic in held_out
    ) > 0.98 * len(held_out)
    assert sum(
        scores[i].is_toxic for i, _, is_toxic in held_out if is_toxic
    ) > 0.85 * sum(row[2] for row in held_out)
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, folder).collect()
    }
    is_correct = [
        verdicts[i].kept == is_good
        for i, is_good, _ in held_out
        if not verdicts[i].base_failed
    ]
    assert sum(is_correct) > 0.97 * len(is_correct)


@pytest.mark.parametrize("job", [queries.url_verdicts, queries.quality_verdicts])
def test_rule_job_final_plans_have_no_python_udfs_or_shuffles(spark, sample, job):
    assert not re.search(
        "Python|Arrow|Pandas|hashpartitioning", get_executed_plan(job(spark, sample))
    )


@pytest.mark.parametrize("job", [*queries.JOBS, corpus_pipeline.run])
def test_empty_tables(spark, sample, tmp_path, job):
    assert job(spark, write_tables(tmp_path, sample)).collect() == []


def test_pipeline_applies_all_stages_and_resumes_after_interruption(
    spark, sample, tmp_path, monkeypatch
):
    clean_text = prose(1, 200)
    passage = prose(2, 60)
    item = prose(3, 20)
    other_item = prose(4, 13)
    expected_texts = {
        1: clean_text,
        2: f"{prose(5, 90)} {passage}",
        3: f"{prose(6, 90)} ",
        4: f"{prose(7, 400)} .",
    }
    texts = expected_texts | {
        3: expected_texts[3] + passage,
        4: f"{prose(7, 400)} {other_item.strip('.')}.",
        5: clean_text,
    }
    texts |= {
        6: apply_random_edits(clean_text, 1, 2),
        7: f"{prose(8, 100)} {item}",
        8: "too short",
        9: passage,
        10: "spam " * 99,
        11: None,
    }
    docs = [
        (doc_id, text, "en", None, text and len(text)) for doc_id, text in texts.items()
    ]
    folder = write_tables(
        tmp_path,
        sample,
        documents=docs + docs[:2],
        benchmark=[(1, item), (2, other_item)],
    )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(queries.WORD_BPE))
    expected = [
        (doc_id, text, len(text), tokenizer.encode(text).ids)
        for doc_id, text in expected_texts.items()
    ]

    def raise_interrupted(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*stages[:3], *((name, raise_interrupted) for name, _ in stages[3:])],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, folder, f"{folder}/out")
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, raise_interrupted) for name, _ in stages[:3]), *stages[3:]],
    )
    assert_rows_equal(
        corpus_pipeline.run(spark, folder, f"{folder}/out").select(
            "doc_id", "text", "n_chars", "ids"
        ),
        expected,
    )


@pytest.mark.parametrize(
    "stage, survivors",
    [*zip(dict(corpus_pipeline.STAGES[:-1]).values(), [2, 10, 12, 12])],
)
def test_each_stage_preserves_schema_on_edge_case_rows(
    spark, sample, tmp_path, stage, survivors
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, prose(1, 80)), (None, prose(1, 80))]
    folder = write_tables(tmp_path, sample, documents=rows)
    extra_columns = [
        "kept",
        "others",
        "row",
        "n_words",
        "clean_text",
        "contaminated",
        "rank",
        "a.b",
    ]
    docs_df = spark.read.parquet(f"{folder}/documents.parquet").selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in extra_columns)
    )
    result_df = stage(spark, docs_df, folder)
    assert result_df.dtypes == docs_df.dtypes
    assert len(result_rows := result_df.collect()) == survivors and set(
        result_rows
    ) <= set(docs_df.collect())
