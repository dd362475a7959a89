"""Jobs that run each text operator over a directory of tables, with production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html). Every job returns one row per row of its main input table.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.llm.bpe import BpeCodec
from parapet.llm.cotraining import CoTraining
from parapet.llm.decontamination import find_contamination
from parapet.llm.html_extraction import MainTextExtractor
from parapet.llm.jaccard_join import JaccardJoin
from parapet.llm.licenses import scan_licenses
from parapet.llm.quality_rules import QualityRules
from parapet.llm.starter_urls import generate_starter_urls
from parapet.llm.suffix_dedup import remove_repeated_passages
from parapet.llm.token_counts import count_by_section
from parapet.llm.url_filter import UrlModel, UrlRule, classify_urls
from parapet.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# DuckDB equivalent of ``near_duplicate_groups``.
NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM worded
    ), shingles AS (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w, lead(word, 4) OVER w)
               AS shingle
        FROM placed
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 4, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
        WHERE 100 * n >= 80 * (x.n_shingles + y.n_shingles - n)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def _digest(items: Column, separator: str) -> Column:
    return F.sha2(F.array_join(items.cast("ARRAY<STRING>"), separator), 256)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests for comparing runs or tokenizers."""
    docs = read_table(spark, data_dir, "documents")
    codec = BpeCodec.load(
        spark, get_tokenizer_path(WORD_BPE, tokenizer_dir)
    ).with_lexicon(docs)
    return codec.encode(docs, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.col("ids"), " ").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license texts and notices in each document and report the best match."""
    scanned_df = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.select("doc_id", "license", "category", "coverage", "matches")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with the benchmark, including the matching items and spans."""
    hits_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_cols = F.size("item_ids").cast("long").alias("n_items"), _digest(
        F.col("item_ids"), ","
    ).alias("items_sha256")
    return hits_df.select(
        "doc_id", "n_words", "n_hit", *item_cols, "contaminated", "hit_spans"
    )


def main_text(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and markup.

    The model is trained on ``labelled`` pages (html, text) if provided, otherwise on the built-in layouts.
    """
    extractor = (
        MainTextExtractor.starter()
        if labelled is None
        else MainTextExtractor.fit(labelled)
    )
    return extractor.extract(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        "removed_spans",
        F.col("clean_text").alias("text"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality and toxicity. ``kept`` is true if it is classified as good and not toxic."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scores = CoTraining(docs, labels, targets=("quality", "toxic")).scores()
    is_good = F.col("quality_score") >= 0.5
    is_toxic = F.col("toxic_score") > 0.5
    return scores.withColumns(
        {"is_good": is_good, "is_toxic": is_toxic, "kept": is_good & ~is_toxic}
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page by URL using ``URL_RULES``, falling back to a classifier when no rule matches.

    The model is trained on ``labelled`` URLs (url, blocked) if provided, otherwise on the built-in dataset.
    """
    model = UrlModel.fit(generate_starter_urls(spark) if labelled is None else labelled)
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages"), model, URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def sentence_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens by sentence, so that it can be truncated to a token budget."""
    counts_df = count_by_section(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir),
    )
    return counts_df.select("doc_id", "n_tokens", "n_crossing", "n_outside", "sections")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 0.8 over 5-word shingles."""
    groups = JaccardJoin(read_table(spark, data_dir, "documents")).groups()
    return groups.select("doc_id", "n_shingles", "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each document as kept or rejected, using rules calibrated to at most 5% false rejections per language."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = QualityRules(docs, labels, keep_text=False).verdicts()
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "failed_rules")


JOBS = (
    main_text,
    url_verdicts,
    license_scan,
    quality_verdicts,
    quality_scores,
    near_duplicate_groups,
    repeated_passages,
    benchmark_contamination,
    sentence_token_counts,
    bpe_round_trip,
)
