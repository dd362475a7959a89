"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. All stages
but the last preserve the input columns, including any extra ones. Empty input produces empty output.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.llm.bpe import BpeCodec
from parapet.llm.decontamination import find_contamination
from parapet.llm.jaccard_join import JaccardJoin
from parapet.llm.quality_rules import QualityRules
from parapet.llm.queries import WORD_BPE, get_tokenizer_path
from parapet.llm.suffix_dedup import remove_repeated_passages
from parapet.session import new_work_folder
from parapet.sources import folders
from parapet.sources.tables import read_parquet, read_table, write_parquet


def _pack_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's input columns and pack the rest into a struct so its output cannot overwrite them."""
    return docs.select(
        "text", *required_cols, F.struct("*").dropFields("text").alias("others")
    )


def _apply_clean_text(
    rows: DataFrame, docs: DataFrame, is_modified: Column
) -> DataFrame:
    """Restore the columns of ``docs``, replacing ``text`` with ``clean_text`` and updating ``n_chars`` if modified."""
    n_chars = F.when(is_modified, F.length("clean_text")).otherwise(
        F.col("others.n_chars")
    )
    overrides = {"text": F.col("clean_text"), "n_chars": n_chars}
    return rows.select(
        *(
            overrides.get(name, F.col("others").getField(name)).alias(name)
            for name in docs.columns
        )
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicate rows share one result."""
    input_cols = "doc_id", "text", "lang"
    key = F.struct(F.xxhash64(*input_cols), F.hash(*input_cols)).alias("key")
    rules = QualityRules(
        docs.select(*input_cols, key),
        read_table(spark, sf_dir, "labels"),
        keep_text=False,
    )
    return (
        docs.select(key, F.struct("*").alias("row"))
        .join(rules.verdicts().where("kept"), "key", "semi")
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group. Rows without words are kept."""
    return JaccardJoin(docs).representatives()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in an earlier document, and drop documents that have every word removed.

    ``n_chars`` is updated to match. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    cleaned_df = remove_repeated_passages(
        _pack_passthrough_columns(docs, "doc_id")
    ).where("n_removed = 0 OR n_removed < n_words")
    return _apply_clean_text(cleaned_df, docs, F.col("n_removed") > 0)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents, and remove benchmark passages from those below the contamination threshold.

    ``n_chars`` is updated to match. Null and empty texts are unchanged, and duplicate rows get the same result.
    """
    cleaned_df = find_contamination(
        _pack_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    ).where("NOT contaminated")
    return _apply_clean_text(cleaned_df, docs, F.col("n_hit") > 0)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, adding or replacing the ``ids`` and ``n_tokens`` columns. Null text has no tokens."""
    encoded = (
        BpeCodec.load(spark, get_tokenizer_path(WORD_BPE))
        .with_lexicon(docs)
        .encode(docs)
    )
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", remove_benchmark_text),
    ("bpe_encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table, materializing each result as Parquet for the next stage.

    Output is written under ``out``, which defaults to a new directory in ``spark.checkpoint.dir``. Rerunning with the
    same ``out`` resumes an interrupted run after its last completed stage.
    """
    out = out or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (
            completed_dirs := folders.list_completed_subfolders(spark, f"{out}/{name}")
        ):
            write_parquet(
                stage(spark, docs, sf_dir), f"{out}/{name}/{uuid.uuid4().hex}"
            )
            completed_dirs = folders.list_completed_subfolders(spark, f"{out}/{name}")
        docs = read_parquet(spark, f"{out}/{name}/{min(completed_dirs)}")
    return docs
