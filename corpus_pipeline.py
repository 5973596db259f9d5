"""Convert raw documents to training tokens: filter, deduplicate, mix and encode.

Each stage consumes the previous stage's output. Null text is treated as empty, null and duplicate
ids are handled as documented by each operator, and every stage accepts an empty table.
All stages except the last preserve their input columns, including any extra ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.llm import bpe, lines, mixing, queries, simhash, toxicity
from launchlens.llm.columns import restore_columns, stash_columns
from launchlens.runtime import stage


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon trained on the labelled documents in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.train_lexicon(spark, sf_dir))


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in ten or more documents and recompute `n_chars`; keep empty documents."""
    cleaned = lines.drop_common_lines(
        stash_columns(docs, doc_id="doc_id"), min_documents=10
    )
    length_exprs = (
        {"n_chars": "bigint(length(text))"} if "n_chars" in docs.columns else {}
    )
    return restore_columns(cleaned, docs, **length_exprs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per SimHash component; texts with no words form a single component."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to approximate each source's target weight."""
    return mixing.apply_mix(docs, queries.plan_default_mix(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with token ids, plus digests of the ids and the decoded text."""
    return bpe.encode_with_digests(docs, queries.load_default_vocabulary()).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`, writing each result to the shared folder."""
    docs = queries.read_corpus(spark, sf_dir)
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
