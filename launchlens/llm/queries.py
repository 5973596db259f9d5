"""Run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from launchlens.llm import (
    bpe,
    exact,
    language_model,
    lines,
    mixing,
    sharding,
    simhash,
    toxicity,
)
from launchlens.llm.chunks import chunk_corpus
from launchlens.llm.lexicon import Lexicon

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_in_fold(fold: int) -> str:
    """Return a SQL predicate for one of five deterministic ID folds. Null IDs match no fold."""
    return f"(crc32(string(doc_id)) % 5 <=> {fold})"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def train_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Train a lexicon from the labels, holding out fold 0 for evaluation."""
    labels = read_corpus(spark, data_dir, "labels").filter(f"NOT {is_in_fold(0)}")
    return toxicity.learn_lexicon(read_corpus(spark, data_dir), labels)


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with `SOURCE_WEIGHTS` assigned round-robin, capped at three epochs per source."""
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=3
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from `tokenizer_dir`, defaulting to the TOKENIZER_DIR env variable."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.Vocabulary.from_file(Path(directory, TOKENIZER_FILE))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, flagging those held out from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(docs, train_lexicon(spark, data_dir)).selectExpr(
        "doc_id", f"{is_in_fold(0)} AS held_out", "score", "predicted", "n_matches"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning the token count and both digests."""
    docs = read_corpus(spark, data_dir)
    return bpe.encode_with_digests(
        docs, load_default_vocabulary(), keep_ids=False
    ).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose fingerprints of three-word shingles differ in at most two bits."""
    return simhash.find_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=3, max_distance=2
    )


def common_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in at least ten documents, and hash the rest."""
    return lines.drop_common_lines(
        read_corpus(spark, data_dir), min_documents=10
    ).selectExpr("doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256")


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document a slot in one of `SHARDS` shards, balanced by size in bytes."""
    docs = read_corpus(spark, data_dir).selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return sharding.assign_shards(docs, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a suffix tree model trained with fold 1 held out."""
    corpus = chunk_corpus(read_corpus(spark, data_dir), held_out=is_in_fold(1))
    return language_model.score_corpus(corpus, language_model.fit_model(corpus))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy among duplicates that differ only in whitespace."""
    return exact.exact_duplicates(read_corpus(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the default mix across all its copies."""
    return plan_default_mix(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
