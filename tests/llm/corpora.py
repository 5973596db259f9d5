"""Small test corpora. All texts are synthetic."""

import random
import re
import string
from hashlib import sha256
from pathlib import Path

import duckdb
import pyarrow as pa

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal and output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score",
    "density",
    "evidence",
    "key",
    "size",
    "part",
    "place",
    "shard",
    "document",
    "origin",
    "lines",
    "cut",
    "n_lines",
    "position",
    "fingerprint",
    "normal",
    "digest",
    "node",
    "copies",
    "weight",
    "token_ids",
    "words",
    "at",
    "chunk",
    "held_out",
    "toxic",
    "carried_0",
    "a.b",
    "x`y",
)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(_LOWER)


def digest(text):
    return sha256(text.encode()).hexdigest()


def generate_random_text(seed, num_words, vocabulary=5000):
    """Generate a text of `num_words` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_rows():
    """Build (doc_id, text, source) rows with nulls, ties, duplicate rows/IDs and unusual text."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\r\n\x0b\x0c", "web"),
        (4, "One", "Books"),
        (5, "Same  text\nhere", "web"),
        (5, "Same  text\nhere", "web"),
        (6, "Same text here", "é"),
        (6, "another text under a used id", "é"),
        (None, "Same text\there", None),
        (None, "nobody's text", ""),
        (
            -9,
            "ÉCOLE İ ß \u00a0 \u2028 \x85 \x1c 漢字 👩\u200d👧 nul\x00 e\u0301",
            "web",
        ),
        (2**63 - 1, generate_random_text(1, 70_000), "Books"),
        (-(2**63), "x" * 100_000, "web"),
    ]


def frame(spark, rows, num_partitions=3):
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def add_conflicting_columns(docs):
    return docs.selectExpr("*", *(["'extra'"] * len(CONFLICTING_COLUMNS))).toDF(
        *docs.columns, *CONFLICTING_COLUMNS
    )


def run_sql(sql, data_dir):
    path = Path(data_dir) / "documents.parquet"
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM read_parquet('{files}')"
        )
        return pa.table(connection.sql(sql))
