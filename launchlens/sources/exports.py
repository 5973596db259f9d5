"""CSV and JSON exports that round-trip losslessly. Existing paths are never overwritten."""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.operators.rows import null_non_finite
from launchlens.sources.files import Folder

# RFC 4180 quoting, with whitespace preserved.
_CSV_FORMAT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so each file must be small enough for one task to read.
_CSV_ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, sort_cols: Sequence[str] = ()) -> None:
    """Write `df` as CSV, optionally sorted by `sort_cols` across files in filename order.

    Nulls are written as empty fields and empty strings as `""`.
    """
    writer = (df.orderBy(*sort_cols) if sort_cols else df).write.options(**_CSV_FORMAT)
    writer.option("maxRecordsPerFile", _CSV_ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a `write_csv` export, failing on malformed records instead of returning nulls."""
    # Empty fields parse as null with any nullValue. With the default nullValue, "" would too.
    return spark.read.options(**_CSV_FORMAT).csv(
        path, schema, multiLine=True, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )


@dataclass(frozen=True)
class Manifest:
    """Record count and generation timestamp (UTC) of a JSON export."""

    count: int
    generated_at: str


def write_json(
    df: DataFrame,
    path: str,
    sort_cols: Sequence[str],
    generated_at: datetime | None = None,
) -> Manifest:
    """Write sorted JSON Lines to `<path>/records`, then write `<path>/manifest.json`.

    Every record includes all fields; null, NaN and infinite values become explicit nulls. The
    manifest holds the written record count and is written last, so it serves as a success marker.
    """
    spark = df.sparkSession
    records_path = f"{path}/records"
    null_non_finite(df).orderBy(*sort_cols).write.json(
        records_path, ignoreNullFields=False
    )
    timestamp = (generated_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    manifest = Manifest(
        spark.read.text(records_path).count(), f"{timestamp:%Y-%m-%dT%H:%M:%SZ}"
    )
    Folder(spark, path).publish_text("manifest.json", json.dumps(asdict(manifest)))
    return manifest


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the records of a JSON export."""
    return spark.read.json(f"{path}/records", schema, mode="FAILFAST")


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Read the manifest of a JSON export."""
    return Manifest(**json.loads(Folder(spark, path).read_text("manifest.json")))
