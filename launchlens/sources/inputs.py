"""Readers for the input tables, stored in a single directory as `<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.schemas import INPUT_TABLES
from launchlens.settings import ALL_DAYS, DateRange
from launchlens.sources.files import Folder
from launchlens.sources.tables import TableState, read_folders


def read_table(
    spark: SparkSession, data_dir: str, name: str, date_range: DateRange = ALL_DAYS
) -> DataFrame:
    """Read an input table from a file or directory using its declared schema.

    If `data_dir` is also a warehouse, the warehouse table takes precedence, and its partitions
    outside `date_range` are pruned.
    """
    folder = Folder(spark, f"{data_dir}/{name}")
    if state := TableState.newest(folder):
        paths = state.paths(folder, state.labels_in(date_range))
    else:
        paths = [f"{data_dir}/{name}.parquet"]
    return read_folders(spark, paths, INPUT_TABLES[name])


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists as a Parquet input or a warehouse table."""
    input_files = Folder(spark, data_dir).names(f"{name}.parquet")
    return bool(input_files or TableState.newest(Folder(spark, f"{data_dir}/{name}")))


def read_page_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Read responses at `<pages_dir>/<pull>/<page number>.json` into the `insight_pages` schema.

    IDs are hashed from the paths, and the fetch time is the file's modification time. A file with
    no page number in its name becomes page 0, which leaves its pull incomplete.
    """
    page_no_expr = r"regexp_extract(path, r'(\d+)\.json\z')"
    files_df = spark.read.load(
        f"{pages_dir}/*/", format="binaryFile", pathGlobFilter="*.json"
    )
    return files_df.selectExpr(
        "xxhash64(path, modificationTime) AS page_id",
        r"xxhash64(regexp_replace(path, r'[^/]*\z', '')) AS pull_id",
        "1 AS attempt",
        f"coalesce(try_cast({page_no_expr} AS INT), 0) AS page_no",
        "modificationTime AS fetched_at",
        "200 AS http_status",
        "string(content) AS body",
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema.

    `files_per_batch` limits the size of each micro-batch; every file is still read.
    """
    if not has_table(spark, data_dir, name):
        raise FileNotFoundError(f"{data_dir}/{name}.parquet does not exist")
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(INPUT_TABLES[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A literal path must be a directory, whereas a glob can also match a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
