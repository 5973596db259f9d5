"""Keyed Parquet tables with atomic commits, without a transactional table format.

Spark cannot merge into Parquet, and overwriting a partition deletes it before the replacement is
in place. Each write therefore puts the affected partitions in a new directory, then commits a
small manifest listing the directories that make up the table:

    <table>/data/<write id>/period=2025-11-22/part-*.parquet
    <table>/contents/00000007.json

A run that fails before the commit leaves the table unchanged, and a DataFrame stays pinned to the
table version it was read from. Concurrent writers are not supported. Files are never deleted;
`superseded_folders` lists unreferenced directories for a retention job to clean up.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.operators.rows import (
    apply_upserts,
    conform_to_schema,
    repartition_by_group,
    create_empty_df,
    union_by_name,
    deduplicate_hot_keys,
)
from launchlens.runtime import cached
from launchlens.settings import DateRange
from launchlens.sources.files import Folder

# Supported partition granularities, each truncating a date to the start of its partition.
PERIODS: Mapping[str, Callable[[date], date]] = {
    "day": lambda day: day,
    "week": lambda day: day - timedelta(day.weekday()),
    "month": lambda day: day.replace(day=1),
}

# Maximum number of writes a partition accumulates before it is compacted.
MAX_WRITES = 32

# Keys with more versions than this are deduplicated before repartitioning to avoid task skew.
HOT_KEY_ROWS = 5_000


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    Attributes:
        name: Table name, used as its directory in the warehouse.
        schema: Table schema.
        key: Primary key columns.
        day: Date expression to partition by; rows with the same key must yield the same date.
        defaults: SQL defaults for columns missing on write; other missing columns are null.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    day: str
    defaults: Mapping[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class TableState:
    """The manifest of one table version, mapping each partition to its write IDs."""

    number: int
    period: str
    partitions: dict[str, list[str]]

    @classmethod
    def newest(cls, folder: Folder) -> TableState | None:
        name = folder.last_name("contents/*.json")
        return cls(**json.loads(folder.read_text(f"contents/{name}"))) if name else None

    def publish(self, folder: Folder) -> None:
        text = json.dumps(asdict(self), sort_keys=True)
        folder.publish_text(f"contents/{self.number:08d}.json", text)

    def labels_in(self, date_range: DateRange) -> list[str]:
        """Return the partitions that overlap `date_range`."""
        first = str(PERIODS[self.period](date_range.first))
        last = str(date_range.last)
        return [
            partition for partition in self.partitions if first <= partition <= last
        ]

    def paths(
        self, folder: Folder, partitions: Iterable[str] | None = None
    ) -> list[str]:
        """Return the data directories of the given partitions, or of all partitions by default."""
        return [
            f"{folder.path}/data/{write_id}/period={partition}"
            for partition in (self.partitions if partitions is None else partitions)
            for write_id in self.partitions.get(partition, ())
        ]


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet from `paths`, or return an empty DataFrame if `paths` is empty."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def _count_rows_by_period(df: DataFrame) -> Counter[str | None]:
    return Counter(dict(df.groupBy("period").count().collect()))


def superseded_folders(folder: Folder) -> list[str]:
    """List the table's unreferenced data directories. Call only when no job is writing to it."""
    state = TableState.newest(folder)
    all_paths = {
        f"{folder.path}/data/{write_id}/{partition}"
        for write_id in folder.names("data/*")
        for partition in folder.names(f"data/{write_id}/period=*")
    }
    return sorted(all_paths.difference(state.paths(folder))) if state else []


class Table:
    """A date-partitioned table with a primary key.

    Reads return the `seed` rows until the first write, which persists them along with its own
    changes. `period` sets the partition granularity of a new table; an existing table keeps its
    own. Only partition values and per-partition row counts are collected to the driver.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        period: str = "day",
        seed: Callable[[], DataFrame] | None = None,
    ) -> None:
        if period not in PERIODS:
            raise ValueError(
                f"period must be one of {', '.join(PERIODS)}, got {period!r}"
            )
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._new_period = period
        self._seed = seed

    def exists(self) -> bool:
        return self._contents().number > 0

    def read(self, date_range: DateRange | None = None) -> DataFrame:
        """Read the table, optionally filtered to `date_range`; pruned partitions are not listed."""
        state = self._contents()
        if date_range is None:
            return self._scan(state, state.partitions)
        return self._scan(state, state.labels_in(date_range)).filter(
            date_range.covers(self.spec.day)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the rows matching `keys_df` on all of its columns, which must include the date."""
        state = self._contents()
        candidates_df = self._scan(state, self._labels(state, keys_df))
        return candidates_df.join(keys_df, keys_df.columns, "left_semi")

    def create_if_absent(self) -> None:
        state = self._contents()
        if not state.number:
            self._write(state, self._scan(state, ()), replacing=())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with `df`."""
        state = self._contents()
        self._write(state, df, replacing=state.partitions)

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. `df` must have one row per key.

        Existing files are not rewritten, except to compact partitions with many small writes.
        """
        if self._is_blank():
            self.overwrite(df)
            return
        self.create_if_absent()
        state = self._contents()
        with cached(df):
            partitions = self._labels(state, df)
            if not partitions:
                return
            new_df = df.join(
                self._scan(state, partitions), list(self.spec.key), "left_anti"
            )
            partitions_to_compact = [
                p for p in partitions if len(state.partitions.get(p, ())) >= MAX_WRITES
            ]
            merged_df = self._conform(new_df).unionByName(
                self._scan(state, partitions_to_compact)
            )
            self._write(state, merged_df, replacing=partitions_to_compact)

    def upsert(self, df: DataFrame) -> None:
        """Upsert `df` by primary key. `df` must have one row per key."""
        if self._is_blank():
            self.overwrite(df)
            return
        with cached(df):
            self.upsert_in_turn([df])

    def upsert_in_turn(
        self, batches: Sequence[DataFrame], version_cols: Sequence[str] = ()
    ) -> None:
        """Upsert `batches` in order, in a single write that shuffles each row once.

        With `version_cols` (table columns), a batch may contain duplicate keys and the highest
        version is kept. Keys are scanned in separate passes, so batches should be staged or cached.
        """
        state, key_cols = self._contents(), self.spec.key
        incoming_df = union_by_name(
            *(
                self._in_turn(state, df, batch_no)
                for batch_no, df in enumerate(batches, 1)
            )
        )
        row_counts = _count_rows_by_period(incoming_df)
        partitions = [partition for partition in row_counts if partition]
        if state.number and not partitions:
            return
        if version_cols and max(row_counts.values(), default=0) > HOT_KEY_ROWS:
            incoming_df = deduplicate_hot_keys(
                incoming_df, key_cols, ["turn", *version_cols], HOT_KEY_ROWS
            )
        existing_df = self._in_turn(state, self._scan(state, partitions), 0)
        repartitioned_df = repartition_by_group(
            union_by_name(existing_df, incoming_df),
            "period",
            row_counts + _count_rows_by_period(existing_df),
            [name for name in key_cols if name != self.spec.day],
        )
        # The deduplication sort also orders rows by period, as the partitioned write requires.
        merged_df = apply_upserts(
            repartitioned_df, key_cols, version_cols, within=["period", "task"]
        )
        self._store(state, merged_df.drop("task"), replacing=partitions)

    def replace_matching(
        self,
        keys_df: DataFrame,
        df: DataFrame,
        existing_dates_df: DataFrame | None = None,
    ) -> None:
        """Delete the rows matching `keys_df` on all of its columns, and insert `df`.

        If `keys_df` has no date column, finding the matches requires a full table scan unless
        `existing_dates_df` supplies their dates.
        """
        if self._is_blank():
            self.overwrite(df)
            return
        with cached(keys_df), cached(df):
            conformed_df = self._conform(df)
            if self.spec.day in keys_df.columns:
                affected_df = keys_df
            else:
                if existing_dates_df is None:
                    existing_dates_df = self.read().join(
                        keys_df, keys_df.columns, "left_semi"
                    )
                affected_df = self._conform(existing_dates_df).unionByName(conformed_df)
            self.rewrite(
                affected_df,
                lambda existing_df: existing_df.join(
                    keys_df, keys_df.columns, "left_anti"
                ).unionByName(conformed_df),
            )

    def rewrite(
        self, affected_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that `affected_df` maps to, applying `transform` to their rows."""
        state = self._contents()
        partitions = self._labels(state, affected_df)
        if partitions or not state.number:
            self._write(
                state, transform(self._scan(state, partitions)), replacing=partitions
            )

    def _is_blank(self) -> bool:
        return self._seed is None and not self.exists()

    def _contents(self) -> TableState:
        """Return the current table state; version 0 means the table has never been written."""
        return TableState.newest(self._folder) or TableState(0, self._new_period, {})

    def _conform(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.spec.schema, self.spec.defaults)

    def _label(self, state: TableState) -> str:
        if state.period == "day":
            return f"string({self.spec.day})"
        return f"string(trunc({self.spec.day}, '{state.period}'))"

    def _labels(self, state: TableState, df: DataFrame) -> list[str]:
        """Return the distinct partition values of `df`, or an empty list before the first write."""
        if not state.number:
            return []
        partition_rows = df.selectExpr(self._label(state)).distinct().collect()
        return [partition for (partition,) in partition_rows if partition]

    def _scan(self, state: TableState, partitions: Iterable[str]) -> DataFrame:
        if not state.number and self._seed is not None:
            return self._conform(self._seed())
        return read_folders(
            self.spark, state.paths(self._folder, partitions), self.spec.schema
        )

    def _with_period(self, state: TableState, df: DataFrame) -> DataFrame:
        return self._conform(df).selectExpr("*", f"{self._label(state)} AS period")

    def _in_turn(self, state: TableState, df: DataFrame, batch_no: int) -> DataFrame:
        return self._with_period(state, df).selectExpr("*", f"{batch_no} AS turn")

    def _write(
        self, state: TableState, df: DataFrame, replacing: Iterable[str]
    ) -> None:
        # Rebalancing lets adaptive query execution split skewed partitions across tasks and
        # coalesce small ones, so file sizes adapt to the data volume.
        rebalanced_df = self._with_period(state, df).hint("rebalance", "period")
        self._store(state, rebalanced_df, replacing)

    def _store(
        self, state: TableState, df: DataFrame, replacing: Iterable[str]
    ) -> None:
        write_id = uuid.uuid4().hex
        df.write.partitionBy("period").parquet(f"{self._folder.path}/data/{write_id}")
        retained_partitions = state.partitions.keys() - set(replacing)
        partitions = {
            partition: state.partitions[partition] for partition in retained_partitions
        }
        for name in self._folder.names(f"data/{write_id}/period=*"):
            partition = name.removeprefix("period=")
            partitions[partition] = [*partitions.get(partition, ()), write_id]
        TableState(state.number + 1, state.period, partitions).publish(self._folder)
