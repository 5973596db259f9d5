"""Tests for keyed tables: write semantics, partition-level rewrites and atomicity on failure."""

from datetime import date
from pathlib import Path

import pytest

from launchlens.schemas import DATE, LONG, STRING, schema_of
from launchlens.settings import DateRange
from launchlens.sources.inputs import read_table
from launchlens.sources.tables import PERIODS, Table, TableSpec
from launchlens.sources.warehouse import Warehouse
from tests.builders import MONDAY, date_at_offset, make_daily_row
from tests.comparing import collect_sorted_rows
from tests.failures import Stopped, list_parquet_files, stop_at

SPEC = TableSpec(
    "clicks", schema_of(ad=STRING, day=DATE, clicks=LONG), ("ad", "day"), day="day"
)
LATER_DATE = date_at_offset(100)
INITIAL_ROWS = [("a", MONDAY, 10), ("a", LATER_DATE, 11), ("b", MONDAY, 20)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, SPEC.schema)


@pytest.fixture
def table(warehouse, frame):
    seeded_table = warehouse.table(SPEC, seed=lambda: frame(*INITIAL_ROWS))
    seeded_table.create_if_absent()
    return seeded_table


@pytest.mark.parametrize("period", PERIODS)
def test_upsert_updates_or_inserts_and_is_idempotent(spark, tmp_path, frame, period):
    updates = [("a", MONDAY, None), ("c", MONDAY, 5), ("c", date(1, 1, 1), 1)]
    Table(spark, tmp_path, SPEC, period, seed=lambda: frame(*INITIAL_ROWS)).upsert(
        frame(*updates)
    )
    reopened = Table(spark, tmp_path, SPEC)
    reopened.upsert(frame(*updates))
    assert set(collect_sorted_rows(reopened.read())) == {*updates, *INITIAL_ROWS[1:]}
    assert reopened.read().count() == 5
    assert collect_sorted_rows(reopened.read(DateRange(LATER_DATE, LATER_DATE))) == [
        INITIAL_ROWS[1]
    ]


def test_only_matching_partitions_are_rewritten_or_read(warehouse, table, frame):
    files_before = list_parquet_files(warehouse.root)
    table.upsert(frame(("b", LATER_DATE, 1)))
    assert {
        path.parent.name for path in list_parquet_files(warehouse.root) - files_before
    } == {f"period={LATER_DATE}"}
    assert all(
        f"period={LATER_DATE}" in path
        for path in table.read(DateRange(date_at_offset(1))).inputFiles()
    )


def test_empty_input_writes_nothing(warehouse, table, frame):
    paths_before = set(Path(warehouse.root).rglob("*"))
    table.upsert(frame())
    table.insert_new(frame())
    assert set(Path(warehouse.root).rglob("*")) == paths_before


def test_insert_new_preserves_existing_rows(table, frame):
    for _ in range(2):
        table.insert_new(frame(("a", MONDAY, 99), ("c", MONDAY, 5)))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, ("c", MONDAY, 5)]


def test_small_inserts_are_compacted(table, frame, monkeypatch):
    monkeypatch.setattr("launchlens.sources.tables.MAX_WRITES", 2)
    new_rows = [(ad, LATER_DATE, 1) for ad in "cdef"]
    for row in new_rows:
        table.insert_new(frame(row))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS + new_rows
    assert len(table.read(DateRange(LATER_DATE)).inputFiles()) == 1


def test_partition_is_empty_after_all_its_rows_are_removed(table, frame):
    replacement_df = frame(("a", date_at_offset(1), 1))
    table.replace_matching(replacement_df.select("ad"), replacement_df)
    assert collect_sorted_rows(table.read()) == [
        ("a", date_at_offset(1), 1),
        ("b", MONDAY, 20),
    ]
    table.overwrite(frame())
    assert table.exists() and table.read().isEmpty()


def test_failure_before_commit_leaves_table_unchanged(table, frame):
    with stop_at("clicks"), pytest.raises(Stopped):
        table.upsert(frame(("a", MONDAY, 15), ("a", LATER_DATE, 16)))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_task_failure_leaves_table_unchanged(table, frame):
    failing_expr = "IF(ad = 'b', raise_error('lost'), 1) AS clicks"
    with pytest.raises(Exception, match="lost"):
        table.overwrite(frame(*INITIAL_ROWS).selectExpr("ad", "day", failing_expr))
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS


def test_second_concurrent_commit_fails(table, frame):
    def write_concurrently(existing_df):
        table.upsert(frame(("c", MONDAY, 5)))
        return existing_df

    with pytest.raises(FileExistsError):
        table.rewrite(frame(*INITIAL_ROWS), write_concurrently)
    assert ("c", MONDAY, 5) in collect_sorted_rows(table.read())


def test_superseded_files_remain_readable_and_are_listed(warehouse, table, frame):
    snapshot_df = table.read()
    files_before = list_parquet_files(warehouse.root)
    table.upsert(frame(("a", LATER_DATE, 0)))
    assert collect_sorted_rows(snapshot_df) == INITIAL_ROWS
    superseded_dirs = {
        str(path.parent)
        for path in files_before
        if path.parent.name == f"period={LATER_DATE}"
    }
    assert warehouse.superseded_folders() == sorted(superseded_dirs)


def test_missing_metrics_default_to_zero(spark, tmp_path):
    daily_table = Warehouse(spark, tmp_path / "new", seed_dir=tmp_path).ad_daily
    daily_table.upsert(
        spark.createDataFrame([("a", MONDAY)], "ad_id STRING, date_start DATE")
    )
    (row,) = daily_table.read().collect()
    assert (row.impressions, row.reach, row.spend, row.purchases, row.revenue) == (
        0,
        0,
        0,
        0,
        0,
    )
    assert row.ad_name is None and row.updated_at is not None


def test_read_table_prefers_warehouse_in_data_dir(spark, inputs):
    inputs.land("ad_daily", [make_daily_row("a", 0, 1)])
    new_df = spark.createDataFrame([("b", MONDAY)], "ad_id STRING, date_start DATE")
    Warehouse(spark, inputs.dir, inputs.dir).ad_daily.upsert(new_df)
    assert collect_sorted_rows(read_table(spark, inputs.dir, "ad_daily"), "ad_id") == [
        ("a",),
        ("b",),
    ]
