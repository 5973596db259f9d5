"""Tests that exports round-trip losslessly through Spark and other readers."""

import csv
import json
import random
import re
from datetime import timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from launchlens.operators.serving import SERVED_COLUMNS, ReadFilter
from launchlens.plans.extracts import audit_period, export_snapshot
from launchlens.schemas import AD_WEEKS, COHORT_INPUT_COLUMNS
from launchlens.settings import DEFAULTS, DateRange
from launchlens.sources.exports import read_csv, write_csv
from launchlens.sources.inputs import read_table
from launchlens.sources.views import read_reports
from tests.builders import (
    FETCHED_AT,
    MONDAY,
    make_raw_row,
    date_at_offset,
    make_snapshot_row,
)
from tests.comparing import collect_sorted_rows


def read_csv_records(directory) -> list[dict]:
    records = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def make_special_char_names():
    """Generate synthetic names from characters that need special handling in CSV."""
    rng = random.Random(2)
    tokens = [*'",\\ \t\n\r\0#aé🌱\u2028', "\r\n", '""', "\\N", "null"]
    return [None, ""] + [
        "".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(3000)
    ]


def test_csv_round_trip_preserves_names_and_sort_order(spark, tmp_path):
    rows = [(name, n, name) for n, name in enumerate(make_special_char_names())]
    df = spark.createDataFrame(rows[::-1], "first STRING, n LONG, last STRING")
    write_csv(df, str(tmp_path / "out"), ["n"])
    exported_df = read_csv(spark, str(tmp_path / "out"), df.schema)
    assert [tuple(row) for row in exported_df.orderBy("n").collect()] == rows
    expected_records = [
        {"first": name or "", "n": str(n), "last": name or ""} for name, n, _ in rows
    ]
    assert read_csv_records(tmp_path / "out") == expected_records


def test_export_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("kept")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(1), str(tmp_path), ["id"])
    assert (tmp_path / "keep.txt").exists()


def test_json_export_writes_complete_sorted_records_and_manifest(
    spark, inputs, tmp_path
):
    names = make_special_char_names()[:200]
    invalid_metrics = {"spend": float("nan"), "revenue": float("-inf"), "roas": None}
    snapshot_rows = [
        make_snapshot_row(f"{n:018d}", ad_name_at_launch=name, **invalid_metrics)
        for n, name in enumerate(names)
    ]
    inputs.land("ad_week_snapshots", snapshot_rows[::-1])
    snapshot_df = read_table(spark, inputs.dir, "ad_week_snapshots")
    local_time = FETCHED_AT.astimezone(timezone(timedelta(hours=1)))
    exported_df = export_snapshot(
        snapshot_df, ReadFilter(), str(tmp_path / "out"), local_time
    )

    files = sorted((tmp_path / "out/records").glob("*.json"))
    records = [
        json.loads(line) for path in files for line in path.read_bytes().splitlines()
    ]
    assert [record["ad_name_at_launch"] for record in records] == names
    assert {tuple(record) for record in records} == {SERVED_COLUMNS}
    assert [records[0][column] for column in ("cohort_week", "ad_id")] == [
        "2025-03-03",
        "0" * 18,
    ]
    assert [records[0][column] for column in invalid_metrics] == [None] * 3
    manifest = json.loads((tmp_path / "out/manifest.json").read_text())
    assert manifest == {"count": 200, "generated_at": "2025-11-23T07:00:00Z"}
    assert [
        name
        for _, name in collect_sorted_rows(exported_df, "ad_id", "ad_name_at_launch")
    ] == names


def test_empty_export_still_writes_manifest(spark, inputs, tmp_path):
    inputs.land("ad_week_snapshots", [make_snapshot_row("a")])
    snapshot_df = read_table(spark, inputs.dir, "ad_week_snapshots")
    assert export_snapshot(
        snapshot_df, ReadFilter(ad="other"), str(tmp_path / "out")
    ).isEmpty()
    manifest = json.loads((tmp_path / "out/manifest.json").read_text())
    assert manifest["count"] == 0
    assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", manifest["generated_at"])


def test_audit_exports_daily_input_and_weekly_output(spark, inputs, tmp_path):
    rows = [
        make_raw_row(1, "b", MONDAY, "5"),
        make_raw_row(2, "", MONDAY, "3"),
        make_raw_row(3, "", date_at_offset(7), "junk"),
        make_raw_row(4, "b", date_at_offset(-1), "5"),
    ]
    reports_df = read_reports(spark, inputs.land("raw_insights", rows).dir)
    audit_period(
        reports_df,
        DateRange(MONDAY, date_at_offset(11)),
        str(tmp_path / "audit"),
        DEFAULTS,
    )
    daily_rows = read_csv_records(tmp_path / "audit/days")
    weekly_rows = read_csv_records(tmp_path / "audit/ad_weeks")
    assert (
        len(daily_rows) == 3
        and tuple(daily_rows[0]) == COHORT_INPUT_COLUMNS
        and list(weekly_rows[0]) == AD_WEEKS.names
    )
    actual = [(row["ad_id"], row["week_offset"], row["spend"]) for row in weekly_rows]
    assert actual == [("", "1", "3.0"), ("", "2", "0.0"), ("b", "1", "5.0")]
