"""End-to-end tests for the CLI, invoked as a scheduler would invoke it."""

import json

import pytest

from launchlens.cli import main
from tests.builders import (
    actions,
    make_raw_row,
    date_at_offset,
    page,
    report,
    make_daily_row,
)
from tests.comparing import QUERIES, collect_sorted_rows


@pytest.fixture
def run(spark, inputs, capsys):
    """Run a CLI command with the data directory as the warehouse and return its output."""

    def run_command(*args, status=0):
        warehouse_args = [] if args[0] == "query" else ["--warehouse", inputs.dir]
        common_args = [
            "--data",
            inputs.dir,
            "--run-date",
            "2025-03-05",
            *warehouse_args,
        ]
        assert main([*map(str, args), *common_args]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_daily_workflow_end_to_end(spark, inputs, run, tmp_path):
    inputs.land("ad_daily", [make_daily_row("old", 0, 5)])
    purchase_fields = {"actions": actions("10"), "action_values": actions("9")}
    inputs.land(
        "raw_insights",
        [make_raw_row(1, "new", date_at_offset(1), ad_name="Video", **purchase_fields)],
    )
    assert "ad_week_snapshots" in run("init")
    assert "built_rows=2" in run("daily-job")
    run("grid")
    assert "hit_pct" in run("table", "cohort_grid")
    assert "no table" in run("table", "nothing", status=1)
    assert "|  4|" in run("sql", "SELECT count(*) AS n FROM cohort_grid")
    assert json.loads(run("page", 1, "--ad", "vid"))["ad_id"] == "new"
    assert "|Total    |2     |10  |50.0" in run("show-dashboard")
    run("export-weeks", "--ad", "vid", "--out", tmp_path / "weeks")
    assert json.loads((tmp_path / "weeks/manifest.json").read_text())["count"] == 1
    for export_command in ("export-days", "export-launch-days"):
        assert f"outputs/{export_command}/" in run(export_command)
    run("query", "cost_per_hit", "--min-roas", "9", "--out", tmp_path / "costs")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "costs")), "cost_per_hit"
    ) == [(6,)]
    run("refresh")
    assert run("superseded").count("ad_week_snapshots/data/") == 1


def test_batch_load_streaming_and_audit_commands(inputs, run, tmp_path):
    inputs.land(
        "raw_insights",
        [make_raw_row(n, "row", date_at_offset(-n)) for n in (-1, 3, 30)],
    )
    inputs.land("insight_pages", [page(1, [report("paged", date_at_offset(0))])])
    period_args = ("--start", "2025-02-01", "--end", "2025-02-28")
    assert "sent=1" in run("load-daily")
    assert "sent=2" in run("restate")
    assert "|2025-02-01  |2025-02-28|2 " in run("backfill", *period_args)
    assert "sent=3" in run("load-all")
    assert "sent=1" in run("load-pages")
    inputs.land("raw_insights", [make_raw_row(99, "streamed", date_at_offset(0))])
    run("stream", "daily")
    assert all(
        ad_id in run("query", "first_spend_date")
        for ad_id in ("row", "paged", "streamed")
    )
    assert "rejected_pages" in run("catch-up")
    run("stream", "launches")
    assert "streamed" in run("table", "launches")
    run("audit", *period_args, "--out", tmp_path / "audit")
    assert (tmp_path / "audit/ad_weeks/_SUCCESS").exists()


def test_loads_page_files_only_from_complete_pulls(run, tmp_path):
    responses = {
        "whole/page-1.json": {
            "data": [report("a", ad_name="Crème")],
            "paging": {"next": "more"},
        },
        "whole/page-2.json": {"data": [report("b")]},
        "partial/2.json": {"data": [report("c")]},
    }
    for name, body in responses.items():
        path = tmp_path / "responses" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(
            json.dumps(body, indent=1, ensure_ascii=False), encoding="utf-8"
        )
    assert "total=2, sent=2" in run(
        "load-pages", "--page-files", tmp_path / "responses"
    )
    assert "Crème" in run("query", "scan_table")


def test_validation_failure_returns_nonzero_exit_status(inputs, run):
    inputs.land(
        "audit_rows",
        [{"line_id": 1, "frame_id": 1, "record_json": '{"date_start": "x"}'}],
    )
    assert "has the date 'x'" in run("build-frame", "--frame", 1, status=1)
    assert "No daily rows" in run("refresh", status=1)


def test_list_queries_prints_every_query(capsys):
    assert main(["list-queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
