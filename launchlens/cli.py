"""Command-line interface. Each command runs one job and uses its docstring as help text."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from launchlens.catalog import named_queries
from launchlens.operators import dashboard
from launchlens.operators.serving import ReadFilter, fetch_page
from launchlens.plans import extracts, inventory, loads, snapshots
from launchlens.runtime import start_session
from launchlens.settings import ALL_DAYS, DateRange, Settings
from launchlens.sources.inputs import read_page_files, read_table
from launchlens.sources.tables import PERIODS
from launchlens.sources.views import read_reports
from launchlens.sources.warehouse import Warehouse
from launchlens.streaming.ingest import DailyStream, PageStream, SnapshotStream
from launchlens.streaming.launches import LaunchStream
from launchlens.streaming.monitor import LoadMonitorStream
from launchlens.streaming.restatements import RestatementStream
from launchlens.streaming.totals import CampaignTotalsStream

STREAMS = {
    job.name: job
    for job in (
        DailyStream,
        PageStream,
        SnapshotStream,
        CampaignTotalsStream,
        LoadMonitorStream,
        LaunchStream,
        RestatementStream,
    )
}

_MAX_DISPLAY_ROWS = 200


def _today() -> date:
    return datetime.now(timezone.utc).date()


class Run:
    """A command's resources and settings, created lazily from its parsed arguments."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    @cached_property
    def spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or start_session(
            f"launchlens {self.args.command}"
        )

    @cached_property
    def settings(self) -> Settings:
        args = self.args
        return Settings(
            run_date=args.run_date or _today(),
            lookback_days=None if args.all_history else args.lookback_days,
            campaign_filter=args.campaign_filter,
            purchase_marker=args.purchase_marker,
            min_purchases=args.min_purchases,
            min_roas=args.min_roas,
        )

    @cached_property
    def warehouse(self) -> Warehouse:
        return Warehouse(
            self.spark, self.args.warehouse, self.args.data, self.args.period
        )

    @property
    def reports(self) -> DataFrame:
        return read_reports(self.spark, self.args.data)

    @property
    def days(self) -> DateRange:
        return DateRange(self.args.start, self.args.end)

    @property
    def read_filter(self) -> ReadFilter:
        return ReadFilter(
            self.args.since, self.args.until, self.args.campaign, self.args.ad
        )

    def deliver(self, result_df: DataFrame) -> None:
        """Write the full result as Parquet if --out is set; otherwise show a preview."""
        if self.args.out:
            result_df.write.parquet(self.args.out)
        else:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=40)

    def output_path(self) -> str:
        path = self.args.out or self.warehouse.new_output_path(self.args.command)
        print(f"Writing to {path}")
        return path


def _show_calendar_report(report_df: DataFrame) -> None:
    """Print a full report, assuming at most one row per calendar day."""
    report_df.show(ALL_DAYS.day_count, truncate=False)


def init(run: Run) -> None:
    """Create the warehouse tables, seeding them from the tables in the data directory."""
    run.warehouse.create_tables()
    run.warehouse.row_counts().show(truncate=False)


def daily_job(run: Run) -> None:
    """Load yesterday's reports, then rebuild and publish the snapshot."""
    print(
        *snapshots.run_daily(
            run.warehouse, run.reports, run.settings, run.args.rolling_days
        )
    )


def load_daily(run: Run) -> None:
    """Load reports for yesterday, or a rolling window of days, into the daily table."""
    print(
        loads.load_recent(
            run.warehouse, run.reports, run.settings, run.args.rolling_days
        )
    )


def load_all(run: Run) -> None:
    """Merge every landed report into the daily table."""
    print(loads.load_reports(run.warehouse, run.reports, run.settings))


def load_pages(run: Run) -> None:
    """Load complete paginated pulls into the daily table."""
    if run.args.page_files:
        pages_df = read_page_files(run.spark, run.args.page_files)
    else:
        pages_df = read_table(run.spark, run.args.data, "insight_pages")
    print(loads.load_pages(run.warehouse, pages_df, run.settings))


def catch_up(run: Run) -> None:
    """Load all landed rows and pages, then rebuild the snapshot and the grid."""
    pages_df = read_table(run.spark, run.args.data, "insight_pages")
    inventory.catch_up(run.warehouse, run.reports, pages_df, run.settings)
    run.warehouse.row_counts().show(truncate=False)


def backfill(run: Run) -> None:
    """Backfill a date range and print a summary of each window."""
    window_args = (run.args.window_days, run.args.windows_per_write)
    report_df = loads.backfill(
        run.warehouse, run.reports, run.days, run.settings, *window_args
    )
    _show_calendar_report(report_df.orderBy("window_start"))


def restate(run: Run) -> None:
    """Reload recent days and rebuild snapshot rows for the affected ads only."""
    print(snapshots.restate(run.warehouse, run.reports, run.settings, run.args.days))


def refresh(run: Run) -> None:
    """Rebuild ad-weeks in the lookback window, export them and upsert them into the snapshot."""
    print(snapshots.refresh(run.warehouse, run.settings))


def grid(run: Run) -> None:
    """Rewrite the cohort grid."""
    snapshots.publish_grid(run.warehouse, run.settings, run.args.by_campaign)


def show_dashboard(run: Run) -> None:
    """Print the conversion dashboard."""
    spending_days_df = dashboard.spending_days(
        run.warehouse.ad_daily.read(), run.settings
    )
    _show_calendar_report(dashboard.build_conversion_dashboard(spending_days_df))


def audit(run: Run) -> None:
    """Rebuild a period's ad-weeks directly from landed reports and export them as CSV."""
    extracts.audit_period(run.reports, run.days, run.output_path(), run.settings)


def build_frame(run: Run) -> None:
    """Export one audit input's ad-weeks as CSV, failing if it contains an invalid date."""
    audit_rows_df = read_table(run.spark, run.args.data, "audit_rows")
    extracts.export_frame_weeks(
        audit_rows_df, run.args.frame, run.output_path(), run.settings
    )


def table(run: Run) -> None:
    """Read a warehouse table by name and preview it, or write it as Parquet with --out."""
    run.deliver(run.warehouse.read(run.args.table))


def sql(run: Run) -> None:
    """Query the warehouse tables by name in Spark SQL."""
    run.warehouse.register_views()
    run.deliver(run.spark.sql(run.args.statement))


def page(run: Run) -> None:
    """Print one page of the filtered snapshot, one JSON record per line."""
    filters = run.read_filter
    page_df = fetch_page(
        run.warehouse.ad_weeks.read(filters.cohorts), filters, run.args.page_no
    )
    for row in page_df.collect():
        print(json.dumps(row.asDict(), default=str))


def export_weeks(run: Run) -> None:
    """Export the filtered snapshot as JSON records with a manifest."""
    filters = run.read_filter
    extracts.export_snapshot(
        run.warehouse.ad_weeks.read(filters.cohorts), filters, run.output_path()
    )


def export_days(run: Run) -> None:
    """Export the cohort build's daily input as CSV."""
    daily_df = run.warehouse.ad_daily.read(run.settings.scan_range)
    extracts.export_cohort_input(daily_df, run.output_path(), run.settings)


def export_launch_days(run: Run) -> None:
    """Export each ad's spending days since launch as CSV."""
    extracts.export_launch_days(
        run.warehouse.ad_daily.read(), run.output_path(), run.settings
    )


def stream(run: Run) -> None:
    """Run a streaming job until the landed files are loaded, or indefinitely with --every."""
    date_provider = None if run.args.run_date else _today
    job = STREAMS[run.args.job](
        run.warehouse, run.args.data, run.settings, date_provider
    )
    if run.args.every:
        job.start(run.args.every, run.args.files_per_batch).awaitTermination()
    else:
        job.drain(run.args.files_per_batch)


def superseded(run: Run) -> None:
    """List data directories no longer referenced by any table, for a retention job to remove."""
    for folder in run.warehouse.superseded_folders():
        print(folder)


def query(run: Run) -> None:
    """Run a named query and preview the result, or write it as Parquet with --out."""
    query_fn = named_queries()[run.args.name]
    takes_settings = "settings" in inspect.signature(query_fn).parameters
    query_kwargs = {"settings": run.settings} if takes_settings else {}
    run.deliver(query_fn(run.spark, run.args.data, **query_kwargs))


def list_queries(run: Run) -> None:
    """List the named queries."""
    for name, query_fn in named_queries().items():
        print(f"{name:30}{inspect.getdoc(query_fn).splitlines()[0]}")


def _decimal(text: str) -> Decimal:
    return Decimal(repr(float(text)))


_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

_OPTIONS: dict[str, dict] = {
    "--data": {"required": True, "help": "folder of the input tables"},
    "--run-date": {
        **_DATE_ARG_KWARGS,
        "help": "the day the run stands for (default: today in UTC)",
    },
    "--lookback-days": {"type": int, "default": Settings.lookback_days},
    "--all-history": {
        "action": "store_true",
        "help": "build cohorts without a lookback",
    },
    "--campaign-filter": {"default": Settings.campaign_filter},
    "--purchase-marker": {"default": Settings.purchase_marker},
    "--min-purchases": {"type": int, "default": Settings.min_purchases},
    "--min-roas": {"type": _decimal, "default": Settings.min_roas},
    "--warehouse": {"required": True, "help": "folder of the maintained tables"},
    "--period": {
        "choices": PERIODS,
        "default": "day",
        "help": "partition width of new tables",
    },
    "--rolling-days": {
        "type": int,
        "default": 1,
        "help": "days to load, ending yesterday",
    },
    "--days": {"type": int, "default": loads.ROLLING_DAYS, "help": "days to reload"},
    "--page-files": {
        "help": "read <folder>/<pull>/<page number>.json instead of insight_pages"
    },
    "--start": {**_DATE_ARG_KWARGS, "required": True},
    "--end": {**_DATE_ARG_KWARGS, "required": True},
    "--window-days": {"type": int, "default": loads.BACKFILL_WINDOW_DAYS},
    "--windows-per-write": {
        "type": int,
        "help": "publish in steps (default: all at once)",
    },
    "--by-campaign": {"action": "store_true"},
    "--out": {"help": "a folder that does not exist yet"},
    "--since": {"metavar": "YYYY-MM-DD", "help": "first cohort week"},
    "--until": {"metavar": "YYYY-MM-DD", "help": "last cohort week"},
    "--campaign": {"help": "pattern for the campaign name at launch"},
    "--ad": {"help": "pattern for the ad name at launch"},
    "--every": {"help": "keep running, with an interval such as '5 minutes'"},
    "--files-per-batch": {"type": int},
    "--frame": {
        "type": int,
        "required": True,
        "help": "the frame_id of an audit input",
    },
    "page_no": {"type": int, "help": "counts from 1"},
    "table": {},
    "statement": {},
    "job": {"choices": STREAMS},
    "name": {"choices": named_queries(), "metavar": "NAME", "help": "see list-queries"},
}

_RULE_OPTIONS = (
    "--data",
    "--run-date",
    "--lookback-days",
    "--all-history",
    "--campaign-filter",
    "--purchase-marker",
    "--min-purchases",
    "--min-roas",
)
_JOB_OPTIONS = (*_RULE_OPTIONS, "--warehouse", "--period")
_READ_OPTIONS = (*_JOB_OPTIONS, "--since", "--until", "--campaign", "--ad")

_COMMANDS: dict[Callable[[Run], None], Sequence[str]] = {
    init: _JOB_OPTIONS,
    daily_job: (*_JOB_OPTIONS, "--rolling-days"),
    load_daily: (*_JOB_OPTIONS, "--rolling-days"),
    load_all: _JOB_OPTIONS,
    load_pages: (*_JOB_OPTIONS, "--page-files"),
    catch_up: _JOB_OPTIONS,
    backfill: (
        *_JOB_OPTIONS,
        "--start",
        "--end",
        "--window-days",
        "--windows-per-write",
    ),
    restate: (*_JOB_OPTIONS, "--days"),
    refresh: _JOB_OPTIONS,
    grid: (*_JOB_OPTIONS, "--by-campaign"),
    show_dashboard: _JOB_OPTIONS,
    audit: (*_JOB_OPTIONS, "--start", "--end", "--out"),
    build_frame: (*_JOB_OPTIONS, "--frame", "--out"),
    table: ("table", *_JOB_OPTIONS, "--out"),
    sql: ("statement", *_JOB_OPTIONS, "--out"),
    page: ("page_no", *_READ_OPTIONS),
    export_weeks: (*_READ_OPTIONS, "--out"),
    export_days: (*_JOB_OPTIONS, "--out"),
    export_launch_days: (*_JOB_OPTIONS, "--out"),
    stream: ("job", *_JOB_OPTIONS, "--every", "--files-per-batch"),
    superseded: _JOB_OPTIONS,
    query: ("name", *_RULE_OPTIONS, "--out"),
    list_queries: (),
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="launchlens", description="Launch-cohort jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, allow_abbrev=False
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit status 1 if a job check or argument value validation fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("launchlens").setLevel(logging.INFO)
    try:
        args.action(Run(args))
    except ValueError as error:
        print(f"launchlens {args.command}: {error}", file=sys.stderr)
        return 1
    return 0
