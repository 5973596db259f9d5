"""Jobs that load reports into the daily table."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from launchlens.functions.metrics import sums
from launchlens.functions.names import name_matches
from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators import pages, reports
from launchlens.operators.rows import build_date_spine, union_by_name
from launchlens.runtime import cached, stage
from launchlens.schemas import DAY_KEY
from launchlens.settings import DateRange, Settings
from launchlens.sources.files import Folder
from launchlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Conversions keep arriving for about this many days after the report day.
ROLLING_DAYS = 14
BACKFILL_WINDOW_DAYS = 30


@dataclass(frozen=True)
class LoadCounts:
    """Distinct row counts for a load, by outcome.

    Skipped rows are missing a key; rejected rows contain invalid values.
    `overflowed` counts the ad-days stored with a null because an amount was too large.
    """

    total: int
    sent: int
    skipped: int
    rejected: int
    overflowed: int = 0


def validate_and_stage(raw_reports: DataFrame) -> DataFrame:
    """Read and validate reports in one pass, staging valid and invalid rows in separate files."""
    return stage(reports.validate_reports(raw_reports), "reports", split_by=["reason"])


def validate_pages(
    warehouse: Warehouse, raw_pages: DataFrame, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Parse every page once, and quarantine the unreadable ones.

    Returns the page summaries and the validated reports that match the campaign filter.
    """
    campaign_predicate = name_matches("campaign_name", settings.campaign_filter)
    page_rows = validate_and_stage(
        pages.explode_pages(raw_pages).filter(
            f"page IS NOT NULL OR {campaign_predicate}"
        )
    )
    page_summaries = pages.summarize_pages(page_rows)
    warehouse.rejected_pages.insert_new(page_summaries.filter("reason IS NOT NULL"))
    return page_summaries, pages.select_report_lines(page_rows).filter(
        campaign_predicate
    )


def log_overflows(count: int) -> None:
    """Log a warning if spend or revenue overflowed for any ad-days."""
    if count:
        log.warning("%d ad-days have a spend or revenue too large to store", count)


def _count_outcomes(
    accepted: DataFrame, rejected: DataFrame, latest_facts: DataFrame
) -> LoadCounts:
    outcomes = union_by_name(
        accepted.select(*reports.SOURCE_COLUMNS)
        .distinct()
        .selectExpr("'sent' AS outcome"),
        rejected.selectExpr(f"{reports.OUTCOME_EXPR} AS outcome"),
        latest_facts.filter("overflowed").select("overflowed"),
    )
    counts = outcomes.selectExpr(
        "count(outcome) AS total",
        *(
            f"count_if(outcome = '{outcome}') AS {outcome}"
            for outcome in reports.OUTCOMES
        ),
        "count(overflowed) AS overflowed",
    )
    return LoadCounts(**counts.first().asDict())


def load_validated(
    warehouse: Warehouse,
    validated: DataFrame,
    settings: Settings,
    date_range: DateRange | None = None,
) -> LoadCounts:
    """Upsert the latest fact for each ad and day, and quarantine invalid reports.

    If `date_range` is given, only reports belonging to that range are loaded. Incoming facts always
    overwrite stored rows, even newer ones. The load counts are returned, logged and written to the
    warehouse's outputs.
    """
    (counts,) = load_batches(warehouse, [validated], settings, date_range)
    return counts


def load_batches(
    warehouse: Warehouse,
    batches: Sequence[DataFrame],
    settings: Settings,
    date_range: DateRange | None = None,
) -> list[LoadCounts]:
    """Load several batches like `load_validated`, with a single write to the daily table.

    Later batches take precedence over earlier ones.
    """
    fact_batches, batch_counts = [], []
    for batch in batches:
        accepted = reports.filter_accepted(batch, date_range)
        in_range = (
            batch
            if date_range is None
            else reports.filter_to_load_range(batch, date_range)
        )
        with cached(reports.rejected(in_range)) as rejected:
            warehouse.rejected_rows.insert_new(rejected)
            latest_facts = reports.build_latest_facts(accepted, settings)
            batch_counts.append(_count_outcomes(accepted, rejected, latest_facts))
        fact_batches.append(reports.cast_to_facts(accepted, settings))
    warehouse.ad_daily.upsert_in_turn(fact_batches, reports.FACT_VERSION_COLUMNS)
    for counts in batch_counts:
        log_overflows(counts.overflowed)
        Folder(warehouse.spark, warehouse.new_output_path("loads")).publish_text(
            "counts.json", json.dumps(asdict(counts))
        )
        log.info("Loaded %s", counts)
    return batch_counts


def load_reports(
    warehouse: Warehouse, raw_reports: DataFrame, settings: Settings
) -> LoadCounts:
    """Load all reports that match the campaign filter, scanning `raw_reports` once."""
    return load_validated(
        warehouse,
        validate_and_stage(reports.filter_campaigns(raw_reports, settings)),
        settings,
    )


def load_recent(
    warehouse: Warehouse,
    raw_reports: DataFrame,
    settings: Settings,
    rolling_days: int = 1,
) -> LoadCounts:
    """Load yesterday's reports, or the last `rolling_days` to pick up late-arriving conversions.

    The raw reports are scanned once, and only the partitions for those days are rewritten.
    """
    if rolling_days < 1:
        raise ValueError(f"rolling_days must be positive, got {rolling_days}")
    date_range = settings.past_days(rolling_days)
    validated = validate_and_stage(
        reports.filter_load_candidates(
            reports.filter_campaigns(raw_reports, settings), date_range
        )
    )
    return load_validated(warehouse, validated, settings, date_range)


def load_pages(
    warehouse: Warehouse, raw_pages: DataFrame, settings: Settings
) -> LoadCounts:
    """Load each pull's latest attempt if it is complete, and quarantine unreadable pages."""
    return load_validated(
        warehouse, validate_complete_pulls(warehouse, raw_pages, settings), settings
    )


def validate_complete_pulls(
    warehouse: Warehouse, raw_pages: DataFrame, settings: Settings
) -> DataFrame:
    """Run `validate_pages` and return the reports from each pull's latest attempt, if complete."""
    page_summaries, validated = validate_pages(warehouse, raw_pages, settings)
    # Join on page rather than pull to avoid skew from very large pulls.
    complete_page_ids = stage(
        pages.filter_complete_pulls(page_summaries).selectExpr("page_id AS source_id"),
        "whole-pages",
    )
    return validated.join(complete_page_ids, "source_id", "left_semi")


def backfill(
    warehouse: Warehouse,
    raw_reports: DataFrame,
    date_range: DateRange,
    settings: Settings,
    window_days: int = BACKFILL_WINDOW_DAYS,
    windows_per_write: int | None = None,
) -> DataFrame:
    """Backfill `date_range` and return load statistics for each window of `window_days`.

    Windows load in parallel and are committed together, all at once or `windows_per_write` at a
    time. An interruption therefore never leaves a partial window, and the window size does not
    affect the resulting table. An interrupted backfill can be rerun in full or resumed from the day
    after the last logged date. The raw reports are scanned once regardless of the number of writes.
    """
    if window_days < 1:
        raise ValueError(f"window_days must be positive, got {window_days}")
    before = warehouse.ad_daily.read(date_range)
    validated = validate_and_stage(
        reports.filter_load_candidates(
            reports.filter_campaigns(raw_reports, settings), date_range
        )
    )
    for batch_range in date_range.split(
        window_days * (windows_per_write or max(date_range.day_count, 1))
    ):
        load_validated(warehouse, validated, settings, batch_range)
        log.info("Backfilled up to %s", batch_range.last)
    fetched = reports.filter_by_date(validated, date_range)
    daily_stats = _compute_daily_stats(
        fetched, before, warehouse.ad_daily.read(date_range)
    )
    return _aggregate_by_window(daily_stats, date_range, window_days)


def _compute_daily_stats(
    fetched: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return counts and metrics with their `date_start`, to be summed for the backfill report."""
    ad_days = (
        fetched.selectExpr(
            *reports.SOURCE_COLUMNS,
            "ad_id",
            "try_cast(date_start AS DATE) AS date_start",
            "reason IS NULL AS accepted",
        )
        .groupBy(*DAY_KEY)
        .agg(
            *to_columns(
                f"count(DISTINCT {', '.join(reports.SOURCE_COLUMNS)}) AS fetched_rows",
                "bool_or(accepted) AS loaded",
            )
        )
        .join(before.selectExpr(*DAY_KEY, "true AS known"), list(DAY_KEY), "left")
    )
    return union_by_name(
        ad_days.selectExpr(
            "date_start",
            "fetched_rows",
            "int(loaded AND known IS NULL) AS inserted",
            "int(loaded AND known IS NOT NULL) AS replaced",
        ),
        after.selectExpr(
            "date_start", "1 AS stored_rows", "spend", "purchases", "revenue"
        ),
    )


def window_bounds(date_expr: str, date_range: DateRange, window_days: int) -> list[str]:
    """Build `window_start` and `window_end` expressions for the window containing `date_expr`.

    The last window is clipped to the end of `date_range`.
    """
    length = literal(window_days)
    start = f"date_sub({date_expr}, datediff({date_expr}, {literal(date_range.first)}) % {length})"
    end = f"least(date_add({start}, {length} - 1), {literal(date_range.last)})"
    return [f"{start} AS window_start", f"{end} AS window_end"]


def _aggregate_by_window(
    daily_stats: DataFrame, date_range: DateRange, window_days: int
) -> DataFrame:
    padded_stats = union_by_name(
        build_date_spine(daily_stats.sparkSession, date_range), daily_stats
    )
    return padded_stats.groupBy(
        *to_columns(*window_bounds("date_start", date_range, window_days))
    ).agg(
        *to_columns(
            *sums("fetched_rows", "inserted", "replaced", "stored_rows"),
            "double(coalesce(sum(spend), 0)) AS stored_spend",
            "coalesce(sum(purchases), 0) AS stored_purchases",
            "double(coalesce(sum(revenue), 0)) AS stored_revenue",
        )
    )
