"""Jobs that build cohorts from the daily table and publish them."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from launchlens.operators import cohorts, grid, reports
from launchlens.plans.loads import ROLLING_DAYS, LoadCounts, load_recent
from launchlens.runtime import cached
from launchlens.schemas import HISTORY_ORDER
from launchlens.settings import WEEK_COUNT, Settings
from launchlens.sources.exports import write_csv
from launchlens.sources.tables import Table
from launchlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class DataQualityError(ValueError):
    """Raised before publishing when a job's input or output fails a data quality check."""


@dataclass(frozen=True)
class RefreshResult:
    """The ad-week row count and CSV export directory of a snapshot refresh."""

    built_rows: int
    csv_path: str


def validate_and_count_weeks(weeks: DataFrame) -> int:
    """Return the ad-week count, raising `DataQualityError` if any `week_offset` is out of range."""
    total_count, invalid_count = weeks.selectExpr(
        "count(*)", f"count_if(week_offset NOT BETWEEN 1 AND {WEEK_COUNT})"
    ).first()
    if invalid_count:
        raise DataQualityError(
            f"{invalid_count} of {total_count} ad-weeks lie outside weeks 1 to {WEEK_COUNT}"
        )
    return total_count


def refresh(warehouse: Warehouse, settings: Settings) -> RefreshResult:
    """Rebuild, validate and export the lookback's ad-weeks, then upsert them into the snapshot.

    Existing rows that were not rebuilt are retained. Use `rebuild_ads` to also delete the stale
    rows of ads whose launch date changed.
    """
    scan_range = settings.scan_range
    daily = cohorts.filter_cohort_input(warehouse.ad_daily.read(scan_range), settings)
    if daily.isEmpty():
        raise DataQualityError(
            f"No daily rows of the chosen campaigns from {scan_range.first} to {scan_range.last}"
        )
    with cached(cohorts.to_snapshot(cohorts.build_ad_weeks(daily, settings))) as weeks:
        result = RefreshResult(
            validate_and_count_weeks(weeks), warehouse.new_output_path("ad_weeks")
        )
        write_csv(weeks, result.csv_path, HISTORY_ORDER)
        warehouse.ad_weeks.upsert(weeks)
    log.info("Published %s", result)
    return result


def run_daily(
    warehouse: Warehouse,
    raw_reports: DataFrame,
    settings: Settings,
    rolling_days: int = 1,
) -> tuple[LoadCounts, RefreshResult]:
    """Run the scheduled daily job: load the latest reports, then refresh the snapshot."""
    counts = load_recent(warehouse, raw_reports, settings, rolling_days)
    return counts, refresh(warehouse, settings)


def rebuild_ads(
    snapshot: Table,
    daily: DataFrame,
    ads: DataFrame,
    settings: Settings,
    old_cohorts: DataFrame | None = None,
) -> None:
    """Replace all snapshot rows for the `ad_id`s in `ads`, across all cohorts.

    Rows of ads that no longer have a launch in `daily` are deleted. If the `cohort_week`s of the
    existing rows are known, pass them as `old_cohorts` to avoid a scan of the snapshot.
    """
    with cached(ads.select("ad_id").distinct()) as ad_ids:
        weeks = cohorts.ad_weeks(daily.join(ad_ids, "ad_id", "left_semi"), settings)
        snapshot.replace_matching(ad_ids, cohorts.to_snapshot(weeks), old_cohorts)


def restate(
    warehouse: Warehouse,
    raw_reports: DataFrame,
    settings: Settings,
    rolling_days: int = ROLLING_DAYS,
) -> LoadCounts:
    """Reload the rolling window, then rebuild the snapshot rows of the reloaded ads."""
    counts = load_recent(warehouse, raw_reports, settings, rolling_days)
    reloaded_facts = reports.build_campaign_facts(
        raw_reports, settings, settings.past_days(rolling_days)
    )
    daily = warehouse.ad_daily.read(settings.scan_range)
    rebuild_ads(warehouse.ad_weeks, daily, reloaded_facts, settings)
    return counts


def publish_grid(
    warehouse: Warehouse, settings: Settings, by_campaign: bool = False
) -> None:
    """Rebuild the cohort grid, check that hit rates never decrease, and overwrite the table."""
    weeks = cohorts.ad_weeks(warehouse.ad_daily.read(settings.scan_range), settings)
    with cached(
        grid.build_hit_grid(cohorts.aggregate_ad_outcomes(weeks), by_campaign)
    ) as hit_grid:
        if decreasing_count := grid.find_decreasing_cells(hit_grid).count():
            raise DataQualityError(
                f"The hit percentage falls in {decreasing_count} cells of the grid"
            )
        warehouse.cohort_grid.overwrite(hit_grid)
