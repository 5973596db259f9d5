"""Streaming jobs that maintain the daily table and the ad-week snapshot derived from it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns
from launchlens.operators import cohorts, reports
from launchlens.plans import loads
from launchlens.plans.snapshots import rebuild_ads
from launchlens.runtime import cached
from launchlens.settings import WINDOW_DAYS, DateRange
from launchlens.sources.tables import Table
from launchlens.sources.warehouse import AD_WEEKS
from launchlens.streaming.base import StreamJob, upsert_newer


class DailyStream(StreamJob):
    """Upsert incoming report rows into the daily table and quarantine invalid rows."""

    name = "daily"

    @property
    def output(self) -> Table:
        return self.warehouse.ad_daily

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return reports.filter_campaigns(raw_df, self.settings)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._load(loads.validate_and_stage(reports.raw_insights_to_reports(batch_df)))

    def _load(self, validated_df: DataFrame) -> None:
        self.warehouse.rejected_rows.insert_new(reports.rejected(validated_df))
        accepted_df = reports.filter_accepted(validated_df)
        self._store(reports.cast_to_facts(accepted_df, self.settings))
        latest_df = reports.build_latest_facts(accepted_df, self.settings)
        loads.log_overflows(latest_df.filter("overflowed").count())

    def _store(self, facts_df: DataFrame) -> None:
        upsert_newer(self.warehouse.ad_daily, facts_df)


class PageStream(DailyStream):
    """Upsert rows from response pages as they arrive, without waiting for the fetch to finish."""

    name = "pages"
    source = "insight_pages"

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        _, validated_df = loads.validate_pages(self.warehouse, batch_df, self.settings)
        self._load(validated_df)


class SnapshotStream(DailyStream):
    """Maintain the daily table and rebuild the ad-weeks of affected ads after each micro-batch.

    Launch dates depend on the start of the lookback window, so each run date has its own live
    snapshot. The first micro-batch of that date seeds it with a full build from the daily table.
    """

    name = "snapshot"

    @property
    def output(self) -> Table:
        spec = replace(AD_WEEKS, name=f"live_ad_weeks_{self.settings.run_date:%Y%m%d}")
        return self.warehouse.table(spec, seed=self._full_build)

    def _store(self, facts_df: DataFrame) -> None:
        super()._store(facts_df)
        if not self.output.exists():
            self.output.create_if_absent()
            return
        with cached(self._affected_ads(facts_df)) as ads_df:
            (start_date,) = ads_df.selectExpr("min(needed_from)").first()
            if start_date is not None:
                daily_df = self.warehouse.ad_daily.read(
                    DateRange(start_date, self.settings.run_date)
                )
                rebuild_ads(
                    self.output,
                    daily_df,
                    ads_df,
                    self.settings,
                    ads_df.select("cohort_week"),
                )

    def _full_build(self) -> DataFrame:
        daily_df = self.warehouse.ad_daily.read(self.settings.scan_range)
        return cohorts.ad_weeks(daily_df, self.settings)

    def _affected_ads(self, facts_df: DataFrame) -> DataFrame:
        """Return the ads the batch may affect, with their cohort week and earliest date to read.

        Reports dated after an ad's last tracked week have no effect, and a new launch date cannot
        precede both the old one and the earliest reported date. A batch of recent reports
        therefore scans about five weeks of the daily table instead of the full lookback window.
        """
        in_range_df = facts_df.filter(self.settings.scan_range.covers("date_start"))
        first_dates_df = in_range_df.groupBy("ad_id").agg(
            *to_columns("min(date_start) AS first_day")
        )
        ad_cohorts_df = (
            self.output.read().filter("week_offset = 1").select("ad_id", "cohort_week")
        )
        return (
            first_dates_df.join(ad_cohorts_df, "ad_id", "left")
            .filter(
                f"cohort_week IS NULL OR first_day < date_add(cohort_week, 6 + {WINDOW_DAYS})"
            )
            .selectExpr(
                "ad_id", "cohort_week", "least(first_day, cohort_week) AS needed_from"
            )
        )
