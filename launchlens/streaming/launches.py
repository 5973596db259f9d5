"""Streaming job that detects ad launches and updates them when corrections arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.dates import cohort_week_start
from launchlens.functions.sqltext import to_columns
from launchlens.operators import reports
from launchlens.operators.rows import top_n_per_key
from launchlens.runtime import cached
from launchlens.schemas import (
    DATE,
    DAY_KEY,
    DOUBLE,
    LONG,
    STRING,
    select_fields,
    schema_of,
)
from launchlens.settings import DateRange
from launchlens.sources.tables import Table, TableSpec
from launchlens.sources.warehouse import AD_DAILY
from launchlens.streaming.base import StreamJob, upsert_newer

REPORTED_SPEND = TableSpec(
    name="reported_spend",
    schema=select_fields(
        AD_DAILY.schema,
        (*DAY_KEY, "ad_name", "campaign_id", "spend", *reports.FACT_VERSION_COLUMNS),
    ),
    key=DAY_KEY,
    day="date_start",
)

LAUNCHES = TableSpec(
    name="launches",
    schema=schema_of(
        ad_id=STRING,
        first_spend_date=DATE,
        cohort_week=DATE,
        ad_name_at_launch=STRING,
        campaign_id=STRING,
        launch_spend=DOUBLE,
    ),
    key=("cohort_week", "ad_id"),
    day="cohort_week",
)

LAUNCH_EVENTS = TableSpec(
    name="launch_events",
    schema=schema_of(
        batch_id=LONG, ad_id=STRING, event=STRING, old_launch=DATE, new_launch=DATE
    ),
    key=("batch_id", "ad_id"),
    day=cohort_week_start("coalesce(new_launch, old_launch)"),
)


def get_first_spend_days(ad_days: DataFrame) -> DataFrame:
    """Return each ad's earliest day with positive spend, in the launches table schema."""
    return top_n_per_key(
        ad_days.filter("spend > 0"), ["ad_id"], "date_start", 1
    ).selectExpr(
        "ad_id",
        "date_start AS first_spend_date",
        f"{cohort_week_start('date_start')} AS cohort_week",
        "ad_name AS ad_name_at_launch",
        "campaign_id",
        "double(spend) AS launch_spend",
    )


def launch_events(
    ads_df: DataFrame, launches_df: DataFrame, batch_id: int
) -> DataFrame:
    """Build 'new', 'moved' and 'withdrawn' events by comparing launches to `ads_df.old_launch`."""
    current_df = launches_df.selectExpr("ad_id", "first_spend_date AS new_launch")
    return (
        ads_df.join(current_df, "ad_id", "left")
        .filter("NOT old_launch <=> new_launch")
        .selectExpr(
            "*",
            f"bigint({batch_id}) AS batch_id",
            """CASE WHEN old_launch IS NULL THEN 'new'
                    WHEN new_launch IS NULL THEN 'withdrawn' ELSE 'moved' END AS event""",
        )
    )


class LaunchStream(StreamJob):
    """Maintain each ad's current launch and a log of launch changes per micro-batch."""

    name = "launches"

    @property
    def output(self) -> Table:
        return self.warehouse.table(LAUNCHES)

    @property
    def events(self) -> Table:
        return self.warehouse.table(LAUNCH_EVENTS)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        facts_df = reports.build_campaign_facts(
            reports.raw_insights_to_reports(raw_df), self.settings
        )
        return facts_df.select(*REPORTED_SPEND.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(REPORTED_SPEND)
        with cached(reports.get_latest_facts(batch_df)) as facts_df:
            upsert_newer(state_table, facts_df)
            with cached(self._affected_ads(facts_df)) as ads_df:
                (start_date,) = ads_df.selectExpr("min(first_day)").first()
                if start_date is not None:
                    self._revise(
                        ads_df, state_table.read(DateRange(first=start_date)), batch_id
                    )

    def _affected_ads(self, facts_df: DataFrame) -> DataFrame:
        """Return the batch's ads that have no launch, or a report dated on or before their launch.

        These ads have no spend before their earliest date in the batch, so older dates are skipped.
        """
        first_dates_df = facts_df.groupBy("ad_id").agg(
            *to_columns("min(date_start) AS first_day")
        )
        stored_launches_df = self.output.read().selectExpr(
            "ad_id", "first_spend_date AS old_launch"
        )
        return first_dates_df.join(stored_launches_df, "ad_id", "left").filter(
            "old_launch IS NULL OR first_day <= old_launch"
        )

    def _revise(self, ads_df: DataFrame, ad_days: DataFrame, batch_id: int) -> None:
        ad_ids_df = ads_df.select("ad_id")
        with cached(
            get_first_spend_days(ad_days.join(ad_ids_df, "ad_id", "left_semi"))
        ) as launches_df:
            # Write events first: once launches are overwritten, a replay would detect no changes.
            self.events.insert_new(launch_events(ads_df, launches_df, batch_id))
            old_cohorts_df = ads_df.selectExpr(
                f"{cohort_week_start('old_launch')} AS cohort_week"
            )
            self.output.replace_matching(ad_ids_df, launches_df, old_cohorts_df)
