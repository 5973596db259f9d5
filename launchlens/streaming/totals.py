"""Streaming job that maintains daily campaign totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.metrics import METRICS, roas, sums
from launchlens.functions.sqltext import to_columns
from launchlens.operators import reports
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
from launchlens.sources.tables import Table, TableSpec
from launchlens.sources.warehouse import AD_DAILY
from launchlens.streaming.base import StreamJob, recompute_aggregates, upsert_newer

CONTRIBUTIONS = TableSpec(
    name="campaign_contributions",
    schema=select_fields(
        AD_DAILY.schema,
        (*DAY_KEY, "campaign_id", *METRICS, *reports.FACT_VERSION_COLUMNS),
    ),
    key=DAY_KEY,
    day="date_start",
)

CAMPAIGN_TOTALS = TableSpec(
    name="campaign_totals",
    schema=schema_of(
        campaign_id=STRING,
        date_start=DATE,
        ad_count=LONG,
        spend=DOUBLE,
        purchases=LONG,
        revenue=DOUBLE,
        roas=DOUBLE,
    ),
    key=("campaign_id", "date_start"),
    day="date_start",
)


def campaign_days(ad_days: DataFrame) -> DataFrame:
    """Compute the ad count, exact metric sums and ROAS per campaign and day."""
    return (
        ad_days.groupBy(*CAMPAIGN_TOTALS.key)
        .agg(*to_columns("count(*) AS ad_count", *sums(*METRICS)))
        .selectExpr("*", f"{roas()} AS roas")
    )


class CampaignTotalsStream(StreamJob):
    """Maintain daily campaign totals using only the latest version of each ad-day.

    Each date in a micro-batch is re-aggregated from the latest facts, so an ad-day reassigned to
    another campaign is removed from its previous campaign's totals.
    """

    name = "campaign-totals"

    @property
    def output(self) -> Table:
        return self.warehouse.table(CAMPAIGN_TOTALS)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        facts_df = reports.build_campaign_facts(
            reports.raw_insights_to_reports(raw_df), self.settings
        )
        return facts_df.select(*CONTRIBUTIONS.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(CONTRIBUTIONS)
        with cached(reports.get_latest_facts(batch_df)) as facts_df:
            upsert_newer(state_table, facts_df)
            recompute_aggregates(
                self.output, state_table, facts_df.select("date_start"), campaign_days
            )
