"""Streaming job that tracks ad-days restated by the source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.metrics import METRICS
from launchlens.functions.sqltext import any_column_differs, to_columns
from launchlens.operators import reports
from launchlens.runtime import cached
from launchlens.schemas import DAY_KEY, DOUBLE, TIMESTAMP, LONG, select_fields
from launchlens.sources.tables import Table, TableSpec
from launchlens.sources.warehouse import AD_DAILY
from launchlens.streaming.base import StreamJob, recompute_aggregates

REPORTED_FIGURES = TableSpec(
    name="reported_figures",
    schema=select_fields(
        AD_DAILY.schema, (*DAY_KEY, *METRICS, *reports.FACT_VERSION_COLUMNS)
    ),
    key=reports.SOURCE_COLUMNS,
    day="date_start",
)

RESTATEMENTS = TableSpec(
    name="restatements",
    schema=select_fields(
        AD_DAILY.schema,
        DAY_KEY,
        report_count=LONG,
        first_loaded_at=TIMESTAMP,
        last_loaded_at=TIMESTAMP,
        spend_delta=DOUBLE,
        purchases_delta=LONG,
        revenue_delta=DOUBLE,
    ),
    key=DAY_KEY,
    day="date_start",
)


def revised_days(facts: DataFrame) -> DataFrame:
    """Compute first-to-latest metric deltas for each restated ad-day from deduplicated facts."""
    metrics_sql = ", ".join(f"coalesce({name}, 0) AS {name}" for name in METRICS)
    report_expr = f"struct({', '.join(reports.FACT_VERSION_COLUMNS)}, {metrics_sql})"
    return (
        facts.groupBy(*DAY_KEY)
        .agg(
            *to_columns(
                "count(*) AS report_count",
                f"min({report_expr}) AS old",
                f"max({report_expr}) AS new",
            )
        )
        .filter(any_column_differs("old", "new", METRICS))
        .selectExpr(
            *DAY_KEY,
            "report_count",
            "old.updated_at AS first_loaded_at",
            "new.updated_at AS last_loaded_at",
            *(f"new.{name} - old.{name} AS {name}_delta" for name in METRICS),
        )
    )


class RestatementStream(StreamJob):
    """Maintain a table of ad-days whose metrics differ from their first report, for all campaigns."""

    name = "restatements"

    @property
    def output(self) -> Table:
        return self.warehouse.table(RESTATEMENTS)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        facts_df = reports.to_facts(
            reports.raw_insights_to_reports(raw_df), self.settings
        )
        return facts_df.select(*REPORTED_FIGURES.schema.names)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(REPORTED_FIGURES)
        with cached(batch_df.distinct()) as facts_df:
            state_table.insert_new(facts_df)
            recompute_aggregates(
                self.output, state_table, facts_df.select("date_start"), revised_days
            )
