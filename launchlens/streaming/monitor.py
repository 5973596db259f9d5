"""Streaming job that monitors ingestion volume, duplicate deliveries and missing keys."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from launchlens.functions.dates import to_utc_date
from launchlens.functions.sqltext import to_columns
from launchlens.operators.reports import IS_MISSING_KEY
from launchlens.runtime import cached
from launchlens.schemas import BOOLEAN, TIMESTAMP, LONG, STRING, schema_of
from launchlens.sources.inputs import read_table
from launchlens.sources.tables import Table, TableSpec
from launchlens.streaming.base import StreamJob, recompute_aggregates

_WINDOW_MICROS = 10 * 60 * 1_000_000
_WINDOW_START = f"timestamp_micros(unix_micros(loaded_at) - pmod(unix_micros(loaded_at), {_WINDOW_MICROS}))"

# Including batch_id in the key distinguishes a redelivered row from a replayed micro-batch.
DELIVERIES = TableSpec(
    name="deliveries",
    schema=schema_of(
        row_id=LONG,
        batch_id=LONG,
        load_id=LONG,
        loaded_at=TIMESTAMP,
        window_start=TIMESTAMP,
        skipped=BOOLEAN,
        copies=LONG,
    ),
    key=("row_id", "batch_id"),
    day=to_utc_date("window_start"),
)

LOAD_MONITOR = TableSpec(
    name="load_monitor",
    schema=schema_of(
        window_start=TIMESTAMP,
        job_kind=STRING,
        total_rows=LONG,
        repeated_rows=LONG,
        skipped=LONG,
        last_loaded_at=TIMESTAMP,
    ),
    key=("window_start", "job_kind"),
    day=to_utc_date("window_start"),
)


def window_volumes(deliveries: DataFrame, load_runs: DataFrame) -> DataFrame:
    """Count distinct rows, duplicates and rows with missing keys per window and job kind."""
    deduplicated_df = deliveries.groupBy(
        "row_id", "load_id", "loaded_at", "window_start", "skipped"
    ).agg(*to_columns("sum(copies) AS copies"))
    load_counts_df = deduplicated_df.groupBy("window_start", "load_id").agg(
        *to_columns(
            "count(*) AS total_rows",
            "sum(copies - 1) AS repeated_rows",
            "count_if(skipped) AS skipped",
            "max(loaded_at) AS last_loaded_at",
        )
    )
    return (
        load_counts_df.join(load_runs, "load_id", "left")
        .groupBy(
            *to_columns("window_start", "coalesce(job_kind, 'unknown') AS job_kind")
        )
        .agg(
            *to_columns(
                *(
                    f"sum({name}) AS {name}"
                    for name in ("total_rows", "repeated_rows", "skipped")
                ),
                "max(last_loaded_at) AS last_loaded_at",
            )
        )
    )


class LoadMonitorStream(StreamJob):
    """Maintain ingestion counts per job kind over ten-minute tumbling windows of `loaded_at`."""

    name = "load-monitor"

    @property
    def output(self) -> Table:
        return self.warehouse.table(LOAD_MONITOR)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.selectExpr(
            "row_id",
            "load_id",
            "loaded_at",
            f"{_WINDOW_START} AS window_start",
            f"{IS_MISSING_KEY} AS skipped",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        state_table = self.warehouse.table(DELIVERIES)
        load_runs = read_table(self.spark, self.data_dir, "load_runs")
        counts_df = batch_df.groupBy(*batch_df.columns).agg(
            *to_columns("count(*) AS copies", f"bigint({batch_id}) AS batch_id")
        )
        with cached(counts_df) as deliveries:
            state_table.insert_new(deliveries)
            aggregate = partial(window_volumes, load_runs=load_runs)
            recompute_aggregates(
                self.output, state_table, deliveries.select("window_start"), aggregate
            )
