"""Base class and shared helpers for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from launchlens.operators.reports import FACT_VERSION_COLUMNS, get_latest_facts
from launchlens.runtime import cached
from launchlens.schemas import DAY_KEY
from launchlens.settings import Settings
from launchlens.sources.inputs import stream_table
from launchlens.sources.tables import Table
from launchlens.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that stream one input table from `data_dir` into warehouse tables.

    If given, `today` refreshes the run date for each micro-batch, so the stream can run for days.
    """

    name: str
    source = "raw_insights"

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        settings: Settings,
        today: Callable[[], date] | None = None,
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.settings = settings
        self._today = today

    @property
    @abstractmethod
    def output(self) -> Table:
        """The output table read by downstream consumers."""

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply row-level transformations. Filter pushdown and column pruning only work here."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with a micro-batch of prepared rows. Must be idempotent."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint.

        If `every` is a trigger interval such as "5 minutes", the stream keeps polling for new
        files. Otherwise it processes the files currently available and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(
                stream_table(self.spark, self.data_dir, self.source, files_per_batch)
            )
            .writeStream.foreachBatch(self._apply_today)
            .option("checkpointLocation", self.warehouse.checkpoint_path(self.name))
            .trigger(**trigger)
            .start()
        )

    def _apply_today(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._today is not None:
            self.settings = replace(self.settings, run_date=self._today())
        self.apply(batch_df, batch_id)

    def drain(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files and return the contents of the output table."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        self.output.create_if_absent()
        return self.output.read()


def upsert_newer(table: Table, facts_df: DataFrame) -> None:
    """Upsert the latest fact per ad-day, unless the same or a newer version is already stored.

    Seed rows have no source report (`source_id` is null), so incoming facts always overwrite them.
    """
    if not table.exists():
        table.upsert_in_turn([facts_df], FACT_VERSION_COLUMNS)
        return
    latest_df = get_latest_facts(facts_df)
    version_expr = f"struct({', '.join(FACT_VERSION_COLUMNS)})"
    with cached(latest_df), cached(
        latest_df.select("date_start").distinct()
    ) as dates_df:
        stored_df = table.read_matching(dates_df).filter("source_id IS NOT NULL")
        stored_versions_df = stored_df.selectExpr(*DAY_KEY, f"{version_expr} AS held")
        joined_df = latest_df.join(stored_versions_df, list(DAY_KEY), "left")
        table.upsert(
            joined_df.filter(f"held IS NULL OR {version_expr} > held").drop("held")
        )


def recompute_aggregates(
    output: Table,
    state: Table,
    affected_df: DataFrame,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Re-aggregate `state` for the dates or windows in `affected_df` and replace them in `output`."""
    with cached(affected_df.distinct()) as keys_df:
        output.replace_matching(keys_df, aggregate(state.read_matching(keys_df)))
