"""Warehouse tables maintained by the jobs under a single root directory."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from launchlens import schemas
from launchlens.functions.dates import to_utc_date
from launchlens.operators.rows import null_non_finite, union_by_name
from launchlens.runtime import new_scratch_path
from launchlens.schemas import DATE, DOUBLE, INT, LONG, STRING, select_fields, schema_of
from launchlens.sources.files import Folder
from launchlens.sources.inputs import has_table, read_table
from launchlens.sources.tables import TableState, Table, TableSpec, superseded_folders

# `updated_at` is the report's fetch time, which makes reloads idempotent.
# The two source columns identify the originating report row; they are null for seed rows.
AD_DAILY = TableSpec(
    name="ad_daily",
    schema=select_fields(
        schemas.AD_DAILY, schemas.AD_DAILY.names, source_id=LONG, source_position=INT
    ),
    key=schemas.DAY_KEY,
    day="date_start",
    defaults={
        **dict.fromkeys((*schemas.REPORT_METRICS, "purchases", "revenue"), "0"),
        "updated_at": "current_timestamp()",
    },
)

AD_WEEKS = TableSpec(
    "ad_week_snapshots", schemas.AD_WEEKS, schemas.WEEK_KEY, day="cohort_week"
)

COHORT_GRID = TableSpec(
    name="cohort_grid",
    schema=schema_of(
        cohort_week=DATE,
        week_offset=INT,
        hit_pct=DOUBLE,
        total_ads=INT,
        campaign_id=STRING,
        campaign_name=STRING,
    ),
    key=("cohort_week", "week_offset", "campaign_id", "campaign_name"),
    day="cohort_week",
)

REJECTED_ROWS = TableSpec(
    name="rejected_rows",
    schema=select_fields(
        schemas.RAW_INSIGHTS,
        ("load_id", "loaded_at", *schemas.REPORT_FIELDS),
        raw_actions=STRING,
        raw_action_values=STRING,
        source_kind=STRING,
        source_id=LONG,
        source_position=INT,
        reason=STRING,
        bad_value=STRING,
    ),
    key=("source_kind", "source_id", "source_position"),
    day=to_utc_date("loaded_at"),
)

REJECTED_PAGES = TableSpec(
    name="rejected_pages",
    schema=select_fields(
        schemas.INSIGHT_PAGES, schemas.INSIGHT_PAGES.names, reason=STRING
    ),
    key=("page_id",),
    day=to_utc_date("fetched_at"),
)


class Warehouse:
    """Tables, exports, models and streaming checkpoints under `root`.

    Args:
        spark: Spark session.
        root: Directory accessible to all executors.
        seed_dir: Directory of input tables. The daily and snapshot tables are seeded from its
            `ad_daily` and `ad_week_snapshots`; without those they start empty.
        period: Partition granularity of new tables. With "day", loading one day rewrites one day.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed_dir: str | None = None,
        period: str = "day",
    ) -> None:
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.seed_dir = seed_dir
        self.period = period

    @classmethod
    def scratch(cls, spark: SparkSession, seed_dir: str | None = None) -> Warehouse:
        """Create a scratch warehouse in the cluster's shared directory for a trial run of a job.

        Its tables are written once and read in full, so finer partitioning would only add files.
        """
        return cls(
            spark, new_scratch_path(spark, "warehouse"), seed_dir, period="month"
        )

    def table(
        self, spec: TableSpec, seed: Callable[[], DataFrame] | None = None
    ) -> Table:
        return Table(self.spark, f"{self.root}/{spec.name}", spec, self.period, seed)

    @property
    def ad_daily(self) -> Table:
        """The daily fact table: one row per ad and report date."""
        return self.table(AD_DAILY, self._seed(AD_DAILY))

    @property
    def ad_weeks(self) -> Table:
        """The snapshot table: one row per cohort, week and ad, with no NaN or infinite values."""
        return self.table(AD_WEEKS, self._seed(AD_WEEKS, null_non_finite))

    @property
    def cohort_grid(self) -> Table:
        """The small summary table of hit percentages displayed by the front end."""
        return self.table(COHORT_GRID)

    @property
    def rejected_rows(self) -> Table:
        """Quarantined report rows, stored in full with their rejection reasons."""
        return self.table(REJECTED_ROWS)

    @property
    def rejected_pages(self) -> Table:
        """Quarantined response pages, stored in full with their rejection reasons."""
        return self.table(REJECTED_PAGES)

    def standard_tables(self) -> list[Table]:
        """Return the tables maintained by the batch jobs."""
        return [
            self.ad_daily,
            self.ad_weeks,
            self.cohort_grid,
            self.rejected_rows,
            self.rejected_pages,
        ]

    def table_names(self) -> list[str]:
        """List the standard tables, then any other non-empty tables, such as streaming sinks."""
        standard_names = [table.spec.name for table in self.standard_tables()]
        other_names = set(Folder(self.spark, self.root).names("*")) - set(
            standard_names
        )
        return standard_names + [
            name for name in sorted(other_names) if self._current_folders(name)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current version of table `name`; raise `ValueError` if it does not exist."""
        for table in self.standard_tables():
            if table.spec.name == name:
                return table.read()
        if name not in (known_names := self.table_names()):
            raise ValueError(
                f"There is no table {name!r}; choose from {', '.join(known_names)}"
            )
        return self.spark.read.parquet(*self._current_folders(name))

    def register_views(self) -> None:
        """Register each table's current version as a temp view of the same name for `spark.sql`."""
        for name in self.table_names():
            self.read(name).createOrReplaceTempView(name)

    def create_tables(self) -> None:
        """Create any standard tables that do not exist yet."""
        for table in self.standard_tables():
            table.create_if_absent()

    def row_counts(self) -> DataFrame:
        """Return the row count of each standard table."""
        count_dfs = [
            table.read().selectExpr(
                f"'{table.spec.name}' AS table_name", "count(*) AS row_count"
            )
            for table in self.standard_tables()
        ]
        return union_by_name(*count_dfs)

    def new_output_path(self, name: str) -> str:
        """Return a unique export path for a run; paths with the same `name` sort by time."""
        timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
        return f"{self.root}/outputs/{name}/{timestamp}-{uuid.uuid4().hex[:8]}"

    def checkpoint_path(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, which must be kept with its target tables."""
        return f"{self.root}/checkpoints/{stream_name}"

    def superseded_folders(self) -> list[str]:
        """List unreferenced data directories across all tables. Call only when no job is running."""
        names = Folder(self.spark, self.root).names("*")
        table_folders = [Folder(self.spark, f"{self.root}/{name}") for name in names]
        return [path for folder in table_folders for path in superseded_folders(folder)]

    def _current_folders(self, name: str) -> list[str]:
        folder = Folder(self.spark, f"{self.root}/{name}")
        state = TableState.newest(folder)
        return state.paths(folder) if state else []

    def _seed(
        self, spec: TableSpec, clean: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> Callable[[], DataFrame] | None:
        if self.seed_dir is None or not has_table(self.spark, self.seed_dir, spec.name):
            return None
        return lambda: clean(read_table(self.spark, self.seed_dir, spec.name))
