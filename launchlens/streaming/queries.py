"""One-off runs of the streaming jobs.

Each function streams the files in `data_dir` into a scratch warehouse on the cluster's shared
storage and returns the job's output table once all available files are processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from launchlens.schemas import FACT_COLUMNS
from launchlens.settings import DEFAULTS, Settings
from launchlens.sources.warehouse import Warehouse
from launchlens.streaming.ingest import DailyStream, PageStream, SnapshotStream
from launchlens.streaming.launches import LaunchStream
from launchlens.streaming.monitor import LoadMonitorStream
from launchlens.streaming.restatements import RestatementStream
from launchlens.streaming.totals import CampaignTotalsStream


def stream_ad_daily(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally upsert incoming report rows into the stored daily table."""
    daily_df = DailyStream(
        Warehouse.scratch(spark, data_dir), data_dir, settings
    ).drain()
    return daily_df.select(*FACT_COLUMNS)


def stream_page_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a daily table from incoming response pages, including each row's source page ID."""
    daily_df = PageStream(Warehouse.scratch(spark), data_dir, settings).drain()
    return daily_df.selectExpr(*FACT_COLUMNS, "source_id AS page_id")


def stream_cohort_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Update ad-weeks and hit flags as reports and corrections arrive."""
    return SnapshotStream(
        Warehouse.scratch(spark, data_dir), data_dir, settings
    ).drain()


def stream_campaign_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain daily campaign totals without double-counting restated ad-days."""
    return CampaignTotalsStream(Warehouse.scratch(spark), data_dir, settings).drain()


def stream_load_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor ingestion volume, duplicate deliveries and missing keys in ten-minute windows."""
    return LoadMonitorStream(Warehouse.scratch(spark), data_dir, DEFAULTS).drain()


def stream_launches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect each ad's launch and update it when late or corrected reports arrive."""
    return LaunchStream(Warehouse.scratch(spark), data_dir, settings).drain()


def stream_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Track ad-days restated by the source and their metric deltas since the first report."""
    return RestatementStream(Warehouse.scratch(spark), data_dir, settings).drain()
