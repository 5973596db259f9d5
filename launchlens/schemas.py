"""Input table schemas and column lists shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 6)


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


def select_fields(
    schema: StructType, names: Iterable[str], **extra: DataType
) -> StructType:
    """Build a schema from the named fields of `schema`, followed by the `extra` fields."""
    return schema_of(**{name: schema[name].dataType for name in names}, **extra)


DIMENSIONS = ("ad_name", "adset_id", "adset_name", "campaign_id", "campaign_name")
REPORT_DATES = ("date_start", "date_stop")
REPORT_METRICS = ("impressions", "reach", "spend", "ctr")
REPORT_FIELDS = (*REPORT_DATES, "ad_id", *DIMENSIONS, *REPORT_METRICS)
ACTION_FIELDS = ("actions", "action_values")

DAY_KEY = ("ad_id", "date_start")
FACT_COLUMNS = (*DAY_KEY, *DIMENSIONS, *REPORT_METRICS, "purchases", "revenue")
COHORT_INPUT_COLUMNS = (
    "ad_id",
    *DIMENSIONS,
    "date_start",
    "impressions",
    "spend",
    "purchases",
    "revenue",
)
DATE_ORDER = ("date_start", "ad_id")

# The snapshot key doubles as its serving sort order; exports keep each ad's weeks together.
WEEK_KEY = ("cohort_week", "week_offset", "ad_id")
HISTORY_ORDER = ("cohort_week", "ad_id", "week_offset")

# Maps each daily dimension to the column that holds its value as of the launch date.
LAUNCH_DIMENSIONS = {
    "ad_name": "ad_name_at_launch",
    "adset_id": "adset_id",
    "adset_name": "adset_name_at_launch",
    "campaign_id": "campaign_id",
    "campaign_name": "campaign_name_at_launch",
}

ACTION_LIST = ArrayType(schema_of(action_type=STRING, value=STRING))

RAW_INSIGHTS = schema_of(
    row_id=LONG,
    load_id=LONG,
    loaded_at=TIMESTAMP,
    **dict.fromkeys(REPORT_FIELDS, STRING),
    actions=ACTION_LIST,
    action_values=ACTION_LIST,
)

INSIGHT_PAGES = schema_of(
    page_id=LONG,
    pull_id=LONG,
    attempt=INT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    http_status=INT,
    body=STRING,
)

AD_DAILY = schema_of(
    ad_id=STRING,
    **dict.fromkeys(DIMENSIONS, STRING),
    date_start=DATE,
    impressions=LONG,
    spend=MONEY,
    reach=LONG,
    ctr=DOUBLE,
    purchases=LONG,
    revenue=MONEY,
    raw_actions=STRING,
    raw_action_values=STRING,
    updated_at=TIMESTAMP,
)

AD_WEEKS = schema_of(
    cohort_week=DATE,
    week_offset=INT,
    ad_id=STRING,
    **dict.fromkeys(LAUNCH_DIMENSIONS.values(), STRING),
    spend=DOUBLE,
    purchases=LONG,
    revenue=DOUBLE,
    roas=DOUBLE,
    hit_bucket=INT,
    hit_cum=INT,
)

AUDIT_ROWS = schema_of(line_id=LONG, frame_id=LONG, record_json=STRING)

LOAD_RUNS = schema_of(
    load_id=LONG,
    job_kind=STRING,
    since_date=DATE,
    until_date=DATE,
    started_at=TIMESTAMP,
)

READ_REQUESTS = schema_of(
    request_id=LONG,
    since_iso=STRING,
    until_iso=STRING,
    campaign_like=STRING,
    ad_like=STRING,
)

INPUT_TABLES = {
    "raw_insights": RAW_INSIGHTS,
    "insight_pages": INSIGHT_PAGES,
    "ad_daily": AD_DAILY,
    "ad_week_snapshots": AD_WEEKS,
    "audit_rows": AUDIT_ROWS,
    "load_runs": LOAD_RUNS,
    "read_requests": READ_REQUESTS,
}
