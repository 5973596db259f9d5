"""Builders for small test input tables. All ads, names and metrics in the tests are synthetic."""

import json
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from launchlens.schemas import INPUT_TABLES

MONDAY = date(2025, 3, 3)
YESTERDAY = date(2025, 11, 22)
FETCHED_AT = datetime(2025, 11, 23, 7, tzinfo=timezone.utc)


class Inputs:
    """A data directory with one appendable Parquet directory per input table."""

    def __init__(self, root: Path):
        self.root = root
        self.dir = str(root)
        self._file_numbers = count()
        for name in INPUT_TABLES:
            (root / f"{name}.parquet").mkdir(parents=True)
            self.land(name, [])

    def land(self, name: str, rows: list[dict]) -> "Inputs":
        """Append rows to a table as one Parquet file; missing fields are written as null."""
        table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name]))
        staging_path = self.root / "draft"
        pq.write_table(table, staging_path)
        staging_path.rename(
            self.root / f"{name}.parquet/{next(self._file_numbers):04d}.parquet"
        )
        return self


def date_at_offset(days: int, start: date = MONDAY) -> date:
    return start + timedelta(days)


def to_decimal(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_daily_row(ad_id, day, spend, purchases=0, revenue=0, **overrides) -> dict:
    """Build an `ad_daily` row; an integer `day` is an offset in days from `MONDAY`."""
    return {
        "ad_id": ad_id,
        "ad_name": ad_id,
        "campaign_id": "c1",
        "campaign_name": "Testing",
        "date_start": date_at_offset(day) if isinstance(day, int) else day,
        "spend": to_decimal(spend),
        "purchases": purchases,
        "revenue": to_decimal(revenue),
        **overrides,
    }


def make_hit_daily_row(ad_id, day, **overrides) -> dict:
    """Build an `ad_daily` row that alone makes its week a hit, meeting both thresholds exactly."""
    return make_daily_row(ad_id, day, 10, 10, 14, **overrides)


def actions(*values, kind="purchase") -> list[dict]:
    return [{"action_type": kind, "value": value} for value in values]


def make_actions_json(*values, kind="purchase") -> str:
    """Build an action list in the JSON format stored in the daily table."""
    return json.dumps(actions(*values, kind=kind))


def report(ad_id="a", day=YESTERDAY, spend="1", **overrides) -> dict:
    """Build the string fields of a report row."""
    return {
        "ad_id": ad_id,
        "date_start": day if day is None else str(day),
        "campaign_id": "c1",
        "campaign_name": "Testing",
        "spend": spend,
        **overrides,
    }


def make_raw_row(
    row_id, ad_id="a", day=YESTERDAY, spend="1", minute=0, **overrides
) -> dict:
    """Build a `raw_insights` row fetched `minute` minutes after `FETCHED_AT`."""
    metadata = {
        "row_id": row_id,
        "load_id": 1,
        "loaded_at": FETCHED_AT + timedelta(minutes=minute),
    }
    return metadata | report(ad_id, day, spend, **overrides)


def page(
    page_id, body, pull_id=None, attempt=1, page_no=1, status=200, minute=0
) -> dict:
    """Build an `insight_pages` row; a dict `body` is JSON-encoded, a list under a `data` key."""
    if isinstance(body, list):
        body = {"data": body}
    return {
        "page_id": page_id,
        "pull_id": page_id if pull_id is None else pull_id,
        "attempt": attempt,
        "page_no": page_no,
        "fetched_at": FETCHED_AT + timedelta(minutes=minute),
        "http_status": status,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_snapshot_row(ad_id, week_offset=1, cohort_week=MONDAY, **overrides) -> dict:
    """Build a valid `ad_week_snapshots` row."""
    return {
        "cohort_week": cohort_week,
        "week_offset": week_offset,
        "ad_id": ad_id,
        "ad_name_at_launch": ad_id,
        "campaign_name_at_launch": "Testing",
        "spend": 1.0,
        "purchases": 0,
        "revenue": 0.0,
        "roas": 0.0,
        "hit_bucket": 0,
        "hit_cum": 0,
        **overrides,
    }
