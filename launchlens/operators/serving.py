"""Filtered reads of the ad-week snapshot."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from launchlens.functions.metrics import finite, sums
from launchlens.functions.names import like_pattern, name_matches
from launchlens.functions.parsing import is_blank, parse_iso_date
from launchlens.functions.sqltext import to_columns, literal
from launchlens.operators.ranking import number_rows
from launchlens.operators.rows import join_totals, null_non_finite, union_by_name
from launchlens.runtime import stage
from launchlens.schemas import WEEK_KEY
from launchlens.settings import DateRange

PAGE_SIZE = 1000

SERVED_COLUMNS = (
    *WEEK_KEY,
    "adset_name_at_launch",
    "ad_name_at_launch",
    "campaign_id",
    "campaign_name_at_launch",
    "spend",
    "purchases",
    "revenue",
    "roas",
    "hit_bucket",
    "hit_cum",
)

# The request-to-snapshot join key is the cohort's week number modulo this value (about 2.5 years).
_WEEK_SLOTS = 128

_NAME_FILTER_EXPRS = (
    "lower(campaign_name_at_launch) AS campaign",
    "lower(ad_name_at_launch) AS ad",
)
_HAS_VALID_BOUNDS = "since IS NOT NULL AND until IS NOT NULL"


@dataclass(frozen=True)
class ReadFilter:
    """Snapshot filters, combined with AND. `None` or an empty string disables a filter.

    Attributes:
        since: The first cohort week, as yyyy-MM-dd.
        until: The last cohort week, as yyyy-MM-dd.
        campaign: A pattern for the campaign name at launch; see `names.like_pattern`.
        ad: A pattern for the ad name at launch.
    """

    since: str | None = None
    until: str | None = None
    campaign: str | None = None
    ad: str | None = None

    @property
    def cohorts(self) -> DateRange:
        """The requested cohort week range; raises `ValueError` if a bound is not a valid date."""
        return DateRange(
            _parse_date_bound(self.since, date.min),
            _parse_date_bound(self.until, date.max),
        )


def _parse_date_bound(text: str | None, default: date) -> date:
    if not text:
        return default
    if not re.fullmatch(r"\d{4}-\d\d-\d\d", text):
        raise ValueError(f"Expected a date as yyyy-MM-dd, got {text!r}")
    return date.fromisoformat(text)


def select_weeks(snapshot: DataFrame, read_filter: ReadFilter) -> DataFrame:
    """Filter the snapshot and select `SERVED_COLUMNS`, replacing NaN and infinities with null."""
    filtered = snapshot.filter(f"""{read_filter.cohorts.covers("cohort_week")}
            AND {name_matches("campaign_name_at_launch", read_filter.campaign)}
            AND {name_matches("ad_name_at_launch", read_filter.ad)}""")
    return null_non_finite(filtered.select(*SERVED_COLUMNS))


def paginate(ad_weeks: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Add 1-based `position` and `page_no` columns, numbering rows in `WEEK_KEY` order."""
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    return number_rows(ad_weeks, WEEK_KEY).selectExpr(
        "position",
        f"(position - 1) div {literal(page_size)} + 1 AS page_no",
        *ad_weeks.columns,
    )


def fetch_page(
    snapshot: DataFrame,
    read_filter: ReadFilter,
    page_no: int,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the filtered snapshot in `WEEK_KEY` order; a page past the end is empty.

    Row counts per cohort and week offset are collected to the driver (a few per calendar week).
    Only the groups that overlap the page are then sorted.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError(
            f"page_no and page_size must be positive, got {page_no} and {page_size}"
        )
    ad_weeks = select_weeks(snapshot, read_filter)
    offset = (page_no - 1) * page_size
    rows_seen = 0
    rows_skipped = 0
    page_groups = []
    for cohort, week, count in sorted(
        ad_weeks.groupBy(*WEEK_KEY[:2]).count().collect()
    ):
        if rows_seen + count <= offset:
            rows_skipped += count
        elif rows_seen < offset + page_size:
            page_groups.append((cohort, week))
        rows_seen += count
    if not page_groups:
        return ad_weeks.filter("false")
    min_key, max_key = (
        f"({literal(cohort)}, {week})"
        for cohort, week in (page_groups[0], page_groups[-1])
    )
    candidates = ad_weeks.filter(
        DateRange(page_groups[0][0], page_groups[-1][0]).covers("cohort_week")
    ).filter(
        f"(cohort_week, week_offset) >= {min_key} AND (cohort_week, week_offset) <= {max_key}"
    )
    page_predicate = (
        f"position + {rows_skipped} BETWEEN {offset + 1} AND {offset + page_size}"
    )
    return (
        number_rows(candidates, WEEK_KEY)
        .filter(page_predicate)
        .select(*SERVED_COLUMNS)
        .orderBy(*WEEK_KEY)
    )


def _week_number(date_expr: str) -> str:
    return f"floor(unix_date({date_expr}) / 7)"


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Parse request filters into date bounds (null if invalid) and LIKE patterns."""

    def parse_bound(column: str, default: date) -> str:
        return f"IF({is_blank(column)}, {literal(default)}, {parse_iso_date(column)})"

    def parse_pattern(column: str) -> str:
        return f"IF({is_blank(column)}, NULL, {like_pattern(column)})"

    return requests.selectExpr(
        "request_id",
        f"{parse_bound('since_iso', date.min)} AS since",
        f"{parse_bound('until_iso', date.max)} AS until",
        f"{parse_pattern('campaign_like')} AS campaign_pattern",
        f"{parse_pattern('ad_like')} AS ad_pattern",
    )


def _like_prefilter_exprs(column: str) -> list[str]:
    """Build expressions for a pattern's longest literal and whether a substring check suffices."""
    literals = rf"regexp_extract_all({column}_pattern, r'[^%_\\]*', 0)"
    return [
        f"array_max(transform({literals}, run -> struct(length(run), run))).run AS {column}_text",
        rf"{column}_pattern RLIKE r'\A%+[^%_\\]*%+\z' AS {column}_plain",
    ]


def _matches_name_filter(column: str) -> str:
    # LIKE recompiles a non-constant pattern for every row, so try the cheaper checks first.
    return f"""CASE WHEN {column}_pattern IS NULL THEN true
                    WHEN contains({column}, {column}_text)
                    THEN {column}_plain OR {column} LIKE {column}_pattern END"""


def _explode_week_slots(parsed_requests: DataFrame) -> DataFrame:
    """Explode each request with a valid date range into one row per week slot it covers."""
    first_week = _week_number("since")
    last_week = _week_number("until")
    return parsed_requests.filter("since <= until").selectExpr(
        "*",
        *_like_prefilter_exprs("campaign"),
        *_like_prefilter_exprs("ad"),
        f"explode(sequence({first_week}, least({last_week}, {first_week} + {_WEEK_SLOTS - 1}))) AS week",
    )


def _aggregate_snapshot_by_launch(snapshot: DataFrame) -> DataFrame:
    """Pre-aggregate the snapshot across week offsets, since requests never filter on them.

    An ad has only a few rows per cohort. Partitioning by `ad_id` colocates them, so distinct ads
    can be counted per request without shuffling the joined rows.
    """
    return (
        snapshot.repartition("ad_id")
        .groupBy(*to_columns("ad_id", "cohort_week", *_NAME_FILTER_EXPRS))
        .agg(
            *to_columns(
                "count(*) AS row_count",
                "count_if(hit_bucket = 1) AS hit_rows",
                f"sum({finite('spend')}) AS spend",
            )
        )
    )


def _join_matching_requests(df: DataFrame, parsed_requests: DataFrame) -> DataFrame:
    """Join each row to every request whose filters it matches.

    `df` must have `cohort_week` and the columns produced by `_NAME_FILTER_EXPRS`. Using week slots
    as the join key turns the range join into an equi-join, so each row is compared only with
    requests that may cover its cohort.
    """
    join_condition = f"""pmod({_week_number("cohort_week")}, {_WEEK_SLOTS}) = pmod(week, {_WEEK_SLOTS})
                  AND cohort_week >= since AND cohort_week <= until
                  AND {_matches_name_filter("campaign")} AND {_matches_name_filter("ad")}"""
    return df.join(_explode_week_slots(parsed_requests), F.expr(join_condition))


def summarize_requests(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Compute counts and total spend for every read request in one pass over the snapshot."""
    parsed_requests = _parse_requests(requests)
    request_metrics = (
        _join_matching_requests(
            _aggregate_snapshot_by_launch(snapshot), parsed_requests
        )
        .groupBy("request_id")
        .agg(
            *to_columns(
                "count(DISTINCT ad_id) AS ad_count",
                *sums("row_count", "hit_rows", "spend"),
            )
        )
    )
    return parsed_requests.join(request_metrics, "request_id", "left").selectExpr(
        "request_id",
        f"IF({_HAS_VALID_BOUNDS}, 'ok', 'bad_date') AS status",
        *(
            f"IF({_HAS_VALID_BOUNDS}, coalesce({name}, 0), NULL) AS {name}"
            for name in ("row_count", "ad_count", "hit_rows", "spend")
        ),
    )


def paginate_requests(
    requests: DataFrame, snapshot: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each page's first and last keys, row count and spend for requests with valid dates.

    Pagination ends at the first page with fewer than `page_size` rows, so the last may be empty.
    Matches are numbered by range partition, so an unfiltered request is spread across all tasks.
    """
    valid_requests = _parse_requests(requests).filter(_HAS_VALID_BOUNDS)
    ad_weeks = snapshot.selectExpr(
        *WEEK_KEY, f"{finite('spend')} AS spend", *_NAME_FILTER_EXPRS
    )
    matched = stage(
        _join_matching_requests(ad_weeks, valid_requests).select(
            "request_id", *WEEK_KEY, "spend"
        ),
        "matches",
    )
    numbered = number_rows(matched, ["request_id", *WEEK_KEY])
    totals = (
        union_by_name(numbered, valid_requests.select("request_id"))
        .groupBy("request_id")
        .agg(
            *to_columns(
                "count(position) AS total_rows", "min(position) AS first_position"
            )
        )
    )
    size_expr = literal(page_size)
    key_expr = f"IF(position IS NULL, NULL, struct({', '.join(WEEK_KEY)}))"
    page_rows = union_by_name(
        join_totals(numbered, totals, ["request_id"]).selectExpr(
            "*", f"(position - first_position) div {size_expr} + 1 AS page_no"
        ),
        totals.selectExpr("*", f"total_rows div {size_expr} + 1 AS page_no"),
    )
    agg_exprs = (
        "count(position) AS row_count",
        f"min({key_expr}) AS first",
        f"max({key_expr}) AS last",
    )
    return (
        page_rows.groupBy("request_id", "page_no", "total_rows")
        .agg(*to_columns(*agg_exprs, *sums("spend")))
        .selectExpr(
            "request_id",
            "page_no",
            "total_rows",
            "row_count",
            *(
                f"{bound}.{name} AS {bound}_{name}"
                for bound in ("first", "last")
                for name in WEEK_KEY
            ),
            "spend",
        )
    )
