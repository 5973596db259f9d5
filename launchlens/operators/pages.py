"""Parse raw JSON response pages and validate the paginated requests (pulls) they belong to.

Each body is parsed once, at read time. Only its rows and a page summary are passed downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from launchlens.functions.documents import parse_strict_json
from launchlens.functions.sqltext import to_columns, once
from launchlens.operators.reports import deduplicate_reports
from launchlens.schemas import (
    ACTION_FIELDS,
    ACTION_LIST,
    REPORT_FIELDS,
    STRING,
    schema_of,
)

_RESPONSE_SCHEMA = schema_of(
    data=ArrayType(
        schema_of(**dict.fromkeys((*REPORT_FIELDS, *ACTION_FIELDS), STRING))
    ),
    paging=schema_of(next=STRING),
)


def explode_pages(pages_df: DataFrame) -> DataFrame:
    """Explode each page's `data` into report rows, emitting one row for a page with no data.

    `source_position` is 1-based. A page's first row also carries the page summary in `page`.
    Action fields that are not arrays become null; each array's raw JSON is kept with all its keys.
    """
    parsed = parse_strict_json(
        "body", _RESPONSE_SCHEMA, any_value=(*ACTION_FIELDS, "next")
    )
    summary_expr = f"""struct(
        {", ".join(name for name in pages_df.columns if name != "body")},
        IF(response IS NULL, body, NULL) AS body,
        CASE WHEN http_status IS NULL THEN 'no_response'
             WHEN http_status <> 200 THEN 'http_error'
             WHEN response IS NULL THEN 'malformed_body' END AS reason,
        coalesce(array_size(response.data), 0) AS row_count,
        coalesce(response.paging.next LIKE '"_%', false) AS has_next)"""
    return (
        pages_df.selectExpr(
            "*", once(f"struct(IF(http_status = 200, {parsed}, NULL) AS response)")
        )
        .selectExpr(f"{summary_expr} AS outline", "response.data")
        .selectExpr("outline", "posexplode_outer(data) AS (index, report)")
        .selectExpr(
            "IF(index > 0, NULL, outline) AS page",
            "'page' AS source_kind",
            "outline.page_id AS source_id",
            "index + 1 AS source_position",
            "outline.pull_id AS load_id",
            "outline.fetched_at AS loaded_at",
            *(f"report.{name}" for name in REPORT_FIELDS),
            *(
                f"{parse_strict_json(f'report.{name}', ACTION_LIST)} AS {name}"
                for name in ACTION_FIELDS
            ),
            *(f"{_as_json(f'report.{name}')} AS raw_{name}" for name in ACTION_FIELDS),
        )
    )


def _as_json(value: str) -> str:
    """Return SQL that converts a `parse_strict_json` `any_value` field back to JSON.

    String values are quoted and escaped again.
    """
    quoted = f"btrim(to_json(array(substr({value}, 2))), '[]')"
    return f"""IF(startswith({value}, '"'), {quoted}, {value})"""


def summarize_pages(exploded_df: DataFrame) -> DataFrame:
    """Return one summary per page, with `reason` (null if readable), `row_count` and `has_next`.

    Only unreadable pages keep their `body`.
    """
    return exploded_df.filter("page IS NOT NULL").select("page.*").distinct()


def select_report_lines(exploded_df: DataFrame) -> DataFrame:
    """Select the report rows of exploded pages, keeping duplicates from redelivered pages."""
    return exploded_df.filter("source_position IS NOT NULL").drop("page")


def extract_page_reports(pages_df: DataFrame) -> DataFrame:
    """Extract deduplicated reports from all readable pages."""
    return deduplicate_reports(select_report_lines(explode_pages(pages_df)))


def compute_pull_statuses(summaries_df: DataFrame) -> DataFrame:
    """Compute the status of each pull's latest attempt from its page summaries.

    The status is 'failed' if any page is unreadable, 'gap' if the pages are not numbered 1 to n,
    'unfinished' if the last page has a next link, and 'complete' otherwise.
    """
    attempts_df = summaries_df.groupBy("pull_id", "attempt").agg(
        *to_columns(
            "count(*) AS page_count",
            "sum(row_count) AS report_rows",
            """CASE WHEN count(reason) > 0 THEN 'failed'
                    WHEN min(page_no) <> 1 OR max(page_no) <> count(*)
                         OR count(DISTINCT page_no) <> count(*) THEN 'gap'
                    WHEN max_by(has_next, page_no) THEN 'unfinished'
                    ELSE 'complete' END AS status""",
        )
    )
    return attempts_df.groupBy("pull_id").agg(
        *to_columns(
            "max(attempt) AS last_attempt",
            "sum(page_count) - max_by(page_count, attempt) AS discarded_pages",
            *(
                f"max_by({n}, attempt) AS {n}"
                for n in ("page_count", "report_rows", "status")
            ),
        )
    )


def filter_complete_pulls(summaries_df: DataFrame) -> DataFrame:
    """Keep the page summaries from the latest attempt of each complete pull."""
    complete_df = compute_pull_statuses(summaries_df).filter("status = 'complete'")
    attempts_df = complete_df.selectExpr("pull_id", "last_attempt AS attempt")
    return summaries_df.join(attempts_df, ["pull_id", "attempt"], "left_semi")
