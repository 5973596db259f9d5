"""DuckDB reference implementations of the core queries, with default settings, used by the tests.

The statements favour readability over performance and share no code with the Spark versions. Names
without the `_SQL` suffix are common table expressions (CTEs) reused by the other packages' SQL.
"""

_NUMBER_PATTERN = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"


def number(expr: str, sql_type: str = "DECIMAL(38, 26)") -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN try_cast({expr} AS {sql_type}) END)"


def count(expr: str) -> str:
    return f"trunc({number(expr)})::BIGINT"


def to_money(expr: str) -> str:
    return number(expr, "DECIMAL(18, 6)")


def day(expr: str) -> str:
    iso_pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"(CASE WHEN regexp_full_match({expr}, '{iso_pattern}') THEN try_cast({expr} AS DATE) END)"


def finite_or_null(expr: str) -> str:
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def roas(revenue: str = "revenue", spend: str = "spend") -> str:
    return f"(CASE WHEN {spend} > 0 THEN ({revenue})::DOUBLE / ({spend})::DOUBLE ELSE 0 END)"


def json_or_null(expr: str, expected_type: str) -> str:
    """Build SQL that parses `expr` as JSON, returning null if malformed or not `expected_type`."""
    parsed_json = f"(CASE WHEN json_valid({expr}) THEN {expr} END)::JSON"
    return f"(CASE WHEN json_type({parsed_json}) = '{expected_type}' THEN {parsed_json} END)"


def parse_json_actions(expr: str) -> str:
    action_struct = """CASE WHEN json_type(e) = 'OBJECT'
                 THEN {'action_type': e ->> 'action_type', 'value': e ->> 'value'} END"""
    return f"list_transform(json_extract({json_or_null(expr, 'ARRAY')}, '$[*]'), lambda e: {action_struct})"


IS_PURCHASE = "contains(lower(a.action_type), 'purchase')"


def sum_action_counts(actions: str, condition: str = IS_PURCHASE) -> str:
    return f"coalesce(list_sum([{count('a.value')} FOR a IN {actions} IF {condition}]), 0)::BIGINT"


def sum_action_amounts(actions: str, condition: str = IS_PURCHASE) -> str:
    amounts = f"[{to_money('a.value')} FOR a IN {actions} IF {condition}]"
    return f"coalesce(list_sum({amounts}), 0)::DECIMAL(18, 6)"


TESTING = "contains(lower(campaign_name), 'testing')"
IN_LOOKBACK = "date_start BETWEEN DATE '2024-11-23' AND DATE '2025-11-23'"
DIMENSIONS = "ad_name, adset_id, adset_name, campaign_id, campaign_name"
TEXT_FIELDS = (
    f"date_start, date_stop, ad_id, {DIMENSIONS}, impressions, reach, spend, ctr"
)
FACT_COLUMNS = f"""ad_id, date_start, {DIMENSIONS}, impressions, reach, spend, ctr,
    purchases, revenue"""
COHORT_INPUT_COLUMNS = (
    f"ad_id, {DIMENSIONS}, date_start, impressions, spend, purchases, revenue"
)
WEEK_KEY = "cohort_week, week_offset, ad_id"
LAUNCH_DIMENSIONS = """ad_name_at_launch, adset_id, adset_name_at_launch, campaign_id,
    campaign_name_at_launch"""
METRIC_COLUMNS = "spend::DOUBLE AS spend, purchases, revenue::DOUBLE AS revenue"
SNAPSHOT_COLUMNS = (
    f"{WEEK_KEY}, {LAUNCH_DIMENSIONS}, {METRIC_COLUMNS}, roas, hit_bucket, hit_cum"
)
SERVED_COLUMNS = f"""{WEEK_KEY}, adset_name_at_launch, ad_name_at_launch, campaign_id,
    campaign_name_at_launch, {METRIC_COLUMNS}, roas, hit_bucket, hit_cum"""

LANDED_REPORTS = "reports AS (SELECT DISTINCT *, 0 AS position FROM raw_insights)"

PAGES = f"""
pages AS (
    SELECT *, CASE WHEN http_status = 200 THEN {json_or_null("body", "OBJECT")} END AS doc
    FROM (SELECT DISTINCT * FROM insight_pages)),
page_lists AS (
    SELECT *, json_extract({json_or_null("(doc -> 'data')", "ARRAY")}, '$[*]') AS elements FROM pages),
page_rows AS (
    SELECT page_id AS row_id, pull_id AS load_id, attempt, fetched_at AS loaded_at,
           position::INT AS position,
           {", ".join(f"r ->> '{name}' AS {name}" for name in TEXT_FIELDS.split(", "))},
           {parse_json_actions("(r -> 'actions')")} AS actions,
           {parse_json_actions("(r -> 'action_values')")} AS action_values
    FROM (SELECT page_id, pull_id, attempt, fetched_at, unnest(elements) AS r,
                 generate_subscripts(elements, 1) AS position
          FROM page_lists)),
pulls AS (
    SELECT pull_id, attempt AS last_attempt, all_pages - count(*) AS discarded_pages,
           count(*) AS page_count, coalesce(sum(len(elements)), 0)::BIGINT AS report_rows,
           CASE WHEN count(doc) < count(*) THEN 'failed'
                WHEN list(page_no ORDER BY page_no) <> range(1, count(*) + 1) THEN 'gap'
                WHEN last(json_type(doc, '$.paging.next') = 'VARCHAR'
                          AND (doc ->> '$.paging.next') <> '' ORDER BY page_no) THEN 'unfinished'
                ELSE 'complete' END AS status
    FROM (SELECT *, count(*) OVER (PARTITION BY pull_id) AS all_pages FROM page_lists
          QUALIFY attempt = max(attempt) OVER (PARTITION BY pull_id))
    GROUP BY pull_id, attempt, all_pages)"""

_NON_FINITE = "'(?i) *[+-]?(nan|inf|infinity) *'"

# Requires a `reports` CTE.
FACTS = f"""
checked AS (
    SELECT *, CASE
        WHEN coalesce(ad_id, '') = '' THEN 'missing_ad_id'
        WHEN coalesce(date_start, '') = '' THEN 'missing_date'
        WHEN {day("date_start")} IS NULL THEN 'bad_date'
        WHEN impressions <> '' AND {number("impressions")} IS NULL THEN 'bad_impressions'
        WHEN reach <> '' AND {number("reach")} IS NULL THEN 'bad_reach'
        WHEN spend <> '' AND {number("spend")} IS NULL
             AND NOT regexp_full_match(spend, {_NON_FINITE}) THEN 'bad_spend'
        WHEN ctr <> '' AND {number("ctr")} IS NULL
             AND NOT regexp_full_match(ctr, {_NON_FINITE}) THEN 'bad_ctr' END AS reason
    FROM reports),
facts AS (
    SELECT row_id, load_id, loaded_at, position, ad_id, {day("date_start")} AS date_start,
           {DIMENSIONS},
           {count("coalesce(nullif(impressions, ''), '0')")} AS impressions,
           {count("coalesce(nullif(reach, ''), '0')")} AS reach,
           {to_money("coalesce(nullif(spend, ''), '0')")} AS spend,
           {number("coalesce(nullif(ctr, ''), '0')", "DOUBLE")} AS ctr,
           {sum_action_counts("actions")} AS purchases, {sum_action_amounts("action_values")} AS revenue
    FROM checked WHERE reason IS NULL),
winners AS (
    SELECT * FROM facts WHERE {TESTING}
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date_start ORDER BY loaded_at DESC, row_id DESC, position DESC) = 1)"""

LANDED_FACTS = f"{LANDED_REPORTS}, {FACTS}"


def upsert_cte(condition: str = "true") -> str:
    """Build the `merged` CTE, which upserts `winners` rows matching `condition` into `ad_daily`."""
    return f"""
    loaded AS (SELECT * FROM winners WHERE {condition}),
    merged AS (
        SELECT {FACT_COLUMNS} FROM loaded
        UNION ALL
        SELECT {FACT_COLUMNS} FROM ad_daily ANTI JOIN loaded USING (ad_id, date_start))"""


def cohort_ctes(table: str, condition: str = f"{IN_LOOKBACK} AND {TESTING}") -> str:
    """Build CTEs over a daily table: `scanned`, `launches`, `aged`, `kept`, `weeks` and `ads`."""
    return f"""
    scanned AS (SELECT * FROM {table} WHERE {condition}),
    launches AS (
        SELECT ad_id, date_start AS first_spend_date,
               date_trunc('week', date_start)::DATE AS cohort_week, ad_name AS ad_name_at_launch,
               adset_id, adset_name AS adset_name_at_launch, campaign_id,
               campaign_name AS campaign_name_at_launch
        FROM scanned SEMI JOIN (
            SELECT ad_id, min(date_start) AS date_start FROM scanned WHERE spend > 0 GROUP BY ad_id
        ) USING (ad_id, date_start)),
    aged AS (
        SELECT launches.*, date_start, (date_start - first_spend_date)::INT AS age_days,
               (floor(age_days / 7) + 1)::INT AS week_offset, coalesce(spend, 0) AS spend,
               coalesce(purchases, 0) AS purchases, coalesce(revenue, 0) AS revenue
        FROM launches JOIN scanned USING (ad_id)),
    kept AS (SELECT * FROM aged WHERE age_days BETWEEN 0 AND 27),
    week_sums AS (
        SELECT {WEEK_KEY}, first_spend_date, {LAUNCH_DIMENSIONS}, sum(spend) AS spend,
               sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue
        FROM kept GROUP BY ALL),
    weeks AS (
        SELECT *, {roas()} AS roas,
               (purchases >= 10 AND spend > 0 AND revenue * 10 >= spend * 14)::INT AS hit_bucket,
               max(hit_bucket) OVER (PARTITION BY ad_id ORDER BY week_offset) AS hit_cum
        FROM week_sums),
    ads AS (
        SELECT ad_id, cohort_week, first_spend_date, {LAUNCH_DIMENSIONS}, sum(spend) AS spend,
               sum(purchases)::BIGINT AS purchases, sum(revenue) AS revenue, max(hit_bucket) AS hit,
               min(week_offset) FILTER (hit_bucket = 1) AS first_hit_week
        FROM weeks GROUP BY ALL)"""


COHORTS = cohort_ctes("ad_daily")

WEEK_NUMBERS = "(VALUES (1), (2), (3), (4)) AS week_numbers(week_offset)"

SPENDING_DAYS = f"""
spending_days AS (
    SELECT ad_id, {DIMENSIONS}, date_start, impressions, {METRIC_COLUMNS},
           min(date_start) OVER (PARTITION BY ad_id) AS first_spend_date,
           ((date_start - first_spend_date) // 7 + 1)::INT AS week_offset,
           date_trunc('week', first_spend_date)::DATE AS cohort_week,
           revenue::DOUBLE / spend::DOUBLE AS roas
    FROM ad_daily WHERE {TESTING} AND spend > 0
    QUALIFY week_offset <= 4),
converting AS (
    SELECT {WEEK_KEY} FROM spending_days GROUP BY ALL HAVING sum(purchases) > 0)"""

_WEEK_RATES = ", ".join(f"""coalesce(round_even(
            count(DISTINCT converting.ad_id) FILTER (week_offset = {week})
            / nullif(count(DISTINCT spending_days.ad_id), 0) * 100 * 10, 0) / 10, 0)
        AS "Week {week} (+{7 * week})" """ for week in (1, 2, 3, 4))

DASHBOARD = f"""{SPENDING_DAYS},
dashboard AS (
    SELECT coalesce(strftime(cohort_week, '%d-%b-%y'), 'Total') AS "Date",
           count(DISTINCT spending_days.ad_id) AS "Assets",
           coalesce(sum(purchases), 0)::BIGINT AS "Hits", {_WEEK_RATES}
    FROM spending_days LEFT JOIN converting USING ({WEEK_KEY})
    GROUP BY ROLLUP (cohort_week))"""

STORED_WEEKS = f"""
stored_weeks AS (
    SELECT * REPLACE ({", ".join(f"{finite_or_null(name)} AS {name}" for name in ("spend", "revenue", "roas"))})
    FROM ad_week_snapshots)"""

AUDIT_LINES = f"""
lines AS (
    SELECT line_id, frame_id,
           {", ".join(f"r ->> '{name}' AS {name}" for name in COHORT_INPUT_COLUMNS.split(", "))},
           {parse_json_actions("(r -> 'actions')")} AS actions,
           {parse_json_actions("(r -> 'action_values')")} AS action_values
    FROM (SELECT *, {json_or_null("record_json", "OBJECT")} AS r FROM audit_rows)),
settled AS (
    SELECT * REPLACE (
        CASE WHEN has_purchases THEN coalesce({count("purchases")}, 0)
             ELSE {sum_action_counts("actions")} END AS purchases,
        CASE WHEN has_revenue THEN coalesce({to_money("revenue")}, 0)
             ELSE {sum_action_amounts("action_values")} END AS revenue)
    FROM (SELECT *, count(purchases) OVER (PARTITION BY frame_id) > 0 AS has_purchases,
                 count(revenue) OVER (PARTITION BY frame_id) > 0 AS has_revenue
          FROM lines))"""

SCAN_INSIGHT_PAGES_SQL = f"""
WITH {PAGES}
SELECT row_id AS page_id, position, {TEXT_FIELDS},
       coalesce(len(actions), 0)::INT AS action_count,
       coalesce(len(action_values), 0)::INT AS value_count
FROM page_rows"""

CHECK_PAGE_PULLS_SQL = f"WITH {PAGES} SELECT * FROM pulls"

PROJECT_AD_DAILY_SQL = f"""
WITH {LANDED_FACTS} SELECT row_id, load_id, loaded_at, {FACT_COLUMNS} FROM facts"""

CONFORM_AUDIT_FRAMES_SQL = f"""
WITH {AUDIT_LINES}
SELECT line_id, frame_id, ad_id, {DIMENSIONS}, {day("date_start")} AS date_start,
       coalesce({count("impressions")}, 0) AS impressions,
       coalesce({to_money("spend")}, 0) AS spend, purchases, revenue
FROM settled WHERE ad_id IS NOT NULL AND {day("date_start")} IS NOT NULL"""

CHECK_FRAME_DATES_SQL = f"""
WITH {AUDIT_LINES},
judged AS (
    SELECT *, coalesce(date_start, '') = '' AS missing,
           NOT missing AND {day("date_start")} IS NULL AS junk
    FROM lines)
SELECT frame_id, IF(bool_or(junk), 'refused', 'passed') AS status, count(*) AS line_count,
       count(*) FILTER (missing) AS missing_dates, count(*) FILTER (junk) AS junk_dates,
       min(line_id) FILTER (junk) AS first_junk_line,
       arg_min(date_start, line_id) FILTER (junk) AS junk_value,
       IF(bool_or(junk), 0, count(ad_id) FILTER (NOT missing)) AS passed_lines
FROM judged GROUP BY frame_id"""

AUDIT_FRAME_WEEKS_SQL = f"""
WITH framed AS (
    SELECT * REPLACE ({{'frame': frame_id, 'ad': ad_id}} AS ad_id) FROM ({CONFORM_AUDIT_FRAMES_SQL})
    QUALIFY line_id = max(line_id) OVER (PARTITION BY frame_id, ad_id, date_start)),
{cohort_ctes("framed", "true")}
SELECT * REPLACE (ad_id.ad AS ad_id), ad_id.frame AS frame_id
FROM (SELECT {SNAPSHOT_COLUMNS} FROM weeks)"""

LAUNCH_DIMS_SQL = f"WITH {COHORTS} SELECT * FROM launches"

COHORT_AD_WEEK_SQL = f"WITH {COHORTS} SELECT {SNAPSHOT_COLUMNS} FROM weeks"

COHORT_GRID_BY_CAMPAIGN_SQL = f"""
WITH {COHORTS}
SELECT cohort_week, week_offset,
       100 * count(*) FILTER (first_hit_week <= week_offset) / count(*) AS hit_pct,
       count(*)::INT AS total_ads, campaign_id, campaign_name_at_launch AS campaign_name
FROM ads, {WEEK_NUMBERS} GROUP BY ALL"""

COHORT_DASHBOARD_SQL = f"WITH {DASHBOARD} SELECT * FROM dashboard"

QUERY_AD_WEEKS_SQL = f"""
WITH {STORED_WEEKS}
SELECT row_number() OVER (ORDER BY {WEEK_KEY}) AS position,
       (position - 1) // 1000 + 1 AS page_no, {SERVED_COLUMNS}
FROM stored_weeks
WHERE cohort_week BETWEEN DATE '2024-03-04' AND DATE '2025-10-27'
  AND lower(campaign_name_at_launch) LIKE '%t_sting%'
  AND lower(ad_name_at_launch) LIKE '%video%k%'"""


def _like(column: str, filter_expr: str) -> str:
    ends_in_escape = (
        rf"(length({filter_expr}) - length(rtrim({filter_expr}, '\'))) % 2 = 1"
    )
    pattern = rf"'%' || replace(lower({filter_expr}), '*', '%') || IF({ends_in_escape}, '\', '') || '%'"
    return rf"(coalesce({filter_expr}, '') = '' OR lower({column}) LIKE ({pattern}) ESCAPE '\')"


REQUEST_MATCHES = f"""{STORED_WEEKS},
requests AS (
    SELECT *, {day("coalesce(nullif(since_iso, ''), '0001-01-01')")} AS first_week,
           {day("coalesce(nullif(until_iso, ''), '9999-12-31')")} AS last_week,
           first_week IS NOT NULL AND last_week IS NOT NULL AS ok
    FROM read_requests),
matches AS (
    SELECT request_id, {WEEK_KEY}, hit_bucket, spend FROM requests, stored_weeks
    WHERE cohort_week BETWEEN first_week AND last_week
      AND {_like("campaign_name_at_launch", "campaign_like")}
      AND {_like("ad_name_at_launch", "ad_like")})"""

SERVE_READ_REQUESTS_SQL = f"""
WITH {REQUEST_MATCHES}
SELECT request_id, IF(ok, 'ok', 'bad_date') AS status,
       IF(ok, count(ad_id), NULL) AS row_count, IF(ok, count(DISTINCT ad_id), NULL) AS ad_count,
       IF(ok, count(*) FILTER (hit_bucket = 1), NULL) AS hit_rows,
       IF(ok, coalesce(sum(spend), 0), NULL) AS spend
FROM requests LEFT JOIN matches USING (request_id) GROUP BY request_id, ok"""

_PAGE_BOUNDARY_KEYS = ", ".join(
    f"{agg_func}({name}, n) AS {bound}_{name}"
    for bound, agg_func in (("first", "arg_min"), ("last", "arg_max"))
    for name in WEEK_KEY.split(", ")
)

PAGE_READ_REQUESTS_SQL = f"""
WITH {REQUEST_MATCHES},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {WEEK_KEY}) AS n,
           (n - 1) // 1000 + 1 AS page_no
    FROM matches),
pages AS (
    SELECT request_id, count(ad_id) AS total_rows,
           unnest(range(1, count(ad_id) // 1000 + 2)) AS page_no
    FROM requests LEFT JOIN matches USING (request_id) WHERE ok GROUP BY request_id)
SELECT request_id, page_no, total_rows, count(n) AS row_count, {_PAGE_BOUNDARY_KEYS},
       coalesce(sum(spend), 0) AS spend
FROM pages LEFT JOIN numbered USING (request_id, page_no) GROUP BY ALL"""
