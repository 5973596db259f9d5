"""DuckDB reference queries that tests use to verify the intermediate pipeline steps."""

from launchlens.operators import sql as core
from launchlens.plans import sql as jobs

_PAGE_SOURCE = "row_id AS source_id, position AS source_position"
_HAS_DATE = f"{core.day('date_start')} IS NOT NULL"
_LENIENT_METRICS = f"""coalesce({core.count("impressions")}, 0) AS impressions,
    coalesce({core.to_money("spend")}, 0) AS spend"""

SCAN_INSIGHTS_RANGE_SQL = f"""
WITH {core.PAGES}
SELECT {_PAGE_SOURCE}, {core.TEXT_FIELDS}, to_json(actions)::VARCHAR AS actions,
       to_json(action_values)::VARCHAR AS action_values
FROM page_rows
WHERE {core.TESTING} AND {core.day("date_start")} BETWEEN DATE '2024-11-23' AND DATE '2025-11-23'"""

UNION_BATCHES_SQL = f"""
WITH {core.PAGES}
SELECT 'page' AS source_kind, {_PAGE_SOURCE}, {core.TEXT_FIELDS} FROM page_rows
UNION ALL SELECT 'row', row_id, 0, {core.TEXT_FIELDS} FROM raw_insights"""

FILTER_VALID_KEYS_SQL = """
SELECT row_id, ad_id, date_start FROM raw_insights WHERE ad_id <> '' AND date_start <> ''"""

PARSE_DATE_SQL = f"""
SELECT row_id, date_start AS date_text, {core.day("date_start")} AS report_day FROM raw_insights"""

CAST_METRICS_STRICT_SQL = f"""
WITH reports AS (SELECT *, 0 AS position FROM raw_insights), {core.FACTS}
SELECT row_id, impressions, reach, spend, ctr FROM facts"""

CAST_METRICS_LENIENT_SQL = f"SELECT row_id, {_LENIENT_METRICS} FROM raw_insights"

PURCHASE_COUNT_SQL = (
    f"SELECT row_id, {core.sum_action_counts('actions')} AS purchases FROM raw_insights"
)

PURCHASE_VALUE_SQL = f"""
SELECT row_id, {core.sum_action_amounts("action_values")} AS revenue FROM raw_insights"""

RETAIN_RAW_ACTIONS_SQL = """
SELECT row_id, to_json(actions)::VARCHAR AS raw_actions,
       to_json(action_values)::VARCHAR AS raw_action_values
FROM raw_insights"""

COERCE_ACTION_LIST_SQL = f"""
SELECT ad_id, date_start,
       coalesce(to_json({core.parse_json_actions("raw_actions")})::VARCHAR, '[]') AS actions
FROM ad_daily"""

DERIVE_MISSING_METRICS_SQL = f"""
WITH {core.AUDIT_LINES}
SELECT line_id, frame_id, has_purchases, purchases, has_revenue, revenue FROM settled"""

DROP_NULL_KEYS_SQL = f"""
WITH {core.AUDIT_LINES}
SELECT line_id, ad_id, date_start FROM lines WHERE ad_id IS NOT NULL AND {_HAS_DATE}"""

CONFORM_SCHEMA_SQL = f"""
SELECT ad_id, {core.DIMENSIONS}, {core.day("date_start")} AS date_start, {_LENIENT_METRICS},
       {core.sum_action_counts("actions")} AS purchases, {core.sum_action_amounts("action_values")} AS revenue
FROM raw_insights WHERE ad_id IS NOT NULL AND {_HAS_DATE}"""

SCAN_TABLE_SQL = "SELECT * FROM ad_daily"

LOOKBACK_BOUNDS_SQL = f"""
SELECT DATE '2025-11-23' - 365 AS since_date, DATE '2025-11-23' AS until_date,
       count(*) FILTER (date_start < DATE '2024-11-23') AS rows_before,
       count(*) FILTER ({core.IN_LOOKBACK}) AS rows_inside,
       count(*) FILTER (date_start > DATE '2025-11-23') AS rows_after
FROM ad_daily"""

FILTER_DATE_RANGE_SQL = (
    f"SELECT {core.COHORT_INPUT_COLUMNS} FROM ad_daily WHERE {core.IN_LOOKBACK}"
)
FILTER_NAME_CONTAINS_SQL = (
    f"SELECT {core.COHORT_INPUT_COLUMNS} FROM ad_daily WHERE {core.TESTING}"
)

_COHORT_QUERY_PREFIX = f"WITH {core.COHORTS} SELECT"

SCAN_AD_DAILY_SQL = f"{_COHORT_QUERY_PREFIX} {core.COHORT_INPUT_COLUMNS} FROM scanned"
FILTER_POSITIVE_SPEND_SQL = f"{SCAN_AD_DAILY_SQL} WHERE spend > 0"
FIRST_SPEND_DATE_SQL = f"{_COHORT_QUERY_PREFIX} ad_id, first_spend_date FROM launches"
COHORT_WEEK_SQL = f"{_COHORT_QUERY_PREFIX} ad_id, cohort_week FROM launches"
JOIN_LAUNCH_DATE_SQL = f"""{_COHORT_QUERY_PREFIX} {core.COHORT_INPUT_COLUMNS}, first_spend_date
FROM scanned JOIN (SELECT ad_id, first_spend_date FROM launches) USING (ad_id)"""
DAYS_SINCE_LAUNCH_SQL = f"{_COHORT_QUERY_PREFIX} ad_id, date_start, age_days FROM aged"
WEEK_OFFSET_SQL = f"{_COHORT_QUERY_PREFIX} ad_id, date_start, week_offset FROM aged"
FILTER_WEEK_RANGE_SQL = (
    f"{_COHORT_QUERY_PREFIX} ad_id, date_start, week_offset FROM kept"
)
FILTER_LAUNCH_WINDOW_SQL = f"{_COHORT_QUERY_PREFIX} ad_id, date_start, age_days, {core.METRIC_COLUMNS} FROM kept"
AD_WEEK_TOTALS_SQL = (
    f"{_COHORT_QUERY_PREFIX} {core.WEEK_KEY}, {core.METRIC_COLUMNS} FROM weeks"
)
WEEKLY_ROAS_SQL = f"{_COHORT_QUERY_PREFIX} {core.WEEK_KEY}, roas FROM weeks"
HIT_FLAG_SQL = (
    f"{_COHORT_QUERY_PREFIX} {core.WEEK_KEY}, purchases, roas, hit_bucket FROM weeks"
)
STICKY_HIT_SQL = (
    f"{_COHORT_QUERY_PREFIX} {core.WEEK_KEY}, hit_bucket, hit_cum FROM weeks"
)
JOIN_LAUNCH_DIMS_SQL = (
    f"{_COHORT_QUERY_PREFIX} {core.WEEK_KEY}, {core.LAUNCH_DIMENSIONS} FROM weeks"
)
PROJECT_OUTPUTS_SQL = f"{_COHORT_QUERY_PREFIX} {core.SERVED_COLUMNS} FROM weeks"

_DASHBOARD_SELECT = f"WITH {core.DASHBOARD} SELECT"

DAILY_ROAS_SQL = f"{_DASHBOARD_SELECT} ad_id, date_start, roas FROM spending_days"
COHORT_ASSETS_SQL = f"""{_DASHBOARD_SELECT} cohort_week, count(DISTINCT ad_id) AS assets
FROM spending_days GROUP BY cohort_week"""
COHORT_PURCHASES_SQL = f"""{_DASHBOARD_SELECT} cohort_week, coalesce(sum(purchases), 0)::BIGINT AS purchases
FROM spending_days GROUP BY cohort_week"""
CONVERTING_ADS_SQL = f"""{_DASHBOARD_SELECT} cohort_week, assets, week_offset, count(ad_id) AS converting_ads
FROM (FROM ({COHORT_ASSETS_SQL}), {core.WEEK_NUMBERS})
LEFT JOIN converting USING (cohort_week, week_offset) GROUP BY ALL"""
HIT_RATE_PCT_SQL = f"""
SELECT cohort_week, week_offset, round_even(converting_ads / assets * 100 * 10, 0) / 10 AS rate_pct
FROM ({CONVERTING_ADS_SQL})"""
PIVOT_WEEK_RATES_SQL = (
    f"""{_DASHBOARD_SELECT} * FROM dashboard WHERE "Date" <> 'Total'"""
)
DASHBOARD_TOTAL_SQL = f"""{_DASHBOARD_SELECT} * FROM dashboard WHERE "Date" = 'Total'"""
COHORTS_NEWEST_FIRST_SQL = (
    f"{_DASHBOARD_SELECT} DISTINCT cohort_week FROM spending_days ORDER BY 1 DESC"
)
FORMAT_DATES_SQL = f"""{_DASHBOARD_SELECT} DISTINCT strftime(cohort_week, '%d-%b-%y') AS label,
strftime(cohort_week, '%Y-%m-%d') AS iso_date FROM spending_days"""

CREATE_TABLES_SQL = """
SELECT 'ad_daily' AS table_name, count(*) AS row_count FROM ad_daily
UNION ALL SELECT 'ad_week_snapshots', count(*) FROM ad_week_snapshots
UNION ALL SELECT unnest(['cohort_grid', 'rejected_rows', 'rejected_pages']), 0"""

_STORED_WEEKS_SELECT = f"WITH {core.STORED_WEEKS} SELECT"

BACKFILL_WINDOWS_SQL = f"WITH {jobs.BACKFILL_WINDOWS} SELECT * FROM windows"
UPSERT_AD_WEEK_SQL = jobs.REFRESH_SNAPSHOT_SQL
NULL_NON_FINITE_SQL = f"{_STORED_WEEKS_SELECT} * FROM stored_weeks"
SORT_DAILY_SQL = f"{SCAN_AD_DAILY_SQL} ORDER BY date_start, ad_id"
SORT_AD_HISTORY_SQL = (
    f"{core.COHORT_AD_WEEK_SQL} ORDER BY cohort_week, ad_id, week_offset"
)
SORT_SNAPSHOT_SQL = f"{_STORED_WEEKS_SELECT} {core.SERVED_COLUMNS} FROM stored_weeks ORDER BY {core.WEEK_KEY}"
PAGE_ROWS_SQL = f"""{_STORED_WEEKS_SELECT} row_number() OVER (ORDER BY {core.WEEK_KEY}) AS position,
(position - 1) // 1000 + 1 AS page_no, {core.SERVED_COLUMNS} FROM stored_weeks"""
SINK_CSV_SQL = core.COHORT_AD_WEEK_SQL
SINK_JSON_RECORDS_SQL = NULL_NON_FINITE_SQL
