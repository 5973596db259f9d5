"""DuckDB reference queries that give tests the expected output of the batch jobs."""

from launchlens.operators import sql as core

IS_YESTERDAY = "date_start = DATE '2025-11-22'"
IN_ROLLING_WINDOW = "date_start BETWEEN DATE '2025-11-09' AND DATE '2025-11-22'"

BACKFILL_WINDOWS = f"""
spans AS (
    SELECT DATE '2024-11-23' + 30 * n::INT AS window_start,
           least(window_start + 29, DATE '2025-11-22') AS window_end
    FROM range(13) AS numbers(n)),
windows AS (
    SELECT *, (SELECT count(DISTINCT row_id) FROM raw_insights WHERE {core.TESTING}
               AND {core.day("date_start")} BETWEEN window_start AND window_end) AS fetched_rows
    FROM spans)"""

_UPSERTED_SNAPSHOT = f"""
SELECT {core.SNAPSHOT_COLUMNS} FROM weeks
UNION ALL
SELECT {core.SNAPSHOT_COLUMNS} FROM stored_weeks ANTI JOIN weeks USING ({core.WEEK_KEY})"""

_PAGE_FACTS = f"""{core.PAGES},
reports AS (
    SELECT * FROM page_rows SEMI JOIN pulls
    ON load_id = pull_id AND attempt = last_attempt AND status = 'complete'),
{core.FACTS}"""

INGEST_INSIGHT_PAGES_SQL = (
    f"WITH {_PAGE_FACTS}, {core.upsert_cte()} SELECT * FROM merged"
)

DAILY_INCREMENT_SQL = (
    f"WITH {core.LANDED_FACTS}, {core.upsert_cte(IS_YESTERDAY)} SELECT * FROM merged"
)

UPSERT_AD_DAILY_SQL = (
    f"WITH {core.LANDED_FACTS}, {core.upsert_cte()} SELECT * FROM merged"
)

RESTATE_LATE_ROWS_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte(IN_ROLLING_WINDOW)}
SELECT m.*, d.ad_id IS NOT NULL AND (
    m.spend IS DISTINCT FROM d.spend OR m.purchases IS DISTINCT FROM d.purchases
    OR m.revenue IS DISTINCT FROM d.revenue) AS restated
FROM merged m LEFT JOIN ad_daily d USING (ad_id, date_start)"""

BACKFILL_AD_DAILY_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte()}, {BACKFILL_WINDOWS}
SELECT window_start, window_end, fetched_rows,
       count(l.ad_id) FILTER (d.ad_id IS NULL) AS inserted,
       count(l.ad_id) FILTER (d.ad_id IS NOT NULL) AS replaced, count(m.ad_id) AS stored_rows,
       coalesce(sum(m.spend), 0)::DOUBLE AS stored_spend,
       coalesce(sum(m.purchases), 0)::BIGINT AS stored_purchases,
       coalesce(sum(m.revenue), 0)::DOUBLE AS stored_revenue
FROM windows
LEFT JOIN merged m ON m.date_start BETWEEN window_start AND window_end
LEFT JOIN loaded l ON l.ad_id = m.ad_id AND l.date_start = m.date_start
LEFT JOIN ad_daily d ON d.ad_id = m.ad_id AND d.date_start = m.date_start
GROUP BY ALL"""

INGEST_REJECTS_SQL = f"""
WITH {core.LANDED_FACTS}
SELECT row_id, load_id, reason,
       CASE reason WHEN 'missing_ad_id' THEN ad_id WHEN 'bad_impressions' THEN impressions
            WHEN 'bad_reach' THEN reach WHEN 'bad_spend' THEN spend WHEN 'bad_ctr' THEN ctr
            ELSE date_start END AS bad_value
FROM checked WHERE reason IS NOT NULL"""

REFRESH_SNAPSHOT_SQL = f"WITH {core.COHORTS}, {core.STORED_WEEKS} {_UPSERTED_SNAPSHOT}"

DAILY_JOB_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte(IS_YESTERDAY)}, {core.cohort_ctes("merged")},
{core.STORED_WEEKS} {_UPSERTED_SNAPSHOT}"""

REBUILD_CHANGED_ADS_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte(IN_ROLLING_WINDOW)}, {core.cohort_ctes("merged")}, {core.STORED_WEEKS}
SELECT {core.SNAPSHOT_COLUMNS} FROM weeks SEMI JOIN loaded USING (ad_id)
UNION ALL
SELECT {core.SNAPSHOT_COLUMNS} FROM stored_weeks ANTI JOIN loaded USING (ad_id)"""

COHORT_GRID_SQL = f"""
WITH {core.COHORTS}
SELECT cohort_week, week_offset,
       100 * count(*) FILTER (first_hit_week <= week_offset) / count(*) AS hit_pct,
       count(*)::INT AS total_ads
FROM ads, {core.WEEK_NUMBERS} GROUP BY ALL"""

AUDIT_AD_WEEK_SQL = f"""
WITH audited AS (
    SELECT ad_id, {core.DIMENSIONS}, {core.day("date_start")} AS date_start,
           {core.to_money("spend")} AS spend, {core.sum_action_counts("actions")} AS purchases,
           {core.sum_action_amounts("action_values")} AS revenue
    FROM raw_insights WHERE ad_id IS NOT NULL AND {core.TESTING}
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date_start ORDER BY loaded_at DESC, row_id DESC) = 1),
{core.cohort_ctes("audited", "date_start BETWEEN DATE '2024-10-28' AND DATE '2024-11-08'")}
SELECT {core.SNAPSHOT_COLUMNS} FROM weeks"""

LAUNCH_DAILY_SQL = f"WITH {core.SPENDING_DAYS} SELECT * FROM spending_days"

EXPORT_DAILY_CSV_SQL = (
    f"WITH {core.COHORTS} SELECT {core.COHORT_INPUT_COLUMNS} FROM scanned"
)

EXPORT_AD_WEEKS_SQL = f"""
WITH {core.STORED_WEEKS}
SELECT {core.SERVED_COLUMNS}, count(*) OVER () AS manifest_count
FROM stored_weeks
WHERE cohort_week BETWEEN DATE '2024-06-03' AND DATE '2025-10-27'
  AND contains(lower(campaign_name_at_launch), 'testing')"""

_METRIC_SUMS = """coalesce(sum(spend), 0)::DOUBLE AS spend,
    coalesce(sum(purchases), 0)::BIGINT AS purchases,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue"""


def _summary_by_date_sql(
    table_name: str, date_expr: str, source: str, *agg_exprs: str
) -> str:
    columns = (
        f"'{table_name}' AS table_name",
        f"{date_expr} AS table_date",
        "count(*) AS row_count",
        *agg_exprs,
    )
    return f"SELECT {', '.join(columns)} FROM {source} GROUP BY ALL"


_TABLES_BY_DATE = " UNION ALL BY NAME ".join(
    [
        _summary_by_date_sql("ad_daily", "date_start", "daily", _METRIC_SUMS),
        _summary_by_date_sql(
            "ad_week_snapshots", "cohort_week", f"({_UPSERTED_SNAPSHOT})", _METRIC_SUMS
        ),
        """SELECT 'cohort_grid' AS table_name, cohort_week AS table_date, 4 AS row_count,
                  100 * sum(hit) / count(*) AS hit_pct FROM ads GROUP BY cohort_week""",
        _summary_by_date_sql(
            "rejected_rows", "make_timestamp(epoch_us(loaded_at))::DATE", "bad_rows"
        ),
        _summary_by_date_sql(
            "rejected_pages", "make_timestamp(epoch_us(fetched_at))::DATE", "bad_pages"
        ),
    ]
)

WAREHOUSE_INVENTORY_SQL = f"""
WITH from_pages AS (WITH {_PAGE_FACTS} SELECT * FROM winners),
daily AS (
    SELECT {core.FACT_COLUMNS} FROM from_pages
    UNION ALL
    SELECT * FROM ({UPSERT_AD_DAILY_SQL}) ANTI JOIN from_pages USING (ad_id, date_start)),
bad_rows AS (WITH {core.LANDED_FACTS} SELECT * FROM checked WHERE reason IS NOT NULL),
bad_pages AS (WITH {core.PAGES} SELECT * FROM pages WHERE doc IS NULL),
{core.cohort_ctes("daily")}, {core.STORED_WEEKS}
{_TABLES_BY_DATE}"""
