"""DuckDB reference queries that tests use to verify each streaming job's final output."""

from launchlens.operators import sql as core

STREAM_AD_DAILY_SQL = (
    f"WITH {core.LANDED_FACTS}, {core.upsert_cte()} SELECT * FROM merged"
)

STREAM_PAGE_INGEST_SQL = f"""
WITH {core.PAGES}, reports AS (SELECT * FROM page_rows), {core.FACTS}
SELECT {core.FACT_COLUMNS}, row_id AS page_id FROM winners"""

STREAM_COHORT_SNAPSHOT_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte()}, {core.cohort_ctes("merged")}
SELECT {core.SNAPSHOT_COLUMNS} FROM weeks"""

STREAM_CAMPAIGN_TOTALS_SQL = f"""
WITH {core.LANDED_FACTS}
SELECT campaign_id, date_start, count(*) AS ad_count, coalesce(sum(spend), 0)::DOUBLE AS spend,
       sum(purchases)::BIGINT AS purchases, sum(revenue)::DOUBLE AS revenue,
       {core.roas("sum(revenue)", "sum(spend)")} AS roas
FROM winners GROUP BY campaign_id, date_start"""

STREAM_LOAD_MONITOR_SQL = """
SELECT to_timestamp(epoch_us(loaded_at) // 600000000 * 600) AS window_start,
       coalesce(job_kind, 'unknown') AS job_kind, count(DISTINCT row_id) AS total_rows,
       count(*) - count(DISTINCT row_id) AS repeated_rows,
       count(DISTINCT row_id) FILTER (
           coalesce(ad_id, '') = '' OR coalesce(date_start, '') = '') AS skipped,
       max(loaded_at) AS last_loaded_at
FROM raw_insights LEFT JOIN load_runs USING (load_id) GROUP BY 1, 2"""

STREAM_LAUNCHES_SQL = f"""
WITH {core.LANDED_FACTS}, {core.cohort_ctes("winners", "true")}
SELECT ad_id, first_spend_date, cohort_week, ad_name_at_launch, campaign_id,
       spend::DOUBLE AS launch_spend
FROM kept WHERE age_days = 0"""

STREAM_RESTATEMENTS_SQL = f"""
WITH {core.LANDED_FACTS},
histories AS (
    SELECT ad_id, date_start, list(facts ORDER BY loaded_at, row_id) AS h FROM facts GROUP BY ALL)
SELECT ad_id, date_start, len(h) AS report_count, h[1].loaded_at AS first_loaded_at,
       h[-1].loaded_at AS last_loaded_at,
       (coalesce(h[-1].spend, 0) - coalesce(h[1].spend, 0))::DOUBLE AS spend_delta,
       h[-1].purchases - h[1].purchases AS purchases_delta,
       (h[-1].revenue - h[1].revenue)::DOUBLE AS revenue_delta
FROM histories WHERE spend_delta <> 0 OR purchases_delta <> 0 OR revenue_delta <> 0"""
