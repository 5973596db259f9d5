"""DuckDB SQL reference implementations of the closed-form models, used by the tests."""

from launchlens.operators import sql as core

PROJECT_OPEN_COHORTS_SQL = f"""
WITH {core.COHORTS},
ad_weeks AS (
    SELECT *, first_spend_date + 7 * week_offset <= DATE '2025-11-23' AS finished
    FROM ads, {core.WEEK_NUMBERS}),
rates AS (
    SELECT week_offset, count(*) FILTER (first_hit_week = week_offset) / count(*) AS rate
    FROM ad_weeks WHERE finished AND (first_hit_week < week_offset) IS NOT TRUE GROUP BY 1),
expectations AS (
    SELECT ad_id, cohort_week, hit, NOT bool_and(finished) AS running,
           IF(hit = 1, 1, 1 - product(IF(finished, 1, 1 - coalesce(rate, 0)))) AS expectation
    FROM ad_weeks LEFT JOIN rates USING (week_offset) GROUP BY 1, 2, 3)
SELECT cohort_week, count(*) AS total_ads, count(*) FILTER (running) AS open_ads,
       sum(hit)::BIGINT AS hit_ads, 100 * avg(expectation) AS projected_hit_pct
FROM expectations GROUP BY cohort_week"""

SPEND_RESPONSE_SQL = """
WITH days AS (
    SELECT campaign_id, ad_id, spend, coalesce(revenue, 0) AS revenue FROM ad_daily
    WHERE spend > 0 AND campaign_id IS NOT NULL),
centred AS (
    SELECT *, spend - avg(spend) OVER ad AS x, revenue - avg(revenue) OVER ad AS y,
           spend <> min(spend) OVER ad AS varies
    FROM days WINDOW ad AS (PARTITION BY campaign_id, ad_id))
SELECT campaign_id, count(*) AS ad_days, count(DISTINCT ad_id) AS ad_count,
       sum(revenue)::DOUBLE / sum(spend)::DOUBLE AS average_roas,
       IF(bool_or(varies), sum(x * y) / sum(x * x), NULL) AS marginal_roas
FROM centred GROUP BY campaign_id HAVING count(*) >= 30"""
