"""The exact analytical queries in DuckDB SQL, for the tests to compare with."""

from launchlens.operators import sql as core

_CREATIVE_KEY_TEMPLATE = "nullif(nullif(trim(lower({}), ' '), ''), 'untitled ad')"

HIT_THRESHOLD_SWEEP_SQL = f"""
WITH {core.COHORTS}
SELECT cohort_week, min_purchases, min_roas, count(DISTINCT ad_id) AS total_ads,
       count(DISTINCT ad_id) FILTER (
           spend > 0 AND purchases >= min_purchases
           AND revenue * 10 >= spend * (min_roas * 10)::INT) AS hit_ads,
       100 * hit_ads / total_ads AS hit_pct
FROM weeks, (VALUES (1), (5), (10), (20), (50)) AS p(min_purchases),
     (VALUES (1.0), (1.2), (1.4), (2.0), (3.0)) AS r(min_roas)
GROUP BY 1, 2, 3"""

CAMPAIGN_ROLLUP_SQL = f"""
WITH {core.COHORTS}
SELECT CASE grouping(campaign_id, adset_id) WHEN 0 THEN 'adset' WHEN 1 THEN 'campaign'
            ELSE 'total' END AS grain,
       campaign_id, adset_id, count(*) AS total_ads, count(first_hit_week) AS hit_ads,
       coalesce(sum(spend), 0)::DOUBLE AS spend, coalesce(sum(purchases), 0)::BIGINT AS purchases,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       {core.roas("sum(revenue)", "sum(spend)")} AS roas
FROM ads GROUP BY ROLLUP (campaign_id, adset_id)"""

TOP_ADS_PER_COHORT_SQL = f"""
WITH {core.COHORTS}
SELECT cohort_week,
       row_number() OVER (
           PARTITION BY cohort_week ORDER BY ads.revenue DESC, ads.spend, ad_id)::INT AS place,
       ad_id, ad_name_at_launch, first_hit_week, {core.METRIC_COLUMNS}, {core.roas()} AS roas
FROM ads WHERE hit = 1 QUALIFY place <= 10"""

WEEK_TRANSITIONS_SQL = f"""
WITH {core.COHORTS},
states AS (
    SELECT {core.WEEK_KEY},
           CASE hit_bucket WHEN 1 THEN 'hit' WHEN 0 THEN 'miss' ELSE 'absent' END AS state
    FROM (FROM launches, {core.WEEK_NUMBERS}) LEFT JOIN weeks USING ({core.WEEK_KEY})),
moves AS (
    SELECT a.cohort_week, a.week_offset AS from_week, a.state AS from_state, b.state AS to_state,
           count(*) AS ad_count
    FROM states a JOIN states b ON a.ad_id = b.ad_id AND b.week_offset = a.week_offset + 1
    GROUP BY ALL)
SELECT *, ad_count / sum(ad_count) OVER (PARTITION BY cohort_week, from_week, from_state) AS share
FROM moves"""

TIME_TO_FIRST_HIT_SQL = f"""
WITH {core.COHORTS},
risks AS (
    SELECT campaign_id, week_offset,
           count(*) FILTER (finished AND (first_hit_week < week_offset) IS NOT TRUE) AS at_risk,
           count(*) FILTER (finished AND first_hit_week = week_offset) AS first_hits
    FROM (SELECT *, first_spend_date + 7 * week_offset <= DATE '2025-11-23' AS finished
          FROM ads, {core.WEEK_NUMBERS})
    GROUP BY ALL)
SELECT *, 1 - product(IF(at_risk > 0, 1 - first_hits / at_risk, 1)) OVER (
    PARTITION BY campaign_id ORDER BY week_offset) AS hit_share
FROM risks"""

COST_PER_HIT_SQL = f"""
WITH {core.COHORTS},
cohorts AS (
    SELECT cohort_week, count(*) AS total_ads, count(first_hit_week) AS hit_ads,
           sum(spend)::DOUBLE AS spend,
           coalesce(sum(spend) FILTER (hit = 0), 0)::DOUBLE AS miss_spend
    FROM ads GROUP BY cohort_week)
SELECT *, spend / nullif(hit_ads, 0) AS cost_per_hit,
       sum(spend) OVER recent / nullif(sum(hit_ads) OVER recent, 0) AS trailing_cost_per_hit
FROM cohorts WINDOW recent AS (ORDER BY cohort_week RANGE INTERVAL 21 DAYS PRECEDING)"""

REVENUE_CONCENTRATION_SQL = f"""
WITH {core.COHORTS}
SELECT ad_id, cohort_week, row_number() OVER ranked AS place, revenue::DOUBLE AS revenue,
       (sum(revenue) OVER ranked)::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS revenue_share,
       place / count(*) OVER () AS ad_share
FROM ads WHERE revenue > 0 WINDOW ranked AS (ORDER BY ads.revenue DESC, ad_id)"""

DAYS_TO_PAYBACK_SQL = f"""
WITH {core.COHORTS},
running AS (
    SELECT *, sum(spend - revenue) OVER (PARTITION BY ad_id ORDER BY age_days) AS short FROM kept),
paid AS (
    SELECT *, min(age_days) FILTER (short <= 0) OVER (PARTITION BY ad_id) AS payback_day
    FROM running)
SELECT ad_id, first_spend_date, payback_day,
       count(*) FILTER (age_days > payback_day AND short > 0) > 0 AS lost_again,
       greatest(max(short), 0)::DOUBLE AS max_shortfall,
       (sum(revenue) - sum(spend))::DOUBLE AS net_return
FROM paid GROUP BY 1, 2, 3"""

COHORT_RETURN_CURVE_SQL = f"""
WITH {core.COHORTS}
SELECT cohort_week, n::INT AS age_days, sum(spend)::DOUBLE AS spend,
       sum(revenue)::DOUBLE AS revenue, {core.roas("sum(revenue)", "sum(spend)")} AS roas
FROM kept JOIN range(28) AS numbers(n) ON kept.age_days <= n
GROUP BY cohort_week, n HAVING max(first_spend_date) + n::INT < DATE '2025-11-23'"""

CTR_FATIGUE_SQL = f"""
WITH {core.COHORTS}
SELECT ad_id, count(*)::INT AS point_count, avg(ctr) AS mean_ctr,
       covar_pop(ctr, age_days) / var_pop(age_days) AS slope,
       mean_ctr - slope * avg(age_days) AS intercept
FROM kept JOIN scanned USING (ad_id, date_start)
WHERE kept.spend > 0 AND impressions > 0 AND isfinite(ctr) GROUP BY ad_id HAVING count(*) >= 5"""

STOP_RULE_BACKTEST_SQL = f"""
WITH {core.COHORTS},
limits(spend_limit) AS (VALUES (25), (50), (100), (200), (400)),
running AS (
    SELECT ad_id, age_days, sum(spend) OVER so_far AS spent, sum(purchases) OVER so_far AS sold
    FROM kept WINDOW so_far AS (PARTITION BY ad_id ORDER BY age_days)),
stops AS (
    SELECT spend_limit, ad_id, min(age_days) AS stop_day FROM running, limits
    WHERE spent >= spend_limit AND sold <= 0 GROUP BY ALL)
SELECT spend_limit, (SELECT count(*) FROM ads) AS total_ads, count(DISTINCT ad_id) AS stopped_ads,
       count(DISTINCT ad_id) FILTER (hit = 1) AS stopped_hits,
       coalesce(sum(kept.spend) FILTER (age_days > stop_day), 0)::DOUBLE AS saved_spend,
       coalesce(sum(kept.revenue) FILTER (age_days > stop_day), 0)::DOUBLE AS lost_revenue
FROM limits LEFT JOIN stops USING (spend_limit) LEFT JOIN ads USING (ad_id)
LEFT JOIN kept USING (ad_id) GROUP BY spend_limit"""

POST_WINDOW_PERFORMANCE_SQL = f"""
WITH {core.COHORTS}
SELECT cohort_week, hit, count(DISTINCT a.ad_id) AS total_ads,
       count(DISTINCT a.ad_id) FILTER (d.spend > 0) AS surviving_ads,
       coalesce(sum(d.spend), 0)::DOUBLE AS later_spend,
       coalesce(sum(d.purchases), 0)::BIGINT AS later_purchases,
       coalesce(sum(d.revenue), 0)::DOUBLE AS later_revenue,
       {core.roas("later_revenue", "later_spend")} AS later_roas
FROM ads a LEFT JOIN ad_daily d
  ON a.ad_id = d.ad_id AND date_start BETWEEN first_spend_date + 28 AND DATE '2025-11-23'
GROUP BY 1, 2"""

LAUNCH_VS_CAMPAIGN_SQL = f"""
WITH {core.COHORTS}
SELECT w.ad_id, w.campaign_id, first_spend_date, roas,
       count(DISTINCT p.ad_id) FILTER (p.spend > 0) AS peer_ads,
       coalesce(sum(p.spend), 0)::DOUBLE AS peer_spend,
       coalesce(sum(p.revenue), 0)::DOUBLE AS peer_revenue,
       IF(peer_spend > 0, peer_revenue / peer_spend, NULL) AS peer_roas
FROM weeks w LEFT JOIN scanned p
  ON p.campaign_id = w.campaign_id AND p.ad_id <> w.ad_id
 AND p.date_start BETWEEN first_spend_date AND first_spend_date + 6
WHERE week_offset = 1 GROUP BY 1, 2, 3, 4"""

ROLLING_CAMPAIGN_ROAS_SQL = f"""
WITH calendar AS (
    SELECT campaign_id,
           unnest(generate_series(min(date_start), max(date_start), INTERVAL 1 DAY))::DATE
               AS date_start
    FROM ad_daily WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
days AS (
    SELECT campaign_id, date_start, coalesce(sum(spend), 0) AS s, coalesce(sum(revenue), 0) AS r
    FROM calendar LEFT JOIN ad_daily USING (campaign_id, date_start) GROUP BY ALL),
rolled AS (
    SELECT campaign_id, date_start, s::DOUBLE AS spend, r::DOUBLE AS revenue,
           (sum(s) OVER seven)::DOUBLE AS spend_7d, (sum(r) OVER seven)::DOUBLE AS revenue_7d,
           {core.roas("revenue_7d", "spend_7d")} AS roas_7d
    FROM days WINDOW seven AS (PARTITION BY campaign_id ORDER BY date_start ROWS 6 PRECEDING))
SELECT a.*, b.roas_7d AS previous_roas_7d
FROM rolled a LEFT JOIN rolled b
  ON a.campaign_id = b.campaign_id AND b.date_start = a.date_start - 7"""

SPEND_FLIGHTS_SQL = """
WITH runs AS (
    SELECT *, date_start - row_number() OVER (PARTITION BY ad_id ORDER BY date_start)::INT AS run
    FROM ad_daily WHERE spend > 0)
SELECT ad_id, row_number() OVER flights::INT AS flight_no, min(date_start) AS first_day,
       max(date_start) AS last_day, sum(spend)::DOUBLE AS spend,
       coalesce(sum(purchases), 0)::BIGINT AS purchases,
       coalesce(sum(revenue), 0)::DOUBLE AS revenue,
       (min(date_start) - lag(max(date_start)) OVER flights - 1)::INT AS pause_days
FROM runs GROUP BY ad_id, run WINDOW flights AS (PARTITION BY ad_id ORDER BY run)"""

SPEND_SPIKES_SQL = """
WITH spending AS (SELECT * FROM ad_daily WHERE spend > 0)
SELECT d.ad_id, d.date_start, d.campaign_id, d.spend::DOUBLE AS spend,
       count(*)::INT AS history_days, median(h.spend::DECIMAL(28, 7))::DOUBLE AS median_spend,
       d.spend::DOUBLE / median_spend AS spike_ratio
FROM spending d JOIN spending h
  ON h.ad_id = d.ad_id AND h.date_start BETWEEN d.date_start - 14 AND d.date_start - 1
GROUP BY d.ad_id, d.date_start, d.campaign_id, d.spend
HAVING count(*) >= 5 AND d.spend > 3 * median(h.spend::DECIMAL(28, 7))"""

ACTION_TYPE_TOTALS_SQL = f"""
WITH elements AS (
    SELECT ad_id, date_start, true AS counted, unnest({core.parse_json_actions("raw_actions")}) AS a
    FROM ad_daily
    UNION ALL
    SELECT ad_id, date_start, false, unnest({core.parse_json_actions("raw_action_values")}) FROM ad_daily)
SELECT lower(a.action_type) AS action_type, {core.IS_PURCHASE} AS is_purchase,
       count(DISTINCT (ad_id, date_start)) AS ad_days,
       coalesce(sum({core.count("a.value")}) FILTER (counted), 0)::BIGINT AS total_count,
       coalesce(sum({core.to_money("a.value")}) FILTER (NOT counted), 0)::DOUBLE AS total_value
FROM elements WHERE a.action_type IS NOT NULL GROUP BY 1, 2"""


def _stage_count_sql(action_type: str) -> str:
    of_type = f"lower(a.action_type) = '{action_type}'"
    return f"sum({core.sum_action_counts('actions', of_type)})::BIGINT"


ACTION_FUNNEL_SQL = f"""
WITH stages AS (
    SELECT campaign_id, coalesce(sum(impressions), 0)::BIGINT AS impressions,
           {_stage_count_sql("link_click")} AS link_clicks, {_stage_count_sql("add_to_cart")} AS carts,
           {_stage_count_sql("checkout_start")} AS checkouts, {_stage_count_sql("purchase")} AS purchases
    FROM (SELECT *, {core.parse_json_actions("raw_actions")} AS actions FROM ad_daily)
    GROUP BY campaign_id)
SELECT *, IF(impressions > 0, link_clicks / impressions, NULL) AS click_rate,
       IF(link_clicks > 0, carts / link_clicks, NULL) AS cart_rate,
       IF(carts > 0, checkouts / carts, NULL) AS checkout_rate,
       IF(checkouts > 0, purchases / checkouts, NULL) AS purchase_rate
FROM stages"""


def _attributed_revenue_sql(member: str) -> str:
    amount = core.to_money(f"""(e ->> '$."{member}"')""")
    amounts = f"[{amount} FOR e IN elements IF contains(lower(e ->> 'action_type'), 'purchase')]"
    return f"coalesce(sum(list_sum({amounts})), 0)::DOUBLE"


ATTRIBUTION_SPLIT_SQL = f"""
SELECT campaign_id, date_trunc('month', date_start)::DATE AS month_start,
       coalesce(sum(spend), 0)::DOUBLE AS spend, {_attributed_revenue_sql("value")} AS revenue,
       {_attributed_revenue_sql("7d_click")} AS click_revenue, {_attributed_revenue_sql("1d_view")} AS view_revenue,
       {core.roas("click_revenue", "sum(spend)")} AS click_roas
FROM (SELECT *, json_extract({core.json_or_null("raw_action_values", "ARRAY")}, '$[*]') AS elements
      FROM ad_daily)
GROUP BY 1, 2"""

NAME_HISTORY_SQL = """
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY date_start) - row_number() OVER (
        PARTITION BY ad_id, ad_name, adset_name, campaign_name ORDER BY date_start) AS run
    FROM ad_daily)
SELECT ad_id, row_number() OVER versions::INT AS version_no, ad_name, adset_name, campaign_name,
       min(date_start) AS valid_from, lead(min(date_start)) OVER versions AS valid_to,
       count(*) AS day_count
FROM runs GROUP BY ad_id, ad_name, adset_name, campaign_name, run
WINDOW versions AS (PARTITION BY ad_id ORDER BY min(date_start))"""

CREATIVE_REUSE_SQL = f"""
WITH {core.COHORTS}
SELECT {_CREATIVE_KEY_TEMPLATE.format("ad_name_at_launch")} AS creative, count(*) AS total_ads,
       count(DISTINCT campaign_id) AS campaign_count, count(DISTINCT cohort_week) AS cohort_count,
       first(ad_id ORDER BY first_spend_date, ad_id) AS first_ad_id,
       first(hit ORDER BY first_spend_date, ad_id) AS first_hit,
       (sum(hit) - first_hit)::BIGINT AS relaunch_hits, sum(spend)::DOUBLE AS spend,
       sum(revenue)::DOUBLE AS revenue
FROM ads WHERE creative IS NOT NULL GROUP BY creative HAVING count(*) >= 2"""

CREATIVE_FAMILIES_SQL = f"""
WITH RECURSIVE uses AS (SELECT DISTINCT ad_id, {_CREATIVE_KEY_TEMPLATE.format("ad_name")} AS creative
                        FROM ad_daily),
spokes AS (
    SELECT ad_id AS a, min(ad_id) OVER (PARTITION BY creative) AS b FROM uses
    WHERE creative IS NOT NULL),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(ad_id, origin) AS (
    SELECT DISTINCT ad_id, ad_id FROM uses
    UNION
    SELECT b, origin FROM reached JOIN links ON a = ad_id WHERE origin < b),
members AS (SELECT ad_id, min(origin) AS family_id FROM reached GROUP BY ad_id),
families AS (
    SELECT family_id, count(DISTINCT ad_id) AS family_ads,
           coalesce(sum(spend), 0)::DOUBLE AS family_spend,
           min(date_start) FILTER (spend > 0) AS family_launch
    FROM members JOIN ad_daily USING (ad_id) GROUP BY family_id)
SELECT ad_id, families.* FROM members JOIN families USING (family_id)"""
