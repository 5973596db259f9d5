"""DuckDB reference queries that give tests the expected output of the data quality queries."""

from launchlens.operators import sql as core

INGEST_COUNTS_SQL = f"""
WITH {core.LANDED_FACTS},
landed AS (SELECT load_id, count(*) AS n FROM raw_insights GROUP BY load_id)
SELECT load_id, job_kind, coalesce(n, 0) AS landed_rows, count(row_id) AS total_rows,
       count(row_id) FILTER (reason LIKE 'missing%') AS skipped,
       count(row_id) FILTER (reason LIKE 'bad%') AS rejected,
       count(row_id) FILTER (reason IS NULL) AS sent,
       count(DISTINCT date_start || ad_id) FILTER (reason IS NULL) AS distinct_keys
FROM checked JOIN landed USING (load_id) FULL JOIN load_runs USING (load_id) GROUP BY ALL"""

TRIAGE_REJECTS_SQL = f"""
WITH {core.LANDED_FACTS},
junk AS (
    SELECT ad_id, {core.day("date_start")} AS date_start, row_id, loaded_at, reason,
           count(*) OVER (PARTITION BY ad_id, date_start) AS rejected_rows
    FROM checked WHERE {core.TESTING} AND reason LIKE 'bad%' AND reason <> 'bad_date'
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date_start ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT ad_id, date_start, rejected_rows, j.row_id AS last_row_id, reason,
       CASE WHEN w.loaded_at > j.loaded_at OR w.loaded_at = j.loaded_at AND w.row_id > j.row_id
            THEN 'recovered'
            WHEN w.row_id IS NOT NULL OR d.ad_id IS NOT NULL THEN 'stale'
            ELSE 'missing' END AS outcome
FROM junk j LEFT JOIN winners w USING (ad_id, date_start)
LEFT JOIN ad_daily d USING (ad_id, date_start)"""


def _field_profile_sql(field: str) -> str:
    if field.startswith("date_"):
        parsed = core.day(field)
    else:
        parsed = (
            core.number(field)
            if field in ("impressions", "reach", "spend", "ctr")
            else field
        )
    return f"""
    SELECT load_id, '{field}' AS field_name, count(*) AS row_count,
           count(*) - count({field}) AS null_count, count(*) FILTER ({field} = '') AS empty_count,
           count(DISTINCT {field}) AS distinct_count, max(length({field}))::INT AS max_length,
           count(*) FILTER ({field} <> '' AND {parsed} IS NULL) AS invalid_count
    FROM reports GROUP BY load_id"""


PROFILE_RAW_FIELDS_SQL = f"""
WITH {core.LANDED_REPORTS} {" UNION ALL ".join(map(_field_profile_sql, core.TEXT_FIELDS.split(", ")))}"""

LOAD_COVERAGE_SQL = """
WITH days AS (SELECT DATE '2024-11-23' + n::INT AS d FROM range(365) AS numbers(n)),
landed AS (SELECT DISTINCT ad_id, d FROM raw_insights JOIN days ON date_start = d::VARCHAR
           WHERE ad_id <> ''),
held AS (SELECT ad_id, date_start AS d FROM ad_daily)
SELECT d AS date_start,
       (SELECT count(*) FROM load_runs WHERE d BETWEEN since_date AND until_date) AS loads_asked,
       (SELECT count(*) FROM held WHERE held.d = days.d) AS stored_ads,
       (SELECT count(*) FROM landed WHERE landed.d = days.d) AS landed_ads,
       (SELECT count(*) FROM (FROM landed EXCEPT FROM held) x WHERE x.d = days.d) AS landed_only,
       (SELECT count(*) FROM (FROM held EXCEPT FROM landed) x WHERE x.d = days.d) AS stored_only
FROM days"""

CONVERSION_LAG_SQL = f"""
WITH {core.LANDED_FACTS},
lagged AS (
    SELECT *, (make_timestamp(epoch_us(loaded_at))::DATE - date_start)::INT AS lag_days FROM facts
    QUALIFY row_number() OVER (
        PARTITION BY ad_id, date_start, lag_days ORDER BY loaded_at DESC, row_id DESC) = 1),
finals AS (
    SELECT ad_id, date_start, max(lag_days) AS last_lag, arg_max(purchases, lag_days) AS settled
    FROM lagged GROUP BY ALL)
SELECT lag_days, count(*) AS ad_days, count(*) FILTER (purchases <> settled) AS restated,
       sum(purchases)::BIGINT AS early_purchases, sum(settled)::BIGINT AS final_purchases,
       IF(final_purchases > 0, early_purchases / final_purchases, NULL) AS completeness
FROM lagged JOIN finals USING (ad_id, date_start) WHERE lag_days < last_lag GROUP BY lag_days"""

RECONCILE_STORED_METRICS_SQL = f"""
SELECT ad_id, date_start, purchases,
       {core.sum_action_counts(core.parse_json_actions("raw_actions"))} AS list_purchases, revenue,
       {core.sum_action_amounts(core.parse_json_actions("raw_action_values"))} AS list_revenue
FROM ad_daily
WHERE purchases IS DISTINCT FROM list_purchases OR revenue IS DISTINCT FROM list_revenue"""

_HAS_VALID_METRICS = """(isfinite(spend) AND isfinite(revenue) AND isfinite(roas)
             AND purchases + hit_bucket + hit_cum IS NOT NULL)"""
_SAME_AD_SUBQUERY = "SELECT 1 FROM ad_week_snapshots o WHERE o.ad_id = s.ad_id"
_RULES = {
    "week_range": "week_offset NOT IN (1, 2, 3, 4)",
    "not_monday": "dayname(cohort_week) <> 'Monday'",
    "bad_metric": f"{_HAS_VALID_METRICS} IS NOT TRUE",
    "wrong_hit": f"{_HAS_VALID_METRICS} AND hit_bucket <> (purchases >= 10 AND roas >= 1.4)::INT",
    "hit_cum_falls": f"""EXISTS ({_SAME_AD_SUBQUERY} AND o.cohort_week = s.cohort_week
                                 AND o.week_offset < s.week_offset AND o.hit_cum > s.hit_cum)""",
    "several_cohorts": f"EXISTS ({_SAME_AD_SUBQUERY} AND o.cohort_week <> s.cohort_week)",
}

CHECK_AD_WEEK_SQL = """
SELECT 'empty_table' AS check_name, count(*) AS checked_rows, (count(*) = 0)::BIGINT AS violations
FROM ad_week_snapshots""" + "".join(
    f" UNION ALL SELECT '{name}', count(*), count(*) FILTER ({rule}) FROM ad_week_snapshots s"
    for name, rule in _RULES.items()
)

SNAPSHOT_DRIFT_SQL = f"""
WITH {core.COHORTS}, {core.STORED_WEEKS}
SELECT {core.WEEK_KEY},
       CASE WHEN s.ad_id IS NULL THEN 'missing' WHEN w.ad_id IS NULL THEN 'orphan'
            ELSE 'changed' END AS drift,
       s.purchases AS stored_purchases, w.purchases AS rebuilt_purchases,
       s.hit_cum AS stored_hit_cum, w.hit_cum AS rebuilt_hit_cum
FROM (FROM stored_weeks WHERE cohort_week >= DATE '2024-11-18') s
FULL JOIN weeks w USING ({core.WEEK_KEY})
WHERE (s.purchases = w.purchases AND s.hit_bucket = w.hit_bucket AND s.hit_cum = w.hit_cum
       AND abs(s.spend - w.spend::DOUBLE) <= 0.005
       AND abs(s.revenue - w.revenue::DOUBLE) <= 0.005) IS NOT TRUE"""


def _any_column_changed(columns: str) -> str:
    return " OR ".join(
        f"w.{name} IS DISTINCT FROM d.{name}" for name in columns.split(", ")
    )


UPSERT_CHANGE_FEED_SQL = f"""
WITH {core.LANDED_FACTS}
SELECT ad_id, date_start,
       CASE WHEN d.ad_id IS NULL THEN 'insert'
            WHEN {_any_column_changed("impressions, reach, spend, purchases, revenue")} THEN 'metrics'
            WHEN {_any_column_changed(core.DIMENSIONS)} THEN 'names' END AS change_kind,
       (coalesce(w.spend, 0) - coalesce(d.spend, 0))::DOUBLE AS spend_delta,
       w.purchases - coalesce(d.purchases, 0) AS purchases_delta,
       (w.revenue - coalesce(d.revenue, 0))::DOUBLE AS revenue_delta
FROM winners w LEFT JOIN ad_daily d USING (ad_id, date_start) WHERE change_kind IS NOT NULL"""

_LAUNCH_DATE = (
    f"min(date_start) FILTER (spend > 0 AND {core.IN_LOOKBACK} AND {core.TESTING})"
)

LAUNCH_SHIFTS_SQL = f"""
WITH {core.LANDED_FACTS}, {core.upsert_cte()}
SELECT ad_id, old_launch, new_launch,
       CASE WHEN old_launch IS NULL THEN 'new' WHEN new_launch IS NULL THEN 'lost'
            WHEN new_launch > old_launch THEN 'later' ELSE 'earlier' END AS shift_kind,
       (new_launch - old_launch)::INT AS shift_days,
       date_trunc('week', old_launch)::DATE AS old_cohort,
       date_trunc('week', new_launch)::DATE AS new_cohort
FROM (SELECT ad_id, {_LAUNCH_DATE} AS old_launch FROM ad_daily GROUP BY ad_id)
FULL JOIN (SELECT ad_id, {_LAUNCH_DATE} AS new_launch FROM merged GROUP BY ad_id) USING (ad_id)
WHERE old_launch IS DISTINCT FROM new_launch"""


def _grid_as_of_sql(cutoff: str) -> str:
    return f"""(
    WITH reports AS (
        SELECT *, 0 AS position FROM raw_insights
        WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '{cutoff} 00:00:00')),
    {core.FACTS}, {core.upsert_cte()}, {core.cohort_ctes("merged")}
    SELECT DATE '{cutoff}' AS cutoff_date, cohort_week, week_offset, count(*) AS total_ads,
           count(*) FILTER (first_hit_week <= week_offset) AS hit_ads
    FROM ads, {core.WEEK_NUMBERS} GROUP BY ALL)"""


_CUTOFFS = ("2025-11-03", "2025-11-10", "2025-11-17", "2025-11-24")

COHORT_GRID_HISTORY_SQL = f"""
WITH grids AS ({" UNION ALL ".join(map(_grid_as_of_sql, _CUTOFFS))})
SELECT g.*, 100 * g.hit_ads / g.total_ads AS hit_pct, g.hit_ads - p.hit_ads AS hit_ads_change
FROM grids g LEFT JOIN grids p ON p.cutoff_date = g.cutoff_date - 7
 AND p.cohort_week = g.cohort_week AND p.week_offset = g.week_offset"""

FALSE_LAUNCHES_SQL = f"""
WITH {core.COHORTS}
SELECT ad_id, cohort_week, first_spend_date AS seen_launch, min(date_start) AS true_launch,
       IF(true_launch < DATE '2024-11-23', 'lookback', 'campaign_name') AS cause,
       count(*) AS hidden_days, sum(spend)::DOUBLE AS hidden_spend
FROM launches JOIN ad_daily USING (ad_id)
WHERE spend > 0 AND date_start < first_spend_date GROUP BY 1, 2, 3"""

_PLAIN_PURCHASE = "lower(a.action_type) = 'purchase'"

RECOUNT_SINGLE_PURCHASE_TYPE_SQL = f"""
WITH recounted AS (
    SELECT * REPLACE (
        {core.sum_action_counts(core.parse_json_actions("raw_actions"), _PLAIN_PURCHASE)} AS purchases,
        {core.sum_action_amounts(core.parse_json_actions("raw_action_values"), _PLAIN_PURCHASE)} AS revenue)
    FROM ad_daily)
SELECT a.cohort_week, count(*) AS total_ads, sum(a.purchases)::BIGINT AS purchases,
       sum(a.revenue)::DOUBLE AS revenue, sum(a.hit)::BIGINT AS hit_ads,
       sum(b.purchases)::BIGINT AS single_purchases, sum(b.revenue)::DOUBLE AS single_revenue,
       sum(b.hit)::BIGINT AS single_hit_ads
FROM (WITH {core.COHORTS} FROM ads) a
JOIN (WITH {core.cohort_ctes("recounted")} FROM ads) b USING (ad_id) GROUP BY 1"""

COMPARE_HIT_DEFINITIONS_SQL = f"""
WITH {core.COHORTS}, {core.SPENDING_DAYS},
shown AS (SELECT ad_id, cohort_week, sum(purchases) AS purchases FROM spending_days GROUP BY ALL)
SELECT cohort_week, count(a.ad_id) AS core_ads, count(s.ad_id) AS dashboard_ads,
       count(*) FILTER (a.ad_id = s.ad_id) AS shared_ads,
       coalesce(sum(a.purchases), 0)::BIGINT AS core_purchases,
       coalesce(sum(s.purchases), 0)::BIGINT AS dashboard_purchases,
       count(*) FILTER (hit = 1) AS threshold_hit_ads,
       count(*) FILTER (s.ad_id IN (SELECT ad_id FROM converting)) AS converting_ads
FROM ads a FULL JOIN shown s USING (ad_id, cohort_week) GROUP BY 1"""

AUDIT_SAMPLE_SQL = f"""
WITH {core.COHORTS}
SELECT ad_id, cohort_week, hit, count(*) OVER (PARTITION BY cohort_week, hit) AS stratum_ads,
       stratum_ads / least(stratum_ads, 5) AS weight, {core.METRIC_COLUMNS}
FROM ads QUALIFY row_number() OVER (PARTITION BY cohort_week, hit ORDER BY sha256(ad_id)) <= 5"""
