"""Data quality checks for the stored daily table and snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.actions import action_list
from launchlens.functions.dates import cohort_week_start
from launchlens.functions.metrics import finite, sums
from launchlens.functions.sqltext import any_column_differs, to_columns, literal, once
from launchlens.operators import reports
from launchlens.schemas import DAY_KEY, WEEK_KEY
from launchlens.settings import WEEK_COUNT, Settings

# Amounts are stored as floating point, so treat differences up to half a cent as rounding error.
MONEY_TOLERANCE = 0.005


def find_action_list_mismatches(daily: DataFrame, settings: Settings) -> DataFrame:
    """Find stored ad-days whose purchases or revenue do not match their raw action lists."""
    purchases_expr = reports.purchase_count_expr(settings, action_list("raw_actions"))
    revenue_expr = reports.purchase_value_expr(
        settings, action_list("raw_action_values")
    )
    recomputed = daily.selectExpr(
        *DAY_KEY,
        "purchases",
        "revenue",
        once(
            f"struct({purchases_expr} AS list_purchases, {revenue_expr} AS list_revenue)"
        ),
    )
    metrics_match = "purchases = list_purchases AND revenue = list_revenue"
    mismatches = recomputed.filter(f"({metrics_match}) IS NOT TRUE")
    return mismatches.select(
        *DAY_KEY, "purchases", "list_purchases", "revenue", "list_revenue"
    )


def count_snapshot_violations(snapshot: DataFrame, settings: Settings) -> DataFrame:
    """Count the snapshot rows that violate each ad-week validation rule."""
    metric_exprs = [
        *map(finite, ("spend", "revenue", "roas")),
        "purchases",
        "hit_bucket",
        "hit_cum",
    ]
    has_invalid_metric = " OR ".join(f"{expr} IS NULL" for expr in metric_exprs)
    expected_hit = f"""int(purchases >= {literal(settings.min_purchases)}
                           AND roas >= {literal(float(settings.min_roas))})"""
    violation_predicates = {
        "week_range": f"week_offset NOT BETWEEN 1 AND {WEEK_COUNT}",
        "not_monday": "weekday(cohort_week) <> 0",
        "bad_metric": has_invalid_metric,
        "wrong_hit": f"NOT ({has_invalid_metric}) AND hit_bucket <> {expected_hit}",
        "hit_cum_falls": "hit_cum < earlier_hit_cum",
    }
    row_checks = (*violation_predicates, "several_cohorts")
    stack_rows = [
        f"'{name}', checked_rows, {name}" for name in (*row_checks, "empty_table")
    ]
    prior_weeks_window = """OVER (PARTITION BY ad_id, cohort_week ORDER BY week_offset
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    counts_per_ad = (
        snapshot.selectExpr(
            "*", f"max(hit_cum) {prior_weeks_window} AS earlier_hit_cum"
        )
        .groupBy("ad_id")
        .agg(
            *to_columns(
                "count(*) AS checked_rows",
                *(
                    f"count_if({predicate}) AS {name}"
                    for name, predicate in violation_predicates.items()
                ),
                "IF(min(cohort_week) < max(cohort_week), count(*), 0) AS several_cohorts",
            )
        )
    )
    totals = counts_per_ad.selectExpr(
        *sums("checked_rows", *row_checks), "bigint(count(*) = 0) AS empty_table"
    )
    return totals.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (check_name, checked_rows, violations)"
    )


def diff_snapshot(
    snapshot: DataFrame, weeks: DataFrame, settings: Settings
) -> DataFrame:
    """Return ad-weeks that are 'missing' (rebuild only), 'orphan' (snapshot only) or 'changed'.

    Stored cohorts before the lookback window are excluded because they are never rebuilt.
    """
    metrics_struct = "struct(spend, purchases, revenue, hit_bucket, hit_cum)"
    lookback_snapshot = snapshot.filter(
        f"cohort_week >= {cohort_week_start(literal(settings.scan_range.first))}"
    )
    stored = lookback_snapshot.selectExpr(*WEEK_KEY, f"{metrics_struct} AS stored")
    rebuilt = weeks.selectExpr(*WEEK_KEY, f"{metrics_struct} AS rebuilt")
    amounts_match = " AND ".join(
        f"abs(stored.{name} - double(rebuilt.{name})) <= {literal(MONEY_TOLERANCE)}"
        for name in ("spend", "revenue")
    )
    counts_differ = any_column_differs(
        "stored", "rebuilt", ("purchases", "hit_bucket", "hit_cum")
    )
    return (
        stored.join(rebuilt, list(WEEK_KEY), "full")
        .selectExpr(
            *WEEK_KEY,
            f"""CASE WHEN stored IS NULL THEN 'missing'
                     WHEN rebuilt IS NULL THEN 'orphan'
                     WHEN {counts_differ} OR ({amounts_match}) IS NOT TRUE THEN 'changed'
                END AS drift""",
            "stored.purchases AS stored_purchases",
            "rebuilt.purchases AS rebuilt_purchases",
            "stored.hit_cum AS stored_hit_cum",
            "rebuilt.hit_cum AS rebuilt_hit_cum",
        )
        .filter("drift IS NOT NULL")
    )
