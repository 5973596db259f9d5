"""Reports built from the JSON action arrays in the daily table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.actions import action_list
from launchlens.functions.metrics import cast_to_doubles, ratio, roas, sums
from launchlens.functions.parsing import to_count, to_money
from launchlens.functions.sqltext import to_columns, literal
from launchlens.settings import Settings

# Funnel stages after impressions, as (count column, action type, conversion rate column).
FUNNEL_STAGES = (
    ("link_clicks", "link_click", "click_rate"),
    ("carts", "add_to_cart", "cart_rate"),
    ("checkouts", "checkout_start", "checkout_rate"),
    ("purchases", "purchase", "purchase_rate"),
)

# Maps each revenue column to the purchase action field that it sums.
ATTRIBUTION_FIELDS = {
    "revenue": "value",
    "click_revenue": "7d_click",
    "view_revenue": "1d_view",
}


def aggregate_by_action_type(daily: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate ad-days, count and value by action type, and flag the purchase types."""

    def entries_expr(column: str, count_expr: str, amount_expr: str) -> str:
        entry = f"struct(lower(a.action_type) AS kind, {count_expr} AS count, {amount_expr} AS amount)"
        return f"transform({action_list(column)}, a -> {entry})"

    counts = entries_expr("raw_actions", "a.value", "string(NULL)")
    amounts = entries_expr("raw_action_values", "string(NULL)", "a.value")
    # Sorting makes a row's duplicate types adjacent, so counting ad-days needs no extra shuffle.
    return (
        daily.selectExpr(f"sort_array(concat({counts}, {amounts})) AS entries")
        .selectExpr("entries", "posexplode_outer(entries) AS (index, entry)")
        .filter("entry.kind IS NOT NULL")
        .groupBy(*to_columns("entry.kind AS action_type"))
        .agg(
            *to_columns(
                "count_if(NOT get(entries, index - 1).kind <=> entry.kind) AS ad_days",
                f"coalesce(sum({to_count('entry.count')}), 0) AS total_count",
                f"double(coalesce(sum({to_money('entry.amount')}), 0)) AS total_value",
            )
        )
        .selectExpr(
            "action_type",
            f"contains(action_type, {literal(settings.purchase_marker.lower())}) AS is_purchase",
            "ad_days",
            "total_count",
            "total_value",
        )
    )


def _explode_actions(daily: DataFrame, array_expr: str) -> DataFrame:
    """Explode an action array, adding a lowercase `kind`; `day_once` flags one row per ad-day."""
    return daily.selectExpr(
        "*", f"posexplode_outer({array_expr}) AS (index, element)"
    ).selectExpr(
        "*", "lower(element.action_type) AS kind", "coalesce(index, 0) = 0 AS day_once"
    )


def compute_campaign_funnels(daily: DataFrame) -> DataFrame:
    """Compute each campaign's funnel counts and conversion rates, from impressions to purchases."""
    stages = ["impressions", *(column for column, _, _ in FUNNEL_STAGES)]
    count_expr = to_count("element.value")
    return (
        _explode_actions(daily, action_list("raw_actions"))
        .selectExpr(
            "campaign_id",
            "IF(day_once, impressions, 0) AS impressions",
            *(
                f"IF(kind = '{kind}', {count_expr}, 0) AS {column}"
                for column, kind, _ in FUNNEL_STAGES
            ),
        )
        .groupBy("campaign_id")
        .agg(*to_columns(*sums(*stages)))
        .selectExpr(
            "*",
            *(
                f"{ratio(column, previous_stage)} AS {rate_column}"
                for previous_stage, (column, _, rate_column) in zip(
                    stages, FUNNEL_STAGES
                )
            ),
        )
    )


def compute_attributed_revenue(daily: DataFrame, settings: Settings) -> DataFrame:
    """Compute each campaign's monthly purchase revenue, with click and view attribution."""
    is_purchase = f"contains(kind, {literal(settings.purchase_marker.lower())})"
    extra_fields = [field for field in ATTRIBUTION_FIELDS.values() if field != "value"]
    return (
        _explode_actions(daily, action_list("raw_action_values", *extra_fields))
        .selectExpr(
            "campaign_id",
            "trunc(date_start, 'month') AS month_start",
            "IF(day_once, spend, 0) AS spend",
            *(
                f"IF({is_purchase}, {to_money(f'element.`{field}`')}, 0) AS {column}"
                for column, field in ATTRIBUTION_FIELDS.items()
            ),
        )
        .groupBy("campaign_id", "month_start")
        .agg(*to_columns(*sums("spend", *ATTRIBUTION_FIELDS)))
        .selectExpr(
            "campaign_id",
            "month_start",
            *cast_to_doubles("spend", *ATTRIBUTION_FIELDS),
            f"{roas('click_revenue')} AS click_roas",
        )
    )
