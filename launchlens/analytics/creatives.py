"""Ad name history and creative reuse, with creatives identified by ad name."""

from __future__ import annotations

from pyspark.sql import DataFrame

from launchlens.functions.metrics import sums
from launchlens.functions.names import non_placeholder_creative_key
from launchlens.functions.sqltext import to_columns
from launchlens.operators.components import connected_components
from launchlens.operators.rows import join_totals
from launchlens.runtime import stage

NAME_COLUMNS = ("ad_name", "adset_name", "campaign_name")


def build_name_history(daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's names, valid over [`valid_from`, `valid_to`)."""
    names = f"struct({', '.join(NAME_COLUMNS)})"
    ad_window = "PARTITION BY ad_id ORDER BY date_start"
    unbounded_frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        daily.selectExpr(
            "*",
            f"row_number() OVER ({ad_window}) AS day_no",
            f"count(*) OVER ({ad_window} {unbounded_frame}) AS ad_days",
            f"lag({names}) OVER ({ad_window}) AS previous_names",
        )
        .filter(f"NOT previous_names <=> {names}")
        .selectExpr(
            "ad_id",
            f"row_number() OVER ({ad_window}) AS version_no",
            *NAME_COLUMNS,
            "date_start AS valid_from",
            f"lead(date_start) OVER ({ad_window}) AS valid_to",
            f"coalesce(lead(day_no) OVER ({ad_window}), ad_days + 1) - day_no AS day_count",
        )
    )


def summarize_relaunches(ads: DataFrame) -> DataFrame:
    """Summarize first-launch and relaunch results for creatives launched as multiple ads."""
    first_launch = "min(struct(first_spend_date, ad_id, hit))"
    return (
        ads.selectExpr(
            "*", f"{non_placeholder_creative_key('ad_name_at_launch')} AS creative"
        )
        .filter("creative IS NOT NULL")
        .groupBy("creative")
        .agg(
            *to_columns(
                "count(*) AS total_ads",
                "count(DISTINCT campaign_id) AS campaign_count",
                "count(DISTINCT cohort_week) AS cohort_count",
                f"{first_launch}.ad_id AS first_ad_id",
                f"{first_launch}.hit AS first_hit",
                f"sum(hit) - {first_launch}.hit AS relaunch_hits",
                "double(sum(spend)) AS spend",
                "double(sum(revenue)) AS revenue",
            )
        )
        .filter("total_ads >= 2")
    )


def build_creative_families(daily: DataFrame) -> DataFrame:
    """Assign each ad to a family of ads linked transitively by any name they have shared.

    Families are connected components of a graph with creatives as nodes and renames as edges.
    Each ad is anchored to its alphabetically first creative, so sharing a name adds no edges,
    regardless of how many ads share it.
    """
    ad_creatives = stage(
        daily.groupBy(
            *to_columns(
                "ad_id", f"{non_placeholder_creative_key('ad_name')} AS creative"
            )
        )
        .agg(
            *to_columns(
                *sums("spend"), "min(date_start) FILTER (WHERE spend > 0) AS launch"
            )
        )
        .selectExpr("*", "min(creative) OVER (PARTITION BY ad_id) AS anchor"),
        "creative-uses",
    )
    edges = ad_creatives.filter("creative <> anchor").selectExpr(
        "anchor AS a", "creative AS b"
    )
    ads = ad_creatives.groupBy("ad_id", "anchor").agg(
        *to_columns(*sums("spend"), "min(launch) AS launch")
    )
    named_ads = ads.filter("anchor IS NOT NULL")
    family_totals = _aggregate_family_totals(
        named_ads, connected_components(edges).toDF("anchor", "component")
    )
    singletons = ads.filter("anchor IS NULL").selectExpr(
        "ad_id",
        "ad_id AS family_id",
        "1L AS family_ads",
        "double(spend) AS family_spend",
        "launch AS family_launch",
    )
    return singletons.unionByName(
        join_totals(named_ads, family_totals, ["anchor"]).select(*singletons.columns)
    )


def _aggregate_family_totals(ads: DataFrame, components: DataFrame) -> DataFrame:
    """Return the family-level totals for each anchor creative."""
    anchors = (
        ads.groupBy("anchor")
        .agg(
            *to_columns(
                "min(ad_id) AS id",
                "count(*) AS ads",
                *sums("spend"),
                "min(launch) AS launch",
            )
        )
        .join(components, "anchor", "left")
        .selectExpr("*", "coalesce(component, anchor) AS family")
    )
    members = stage(anchors, "family-members")
    totals = members.groupBy("family").agg(
        *to_columns(
            "min(id) AS family_id",
            "sum(ads) AS family_ads",
            "double(sum(spend)) AS family_spend",
            "min(launch) AS family_launch",
        )
    )
    return join_totals(members.select("anchor", "family"), totals, ["family"])
