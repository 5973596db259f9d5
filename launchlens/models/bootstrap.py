"""Bootstrap confidence intervals for each cohort's return on ad spend (ROAS)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.functions.metrics import ratio, sums
from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.runtime import get_shuffle_partitions, stage


def bootstrap_roas_intervals(
    ads: DataFrame,
    confidence: float = 0.95,
    num_resamples: int = 1000,
    block_ads: int = 4096,
) -> DataFrame:
    """Return each cohort's ROAS and its percentile interval, using ads with positive spend.

    Uses the standard bootstrap regardless of cohort size. Each cohort is hash-partitioned into
    blocks of about `block_ads` ads. A multinomial allocates each resample's draws to the blocks,
    which then sample locally, so a large cohort is spread over many tasks without shuffling
    individual draws. Draws are seeded by cohort, block, resample and draw index, so results are
    deterministic.
    """
    ads_with_spend = stage(
        ads.filter("spend > 0").select("cohort_week", "ad_id", "spend", "revenue"),
        "ad-returns",
    )
    cohorts = ads_with_spend.groupBy("cohort_week").agg(
        *to_columns(
            "count(*) AS total_ads", f"{ratio('sum(revenue)', 'sum(spend)')} AS roas"
        )
    )
    cohort_cols = cohorts.columns
    block_expr = (
        f"pmod(xxhash64(ad_id), ceil(total_ads / {literal(block_ads)})) AS block"
    )
    member_expr = "struct(double(spend) AS spend, double(revenue) AS revenue)"
    # There is at most one cohort per calendar week, which bounds the broadcast size.
    bucketed_ads = ads_with_spend.join(
        cohorts.hint("broadcast"), "cohort_week"
    ).selectExpr("*", block_expr)
    # Blocks are small but compute-heavy, so fix the partition count instead of sizing by bytes.
    blocks = (
        bucketed_ads.repartition(
            get_shuffle_partitions(ads.sparkSession), "cohort_week", "block"
        )
        .groupBy(*cohort_cols, "block")
        .agg(*to_columns(f"sort_array(collect_list({member_expr})) AS members"))
        .join(
            allocate_block_draws(bucketed_ads, num_resamples).hint("merge"),
            ["cohort_week", "block"],
        )
    )
    tail_prob = (1 - confidence) / 2
    return (
        _resample_blocks(blocks, [*cohort_cols, "block"])
        .groupBy(*cohort_cols, "resample")
        .agg(*to_columns(f"{ratio('sum(revenue)', 'sum(spend)')} AS drawn_roas"))
        .groupBy(*cohort_cols)
        .agg(
            *to_columns(
                f"percentile(drawn_roas, {array_literal([tail_prob, 1 - tail_prob])}) AS bounds"
            )
        )
        .selectExpr(*cohort_cols, "bounds[0] AS roas_low", "bounds[1] AS roas_high")
    )


def allocate_block_draws(bucketed_ads: DataFrame, num_resamples: int) -> DataFrame:
    """Return the number of `draws` in each resample per `cohort_week` and `block`.

    The multinomial is sampled as a sequence of conditional binomials, using only the block sizes.
    """

    def sample_draw_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for cohort in (row for batch in batches for row in batch.to_pylist()):
            week = cohort["cohort_week"]
            remaining_ads = sum(block["count"] for block in cohort["sizes"])
            rng = np.random.default_rng(week.toordinal())
            remaining_draws = np.full(num_resamples, remaining_ads)
            for block in cohort["sizes"]:
                draws = rng.binomial(remaining_draws, block["count"] / remaining_ads)
                remaining_draws = remaining_draws - draws
                remaining_ads = remaining_ads - block["count"]
                allocation = {
                    "cohort_week": week,
                    "block": block["block"],
                    "draws": draws,
                }
                yield pa.RecordBatch.from_pylist([allocation])

    return (
        bucketed_ads.groupBy("cohort_week", "block")
        .count()
        .groupBy("cohort_week")
        .agg(*to_columns("sort_array(collect_list(struct(block, count))) AS sizes"))
        .mapInArrow(
            sample_draw_counts, "cohort_week DATE, block BIGINT, draws ARRAY<BIGINT>"
        )
    )


def _resample_blocks(blocks: DataFrame, key_cols: list[str]) -> DataFrame:
    """Sum sampled spend and revenue per block and resample, as decimals so later sums are exact."""
    sample_expr = "members[int(pmod(xxhash64(cohort_week, block, resample, draw), size(members)))]"
    return (
        blocks.selectExpr(
            *key_cols, "members", "posexplode(draws) AS (resample, count)"
        )
        .filter("count > 0")
        .selectExpr("*", "explode(sequence(1, int(count))) AS draw")
        .selectExpr(*key_cols, "resample", f"{sample_expr} AS ad")
        .selectExpr(*key_cols, "resample", "ad.*")
        .groupBy(*key_cols, "resample")
        .agg(*to_columns(*sums("spend", "revenue")))
        .selectExpr(
            *key_cols,
            "resample",
            "CAST(spend AS DECIMAL(38, 6)) AS spend",
            "CAST(revenue AS DECIMAL(38, 6)) AS revenue",
        )
    )
