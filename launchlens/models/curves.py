"""K-means clustering of ads by their spend distribution over the tracked weeks.

MLlib's k-means seeds its initialization per partition, so its clusters depend on how the input is
partitioned. Here the initial centroids depend only on the data, and all sums are exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from launchlens.functions.metrics import ratio
from launchlens.functions.sqltext import array_literal, to_columns
from launchlens.runtime import stage_for_reuse
from launchlens.settings import WEEKS

SHARE_COLUMNS = tuple(f"share_{week}" for week in WEEKS)

Centroids = Sequence[Sequence[float]]

# Baseline initialization: ads that spent evenly for one, two, three and four weeks.
_EVEN_SPEND_CENTROIDS = [
    [1 / num_weeks if week <= num_weeks else 0.0 for week in WEEKS]
    for num_weeks in WEEKS
]
_NUM_CLUSTERS = len(_EVEN_SPEND_CENTROIDS)
_NUM_SAMPLED_INITS = 5
_MIN_GAIN = 0.01

# Shares and distances are summed as integer multiples of 1 / _FIXED_POINT_SCALE.
_FIXED_POINT_SCALE = 10**7


def spend_shares(window_days: DataFrame) -> DataFrame:
    """Return each week's share of an ad's spend, counting only days with positive spend."""
    share_exprs = [
        f"{ratio(f'sum(IF(week_offset = {week}, spend, 0))', 'sum(spend)')} AS {name}"
        for week, name in zip(WEEKS, SHARE_COLUMNS)
    ]
    return (
        window_days.filter("spend > 0").groupBy("ad_id").agg(*to_columns(*share_exprs))
    )


def cluster_shares(shares: DataFrame) -> DataFrame:
    """Add a 1-based `cluster_no` to the output of `spend_shares`.

    Runs several initializations together, in one scan per iteration, until the best fit converges.
    Each further iteration must fill an empty cluster or reduce the integer cost by a minimum
    fraction, so the loop terminates quickly.
    """
    points = stage_for_reuse(shares, "spend-shares")
    fits = _evaluate_centroids(
        points, [_EVEN_SPEND_CENTROIDS, *_sample_initial_centroids(points)]
    )
    best = min(fits)
    while True:
        fits = _evaluate_centroids(points, [fit.following for fit in fits])
        previous, best = best, min(best, *fits)
        if not previous.leaves_cluster_unused and best.cost >= previous.cost * (
            1 - _MIN_GAIN
        ):
            break
    return _assign_clusters(points, [best.centres]).selectExpr(
        *shares.columns, "cluster + 1 AS cluster_no"
    )


@dataclass(frozen=True, order=True)
class _ClusteringFit:
    """The cost of `centres` and the next centroids (`following`). Better fits sort first."""

    leaves_cluster_unused: bool
    cost: int
    centres: Centroids
    following: Centroids


def _sample_initial_centroids(points: DataFrame) -> list[Centroids]:
    sampled = points.orderBy(*to_columns("xxhash64(ad_id)", "ad_id")).head(
        _NUM_SAMPLED_INITS * _NUM_CLUSTERS
    )
    centroids = [[point[name] for name in SHARE_COLUMNS] for point in sampled]
    return [
        centroids[i - _NUM_CLUSTERS : i]
        for i in range(_NUM_CLUSTERS, len(centroids) + 1, _NUM_CLUSTERS)
    ]


def _assign_clusters(
    points: DataFrame, centroid_sets: Sequence[Centroids]
) -> DataFrame:
    """Return each point's nearest `cluster` and squared `distance` per centroid set (`start`)."""
    centroid_arrays = ", ".join(
        array_literal(x for centroid in centroids for x in centroid)
        for centroids in centroid_sets
    )

    def squared_distance_expr(cluster: int) -> str:
        diffs = [
            f"({name} - centres[{cluster * len(SHARE_COLUMNS) + i}])"
            for i, name in enumerate(SHARE_COLUMNS)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return (
        points.selectExpr(
            "*", f"posexplode(array({centroid_arrays})) AS (start, centres)"
        )
        .selectExpr(
            "*",
            f"array({', '.join(map(squared_distance_expr, range(_NUM_CLUSTERS)))}) AS distances",
        )
        .selectExpr(
            "*",
            "array_min(distances) AS distance",
            "int(array_position(distances, array_min(distances)) - 1) AS cluster",
        )
    )


def _evaluate_centroids(
    points: DataFrame, centroid_sets: Sequence[Centroids]
) -> list[_ClusteringFit]:
    share_sums = ", ".join(
        f"sum(bigint({name} * {_FIXED_POINT_SCALE}))" for name in SHARE_COLUMNS
    )
    cluster_stats = (
        _assign_clusters(points, centroid_sets)
        .groupBy("start", "cluster")
        .agg(
            *to_columns(
                "count(*) AS size",
                f"sum(bigint(distance * {_FIXED_POINT_SCALE})) AS cost",
                f"array({share_sums}) AS total",
                "max(distance) AS reach",
            )
        )
        .collect()
    )
    return [
        _update_centroids(
            points,
            centroids,
            {row.cluster: row for row in cluster_stats if row.start == i},
        )
        for i, centroids in enumerate(centroid_sets)
    ]


def _update_centroids(
    points: DataFrame, centroids: Centroids, cluster_stats: dict[int, Row]
) -> _ClusteringFit:
    """Reseed an empty cluster at the farthest point, or else move centroids to cluster means."""
    cost = sum(stats.cost for stats in cluster_stats.values())
    next_centroids = list(centroids)
    empty_clusters = [i for i in range(_NUM_CLUSTERS) if i not in cluster_stats]
    if empty_clusters and any(stats.reach > 0 for stats in cluster_stats.values()):
        farthest = (
            _assign_clusters(points, [centroids])
            .orderBy("distance", *SHARE_COLUMNS, ascending=False)
            .first()
        )
        next_centroids[empty_clusters[0]] = [farthest[name] for name in SHARE_COLUMNS]
        return _ClusteringFit(True, cost, centroids, next_centroids)
    for i, stats in cluster_stats.items():
        next_centroids[i] = [
            total / _FIXED_POINT_SCALE / stats.size for total in stats.total
        ]
    return _ClusteringFit(False, cost, centroids, next_centroids)
