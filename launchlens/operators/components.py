"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from launchlens.functions.sqltext import to_columns
from launchlens.runtime import stage_for_reuse


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of the undirected edges (`a`, `b`) to a representative node, `component`.

    Each iteration merges every node into the lowest-hashed node in its neighbourhood, using a new
    salt. This removes a constant fraction of the nodes, so even a path graph converges in a
    logarithmic number of iterations. Adjacency lists are never materialised: a high-degree node
    costs only a partial aggregation and a join that adaptive query execution can split.
    """
    mappings = []
    for salt in count():
        mapping_df = stage_for_reuse(_find_merge_targets(edges_df, salt), "merges")
        mappings.append(mapping_df)
        edges_df = stage_for_reuse(_contract_edges(edges_df, mapping_df), "edges")
        if edges_df.isEmpty():
            break
    labels_df = mappings.pop()
    for previous_mapping_df in reversed(mappings):
        roots_df = labels_df.selectExpr("node AS component", "component AS onward")
        labels_df = previous_mapping_df.join(
            roots_df.hint("merge"), "component", "left"
        ).selectExpr("node", "coalesce(onward, component) AS component")
    return labels_df


def _find_merge_targets(edges_df: DataFrame, salt: int) -> DataFrame:
    def hash_rank_expr(node: str) -> str:
        return f"struct(xxhash64({salt}, {node}) AS rank, {node} AS node)"

    min_endpoint = f"least({hash_rank_expr('a')}, {hash_rank_expr('b')})"
    return (
        edges_df.selectExpr("explode(array(a, b)) AS node", f"{min_endpoint} AS low")
        .groupBy("node")
        .agg(*to_columns("min(low).node AS component"))
    )


def _contract_edges(edges_df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    # Node and edge counts are similar, so neither side is worth broadcasting.
    return (
        edges_df.join(mapping_df.toDF("a", "x").hint("merge"), "a")
        .join(mapping_df.toDF("b", "y").hint("merge"), "b")
        .filter("x <> y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )
