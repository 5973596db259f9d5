"""Generic DataFrame helpers for schema conformance, deduplication and upserts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from launchlens.functions.metrics import finite
from launchlens.functions.sqltext import literal
from launchlens.runtime import stage, estimate_task_count
from launchlens.settings import DateRange


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of `schema`, filling missing ones with a SQL default or null."""
    column_exprs = {**(defaults or {}), **{name: name for name in rows.columns}}
    return rows.selectExpr(
        *(
            f"CAST({column_exprs.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
            f" AS {field.name}"
            for field in schema
        )
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return conform_to_schema(spark.range(1).filter("false"), schema)


def build_date_spine(spark: SparkSession, date_range: DateRange) -> DataFrame:
    """Return one `date_start` row for each day in `date_range`."""
    return spark.range(date_range.day_count, numPartitions=1).selectExpr(
        f"date_add({literal(date_range.first)}, int(id)) AS date_start"
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def null_non_finite(rows: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in every floating-point column."""
    return rows.selectExpr(
        *(
            (
                f"{finite(f'`{name}`')} AS `{name}`"
                if dtype in ("double", "float")
                else f"`{name}`"
            )
            for name, dtype in rows.dtypes
        )
    )


def top_n_per_key(
    rows: DataFrame, key_cols: Sequence[str], order_by: str, n: int
) -> DataFrame:
    """Return the first `n` rows per key by the SQL `order_by`, with a 1-based rank in `place`.

    Spark pushes rank limits of up to 1,000 into each map task before the shuffle, so even a hot
    key shuffles only `n` rows per task.
    """
    rank_expr = (
        f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by})"
    )
    return rows.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {literal(n)}"
    )


def latest_per_key(
    rows: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Handles hot keys like `top_n_per_key`."""
    order_by = ", ".join(f"{name} DESC" for name in version_cols)
    return top_n_per_key(rows, key_cols, order_by, 1).drop("place")


def deduplicate_hot_keys(
    rows: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Keep only the latest row for keys with over `max_rows` rows; other rows are not shuffled."""
    hot_keys_df = stage(
        rows.groupBy(*key_cols).count().filter(f"count > {literal(max_rows)}"),
        "hot-keys",
    )
    if hot_keys_df.isEmpty():
        return rows
    latest_df = latest_per_key(
        rows.join(hot_keys_df, list(key_cols), "left_semi"), key_cols, version_cols
    )
    return rows.join(hot_keys_df, list(key_cols), "left_anti").unionByName(latest_df)


def join_totals(
    rows: DataFrame, totals_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Left-join each row to its group's aggregated totals, handling skewed groups.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    An aggregate on the join key would reuse its partitioning, so the totals are rebalanced first.
    """
    return rows.join(totals_df.hint("rebalance"), list(key_cols), "left")


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `updates_df` into `existing_df`, replacing matched rows in full and adding the rest."""
    unchanged_df = existing_df.join(
        updates_df.select(*key_cols), list(key_cols), "left_anti"
    )
    return updates_df.select(*existing_df.columns).unionByName(unchanged_df)


def repartition_by_group(
    rows: DataFrame,
    group_col: str,
    group_sizes: Mapping[str | None, int],
    hash_cols: Sequence[str],
) -> DataFrame:
    """Repartition `rows` evenly, with as few groups per partition as possible.

    Adds the partition ID as `task`. `group_sizes` gives the row count for each value of the string
    column `group_col`. Small groups share a partition; large ones are split by hashing `hash_cols`.
    """
    total_rows = max(1, sum(group_sizes.values()))
    num_partitions = estimate_task_count(rows.sparkSession, total_rows)
    if num_partitions == 1:
        return rows.selectExpr("*", "0 AS task").repartition(1)
    span_exprs = [
        f"named_struct('label', {'string(NULL)' if label is None else literal(label)},"
        f" 'first_row', {offset}L, 'row_count', {size}L)"
        for (label, size), offset in zip(
            group_sizes.items(), accumulate(group_sizes.values(), initial=0)
        )
    ]
    spans_df = rows.sparkSession.range(1).selectExpr(
        f"explode(array({', '.join(span_exprs)})) AS span"
    )
    position_expr = f"span.first_row + pmod(xxhash64({', '.join([group_col, *hash_cols])}), span.row_count)"
    return (
        rows.join(
            spans_df.hint("broadcast"),
            rows[group_col].eqNullSafe(spans_df["span.label"]),
            "left",
        )
        .selectExpr(
            "* EXCEPT (span)",
            f"int(coalesce({position_expr}, 0) * {num_partitions} DIV {total_rows}) AS task",
        )
        .repartitionById(num_partitions, "task")
    )


def apply_upserts(
    rows: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Apply successive batches of upserts, like `upsert_rows`, using a single sort.

    `turn` is 0 for existing rows and increases with each batch. For each key, keeps all rows from
    the latest batch containing it, or only that batch's highest version if `version_cols` is given.
    Rows with the same key must match on the `within` columns. A key with a null replaces nothing.
    """
    window = f"""OVER (
        PARTITION BY {", ".join([*within, *key_cols])}
        ORDER BY {", ".join(f"{name} DESC" for name in ("turn", *version_cols))}
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
    keep_predicate = (
        "place = 1 OR last_turn = 0" if version_cols else "turn = last_turn"
    )
    return (
        rows.selectExpr(
            "*", f"row_number() {window} AS place", f"max(turn) {window} AS last_turn"
        )
        .filter(
            " OR ".join([keep_predicate, *(f"{name} IS NULL" for name in key_cols)])
        )
        .drop("place", "last_turn", "turn")
    )
