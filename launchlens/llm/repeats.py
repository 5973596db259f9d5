"""Handle duplicate rows (same ID and text), which a faulty source may produce in any quantity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from launchlens.operators.ranking import number_rows
from launchlens.operators.rows import top_n_per_key
from launchlens.runtime import stage


def add_global_row_number(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a 1-based `position` column ordered by `order_by`. Tied rows get consecutive positions.

    A unique tiebreaker ID lets the sort split any number of tied rows across partitions. These IDs
    depend on how the input was read, so they are materialized before use.
    """
    with_ids = stage(
        df.selectExpr("*", "monotonically_increasing_id() AS serial"), "serials"
    )
    return number_rows(with_ids, [*order_by, "serial"]).select(*df.columns, "position")


def deduplicate_for_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return one arbitrary row of `df` per `key` in `keys_df`, reducing duplicates pre-shuffle."""
    return top_n_per_key(df, [key], key, 1).join(keys_df.select(key).distinct(), key)
