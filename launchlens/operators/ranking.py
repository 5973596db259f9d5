"""Global row numbers and running totals without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from launchlens.functions.sqltext import array_literal, to_columns, literal
from launchlens.runtime import get_shuffle_partitions, stage


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], amount: str = "0"
) -> DataFrame:
    """Number rows by the total ordering `order_by` and add a running sum of the decimal `amount`.

    Adds `position` (1-based), `row_total`, `running_amount` and `amount_total`.

    Rows are range-partitioned into partitions of roughly equal size. Each is numbered separately
    and offset by the totals of the preceding partitions. Only those totals, one row per shuffle
    partition, are collected to the driver. Spark picks range boundaries by sampling, so the
    partitioned data is staged to ensure both passes see the same partitions.
    """
    staged_df = stage(
        df.repartitionByRange(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS slice",
            f"CAST({amount} AS DECIMAL(38, 6)) AS amount",
        ),
        "slices",
    )
    stats_rows = (
        staged_df.groupBy("slice")
        .agg(*to_columns("count(*)", "coalesce(sum(amount), 0)"))
        .collect()
    )
    stats_by_id = {
        partition_id: (count, total) for partition_id, count, total in stats_rows
    }
    partition_stats = [
        stats_by_id.get(i, (0, Decimal(0)))
        for i in range(max(stats_by_id, default=0) + 1)
    ]
    row_offsets = list(accumulate((count for count, _ in partition_stats), initial=0))
    with localcontext(prec=38):
        amount_offsets = list(
            accumulate((total for _, total in partition_stats), initial=Decimal(0))
        )

    window = (
        Window.partitionBy("slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Hash partitioning on so few IDs would give some tasks several ranges and leave a third idle.
    numbered_df = staged_df.repartitionById(
        get_shuffle_partitions(df.sparkSession), "slice"
    ).withColumns(
        {
            "position": F.row_number().over(window),
            "running_amount": F.sum("amount").over(window),
        }
    )
    return numbered_df.selectExpr(
        *df.columns,
        f"bigint(position) + {array_literal(row_offsets)}[slice] AS position",
        f"bigint({row_offsets[-1]}) AS row_total",
        f"running_amount + {array_literal(amount_offsets)}[slice] AS running_amount",
        f"{literal(amount_offsets[-1])} AS amount_total",
    )
