"""Helpers for running reference SQL in DuckDB, comparing results and inspecting query plans."""

import importlib
import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from launchlens.catalog import named_queries
from launchlens.schemas import INPUT_TABLES

QUERIES = named_queries()


def get_reference_sql(name: str) -> str | None:
    """Return a query's reference SQL from its sibling `sql` module, or None if it has none."""
    package = QUERIES[name].__module__.rpartition(".")[0]
    return getattr(
        importlib.import_module(f"{package}.sql"), f"{name.upper()}_SQL", None
    )


def run_sql(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def _normalize_table(table: pa.Table) -> tuple[list, list[tuple]]:
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    sort_order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return (
        [(name, str(column.type)) for name, column in zip(table.column_names, columns)],
        sorted(rows, key=lambda row: _nulls_first_key(row[i] for i in sort_order)),
    )


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-10)
    return left == right


def assert_frame_equal(df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and floating-point rounding error."""
    schema, rows = _normalize_table(df.toArrow())
    expected_schema, expected_rows = _normalize_table(expected)
    assert schema == expected_schema, f"{schema} != {expected_schema}"
    for row, expected_row in zip(rows, expected_rows):
        assert all(map(_is_close, row, expected_row)), f"{row} != {expected_row}"
    assert len(rows) == len(
        expected_rows
    ), f"{len(rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, name: str, data_dir) -> None:
    assert_frame_equal(df, run_sql(get_reference_sql(name), data_dir))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def executed_plans(spark):
    """Yield a list that is filled on exit with the physical plan of each query run in the block."""
    store = spark._jsparkSession.sharedState().statusStore()

    def iter_executions_newest_first():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList()
        return (executions.apply(index) for index in reversed(range(executions.size())))

    previous_id = next(
        (execution.executionId() for execution in iter_executions_newest_first()), -1
    )
    plans = []
    yield plans
    for execution in iter_executions_newest_first():
        if execution.executionId() <= previous_id:
            break
        plans.append(execution.physicalPlanDescription())


def assert_scalable(df: DataFrame) -> None:
    """Assert the plan has no Cartesian or nested loop join, Python UDF or unpartitioned window."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan
