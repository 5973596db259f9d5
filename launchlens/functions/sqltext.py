"""Helpers for composing SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

Scalar = str | date | Decimal | float | int


def literal(value: Scalar) -> str:
    """Render `value` as a SQL literal. Strings are hex-encoded, so they need no escaping."""
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(int(value))


def array_literal(values: Iterable[Scalar]) -> str:
    """Render `values` as a SQL array literal."""
    return f"array({', '.join(map(literal, values))})"


def any_column_differs(left: str, right: str, columns: Iterable[str]) -> str:
    """Check whether two aliased rows differ in any of `columns`, using null-safe equality."""
    return f"NOT ({' AND '.join(f'{left}.{column} <=> {right}.{column}' for column in columns)})"


def once(struct_expr: str) -> str:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Spark inlines a regular column's expression into every filter that references it. Using a
    generator blocks predicate pushdown and avoids the repeated evaluation.
    """
    return f"inline(array({struct_expr}))"


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`. Also works inside lambda functions."""
    return f"transform(array({value}), {name} -> {body})[0]"


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expression strings to Columns for use in `agg`."""
    return [F.expr(expr) for expr in exprs]
