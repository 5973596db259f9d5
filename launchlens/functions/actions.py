"""Aggregations over the action arrays of a report row.

An array has one element per action type, and the same sale may appear under several types. All
matching elements are summed. Null elements, null types and non-numeric values are ignored.
"""

from __future__ import annotations

from pyspark.sql.types import ArrayType

from launchlens.functions.documents import parse_strict_json
from launchlens.functions.parsing import to_count, to_money
from launchlens.functions.sqltext import literal
from launchlens.schemas import STRING, schema_of


def action_list(json_text: str, *extra_fields: str) -> str:
    """Parse a JSON action array, returning an empty array unless it is a well-formed array."""
    action_schema = schema_of(
        **dict.fromkeys(("action_type", "value", *extra_fields), STRING)
    )
    return (
        f"coalesce({parse_strict_json(json_text, ArrayType(action_schema))}, array())"
    )


def actions_to_json(actions: str) -> str:
    """Serialize an action array to JSON, including null fields."""
    return f"to_json({actions}, map('ignoreNullFields', 'false'))"


def type_contains(substring: str) -> str:
    """Build a case-insensitive predicate for actions whose type contains `substring`."""
    return f"contains(lower(a.action_type), {literal(substring.lower())})"


def type_equals(action_type: str) -> str:
    """Build a case-insensitive predicate for actions whose type equals `action_type`."""
    return f"lower(a.action_type) = {literal(action_type.lower())}"


def total_count(actions: str, predicate: str) -> str:
    """Sum matching values after truncating each toward zero; return 0 if none match."""
    merge_fn = f"(total, a) -> IF({predicate}, total + coalesce({to_count('a.value')}, 0), total)"
    return f"coalesce(aggregate({actions}, 0L, {merge_fn}), 0)"


def sum_action_values(actions: str, predicate: str) -> str:
    """Sum matching values as decimals, each rounded to six places; return 0 if none match."""
    next_total = f"CAST(total + coalesce({to_money('a.value')}, 0) AS DECIMAL(28, 6))"
    merge_fn = f"(total, a) -> IF({predicate}, {next_total}, total)"
    return f"coalesce(aggregate({actions}, CAST(0 AS DECIMAL(28, 6)), {merge_fn}), 0)"
