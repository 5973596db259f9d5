"""Tests for scalar SQL expressions against hand-computed cases and pure-Python references."""

import json
import random
import re
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from launchlens.functions import actions, dates, metrics, names, parsing
from launchlens.functions.documents import parse_strict_json
from launchlens.functions.sqltext import literal
from launchlens.schemas import STRING, schema_of

NUMERIC_EXPRS = (parsing.to_count("t"), parsing.to_money("t"), parsing.to_rate("t"))
PARSED_JSON_EXPR = parse_strict_json(
    "t", schema_of(a=STRING, list=ArrayType(schema_of(b=STRING)))
)


def evaluate(spark, texts, *expressions):
    """Evaluate SQL expressions on string column `t`, returning one value or tuple per input."""
    result_df = spark.createDataFrame(
        [(text,) for text in texts], "t STRING"
    ).selectExpr(*expressions)
    return [tuple(row) if len(row) > 1 else row[0] for row in result_df.collect()]


@pytest.fixture(params=["true", "false"])
def any_ansi_mode(request, configure):
    configure({"ansi.enabled": request.param})


def test_numeric_parsing_matches_exact_arithmetic(spark, any_ansi_mode):
    texts = [
        "0",
        "12.9",
        "-1.9",
        " 3 ",
        "+.5",
        "5.",
        "1.e2",
        "25E-1",
        "0e99",
        "1e-999999999",
    ]
    texts += [
        "0.0000005",
        "-0.0000005",
        "0.00000049999999999999",
        "0.99999999999999999999",
    ]
    nines = "9" * 27
    texts += [
        f"0.{nines}",
        f"-19.{nines}",
        f"{nines}e-26",
        f"1.{'0' * 50}1",
        "0.0120e4",
        "100.0",
    ]
    texts += [
        "999999999999",
        "-999999999999.999999",
        "0000000000000000007",
        "123456789012.3456785",
    ]
    assert evaluate(spark, texts, *NUMERIC_EXPRS) == [
        (
            int(Decimal(text)),
            Decimal(text).quantize(Decimal("1e-6"), ROUND_HALF_UP),
            float(text),
        )
        for text in texts
    ]


def test_numeric_magnitude_limit_is_exact(spark):
    texts = [f"999999999999.{'9' * 40}", f"1000000000000.{'0' * 40}"]
    actual = evaluate(spark, texts, parsing.is_number("t"), parsing.to_count("t"))
    assert actual == [(True, 999999999999), (False, None)]


@pytest.mark.parametrize("digits", [18, 28, 38])
def test_roas_threshold_is_exact_across_decimal_precisions(spark, digits):
    revenue, spend = (
        f"CAST({amount} AS DECIMAL({digits}, 6))" for amount in ("t", "100.000001")
    )
    meets_threshold = metrics.meets_min_roas(Decimal("1.4"), revenue, spend)
    assert evaluate(spark, ["140.000001", "140.000002"], meets_threshold) == [
        False,
        True,
    ]


def test_invalid_numeric_strings_parse_to_null(spark, any_ansi_mode):
    # Synthetic, deliberately malformed numbers.
    texts = [
        None,
        "",
        " ",
        ".",
        "e5",
        "1e",
        "1,5",
        "1_0",
        "0x10",
        "1d",
        "1f",
        "--1",
        "1 2",
        "\t1",
    ]
    texts += [
        "1\n",
        "١٢",
        "nan",
        "Infinity",
        "1e12",
        "-1e12",
        "1000000000000",
        "1e99999999999",
    ]
    actual = evaluate(spark, texts, f"{parsing.is_number('t')} IS TRUE", *NUMERIC_EXPRS)
    assert set(actual) == {(False, None, None, None)}


def test_parses_only_valid_iso_dates(spark, any_ansi_mode):
    invalid_dates = [
        "2025-02-29",
        "2025-2-3",
        "2025-02-03 ",
        "2025-02-03\n",
        "0000-01-01",
        "2025-02-03T00",
    ]
    actual = evaluate(
        spark, ["2024-02-29", *invalid_dates], parsing.parse_iso_date("t")
    )
    assert actual == [date(2024, 2, 29)] + [None] * len(invalid_dates)


def test_purchase_totals_truncate_each_count_and_skip_non_numeric_values(spark):
    def to_actions_json(*pairs):
        return json.dumps(
            [
                {"action_type": action_type, "value": value}
                for action_type, value in pairs
            ]
        )

    cases = {
        to_actions_json(("purchase", "1.9"), ("omni_PURCHASE", 1.9), ("click", "5")): (
            2,
            "3.8",
        ),
        to_actions_json(
            ("purchase", "abc"), ("purchase", None), ("purchase", "-1.5")
        ): (-1, "-1.5"),
        to_actions_json(
            (None, "4"), ("purchase", "nan"), ("purchase", "2"), ("purchase", "2")
        ): (4, "4"),
        '[7, null, [], {"action_type": "purchase", "value": 2.99999999999999999999}]': (
            2,
            "3",
        ),
        '{"action_type": "purchase", "value": "3"}': (0, "0"),
        '[{"action_type": "purchase", "value": "3"}': (0, "0"),
        None: (0, "0"),
    }
    purchase_args = actions.action_list("t"), actions.type_contains("Purchase")
    actual = evaluate(
        spark,
        cases,
        actions.total_count(*purchase_args),
        actions.sum_action_values(*purchase_args),
    )
    assert actual == [(count, Decimal(value)) for count, value in cases.values()]


def test_strict_json_requires_single_well_formed_object(spark):
    # Synthetic, deliberately malformed JSON.
    texts = ['{"a":"x"} x', '{"a":"x"}{"a":"y"}', '{"a":"x"},{"a":"y"}', '{"a":"x"}]}']
    texts += ["{'a':'x'}", '{"a":NaN}', '{"a":01}', '{"a":"x"', '{"a":[1', '{"a":"x",}']
    texts += ['[{"a":"x"}]', "", "null", json.dumps('{"a":"x"}'), '{"list":[1]} x']
    assert set(evaluate(spark, texts, PARSED_JSON_EXPR)) == {None}


def test_strict_json_preserves_numeric_literals_and_strings(spark):
    numbers = ["12.50", "1e3", "-0", "730000000000000001", "1" * 50]
    json_like_text = 'say "a": 1.50, or :2'
    padding = " " * 100
    texts = [
        f'{{"a"{padding}:\n {n}, "list": {list_json}}}'
        for n in numbers
        for list_json in ("[]", "5")
    ]
    texts += [json.dumps({"a": json_like_text, "list": "[{}]"})]
    expected = [(number, size) for number in numbers for size in (0, None)] + [
        (json_like_text, None)
    ]
    assert (
        evaluate(
            spark,
            texts,
            f"{PARSED_JSON_EXPR}.a",
            f"array_size({PARSED_JSON_EXPR}.list)",
        )
        == expected
    )


def test_strict_json_tolerates_duplicate_keys_and_non_object_elements(spark):
    elements = (
        '{"b": 1, "b": 1.23456789012345678e11}, {"c": {"d": 1, "d": 2}, "b": 1e999}'
    )
    double_encoded = json.dumps('{"b": "x"}')
    array_bodies = (elements, f"{elements}, {double_encoded}, []")
    texts = [f'{{"a": 0, "a": ":1.50", "list": [{body}]}}' for body in array_bodies]
    numbers = ["1.23456789012345678e11", "1e999"]
    assert evaluate(
        spark, texts, f"{PARSED_JSON_EXPR}.a", f"{PARSED_JSON_EXPR}.list.b"
    ) == [
        (":1.50", numbers),
        (":1.50", [*numbers, None, None]),
    ]


def test_name_filter_planning_is_thread_safe(spark):
    df = spark.range(10, numPartitions=1).selectExpr("concat('Testing ', id) AS name")
    filtered_df = df.filter(names.name_matches("name", r"t\est*g"))
    assert (
        "regexp_replace" not in filtered_df._jdf.queryExecution().analyzed().toString()
    )
    with ThreadPoolExecutor(4) as pool:
        assert set(pool.map(lambda _: filtered_df.count(), range(100))) == {10}


def _matches_in_python(name, filter_text):
    tokens = re.findall(r"\\.|.", filter_text.lower().replace("*", "%"), re.DOTALL)
    pattern = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return bool(re.search(pattern, name.lower(), re.DOTALL))


def test_name_patterns_match_python_reference(spark):
    rng = random.Random(1)

    def make_random_text(max_length):
        return "".join(rng.choices("aAÉé%_*\\.\n🌱'", k=rng.randint(1, max_length)))

    pairs = [(make_random_text(8), make_random_text(3)) for _ in range(3000)]
    df = spark.createDataFrame(pairs, "name STRING, text STRING")
    actual = df.selectExpr(f"lower(name) LIKE {names.like_pattern('text')}").collect()
    assert [row[0] for row in actual] == [_matches_in_python(*pair) for pair in pairs]

    ad_names = [name for name, _ in pairs[:200]]
    filters = [text for _, text in pairs[:40]]
    actual = evaluate(
        spark, ad_names, *(names.name_matches("t", text) for text in filters)
    )
    assert actual == [
        tuple(_matches_in_python(n, text) for text in filters) for n in ad_names
    ]


def test_literal_escaping_prevents_sql_injection(spark):
    # Synthetic SQL injection attempts against a string literal.
    texts = ["x'); --", "\\'", "${spark.app.name}", "a\0b", ""]
    assert evaluate(spark, [None], *map(literal, texts)) == [tuple(texts)]


def test_week_since_launch_is_one_based_and_floors_negative_ages(spark):
    actual = evaluate(
        spark, ["-1", "0", "6", "7", "27", "28"], dates.week_since_launch("int(t)")
    )
    assert actual == [0, 1, 1, 2, 4, 5]


def test_utc_date_ignores_session_time_zone(spark):
    timestamps = [
        "2025-11-22 23:59:59.999999Z",
        "2025-11-23 00:00:00Z",
        "1969-12-31 23:00:00Z",
    ]
    actual = evaluate(spark, timestamps, dates.to_utc_date("timestamp(t)"))
    assert actual == [date(2025, 11, 22), date(2025, 11, 23), date(1969, 12, 31)]


def test_display_percent_rounds_half_to_even(spark):
    pairs = [
        (part, whole) for whole in (3, 16, 80, 400, 2000) for part in range(whole + 1)
    ]
    df = spark.createDataFrame(pairs, "part LONG, whole LONG")
    actual = df.selectExpr(metrics.display_percent("part", "whole")).collect()
    assert [row[0] for row in actual] == [
        np.round(part / whole * 100, 1) for part, whole in pairs
    ]
