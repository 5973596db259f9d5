"""Strict parsing of JSON documents whose fields may not match the expected schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructType

from launchlens.functions.sqltext import let

# Spark's parsers ignore trailing content after the first value. To detect it, each document is
# parsed inside a wrapper and is valid only if this sentinel immediately follows it.
_END_SENTINEL = "end_of_enclosed_document"

_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'misfit')"""


def parse_strict_json(
    text: str, schema: DataType, any_value: Sequence[str] = ()
) -> str:
    """Parse the JSON in `text` using `schema`, which consists of structs, arrays and strings.

    Return null unless `text` is exactly one well-formed JSON value of the expected top-level type.
    A nested field or element of the wrong type becomes null without affecting its siblings.
    Unquoted numbers keep their original text, and duplicate keys resolve to the last value.

    Fields named in `any_value` accept any JSON type. Arrays and objects are returned as JSON text,
    and strings are prefixed with a quote to distinguish them from serialized arrays and objects.

    `from_json` is fast, but one mismatched element can corrupt others, so documents that do not
    fully match `schema` fall back to being parsed one level at a time.
    """
    normalized = _quote_numbers(_mark_strings(text, any_value) if any_value else text)
    wrapped = (
        f"""concat('{{"docs":[', {normalized}, ',null],"{_END_SENTINEL}":true}}')"""
    )
    valid_json = let(
        "checked", _parse_wrapped("typed.misfit", "STRING"), _unwrap("checked")
    )
    reparsed = let(
        "whole", valid_json, _parse_by_level(_blank_string_elements("whole"), schema, 0)
    )
    # Reject top-level strings, since their contents could be mistaken for JSON.
    fallback = rf"""IF(typed.misfit RLIKE r'\A\{{"docs":\[\s*+"', NULL, {reparsed})"""
    return let(
        "typed",
        _parse_wrapped(wrapped, _to_ddl(schema, deep=True)),
        f"IF(typed.misfit IS NULL, {_unwrap('typed')}, {fallback})",
    )


def _to_ddl(schema: DataType, deep: bool) -> str:
    """Render `schema` as DDL. Array elements are typed as STRING unless `deep` is true."""
    if isinstance(schema, ArrayType):
        return f"ARRAY<{_to_ddl(schema.elementType, deep) if deep else 'STRING'}>"
    if isinstance(schema, StructType):
        return f"STRUCT<{', '.join(f'`{f.name}`: {_to_ddl(f.dataType, deep)}' for f in schema)}>"
    return "STRING"


def _parse_wrapped(wrapped: str, schema_ddl: str) -> str:
    fields = f"docs: ARRAY<{schema_ddl}>, {_END_SENTINEL}: BOOLEAN, misfit: STRING"
    return f"from_json({wrapped}, 'STRUCT<{fields}>', {_STRICT_JSON_OPTIONS})"


def _unwrap(wrapper: str) -> str:
    valid = f"{wrapper}.misfit IS NULL AND {wrapper}.{_END_SENTINEL} AND size({wrapper}.docs) = 2"
    return f"CASE WHEN {valid} THEN {wrapper}.docs[0] END"


def _parse_by_level(text: str, schema: DataType, depth: int) -> str:
    """Parse well-formed JSON using `schema`, handling each array element independently."""
    open_bracket = "[" if isinstance(schema, ArrayType) else "{"
    source = f"source_{depth}"
    value = f"value_{depth}"
    parsed = f"from_json({source}, '{_to_ddl(schema, deep=False)}')"
    typed = let(value, parsed, _parse_elements(value, schema, depth + 1))
    return let(
        source, text, f"IF(startswith({source}, '{open_bracket}'), {typed}, NULL)"
    )


def _parse_elements(value: str, schema: DataType, depth: int) -> str:
    if isinstance(schema, ArrayType):
        element = f"element_{depth}"
        return f"transform({value}, {element} -> {_parse_by_level(element, schema.elementType, depth)})"
    if isinstance(schema, StructType):
        fields = ", ".join(
            f"'{f.name}', {_parse_elements(f'{value}.`{f.name}`', f.dataType, depth)}"
            for f in schema
        )
        return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    return value


def _blank_string_elements(text: str) -> str:
    """Replace string array elements with empty strings so they cannot be parsed as objects."""
    content = r'(?:[^"\\]++|\\.)*+'
    key_or_value = rf':\s*+"{content}"|"{content}"(?=\s*+:)'
    return f"""regexp_replace({text}, r'({key_or_value})|("){content}(")', '$1$2$3')"""


def _mark_strings(text: str, field_names: Sequence[str]) -> str:
    string_start = rf'"(?:{"|".join(field_names)})"\s*+:\s*+"'
    return rf"""regexp_replace({text}, r'{string_start}', r'$0\\"')"""


def _quote_numbers(text: str) -> str:
    """Quote numeric field values, except small integers, to preserve text such as 12.50.

    A quote between a letter or digit and a colon can only close a key, so the pattern never
    matches inside a string.
    """
    key_end = r'"(?<=\w")\s*+:\s*+(?=[-\d])'
    small_integer = r"(?:0|-?[1-9]\d{0,17}+)[^\d.eE]"
    number = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
    return f"""regexp_replace({text}, r'({key_end})(?!{small_integer})({number})', '$1"$2"')"""
