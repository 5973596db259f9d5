"""Parse numbers and dates from report strings. Invalid input returns null and never raises."""

from __future__ import annotations

# ASCII decimal text, with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_NON_FINITE_PATTERN = r"(?i)\A *[+-]?(?:nan|inf|infinity) *\z"
_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Fast path: nearly all numbers match one of these patterns and need no further validation.
_INTEGER_PATTERN = r"\A\d{1,12}+\z"
_PLAIN_DECIMAL_PATTERN = r"\A\d{1,11}+(?:\.\d++)?+\z"


def is_blank(text: str) -> str:
    """Check whether a string is null or empty."""
    return f"({text} IS NULL OR {text} = '')"


def _as_money(text: str) -> str:
    # With twelve integer digits, the cast rejects magnitudes of 1e12 or more. Zero is handled
    # first because a decimal cast rejects 0e99 and would expand 1e-999999999 digit by digit.
    return (
        f"CASE WHEN {text} RLIKE r'{_DECIMAL_PATTERN}' THEN "
        f"try_cast(IF(try_cast({text} AS DOUBLE) = 0, '0', {text}) AS DECIMAL(18, 6)) END"
    )


def _is_rounded_away_from_zero(text: str) -> str:
    """Check whether casting to double rounded away from zero, given a nonzero integer result.

    If so, the significant digits of the text do not start with those of the integer.
    """
    significant_digits = rf"regexp_replace({text}, r'\A[^1-9]++|[eE].*+|\D', '')"
    integer_digits = (
        f"TRIM(TRAILING '0' FROM string(bigint(abs(try_cast({text} AS DOUBLE)))))"
    )
    return f"NOT startswith({significant_digits}, {integer_digits})"


def is_number(text: str) -> str:
    """Return true for decimal strings with magnitude below 1e12, otherwise false or null."""
    magnitude = f"abs(try_cast({text} AS DOUBLE))"
    in_range = (
        rf"{magnitude} < 1e12 OR {magnitude} = 1e12 AND {text} RLIKE r'\A[^1-9]*+9'"
    )
    return f"({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}' OR {text} RLIKE r'{_DECIMAL_PATTERN}' AND ({in_range}))"


def is_non_finite(text: str) -> str:
    """Check for `nan`, `inf` or `infinity`, ignoring case, sign and surrounding spaces."""
    return f"({text} RLIKE r'{_NON_FINITE_PATTERN}')"


def to_count(text: str) -> str:
    """Parse a number as BIGINT, truncating toward zero. Exact for any number of digits."""
    approx = f"try_cast({text} AS DOUBLE)"
    correction = f"IF({approx} % 1 = 0 AND {_is_rounded_away_from_zero(text)}, sign({approx}), 0)"
    return (
        f"CASE WHEN {text} RLIKE r'{_INTEGER_PATTERN}' THEN bigint({text})"
        f" WHEN {is_number(text)} THEN bigint({approx} - {correction}) END"
    )


def to_money(text: str) -> str:
    """Parse a number as DECIMAL(18, 6), rounding half away from zero."""
    direct_cast = f"CAST({text} AS DECIMAL(18, 6))"
    return f"IF({text} RLIKE r'{_PLAIN_DECIMAL_PATTERN}', {direct_cast}, {_as_money(text)})"


def to_rate(text: str) -> str:
    """Parse a number as DOUBLE."""
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS DOUBLE) END"


def parse_iso_date(text: str) -> str:
    """Parse a valid calendar date in strict yyyy-MM-dd format; otherwise return null."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN try_cast({text} AS DATE) END"
