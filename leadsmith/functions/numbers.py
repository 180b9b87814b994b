"""Strict numeric parsing that rejects strings a Spark cast would accept, such as '1d' and 'inf'."""

from __future__ import annotations

from leadsmith.functions.sql import literal
from leadsmith.functions.values import finite_or_null

_DECIMAL_PATTERN = literal(
    r"\A *[+-]?(?:[0-9]+\.?[0-9]*+|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
)
_INTEGER_PATTERN = literal(r"\A *[+-]?[0-9]+ *\z")
_NUMBER_PARTS_PATTERN = literal(r"\A *[+-]?([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)")


def parse_double(text: str) -> str:
    """Parse a string as a finite double, returning null on failure."""
    return f"IF({text} RLIKE {_DECIMAL_PATTERN}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_integer_literal(text: str) -> str:
    """Parse a string with no decimal point or exponent as a BIGINT, returning null on failure."""
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS BIGINT), NULL)"


def parse_whole_number(text: str, dtype: str) -> str:
    """Parse a whole number such as '12.0' or '1e1', returning null if it is invalid or overflows ``dtype``.

    Uses the decimal digits rather than the nearest double, so long lead numbers keep full precision. The
    fallback for uncommon formats is wrapped in a lambda because inlining it makes Spark generate a method
    too large for the JVM to compile.
    """
    int_part, frac_part, exponent = (
        f"regexp_extract(_text, {_NUMBER_PARTS_PATTERN}, {group})"
        for group in (1, 2, 3)
    )
    digit_count = f"length(trim(TRAILING '0' FROM concat({int_part}, {frac_part})))"
    decimal_position = (
        f"length({int_part}) + coalesce(try_cast({exponent} AS DOUBLE), 0D)"
    )
    fallback_body = f"""CASE
        WHEN {parse_double("_text")} IS NULL THEN NULL
        WHEN {digit_count} = 0 THEN CAST(0 AS {dtype})
        WHEN {digit_count} <= {decimal_position} THEN try_cast(try_cast(trim(_text) AS DECIMAL(38, 0)) AS {dtype})
    END"""
    fallback_expr = f"transform(array({text}), _text -> {fallback_body})[0]"
    return f"IF({text} RLIKE {_INTEGER_PATTERN}, try_cast({text} AS {dtype}), {fallback_expr})"


def parse_number(text: str, dtype: str) -> str:
    return parse_double(text) if dtype == "double" else parse_whole_number(text, dtype)


def truncate(value: str) -> str:
    """Truncate a double toward zero, returning null on BIGINT overflow."""
    return f"IF({value} < {literal(2.0**63)}, try_cast({value} AS BIGINT), NULL)"


def try_cast_double(value: str, dtype: str) -> str:
    """Cast a double to ``dtype``. Return null if it is non-finite or, for integer types, fractional or out of range."""
    if dtype == "double":
        return finite_or_null(value)
    return f"IF({value} = rint({value}), try_cast({truncate(value)} AS {dtype}), NULL)"
