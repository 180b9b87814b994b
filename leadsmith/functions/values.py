"""SQL expressions for missing-value handling, clipping, scaling and ordinal encoding."""

from __future__ import annotations

from collections.abc import Sequence

from leadsmith.functions.sql import literal, literal_array

FLOAT_TYPES = ("double", "float")


def finite_or_null(value: str) -> str:
    """Cast to double, replacing NaN and infinities with null. Relies on Spark ordering NaN above infinity."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"


def missing_to_null(value: str, dtype: str) -> str:
    """Replace NaN and infinities with null for floating-point types; leave other types unchanged."""
    return finite_or_null(value) if dtype in FLOAT_TYPES else value


def nan_to_null(value: str, dtype: str) -> str:
    return f"IF(isnan({value}), NULL, {value})" if dtype in FLOAT_TYPES else value


def clip(value: str, lower: str, upper: str) -> str:
    """Clip a value to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return f"CASE WHEN {value} < {lower} THEN {lower} WHEN {value} > {upper} THEN {upper} ELSE {value} END"


def min_max_scale(value: str, min_value: float | None, max_value: float | None) -> str:
    """Rescale [min_value, max_value] to [0, 1] without clipping. If the bounds are equal, only subtract the minimum."""
    if min_value is None or max_value is None:
        return "double(NULL)"
    return f"({value} - {literal(float(min_value))}) / {literal(float(max_value - min_value) or 1.0)}"


def ordinal_encode(text: str, levels: Sequence[str]) -> str:
    """Encode a string as its zero-based index in ``levels``, or null for an unknown level."""
    if not levels:
        return "int(NULL)"
    return f"get({literal_array([None, *range(len(levels))])}, int(array_position({literal_array(levels)}, {text})))"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide, returning 0 if the denominator is zero or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"
