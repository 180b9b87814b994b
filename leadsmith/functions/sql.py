"""Helpers for escaping SQL identifiers and literals and applying SQL expressions to DataFrames."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT_PATTERN = re.compile(r"[A-Za-z0-9_ .,=/#-]*")


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [ident(name) for name in names]


def literal(value: str | float | int | bool | None) -> str:
    """Format a value as a SQL literal. Strings with special characters are hex-encoded to prevent SQL injection."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT_PATTERN.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, float):
        return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"
    return f"({value})"


def array_of(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def literal_array(values: Iterable) -> str:
    return array_of(map(literal, values))


def compact_array(expressions: Iterable[str]) -> str:
    """Build an array from the expressions, dropping nulls."""
    return f"array_compact({array_of(expressions)})"


def case_by_column(column_exprs: Mapping[str, str], default: str = "NULL") -> str:
    """Build a CASE on ``column_name`` that applies per-column expressions to a long-format table."""
    branches = " ".join(
        f"WHEN {literal(column)} THEN {expr}" for column, expr in column_exprs.items()
    )
    return (
        f"CASE column_name {branches} ELSE {default} END" if column_exprs else default
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def assign(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(df: DataFrame, keys: Iterable[str], *agg_exprs: str) -> DataFrame:
    return df.groupBy(*quote_identifiers(keys)).agg(*map(F.expr, agg_exprs))
