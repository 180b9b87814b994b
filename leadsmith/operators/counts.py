"""Frequency tables, from which all column statistics are derived.

All columns are counted in one scan and one shuffle. Partial aggregation runs before the shuffle, so
heavily skewed values cost no more than rare ones. Missing values are counted under null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    ident,
    quote_identifiers,
    literal_array,
)
from leadsmith.functions.values import finite_or_null
from leadsmith.operators.ordering import running_totals

IQR_MULTIPLIER = 1.5


def unpivot_columns(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    value_column: str,
    keep_columns: Sequence[str] = (),
) -> DataFrame:
    """Evaluate each column's SQL expression and unpivot the results into ``column_name`` and ``value_column``."""
    wide_df = df.selectExpr(
        *quote_identifiers(keep_columns),
        *(f"{expr} AS {ident(column)}" for column, expr in column_exprs.items()),
    )
    return wide_df.unpivot(
        quote_identifiers(keep_columns),
        quote_identifiers(column_exprs),
        "column_name",
        value_column,
    )


def aggregate_unpivoted(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    value_column: str,
    keys: Sequence[str],
    *agg_exprs: str,
) -> DataFrame:
    """Unpivot ``column_exprs`` into ``value_column``, then aggregate by ``column_name`` and ``keys``."""
    # Group by column index and restore the names afterwards, since integers are cheaper to hash than strings.
    id_columns = quote_identifiers(key for key in keys if key != value_column)
    long_df = df.selectExpr(
        *id_columns,
        f"posexplode({array_of(column_exprs.values())}) AS (column_name, {value_column})",
    )
    aggregated_df = aggregate(long_df, ["column_name", *keys], *agg_exprs)
    return assign(
        aggregated_df,
        {"column_name": f"string({literal_array(column_exprs)}[column_name])"},
    )


def column_names(spark: SparkSession, columns: Iterable[str]) -> DataFrame:
    return spark.range(1, numPartitions=1).selectExpr(
        f"explode({literal_array(columns)}) AS column_name"
    )


def count_values(
    df: DataFrame,
    column_exprs: Mapping[str, str],
    value_column: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the row count ``n`` per key, column and value.

    Without ``keys``, each column gets an extra null row with a count of 0, so it appears even for empty input.
    """
    counts = aggregate_unpivoted(
        df, column_exprs, value_column, [*keys, value_column], "count(1) AS n"
    )
    if keys:
        return counts
    return counts.unionByName(
        column_names(df.sparkSession, column_exprs).selectExpr(
            "*", f"NULL AS {value_column}", "0L AS n"
        )
    )


def count_numeric_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows by numeric ``value``. Null, NaN and infinite values are treated as missing."""
    return count_values(
        df, {column: finite_or_null(ident(column)) for column in columns}, "value", keys
    )


def count_levels(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count rows by categorical ``level``. Strings are compared exactly, and only null is treated as missing."""
    return count_values(
        df, {column: f"string({ident(column)})" for column in columns}, "level", keys
    )


def remap_value_counts(
    counts: DataFrame,
    value_column: str,
    remap_expr: str,
    keys: Sequence[str] = ("column_name",),
) -> DataFrame:
    """Apply a SQL expression to each value and re-aggregate the counts without rescanning the source."""
    return aggregate(
        assign(counts, {value_column: remap_expr}), [*keys, value_column], "sum(n) AS n"
    )


def _quantile_expr(probability: float) -> str:
    position = f"{probability}D * (present_total - 1)"
    lower, upper = (
        f"min(value) FILTER (WHERE present_so_far > {round_fn}({position}))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def _central_moment_expr(order: int) -> str:
    deviation = "value - try_divide(mass_total, present_total)"
    return f"IF(min(value) = max(value), 0D, try_divide(sum(present * pow({deviation}, {order})), sum(present)))"


def fences(q1: str = "q1", q3: str = "q3") -> dict[str, str]:
    scaled_iqr = f"{IQR_MULTIPLIER}D * ({q3} - {q1})"
    return {
        "lower_fence": f"{q1} - {scaled_iqr}",
        "upper_fence": f"{q3} + {scaled_iqr}",
    }


def summarise_value_counts(
    numeric_counts: DataFrame, keys: Sequence[str] = ("column_name",)
) -> DataFrame:
    """Compute counts, mean, central moments, range, exact interpolated quartiles and IQR fences per key.

    Spark's exact ``percentile`` collects all distinct values of a group in one task. Deriving the
    quartiles from running totals keeps the computation distributed.
    """
    weights = {"present": "IF(value IS NULL, 0, n)", "mass": "coalesce(value * n, 0D)"}
    summary = aggregate(
        running_totals(numeric_counts, keys, "value", weights),
        keys,
        "sum(n) AS row_count",
        "sum(present) AS value_count",
        "IF(min(value) = max(value), min(value), try_divide(sum(mass), sum(present))) AS mean",
        f"{_central_moment_expr(2)} AS variance",
        f"{_central_moment_expr(3)} AS third_moment",
        "min(value) AS min_value",
        f"{_quantile_expr(0.25)} AS q1",
        f"{_quantile_expr(0.5)} AS median",
        f"{_quantile_expr(0.75)} AS q3",
        "max(value) AS max_value",
    )
    std_dev_expr = "sqrt(try_divide(variance * value_count, value_count - 1))"
    return assign(summary, {"std_dev": std_dev_expr, **fences()})


def compute_modes(counts: DataFrame, value_column: str = "level") -> DataFrame:
    """Compute each column's row count, non-null count and mode, breaking ties by the lowest value."""
    return aggregate(
        counts,
        ["column_name"],
        "sum(n) AS row_count",
        f"sum(IF({value_column} IS NULL, 0, n)) AS value_count",
        f"(min(struct(-n, {value_column})) FILTER (WHERE {value_column} IS NOT NULL)).{value_column} AS mode",
    )


def collect_column_stats(summary: DataFrame, *stat_exprs: str) -> dict[str, tuple]:
    """Collect statistics to the driver for use as literals. ``summary`` must have one row per column."""
    return {
        row[0]: tuple(row[1:])
        for row in summary.selectExpr("column_name", *stat_exprs).collect()
    }
