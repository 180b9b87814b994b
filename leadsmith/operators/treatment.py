"""Numeric column transformations: log transform, outlier capping at the IQR fences, and scaling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from leadsmith.functions.sql import aggregate, assign, case_by_column, ident, literal
from leadsmith.functions.values import clip, finite_or_null, min_max_scale
from leadsmith.operators.counts import (
    count_numeric_values,
    collect_column_stats,
    remap_value_counts,
    summarise_value_counts,
)
from leadsmith.operators.joins import join_lookup, join_column_stats
from leadsmith.runtime import materialize

STAGE_KEYS = ("column_name", "stage")


def deskew_exprs(columns: Sequence[str], log_columns: Sequence[str]) -> dict[str, str]:
    """Return SQL per column for a finite double or null, applying log(1 + x) to ``log_columns`` (null for x <= -1)."""
    return {
        c: (
            f"log1p({finite_or_null(ident(c))})"
            if c in log_columns
            else finite_or_null(ident(c))
        )
        for c in columns
    }


def cap_exprs(fences: Mapping[str, Sequence[float | None]]) -> dict[str, str]:
    """Return SQL per column that clips its values to the (lower, upper) fences."""
    return {
        c: clip(ident(c), literal(lower), literal(upper))
        for c, (lower, upper, *_) in fences.items()
    }


def deskew_and_cap(
    df: DataFrame, columns: Sequence[str], log_columns: Sequence[str]
) -> DataFrame:
    """Log-transform ``log_columns``, then cap each column at its IQR fences. All rows and nulls are preserved."""
    deskewed_df = assign(df, deskew_exprs(columns, log_columns))
    fences = collect_column_stats(
        summarise_value_counts(count_numeric_values(deskewed_df, columns)),
        "lower_fence",
        "upper_fence",
    )
    return assign(deskewed_df, cap_exprs(fences))


def deskew_and_cap_groups(
    df: DataFrame, key: str, columns: Sequence[str], log_columns: Sequence[str]
) -> DataFrame:
    """Like `deskew_and_cap`, but compute the fences per group."""
    deskewed_df = materialize(assign(df, deskew_exprs(columns, log_columns)))
    summary = summarise_value_counts(
        count_numeric_values(deskewed_df, columns, [key]), [key, "column_name"]
    )
    with_fences = join_lookup(
        deskewed_df,
        pivot_group_stats(summary, key, columns, "lower_fence, upper_fence"),
        [key],
    )
    clip_exprs = {
        c: clip(ident(c), f"_of{i}.lower_fence", f"_of{i}.upper_fence")
        for i, c in enumerate(columns)
    }
    return assign(with_fences, clip_exprs).select(*deskewed_df.columns)


def pivot_group_stats(
    stats_df: DataFrame, key: str, columns: Sequence[str], fields: str
) -> DataFrame:
    """Pivot statistics per group and column into one row per group, with a struct ``_of<i>`` per column."""
    pivot_exprs = (
        f"first(struct({fields})) FILTER (WHERE column_name = {literal(c)}) AS _of{i}"
        for i, c in enumerate(columns)
    )
    return aggregate(stats_df, [key], *pivot_exprs)


def log_transform_counts(
    value_counts: DataFrame, log_columns: Sequence[str]
) -> DataFrame:
    """Return value counts with log(1 + x) applied to the values of ``log_columns``."""
    return remap_value_counts(
        value_counts,
        "value",
        case_by_column(dict.fromkeys(log_columns, "log1p(value)"), "value"),
    )


def raw_and_treated_counts(
    value_counts: DataFrame, log_columns: Sequence[str]
) -> DataFrame:
    """Return value counts for the 'raw' and 'treated' stages, both derived from the raw counts."""
    raw_counts = materialize(value_counts)
    deskewed_counts = log_transform_counts(raw_counts, log_columns)
    with_fences = join_column_stats(
        deskewed_counts,
        summarise_value_counts(deskewed_counts).select(
            "column_name", "lower_fence", "upper_fence"
        ),
    )
    treated_counts = remap_value_counts(
        with_fences, "value", clip("value", "lower_fence", "upper_fence")
    )
    return materialize(
        assign(raw_counts, {"stage": "'raw'"}).unionByName(
            assign(treated_counts, {"stage": "'treated'"})
        )
    )


def scale_to_range(
    df: DataFrame, training_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Min-max scale columns so their range in ``training_df`` maps to [0, 1]. Missing values become null."""
    ranges = aggregate(
        training_df,
        [],
        *(
            f"array(min({finite_or_null(ident(c))}), max({finite_or_null(ident(c))}))"
            for c in columns
        ),
    )
    return assign(
        df,
        {
            c: min_max_scale(finite_or_null(ident(c)), *bounds)
            for c, bounds in zip(columns, ranges.first())
        },
    )


def _z_score_expr(value: str, mean: float | None, stddev: float) -> str:
    return (
        f"({value} - {literal(mean)}) / {literal(stddev)}"
        if stddev
        else f"IF({value} IS NULL, NULL, 0D)"
    )


def standardise(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace each value with its z-score using the population standard deviation, or with 0 in a constant column."""
    stat_exprs = (
        f"array(avg({c}), IF(min({c}) < max({c}), stddev_pop({c}), 0D))"
        for c in map(ident, columns)
    )
    column_stats = zip(columns, aggregate(df, [], *stat_exprs).first())
    return assign(
        df,
        {
            column: _z_score_expr(ident(column), *stats)
            for column, stats in column_stats
        },
    )
