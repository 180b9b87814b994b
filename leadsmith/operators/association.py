"""Correlation and association measures between columns, and with the conversion label."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    ident,
    literal,
    literal_array,
)
from leadsmith.functions.tails import chi_square_tail
from leadsmith.operators.joins import join_column_stats
from leadsmith.operators.ordering import add_report_rank
from leadsmith.operators.treatment import scale_to_range
from leadsmith.runtime import materialize


def _explode_column_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one row per column pair, with index ``pair`` and values ``a`` and ``b``.

    Rows where either value is null are dropped.
    """
    columns = list(dict.fromkeys(chain(*pairs)))
    values_expr = array_of(f"double({ident(column)})" for column in columns)
    a_indices, b_indices = (
        literal_array(map(columns.index, side)) for side in zip(*pairs)
    )
    exploded_df = df.selectExpr(*keep_columns, f"{values_expr} AS numbers").selectExpr(
        "*", f"posexplode({a_indices}) AS (pair, first)"
    )
    pairs_df = exploded_df.selectExpr(
        *keep_columns, "pair", "numbers[first] AS a", f"numbers[{b_indices}[pair]] AS b"
    )
    return pairs_df.where("a IS NOT NULL AND b IS NOT NULL")


def _pair_name_exprs(pairs: Sequence[tuple[str, str]]) -> list[str]:
    return [
        f"{literal_array(side)}[pair] AS {alias}"
        for side, alias in zip(zip(*pairs), ("column_a", "column_b"))
    ]


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Compute each pair's Pearson correlation in one scan, using the rows where both columns are non-null.

    The correlation is null if either column is constant over those rows.
    """
    pearson_expr = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    correlations_df = aggregate(
        _explode_column_pairs(df, pairs),
        ["pair"],
        "count(1) AS pair_count",
        f"IF(min(a) < max(a) AND min(b) < max(b), IF(bool_and(a = b), 1D, {pearson_expr}), NULL) AS correlation",
    )
    all_pairs_df = df.sparkSession.range(len(pairs), numPartitions=1).selectExpr(
        "int(id) AS pair"
    )
    joined_df = all_pairs_df.join(correlations_df, "pair", "left")
    return joined_df.selectExpr(
        *_pair_name_exprs(pairs), "coalesce(pair_count, 0) AS pair_count", "correlation"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    upper_triangle_df = pairwise_correlations(
        df, list(combinations_with_replacement(columns, 2))
    )
    orderings_expr = (
        "array_distinct(array(array(column_a, column_b), array(column_b, column_a)))"
    )
    symmetric_df = upper_triangle_df.selectExpr(
        f"explode({orderings_expr}) AS names", "pair_count", "correlation"
    )
    return symmetric_df.selectExpr(
        "names[0] AS column_a", "names[1] AS column_b", "pair_count", "correlation"
    )


def label_correlation(labelled_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's correlation with ``label``, ranked by absolute value."""
    correlations_df = pairwise_correlations(
        labelled_df, [(column, "label") for column in columns]
    )
    report_df = correlations_df.selectExpr(
        "column_a AS column_name", "pair_count", "correlation"
    )
    return add_report_rank(report_df, "abs(correlation) DESC NULLS LAST, column_name")


def pair_histograms(
    labelled_df: DataFrame, columns: Sequence[str], num_bins: int = 20
) -> DataFrame:
    """Compute 2D histograms over all rows for a pair plot, counting leads and conversions per non-empty cell.

    Each column's range is split into ``num_bins`` equal-width bins, numbered from 0.
    """
    pairs = list(combinations(columns, 2))
    pairs_df = _explode_column_pairs(
        scale_to_range(labelled_df, labelled_df, columns), pairs, ["label"]
    )
    binned_df = assign(
        pairs_df,
        {
            f"bin_{side}": f"least({num_bins - 1}, int({side} * {num_bins} + 1e-9D))"
            for side in "ab"
        },
    )
    bin_counts = aggregate(
        binned_df,
        ["pair", "bin_a", "bin_b"],
        "count(1) AS row_count",
        "sum(label) AS converted_count",
    )
    return bin_counts.selectExpr(
        *_pair_name_exprs(pairs), "bin_a", "bin_b", "row_count", "converted_count"
    )


def conversion_by_level(level_counts: DataFrame) -> DataFrame:
    """Compute conversion counts and rates for each non-null level, given level counts by ``label``."""
    count_exprs = (
        "sum(n * label) AS converted_count",
        "sum(n * (1 - label)) AS unconverted_count",
    )
    conversion_counts = aggregate(
        level_counts.where("level IS NOT NULL"), ["column_name", "level"], *count_exprs
    )
    return assign(
        conversion_counts,
        {"conversion_rate": "converted_count / (converted_count + unconverted_count)"},
    )


def information_values(
    level_counts: DataFrame, leakage_threshold: float = 0.5
) -> DataFrame:
    """Compute each column's information value (IV), given level counts by ``label``.

    Nulls form their own level, whose contribution is ``gap_value``. Counts are smoothed by adding 0.5 per
    level and label. Columns above ``leakage_threshold`` are flagged as ``suspect`` for target leakage.
    """
    smoothed_counts = materialize(
        aggregate(
            level_counts,
            ["column_name", "level"],
            "sum(n * label) + 0.5D AS a",
            "sum(n * (1 - label)) + 0.5D AS b",
        )
    )
    totals_df = aggregate(
        smoothed_counts, ["column_name"], "sum(a) AS a_total", "sum(b) AS b_total"
    )
    iv_term = "(a / a_total - b / b_total) * ln(a / a_total / (b / b_total))"
    iv_df = aggregate(
        join_column_stats(smoothed_counts, totals_df),
        ["column_name"],
        "count(level) AS level_count",
        f"sum({iv_term}) AS information_value",
        f"sum(IF(level IS NULL, {iv_term}, 0)) AS gap_value",
    )
    return assign(
        iv_df, {"suspect": f"information_value > {literal(leakage_threshold)}"}
    )


def chi_square(
    df: DataFrame, count_a: str, count_b: str, yates: bool = False
) -> DataFrame:
    """Run Pearson's chi-square test per column on a contingency table with one row per level and two count columns.

    If ``yates`` is set, apply Yates' continuity correction to tables with one degree of freedom.
    """
    df = materialize(
        df.selectExpr("column_name", f"{count_a} AS a", f"{count_b} AS b").where(
            "a + b > 0"
        )
    )
    totals_df = aggregate(
        df,
        ["column_name"],
        "count(1) AS level_count",
        "sum(a) AS a_total",
        "sum(b) AS b_total",
    )
    contingency_df = assign(
        join_column_stats(df, totals_df), {"share": "(a + b) / (a_total + b_total)"}
    )
    # Both cells of a level deviate from their expected counts by the same absolute amount.
    deviation = f"greatest(abs(a - a_total * share) - IF({literal(yates)} AND level_count = 2, 0.5D, 0D), 0D)"
    term = f"IF(a_total > 0 AND b_total > 0, pow({deviation}, 2) / share * (1 / a_total + 1 / b_total), 0D)"
    results_df = aggregate(
        contingency_df, totals_df.columns, f"sum({term}) AS statistic"
    )
    return assign(
        results_df, {"p_value": chi_square_tail("statistic", "(level_count - 1)")}
    )


def label_association(conversion_counts: DataFrame, max_levels: int = 9) -> DataFrame:
    """Test each low-cardinality column for independence from the label, given `conversion_by_level` output."""
    results_df = chi_square(
        conversion_counts, "converted_count", "unconverted_count", yates=True
    )
    return results_df.where(f"level_count <= {max_levels}").selectExpr(
        "column_name",
        "int(level_count) AS level_count",
        "a_total + b_total AS row_count",
        "int(IF(a_total > 0 AND b_total > 0, level_count - 1, 0)) AS degrees",
        "statistic",
        "p_value",
    )
