"""Distributions of numeric columns: summaries, outliers, box plots, histograms and densities.

``numeric_counts`` is the output of `count_numeric_values`; ``stage_counts`` is that of `raw_and_treated_counts`.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from leadsmith.functions.sql import (
    aggregate,
    array_of,
    assign,
    ident,
    literal,
    literal_array,
)
from leadsmith.functions.values import finite_or_null
from leadsmith.operators.counts import (
    count_numeric_values,
    fences,
    unpivot_columns,
    summarise_value_counts,
)
from leadsmith.operators.joins import join_column_stats
from leadsmith.operators.treatment import STAGE_KEYS
from leadsmith.runtime import materialize

# The tolerance prevents values capped at a fence from being counted as outliers.
_IS_LOW_OUTLIER = "value < lower_fence - 1e-9D"
_IS_HIGH_OUTLIER = "value > upper_fence + 1e-9D"


def numeric_summary(numeric_counts: DataFrame) -> DataFrame:
    return summarise_value_counts(numeric_counts).select(
        "column_name",
        "value_count",
        "mean",
        "std_dev",
        "min_value",
        "q1",
        "median",
        "q3",
        "max_value",
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute each column's ``value_count`` and ``quantiles`` in one scan, with a rank error of 1 / ``accuracy``."""

    def build_sketch_expr(column: str) -> str:
        value_expr = finite_or_null(ident(column))
        quantiles_expr = f"percentile_approx({value_expr}, {literal_array(probabilities)}, {accuracy})"
        return f"struct({literal(column)} AS column_name, count({value_expr}) AS value_count, {quantiles_expr} AS quantiles)"

    return df.selectExpr(
        f"{array_of(map(build_sketch_expr, columns))} AS sketches"
    ).selectExpr("inline(sketches)")


def approx_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    quartile_exprs = {
        name: f"quantiles[{index}]" for index, name in enumerate(("q1", "median", "q3"))
    }
    return assign(
        assign(approx_quantiles(df, columns, (0.25, 0.5, 0.75)), quartile_exprs),
        fences(),
    ).drop("quantiles")


def compute_distribution_stats(stage_counts: DataFrame) -> DataFrame:
    """Compute summary statistics, box plot whiskers and outlier counts per column and stage."""
    summary = summarise_value_counts(stage_counts, STAGE_KEYS)
    inlier_filter = f"FILTER (WHERE NOT ({_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}))"
    return aggregate(
        join_column_stats(stage_counts, summary, STAGE_KEYS),
        STAGE_KEYS,
        *(
            f"max({stat}) AS {stat}"
            for stat in (
                "value_count",
                "variance",
                "third_moment",
                "q1",
                "median",
                "q3",
            )
        ),
        f"least(max(q1), min(value) {inlier_filter}) AS lower_whisker",
        f"greatest(max(q3), max(value) {inlier_filter}) AS upper_whisker",
        f"sum(IF({_IS_LOW_OUTLIER}, n, 0)) AS low_fliers",
        f"sum(IF({_IS_HIGH_OUTLIER}, n, 0)) AS high_fliers",
    )


def box_plot_stats(stats_df: DataFrame) -> DataFrame:
    return stats_df.select(
        *STAGE_KEYS,
        "lower_whisker",
        "q1",
        "median",
        "q3",
        "upper_whisker",
        "low_fliers",
        "high_fliers",
    )


def skew_and_outliers(stats_df: DataFrame) -> DataFrame:
    """Compute bias-corrected skewness and the outlier count and percentage from `compute_distribution_stats` output."""
    bias_correction = (
        "sqrt(double(value_count) * (value_count - 1)) / (value_count - 2)"
    )
    skewness_expr = f"coalesce(try_divide(third_moment, pow(variance, 1.5D)), 0D) * {bias_correction}"
    return stats_df.selectExpr(
        *STAGE_KEYS,
        "value_count",
        f"IF(value_count < 3, NULL, {skewness_expr}) AS skewness",
        "low_fliers + high_fliers AS outlier_count",
        "try_divide(100 * (low_fliers + high_fliers), value_count) AS outlier_percent",
    )


def find_outliers(
    df: DataFrame, columns: Sequence[str], keep_columns: Sequence[str]
) -> DataFrame:
    """Return one row per value outside its column's IQR fences, with the side and the fence it crossed."""
    fences_df = summarise_value_counts(count_numeric_values(df, columns)).select(
        "column_name", *fences()
    )
    long_df = join_column_stats(
        unpivot_columns(
            df, {c: finite_or_null(ident(c)) for c in columns}, "value", keep_columns
        ),
        fences_df,
    )
    return long_df.where(f"{_IS_LOW_OUTLIER} OR {_IS_HIGH_OUTLIER}").selectExpr(
        *keep_columns,
        "column_name",
        "value",
        f"IF({_IS_LOW_OUTLIER}, 'low', 'high') AS side",
        f"IF({_IS_LOW_OUTLIER}, lower_fence, upper_fence) AS fence",
    )


def histograms(stage_counts: DataFrame, num_bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram per column and stage, including empty bins. Constant columns get one bin."""
    non_null_counts = stage_counts.where("value IS NOT NULL")
    ranges_df = materialize(
        aggregate(
            non_null_counts,
            STAGE_KEYS,
            "min(value) AS low",
            f"(max(value) - min(value)) / {num_bins} AS width",
        )
    )
    bin_expr = f"int(least({num_bins - 1}, floor(coalesce(try_divide(value - low, width), 0D) + 1e-9D)))"
    binned_df = join_column_stats(non_null_counts, ranges_df, STAGE_KEYS).selectExpr(
        *STAGE_KEYS, "low", "width", f"{bin_expr} AS bin_no", "n"
    )
    zero_fill_df = ranges_df.selectExpr(
        "*",
        f"explode(sequence(0, IF(width > 0, {num_bins - 1}, 0))) AS bin_no",
        "0L AS n",
    )
    bin_counts = aggregate(
        binned_df.unionByName(zero_fill_df),
        [*STAGE_KEYS, "low", "width", "bin_no"],
        "sum(n) AS value_count",
    )
    return bin_counts.selectExpr(
        *STAGE_KEYS,
        "bin_no",
        "low + bin_no * width AS bin_start",
        "low + (bin_no + 1) * width AS bin_end",
        "value_count",
    )


def density_curves(numeric_counts: DataFrame, num_points: int = 200) -> DataFrame:
    """Compute a Gaussian kernel density estimate per column on an evenly spaced grid, using Scott's bandwidth.

    Values are pre-aggregated into bins of 1/50 of the bandwidth, and the kernel is truncated at nine
    bandwidths. The combined approximation error is under 0.5% of the peak density.
    """
    numeric_counts = materialize(numeric_counts.where("value IS NOT NULL"))
    grid_columns = ["column_name", "low", "step", "bandwidth", "value_count"]
    grid_df = summarise_value_counts(numeric_counts).where("min_value < max_value")
    grid_df = assign(
        grid_df,
        {
            "low": "min_value",
            "step": f"(max_value - min_value) / {num_points - 1}",
            "bandwidth": "std_dev * pow(value_count, -0.2D)",
        },
    )
    grid_df = materialize(grid_df.select(*grid_columns))

    binned_df = assign(
        join_column_stats(numeric_counts, grid_df),
        {"bin": "floor((value - low) / bandwidth * 50)"},
    )
    centroids_df = aggregate(
        binned_df,
        [*grid_columns, "bin"],
        "sum(n) AS n",
        "sum(n * (value - low)) / sum(n) AS offset",
    )
    first_point = "greatest(0, floor((offset - 9 * bandwidth) / step))"
    last_point = f"least({num_points - 1}, ceil((offset + 9 * bandwidth) / step))"
    support_df = assign(
        centroids_df,
        {"point_no": f"explode(sequence(int({first_point}), int({last_point})))"},
    )
    kernel_expr = "n * exp(-pow((point_no * step - offset) / bandwidth, 2) / 2)"
    contributions_df = support_df.selectExpr(
        *grid_columns, "point_no", f"{kernel_expr} AS height"
    )
    zero_fill_df = grid_df.selectExpr(
        *grid_columns,
        f"explode(sequence(0, {num_points - 1})) AS point_no",
        "0D AS height",
    )
    curve_df = aggregate(
        contributions_df.unionByName(zero_fill_df),
        [*grid_columns, "point_no"],
        "sum(height) AS height",
    )
    density_expr = (
        f"height / (value_count * bandwidth * {literal(math.sqrt(2 * math.pi))})"
    )
    return curve_df.selectExpr(
        "column_name",
        "point_no",
        "low + point_no * step AS x",
        "bandwidth",
        f"{density_expr} AS density",
    )
