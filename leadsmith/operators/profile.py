"""Table profiling: column statistics, missing values, categorical levels, class balance and duplicate IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from leadsmith.functions.labels import LABEL
from leadsmith.functions.sql import aggregate, assign, case_by_column, ident, literal
from leadsmith.functions.values import FLOAT_TYPES, missing_to_null
from leadsmith.operators.counts import aggregate_unpivoted, column_names, count_values
from leadsmith.operators.joins import join_lookup, join_column_stats
from leadsmith.operators.ordering import top_n_per_key
from leadsmith.runtime import materialize, checkpoint_with_stats, create_small_dataframe
from leadsmith.schema import (
    ID_COLUMNS,
    LEAD_ROLES,
    PLACEHOLDER,
    TARGET_COLUMN,
    ColumnRoles,
)

# A column is treated as an identifier if its ratio of distinct values to rows exceeds this threshold.
ID_DISTINCT_RATIO_THRESHOLD = 0.5


def _normalised_value_exprs(df: DataFrame) -> dict[str, str]:
    """Return SQL per column that converts missing values to null. Adding zero normalises -0.0 to 0.0."""
    return {
        c: missing_to_null(ident(c), dtype) + (" + 0D" if dtype in FLOAT_TYPES else "")
        for c, dtype in df.dtypes
    }


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and missing, placeholder and exact distinct counts."""
    string_exprs = {
        column: f"string({expr})"
        for column, expr in _normalised_value_exprs(df).items()
    }
    column_stats = aggregate(
        count_values(df, string_exprs, "value"),
        ["column_name"],
        "sum(n) AS row_count",
        "sum(IF(value IS NULL, 0, n)) AS present_count",
        "sum(IF(value IS NULL, n, 0)) AS missing_count",
        f"sum(IF(value = '{PLACEHOLDER}', n, 0)) AS placeholder_count",
        "count(value) AS distinct_count",
    )
    schema_rows = [
        (column, position, dtype)
        for position, (column, dtype) in enumerate(df.dtypes, 1)
    ]
    schema_df = create_small_dataframe(
        df.sparkSession,
        schema_rows,
        "column_name string, column_no int, data_type string",
    )
    return join_column_stats(column_stats, schema_df).selectExpr(
        *schema_df.columns,
        "row_count",
        "present_count",
        "missing_count",
        "try_divide(100 * missing_count, row_count) AS missing_percent",
        "placeholder_count",
        "distinct_count",
        "distinct_count <= 1 AS is_constant",
    )


def infer_column_roles(
    profile: DataFrame, roles: ColumnRoles = LEAD_ROLES
) -> DataFrame:
    """Infer each column's role, and whether it is a usable feature, from a `table_profile` result."""
    declared_roles = {
        **dict.fromkeys(roles.binary, "'binary'"),
        **dict.fromkeys(roles.ordinal, "'ordinal'"),
    }
    role_expr = f"""CASE
        WHEN column_name = '{TARGET_COLUMN}' THEN 'target'
        WHEN is_constant THEN 'constant'
        WHEN column_name IN ({", ".join(map(literal, ID_COLUMNS))}) THEN 'id'
        WHEN data_type = 'string' AND distinct_count > {ID_DISTINCT_RATIO_THRESHOLD} * row_count THEN 'id'
        WHEN data_type RLIKE 'int$|^double|^float|^decimal' THEN 'numeric'
        ELSE {case_by_column(declared_roles, "'nominal'")}
    END"""
    roles_df = profile.selectExpr(
        "column_name", "distinct_count", f"{role_expr} AS role"
    )
    return assign(roles_df, {"is_feature": "role NOT IN ('target', 'constant', 'id')"})


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Estimate each column's distinct count in a single scan with HyperLogLog (standard error under 1%)."""
    hash_exprs = {
        c: f"IF({expr} IS NULL, NULL, xxhash64({expr}))"
        for c, expr in _normalised_value_exprs(df).items()
    }
    estimate_expr = "least(hll_sketch_estimate(hll_sketch_agg(value, 14)), count(value)) AS distinct_estimate"
    estimates = aggregate_unpivoted(
        df,
        hash_exprs,
        "value",
        [],
        "count(1) AS n",
        "count(value) AS present_count",
        estimate_expr,
    )
    column_stats = (
        column_names(df.sparkSession, hash_exprs)
        .join(estimates, "column_name", "left")
        .fillna(0)
    )
    return assign(
        column_stats,
        {"id_like": f"distinct_estimate > {ID_DISTINCT_RATIO_THRESHOLD} * n"},
    ).drop("n")


def missingness_patterns(df: DataFrame) -> DataFrame:
    """Count rows per missingness pattern, encoded as one character per column with '1' for missing."""
    missing_flags = ", ".join(
        f"IF({expr} IS NULL, '1', '0')" for expr in _normalised_value_exprs(df).values()
    )
    patterns = aggregate(
        df.selectExpr(f"concat({missing_flags}) AS gap_pattern"),
        ["gap_pattern"],
        "count(1) AS row_count",
    )
    patterns, stats = checkpoint_with_stats(patterns, total="sum(row_count)")
    share_expr = f"try_divide(row_count, {stats['total'] or 0})"
    return patterns.selectExpr(
        "gap_pattern",
        "length(replace(gap_pattern, '0')) AS missing_columns",
        "row_count",
        f"{share_expr} AS share",
    )


def count_target_values(df: DataFrame) -> DataFrame:
    """Count rows per raw target value, and add the total row count and the target's data type."""
    value_counts, stats = checkpoint_with_stats(
        aggregate(df, [TARGET_COLUMN], "count(1) AS row_count"), total="sum(row_count)"
    )
    return assign(
        value_counts,
        {
            "total_rows": f"bigint({stats['total'] or 0})",
            "converted_type": literal(dict(df.dtypes)[TARGET_COLUMN]),
        },
    )


def class_balance(labelled_df: DataFrame) -> DataFrame:
    """Count rows per label and compute balanced class weights."""
    label_counts, stats = checkpoint_with_stats(
        aggregate(labelled_df, ["label"], "count(1) AS row_count"),
        total="sum(row_count)",
    )
    total = f"{stats['total'] or 0}D"
    num_classes = stats["rows"]
    metric_exprs = {
        "share_percent": f"try_divide(100 * row_count, {total})",
        "class_weight": f"try_divide({total}, {num_classes} * row_count)",
        "trainable": literal(num_classes == 2),
    }
    return assign(label_counts, metric_exprs)


def level_examples(level_counts: DataFrame, n: int = 10) -> DataFrame:
    """Return each column's number of levels and its first ``n`` levels in code point order."""
    level_counts = materialize(level_counts)
    first_levels = top_n_per_key(level_counts, ["column_name"], "level NULLS LAST", n)
    examples = aggregate(
        first_levels, ["column_name"], "sort_array(collect_list(level)) AS examples"
    )
    cardinalities = aggregate(
        level_counts, ["column_name"], "count(level) AS level_count"
    )
    return assign(
        join_column_stats(cardinalities, examples), {"has_more": f"level_count > {n}"}
    )


def top_levels(level_counts: DataFrame, n: int = 3) -> DataFrame:
    """Return each column's ``n`` most frequent levels and their share of its non-null values."""
    level_counts = materialize(level_counts.where("level IS NOT NULL"))
    top_df = join_column_stats(
        top_n_per_key(level_counts, ["column_name"], "n DESC, level", n),
        aggregate(level_counts, ["column_name"], "sum(n) AS total"),
    )
    return top_df.selectExpr(
        "column_name", "rank_no", "level", "n AS row_count", "n / total AS share"
    )


def find_duplicate_prospects(leads: DataFrame) -> DataFrame:
    """Find duplicate prospect IDs and summarise how their rows differ.

    Rows are aggregated by content, then by lead number, and finally by prospect, so a skewed key
    such as a catch-all ID reaches its task as a few partial sums.
    """
    row_counts = aggregate(
        leads.where("prospect_id IS NOT NULL"), leads.columns, "count(1) AS n"
    )
    partial_aggs = ("sum(n) AS n", "count(1) AS contents", f"sum(n * {LABEL}) AS sold")
    prospects = aggregate(
        aggregate(row_counts, ID_COLUMNS, *partial_aggs),
        ["prospect_id"],
        "sum(n) AS row_count",
        "sum(contents) AS distinct_rows",
        "count(lead_number) AS lead_numbers",
        "sum(sold) BETWEEN 1 AND sum(n) - 1 AS label_conflict",
    )
    return prospects.where("row_count > 1")


def top_n_with_group_size(
    df: DataFrame, key: str, order_by: str, n: int, size_column: str
) -> DataFrame:
    """Return the first ``n`` rows per group with their ``rank_no`` and the group's total row count."""
    return join_lookup(
        top_n_per_key(df, [key], order_by, n),
        aggregate(df, [key], f"count(1) AS {size_column}"),
        [key],
        "inner",
    )
