"""Shared builders for the DuckDB reference SQL that defines the queries' expected results.

The SQL favours readability over scalability: it uses all-pairs joins and sorts entire columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from leadsmith.schema import LOG_TRANSFORM_COLUMNS, NUMERIC_COLUMNS

LABEL = "coalesce(converted = 1, false)::INT"
TOKEN_LABEL = "coalesce(converted IN ('Yes', 'True', '1', '1.0'), false)::INT"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", column) for column in columns)


def finite_or_null_expr(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_decimal_expr(expr: str) -> str:
    pattern = r"' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'"
    return f"CASE WHEN regexp_full_match({expr}, {pattern}) THEN {finite_or_null_expr(f'try_cast(trim({expr}) AS DOUBLE)')} END"


def rank(expr: str, ordered_levels: Sequence[str]) -> str:
    return f"(list_position({list(ordered_levels)}, {expr}) - 1)"


def encode_ordinals_sql(levels_by_column: Mapping[str, Sequence[str]]) -> str:
    return ", ".join(
        f"{rank(column, ordered_levels)} AS {column}"
        for column, ordered_levels in levels_by_column.items()
    )


def unpivot_numeric_sql(
    relation: str, columns: Iterable[str] = NUMERIC_COLUMNS, keep: str = ""
) -> str:
    """Build SQL that unpivots numeric columns into ``column_name`` and a finite or null ``value``."""
    return render_per_column(
        f"SELECT {keep} '@' AS column_name, {finite_or_null_expr('@')} AS value FROM {relation}",
        columns,
        " UNION ALL ",
    )


def levels(relation: str, columns: Iterable[str], keep: str = "") -> str:
    """Build SQL that unpivots categorical columns into ``column_name`` and ``level``."""
    return render_per_column(
        f"SELECT {keep} '@' AS column_name, @::VARCHAR AS level FROM {relation}",
        columns,
        " UNION ALL ",
    )


def pivot_aggregates_sql(columns: Iterable[str], value_expr: str = "value") -> str:
    """Build aggregates that pivot the output of `unpivot_numeric_sql` or `levels` back to wide format."""
    return render_per_column(
        f"max({value_expr}) FILTER (column_name = '@') AS @", columns
    )


def numbered(relation: str, group_expr: str = "0") -> str:
    return f"MATERIALIZED (SELECT row_number() OVER () AS rid, {group_expr} AS grp, * FROM {relation})"


def log_transform_sql(relation: str) -> str:
    log_expr = f"CASE WHEN column_name NOT IN {LOG_TRANSFORM_COLUMNS} THEN value WHEN value > -1 THEN ln(1 + value) END"
    return f"SELECT * REPLACE ({log_expr} AS value) FROM {relation}"


def fences(relation: str, keys: str = "column_name") -> str:
    return f"""SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM (
        SELECT {keys}, quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3
        FROM {relation} GROUP BY ALL)"""


CAPPED_VALUE_EXPR = "CASE WHEN value < lower_fence THEN lower_fence WHEN value > upper_fence THEN upper_fence ELSE value END"


def deskew_and_cap_sql(relation: str, keys: str = "column_name") -> str:
    """Build SQL that applies the log transform to unpivoted values and caps them at the IQR fences."""
    return f"""SELECT c.* REPLACE ({CAPPED_VALUE_EXPR} AS value)
        FROM ({log_transform_sql(relation)}) c JOIN ({fences(f"({log_transform_sql(relation)})", keys)}) USING ({keys})"""


TREATED_LEADS_CTES = f"""stored AS {numbered("leads")},
    raw AS ({unpivot_numeric_sql("stored", keep=f"rid, grp, lead_number, {LABEL} AS label,")}),
    treated AS MATERIALIZED ({deskew_and_cap_sql("raw")})"""


def numeric_imputation_plan_sql(relation: str, keys: str = "column_name") -> str:
    return f"""SELECT {keys}, avg((value IS NULL)::INT) AS missing_share,
            CASE WHEN missing_share < 0.05 THEN 'median' WHEN missing_share < 0.5 THEN 'neighbours'
                ELSE 'zero_flag' END AS strategy,
            CASE WHEN missing_share < 0.05 THEN median(value) WHEN missing_share < 0.5 THEN avg(value)
                ELSE 0 END AS fill_number
        FROM {relation} GROUP BY {keys}"""


def mode_sql(relation: str, value_column: str) -> str:
    return f"""SELECT column_name, first({value_column} ORDER BY n DESC, {value_column}) AS commonest
        FROM (SELECT column_name, {value_column}, count(*) AS n FROM {relation} WHERE {value_column} IS NOT NULL GROUP BY ALL)
        GROUP BY ALL"""


def text_imputation_plan_sql(relation: str) -> str:
    return f"""SELECT column_name, missing_share, IF(missing_share < 0.5, 'mode', 'unknown') AS strategy,
            IF(missing_share < 0.5, commonest, 'Unknown') AS fill_text
        FROM (SELECT column_name, avg((level IS NULL)::INT) AS missing_share FROM {relation} GROUP BY ALL)
        LEFT JOIN ({mode_sql(relation, "level")}) USING (column_name)"""


def impute_by_tier_sql(
    relation: str, training_relation: str, plan_sql: str | None = None
) -> str:
    """Build SQL that imputes (rid, grp, column_name, value) rows by missingness tier and adds a ``zeroed`` flag.

    The KNN search is brute force: each incomplete row is compared with every donor in its group.
    """

    def feature_vectors_sql(source: str) -> str:
        return f"""SELECT rid, grp, list(value ORDER BY column_name) AS point,
            list(column_name ORDER BY column_name) AS names
            FROM {source} JOIN tiers USING (grp, column_name) WHERE strategy = 'neighbours' GROUP BY ALL"""

    return f"""WITH tiers AS MATERIALIZED ({plan_sql or numeric_imputation_plan_sql(training_relation, "grp, column_name")}),
        donors AS (SELECT grp, point AS other, count(*) AS n FROM ({feature_vectors_sql(training_relation)}) GROUP BY ALL),
        askers AS MATERIALIZED ({feature_vectors_sql(relation)}),
        pairs AS (
            SELECT grp, point, column_name, n, other[list_position(names, column_name)] AS gift,
                round(list_avg(list_transform(list_zip(point, other), lambda p: (p[1] - p[2]) ^ 2)), 6) AS distance
            FROM (SELECT DISTINCT grp, point, names, unnest(names) AS column_name FROM askers) JOIN donors USING (grp)
            WHERE point[list_position(names, column_name)] IS NULL),
        shells AS (
            SELECT grp, point, column_name, distance, sum(n) AS tied, sum(n * gift) / sum(n) AS gift
            FROM pairs WHERE gift IS NOT NULL AND distance IS NOT NULL GROUP BY grp, point, column_name, distance),
        placed AS (
            SELECT *, least(tied,
                3 - (sum(tied) OVER (PARTITION BY grp, point, column_name ORDER BY distance) - tied)) AS places
            FROM shells),
        means AS (
            SELECT rid, column_name, sum(places * gift) / sum(places) AS near
            FROM placed JOIN askers USING (grp, point) WHERE places > 0 GROUP BY ALL)
        SELECT c.* REPLACE (coalesce(value, near, fill_number) AS value),
            strategy = 'zero_flag' AND c.value IS NULL AS zeroed
        FROM {relation} c JOIN tiers USING (grp, column_name) LEFT JOIN means USING (rid, column_name)"""


FLAGGED_COLUMNS_EXPR = "coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (zeroed), '') AS flagged"


def p_value(tail_probability: str) -> str:
    return f"CASE WHEN {tail_probability} < 1e-9 THEN 0 ELSE least({tail_probability}, 1) END"


def chi_square_sql(source_sql: str, yates_correction: str = "false") -> str:
    """Build SQL for Pearson's chi-square test of independence between ``level`` and ``side`` per ``column_name``."""
    series_indices = "range(0, (statistic + 500)::BIGINT)"
    cdf_expr = f"""list_sum(list_transform({series_indices},
        lambda k: exp((degrees / 2 + k) * ln(statistic / 2) - statistic / 2 - lgamma(degrees / 2 + k + 1))))"""
    return f"""WITH cells AS MATERIALIZED ({source_sql}),
        by_level AS (SELECT column_name, level, count(*) AS level_rows FROM cells GROUP BY ALL),
        by_side AS (SELECT column_name, side, count(*) AS side_rows FROM cells GROUP BY ALL),
        sizes AS (
            SELECT column_name, count(*) AS row_count, count(DISTINCT [level]) AS level_count,
                (level_count - 1) * (count(DISTINCT side) - 1) AS degrees
            FROM cells GROUP BY column_name),
        grid AS (
            SELECT z.*, level_rows * side_rows / row_count AS expected, coalesce(observed, 0) AS observed
            FROM by_level l JOIN by_side s USING (column_name) JOIN sizes z USING (column_name)
            LEFT JOIN (SELECT column_name, level, side, count(*) AS observed FROM cells GROUP BY ALL) o
                ON o.column_name = l.column_name AND o.side = s.side AND o.level IS NOT DISTINCT FROM l.level),
        tests AS (
            SELECT column_name, level_count, row_count, degrees,
                sum(greatest(abs(observed - expected) - IF({yates_correction} AND degrees = 1, 0.5, 0),
                    0) ^ 2 / expected) AS statistic
            FROM grid GROUP BY ALL)
        SELECT *, CASE WHEN statistic <= 0 OR degrees = 0 THEN 1 ELSE {p_value(f"(1 - {cdf_expr})")} END AS p_value
        FROM tests"""
