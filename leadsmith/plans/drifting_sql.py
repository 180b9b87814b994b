"""DuckDB SQL for the expected results of the drift queries."""

from __future__ import annotations

from collections.abc import Sequence

from leadsmith.plans.shared_sql import (
    TREATED_LEADS_CTES,
    chi_square_sql,
    parse_decimal_expr,
    levels,
    mode_sql,
    unpivot_numeric_sql,
    p_value,
    encode_ordinals_sql,
)
from leadsmith.schema import (
    NUMERIC_COLUMNS,
    ORDINAL_LEVELS,
    TEXT_FEATURES,
    UPLOAD_TEXT_COLUMNS,
)

UPLOAD_DAYS = "(SELECT DISTINCT received_at::DATE AS grp FROM new_leads)"
UPLOADS_BY_DAY = "(SELECT received_at::DATE AS grp, * FROM new_leads)"
REFERENCE_LEADS_BY_DAY = f"(SELECT * FROM {UPLOAD_DAYS}, leads)"


def _distributions_sql(reference: str, current: str, value_column: str) -> str:
    """Build SQL for the reference and current count and share of each value, per group and column."""
    return f"""SELECT *, sum(r) OVER col AS reference_count, sum(c) OVER col AS current_count,
            r / nullif(reference_count, 0) AS p, c / nullif(current_count, 0) AS q
        FROM (
            SELECT grp, column_name, {value_column}, count({value_column}) FILTER (side = 0) AS r, count({value_column}) FILTER (side = 1) AS c
            FROM (SELECT *, 0 AS side FROM ({reference}) UNION ALL BY NAME SELECT *, 1 AS side FROM ({current})) GROUP BY ALL)
        WINDOW col AS (PARTITION BY grp, column_name)"""


def _cdf_differences_sql(reference: str, current: str) -> str:
    return f"""SELECT *, lead(value) OVER upwards - value AS step,
            abs(sum(r) OVER upwards / nullif(reference_count, 0)
                - sum(c) OVER upwards / nullif(current_count, 0)) AS gap
        FROM ({_distributions_sql(reference, current, "value")})
        WINDOW upwards AS (PARTITION BY grp, column_name ORDER BY value NULLS FIRST)"""


_COUNT_COLUMNS = (
    "reference_count::BIGINT AS reference_count, current_count::BIGINT AS current_count"
)


def wasserstein_sql(reference: str, current: str) -> str:
    return f"""SELECT grp, column_name, 'wasserstein' AS method, {_COUNT_COLUMNS},
            sum(gap * coalesce(step, 0)) / greatest(any_value(deviation), 0.001) AS distance
        FROM ({_cdf_differences_sql(reference, current)})
        LEFT JOIN (SELECT grp, column_name, stddev_pop(value) AS deviation FROM ({reference}) GROUP BY ALL)
            USING (grp, column_name)
        GROUP BY ALL"""


def jensen_shannon_sql(reference: str, current: str) -> str:
    divergence_terms = """CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE p END
        + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE q END"""
    return f"""SELECT grp, column_name, 'jensen_shannon' AS method, {_COUNT_COLUMNS}, sqrt(abs(sum({divergence_terms})) / 2) AS distance
        FROM ({_distributions_sql(reference, current, "level")}) GROUP BY ALL"""


def flag_drift_sql(distances_sql: str) -> str:
    return (
        f"SELECT *, coalesce(distance >= 0.1, false) AS drifted FROM ({distances_sql})"
    )


def _drift_report_sql(
    reference: str, current: str, categorical_columns: Sequence[str]
) -> str:
    return flag_drift_sql(
        f"""({wasserstein_sql(unpivot_numeric_sql(reference, keep="grp,"), unpivot_numeric_sql(current, keep="grp,"))})
        UNION ALL ({jensen_shannon_sql(levels(reference, categorical_columns, "grp,"), levels(current, categorical_columns, "grp,"))})"""
    )


def _as_single_group(table: str) -> str:
    return f"(SELECT 0 AS grp, * FROM {table})"


def _with_target(table: str) -> str:
    target_expr = f"coalesce(try_cast(trunc({parse_decimal_expr('converted::VARCHAR')}) AS BIGINT), 0)"
    return f"(SELECT 0 AS grp, * REPLACE ({target_expr} AS converted) FROM {table})"


_BASELINE_TEXT = [
    "converted",
    *(column for column in TEXT_FEATURES if column != "last_notable_activity"),
]

BASELINE_DRIFT = f"""SELECT * EXCLUDE (grp), bool_or(drifted) OVER () AS drift_detected
    FROM ({_drift_report_sql(_with_target("baseline_leads"), _with_target("leads"), _BASELINE_TEXT)})"""

DATASET_DRIFT = f"""
    SELECT (SELECT count(*) FROM leads) AS reference_rows, (SELECT count(*) FROM new_leads) AS current_rows,
        count(*) AS compared_columns, count(*) FILTER (drifted) AS drifted_columns,
        coalesce(list(column_name ORDER BY column_name) FILTER (drifted), []) AS drifted_names,
        drifted_columns / compared_columns AS drifted_share, drifted_share >= 0.5 AS dataset_drift
    FROM ({_drift_report_sql(_as_single_group("leads"), _as_single_group("new_leads"), UPLOAD_TEXT_COLUMNS)})"""

DAILY_DRIFT = f"""
    SELECT grp AS received_day, column_name, method, current_count, distance, drifted,
        bool_or(drifted) OVER day AS any_drift, sum(drifted::INT) OVER day >= 16 AS dataset_drift
    FROM ({_drift_report_sql(REFERENCE_LEADS_BY_DAY, UPLOADS_BY_DAY, UPLOAD_TEXT_COLUMNS)}) WINDOW day AS (PARTITION BY grp)"""


def _fill_missing_sql(table: str, fill_expr: str, alias: str) -> str:
    return f"""SELECT grp, column_name, coalesce(value, {fill_expr}) AS {alias}
        FROM {table} LEFT JOIN fillers USING (column_name)"""


FILL_STRATEGY_DRIFT = f"""WITH {TREATED_LEADS_CTES},
    coded AS ({unpivot_numeric_sql(f"(SELECT grp, {encode_ordinals_sql(ORDINAL_LEVELS)} FROM stored)", ORDINAL_LEVELS, "grp,")}),
    fillers AS (
        SELECT column_name, median(value) AS fill_value FROM treated GROUP BY ALL
        UNION ALL {mode_sql("coded", "value")}),
    gaps AS (
        SELECT column_name, count(*) - count(value) AS gap_count
        FROM (SELECT * FROM treated UNION ALL BY NAME SELECT * FROM coded) GROUP BY ALL),
    distances AS (
        ({wasserstein_sql(_fill_missing_sql("treated", "0", "value"), _fill_missing_sql("treated", "fill_value", "value"))})
        UNION ALL ({jensen_shannon_sql(_fill_missing_sql("coded", "0", "level"), _fill_missing_sql("coded", "fill_value", "level"))}))
    SELECT column_name, gap_count, fill_value, method, distance, drifted
    FROM ({flag_drift_sql("FROM distances")}) JOIN gaps USING (column_name) LEFT JOIN fillers USING (column_name)"""


def _ks_statistics_sql(reference: str, current: str) -> str:
    cdf_differences = _cdf_differences_sql(
        unpivot_numeric_sql(reference, NUMERIC_COLUMNS, "grp,"),
        unpivot_numeric_sql(current, NUMERIC_COLUMNS, "grp,"),
    )
    return f"SELECT grp, column_name, {_COUNT_COLUMNS}, max(gap) AS statistic FROM ({cdf_differences}) GROUP BY ALL"


DAILY_KS_STATISTICS = f"SELECT * RENAME (grp AS received_day) FROM ({_ks_statistics_sql(REFERENCE_LEADS_BY_DAY, UPLOADS_BY_DAY)})"

_KOLMOGOROV_SERIES = """list_sum(list_transform(range(1, 2000), lambda k:
    2 * (-1) ^ (k - 1) * exp(-2 * (k * statistic) ^ 2
        * reference_count * current_count / (reference_count + current_count))))"""

KS_TESTS = f"""SELECT * EXCLUDE (grp), CASE WHEN statistic = 0 THEN 1 WHEN statistic > 0
    THEN {p_value(_KOLMOGOROV_SERIES)} END AS p_value,
        coalesce(p_value < 0.05, false) AS drifted
    FROM ({_ks_statistics_sql(_as_single_group("baseline_leads"), _as_single_group("leads"))})"""

_COMBINED_LEVELS = f"""{levels("leads", UPLOAD_TEXT_COLUMNS, "0 AS side,")} UNION ALL {levels("new_leads", UPLOAD_TEXT_COLUMNS, "1 AS side,")}"""

LEVEL_DISTRIBUTION_TESTS = f"""SELECT column_name, level_count, level_count - 1 AS degrees,
    statistic, p_value, p_value < 0.05 AS drifted
    FROM ({chi_square_sql(_COMBINED_LEVELS)})"""

LEVEL_SHIFTS = f"""
    SELECT column_name, level, r AS reference_count, c AS current_count, p AS reference_share, q AS current_share,
        CASE WHEN r = 0 THEN 'new' WHEN c = 0 THEN 'vanished' ELSE 'shared' END AS status
    FROM ({_distributions_sql(levels("leads", UPLOAD_TEXT_COLUMNS, "0 AS grp,"), levels("new_leads", UPLOAD_TEXT_COLUMNS, "0 AS grp,"), "level")})
    WHERE level IS NOT NULL"""

_EARLIER_SCORES = """SELECT days.grp, column_name, level
    FROM days JOIN scores USING (column_name) WHERE scores.grp < days.grp"""

DAILY_SCORE_DRIFT = f"""WITH
    scores AS (
        SELECT scored_at::DATE AS grp, model_version AS column_name, least(9, floor(score * 10)) AS level, score
        FROM past_scores WHERE score BETWEEN 0 AND 1),
    days AS (SELECT grp, column_name, avg(score) AS mean_score FROM scores GROUP BY ALL)
    SELECT column_name AS model_version, grp AS scored_day, current_count AS score_count, mean_score, distance, drifted
    FROM ({flag_drift_sql(jensen_shannon_sql(_EARLIER_SCORES, "FROM scores"))}) JOIN days USING (grp, column_name)"""
