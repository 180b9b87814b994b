"""DuckDB reference SQL for the streaming jobs' output after all available input has been processed."""

from __future__ import annotations

from leadsmith.plans.drifting_sql import (
    UPLOADS_BY_DAY,
    REFERENCE_LEADS_BY_DAY,
    jensen_shannon_sql,
    flag_drift_sql,
)
from leadsmith.plans.evaluating_sql import CASES_CTE, CONFUSION_AGGREGATES
from leadsmith.plans.loading_sql import (
    VALIDATED_LINES_CTES,
    LATEST_OUTCOMES,
    LOADED_TARGET,
)
from leadsmith.plans.shared_sql import levels, unpivot_numeric_sql
from leadsmith.schema import (
    NUMERIC_COLUMNS,
    UPLOAD_NOMINAL_COLUMNS,
    UPLOAD_TEXT_COLUMNS,
)

LINE_COUNTS_BY_FILE = f"""WITH {VALIDATED_LINES_CTES}
    SELECT file_id, count(*) FILTER (stored) AS stored_rows, count(*) FILTER (stored AND target = 1) AS converted_rows,
        count(*) FILTER (stored AND target IS NULL) AS unlabelled_rows, count(*) FILTER (NOT stored) AS refused_lines
    FROM (SELECT file_id, status = 'accepted' AS stored, {LOADED_TARGET} AS target FROM judged) GROUP BY ALL"""

_STORED_LEVELS = levels(REFERENCE_LEADS_BY_DAY, UPLOAD_NOMINAL_COLUMNS, "grp,")
_UPLOADED_LEVELS = levels(UPLOADS_BY_DAY, UPLOAD_NOMINAL_COLUMNS, "grp,")

DAILY_NOMINAL_DRIFT = f"""SELECT grp AS received_day, column_name, current_count, distance, drifted
    FROM ({flag_drift_sql(jensen_shannon_sql(_STORED_LEVELS, _UPLOADED_LEVELS))})"""


def _imputation_tiers_sql(relation: str) -> str:
    return f"""SELECT grp, column_name, count(*) AS row_count, count(*) - count(value) - count(level) AS missing_count,
            missing_count / row_count AS missing_share,
            CASE WHEN column_name NOT IN {NUMERIC_COLUMNS} THEN IF(missing_share < 0.5, 'mode', 'unknown')
                WHEN missing_share < 0.05 THEN 'median' WHEN missing_share < 0.5
                    THEN 'neighbours' ELSE 'zero_flag' END AS strategy
        FROM (({unpivot_numeric_sql(relation, keep="grp,")}) UNION ALL BY NAME ({levels(relation, UPLOAD_TEXT_COLUMNS, "grp,")}))
        GROUP BY grp, column_name"""


DAILY_MISSING_SHARES = f"""SELECT day.* RENAME (grp AS received_day),
    day.strategy != trained.strategy AS strategy_changed
    FROM ({_imputation_tiers_sql(UPLOADS_BY_DAY)}) day JOIN ({_imputation_tiers_sql("(SELECT 0 AS grp, * FROM leads)")}) trained USING (column_name)"""

CURRENT_LABELS = f"SELECT * FROM ({LATEST_OUTCOMES}) WHERE lead_number IN (SELECT lead_number FROM new_leads)"

DAILY_METRICS = f"""WITH {CASES_CTE}
    SELECT scored_at::DATE AS scored_day, model_version, {CONFUSION_AGGREGATES} FROM cases GROUP BY 1, 2"""
