"""DuckDB reference SQL for the profiling queries."""

from __future__ import annotations

from leadsmith.plans.shared_sql import (
    LABEL,
    TREATED_LEADS_CTES,
    chi_square_sql,
    fences,
    finite_or_null_expr,
    levels,
    unpivot_numeric_sql,
)
from leadsmith.schema import (
    BINARY_COLUMNS,
    LEAD_TYPES,
    NUMERIC_COLUMNS,
    ORDINAL_LEVELS,
    TEXT_FEATURES,
)

_NORMALISED_VALUE_EXPRS = {
    column: finite_or_null_expr(column) if data_type == "double" else column
    for column, data_type in LEAD_TYPES.items()
}

TABLE_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, {position} AS column_no, '{data_type}' AS data_type, count(*) AS row_count,
        count(v) AS present_count, count(*) - count(v) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent,
        count(*) FILTER (v::VARCHAR = 'Select') AS placeholder_count,
        count(DISTINCT v) AS distinct_count, distinct_count <= 1 AS is_constant
    FROM (SELECT {_NORMALISED_VALUE_EXPRS[column]} AS v FROM leads)"""
    for position, (column, data_type) in enumerate(LEAD_TYPES.items(), 1)
)

COLUMN_ROLES = f"""
    SELECT column_name, distinct_count,
        CASE WHEN column_name = 'converted' THEN 'target' WHEN is_constant THEN 'constant'
            WHEN column_name IN ('prospect_id',
                'lead_number') OR (data_type = 'string' AND 2 * distinct_count > row_count) THEN 'id'
            WHEN data_type != 'string' THEN 'numeric' WHEN column_name IN {tuple(ORDINAL_LEVELS)} THEN 'ordinal'
            WHEN column_name IN {BINARY_COLUMNS} THEN 'binary' ELSE 'nominal' END AS role,
        role NOT IN ('target', 'constant', 'id') AS is_feature
    FROM ({TABLE_PROFILE})"""

CLASS_BALANCE = f"""
    SELECT label, row_count, 100 * row_count / sum(row_count) OVER () AS share_percent,
        sum(row_count) OVER () / (count(*) OVER () * row_count) AS class_weight, count(*) OVER () = 2 AS trainable
    FROM (SELECT {LABEL} AS label, count(*) AS row_count FROM leads GROUP BY ALL)"""

MISSINGNESS_PATTERNS = f"""
    SELECT array_to_string(gaps, '') AS gap_pattern, list_sum(gaps)::INT AS missing_columns, count(*) AS row_count,
        count(*) / (SELECT count(*) FROM leads) AS share
    FROM (SELECT [{", ".join(f"({expr} IS NULL)::INT" for expr in _NORMALISED_VALUE_EXPRS.values())}] AS gaps FROM leads)
    GROUP BY gaps"""

LEVEL_EXAMPLES = f"""
    SELECT column_name, count(level) AS level_count,
        coalesce(list(level ORDER BY level) FILTER (level IS NOT NULL), [])[:10] AS examples,
            level_count > 10 AS has_more
    FROM (SELECT DISTINCT * FROM ({levels("leads", ("prospect_id", *TEXT_FEATURES))})) GROUP BY column_name"""

_LABELLED_TEXT_LEVELS = f"""SELECT * FROM ({levels("leads", TEXT_FEATURES, f"{LABEL} AS side,")}) WHERE level IS NOT NULL"""

TOP_LEVELS = f"""
    SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, level) AS rank_no, level,
        row_count, row_count / sum(row_count) OVER (PARTITION BY column_name) AS share
    FROM (SELECT column_name, level, count(*) AS row_count FROM ({_LABELLED_TEXT_LEVELS}) GROUP BY ALL) QUALIFY rank_no <= 3"""

CONVERSION_BY_LEVEL = f"""
    SELECT column_name, level, count(*) FILTER (side = 1) AS converted_count,
        count(*) FILTER (side = 0) AS unconverted_count, avg(side) AS conversion_rate
    FROM ({_LABELLED_TEXT_LEVELS}) GROUP BY ALL"""

LABEL_ASSOCIATION = f"SELECT * FROM ({chi_square_sql(_LABELLED_TEXT_LEVELS, 'true')}) WHERE level_count <= 9"

INFORMATION_VALUES = f"""WITH counted AS (
        SELECT column_name, level, sum(label)::DOUBLE + 0.5 AS sold, sum(1 - label)::DOUBLE + 0.5 AS unsold
        FROM ({levels("leads", TEXT_FEATURES, f"{LABEL} AS label,")}) GROUP BY ALL),
    shares AS (
        SELECT *, sold / sum(sold) OVER own AS p, unsold / sum(unsold) OVER own AS q
        FROM counted WINDOW own AS (PARTITION BY column_name))
    SELECT column_name, count(level) AS level_count, sum((p - q) * ln(p / q)) AS information_value,
        coalesce(sum((p - q) * ln(p / q)) FILTER (level IS NULL), 0) AS gap_value, information_value > 0.5 AS suspect
    FROM shares GROUP BY column_name"""

DUPLICATE_PROSPECTS = f"""
    SELECT prospect_id, sum(copies)::BIGINT AS row_count, count(*) AS distinct_rows,
        count(DISTINCT lead_number) AS lead_numbers,
        count(DISTINCT {LABEL}) = 2 AS label_conflict
    FROM (SELECT *, count(*) AS copies FROM leads WHERE prospect_id IS NOT NULL GROUP BY ALL)
    GROUP BY prospect_id HAVING sum(copies) > 1"""

UPLOAD_PREVIEW = """
    SELECT upload_id, row_no, count(*) OVER (PARTITION BY upload_id) AS upload_rows, prospect_id, lead_number,
        lead_origin, lead_source, agent_note
    FROM new_leads QUALIFY row_number() OVER (PARTITION BY upload_id ORDER BY row_no) <= 5"""

NUMERIC_SUMMARY = f"""
    SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std_dev,
        min(value) AS min_value, quantile_cont(value, 0.25) AS q1, median(value) AS median,
        quantile_cont(value, 0.75) AS q3, max(value) AS max_value
    FROM ({unpivot_numeric_sql("leads")}) GROUP BY ALL"""

_STAGED_CTES = f"""{TREATED_LEADS_CTES},
    staged AS (SELECT *, 'raw' AS stage FROM raw UNION ALL SELECT *, 'treated' FROM treated),
    fenced AS (
        SELECT *, value < lower_fence - 1e-9 AS low, value > upper_fence + 1e-9 AS high
        FROM staged JOIN ({fences("staged", "column_name, stage")}) USING (column_name, stage))"""

SKEW_AND_OUTLIERS = f"""WITH {_STAGED_CTES}
    SELECT column_name, stage, count(value) AS value_count,
        CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0 ELSE skewness(value) END AS skewness,
        count(*) FILTER (low OR high) AS outlier_count, 100 * outlier_count / nullif(value_count, 0) AS outlier_percent
    FROM fenced GROUP BY column_name, stage"""

BOX_PLOTS = f"""WITH {_STAGED_CTES}
    SELECT column_name, stage, least(q1, min(value) FILTER (NOT (low OR high))) AS lower_whisker, q1, median, q3,
        greatest(q3, max(value) FILTER (NOT (low OR high))) AS upper_whisker,
        count(*) FILTER (low) AS low_fliers, count(*) FILTER (high) AS high_fliers
    FROM fenced GROUP BY column_name, stage, q1, median, q3"""

OUTLIER_ROWS = f"""WITH {_STAGED_CTES}
    SELECT lead_number, column_name, value, IF(low, 'low', 'high') AS side, IF(low, lower_fence, upper_fence) AS fence
    FROM fenced WHERE stage = 'raw' AND (low OR high)"""

HISTOGRAMS = f"""WITH {_STAGED_CTES},
    ranges AS (
        SELECT column_name, stage, min(value) AS origin, (max(value) - min(value)) / 30 AS width
        FROM staged WHERE value IS NOT NULL GROUP BY ALL),
    counts AS (
        SELECT column_name, stage, IF(width = 0, 0, least(29, floor((value - origin) / width + 1e-9))) AS bin_no,
            count(*) AS n
        FROM staged JOIN ranges USING (column_name, stage) WHERE value IS NOT NULL GROUP BY ALL)
    SELECT column_name, stage, bins.bin_no, origin + bins.bin_no * width AS bin_start,
        origin + (bins.bin_no + 1) * width AS bin_end, coalesce(n, 0) AS value_count
    FROM (SELECT *, unnest(range(IF(width = 0, 1, 30))) AS bin_no FROM ranges) bins
    LEFT JOIN counts USING (column_name, stage, bin_no)"""

LABEL_CORRELATION = f"""WITH {TREATED_LEADS_CTES}
    SELECT *, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, column_name) AS rank_no FROM (
        SELECT column_name, count(value) AS pair_count, {finite_or_null_expr("corr(value, label)")} AS correlation
        FROM treated GROUP BY ALL)"""

CORRELATION_MATRIX = f"""WITH {TREATED_LEADS_CTES}
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.value + b.value) AS pair_count,
        {finite_or_null_expr("corr(a.value, b.value)")} AS correlation
    FROM treated a JOIN treated b USING (rid) GROUP BY ALL"""

PAIR_HISTOGRAMS = f"""WITH {TREATED_LEADS_CTES},
    binned AS (
        SELECT rid, label, column_name, list_position({list(NUMERIC_COLUMNS)}, column_name) AS place,
            (value - min(value) OVER col) / nullif(max(value) OVER col - min(value) OVER col, 0) AS scaled,
            least(19, floor(coalesce(scaled, 0) * 20 + 1e-9))::INT AS bin
        FROM treated WHERE value IS NOT NULL WINDOW col AS (PARTITION BY column_name))
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin AS bin_a, b.bin AS bin_b,
        count(*) AS row_count, sum(a.label)::BIGINT AS converted_count
    FROM binned a JOIN binned b ON a.rid = b.rid AND a.place < b.place GROUP BY ALL"""
