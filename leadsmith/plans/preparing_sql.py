"""DuckDB reference SQL for the imputation, transformation and encoding queries."""

from __future__ import annotations

from leadsmith.plans.shared_sql import (
    CAPPED_VALUE_EXPR,
    FLAGGED_COLUMNS_EXPR,
    TREATED_LEADS_CTES,
    render_per_column,
    fences,
    impute_by_tier_sql,
    levels,
    log_transform_sql,
    mode_sql,
    numeric_imputation_plan_sql,
    numbered,
    unpivot_numeric_sql,
    rank,
    encode_ordinals_sql,
    text_imputation_plan_sql,
    deskew_and_cap_sql,
    pivot_aggregates_sql,
)
from leadsmith.schema import (
    BINARY_COLUMNS,
    LEAD_ROLES,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    ORDINAL_LEVELS,
    SCORE_COLUMNS,
    TEXT_FEATURES,
    UPLOAD_NUMERIC_COLUMNS,
    UPLOAD_TEXT_COLUMNS,
)

_UPLOADS = "(SELECT *, NULL::VARCHAR AS specialization FROM new_leads)"
_UPLOAD_ID_COLUMNS = "rid, grp, upload_id, row_no,"
_LEAD_ID_COLUMNS = "rid, grp, lead_number,"

IMPUTATION_PLAN = f"""({numeric_imputation_plan_sql(f"({unpivot_numeric_sql('leads')})")})
    UNION ALL BY NAME ({text_imputation_plan_sql(f"({levels('leads', TEXT_FEATURES)})")})"""

TIERED_IMPUTATION = f"""WITH uploads AS {numbered("new_leads")},
    cells AS ({unpivot_numeric_sql("uploads", UPLOAD_NUMERIC_COLUMNS, _UPLOAD_ID_COLUMNS)}),
    text AS ({levels("uploads", UPLOAD_TEXT_COLUMNS, "rid,")}),
    numeric AS (SELECT rid, {pivot_aggregates_sql(UPLOAD_NUMERIC_COLUMNS)}, {FLAGGED_COLUMNS_EXPR} FROM ({impute_by_tier_sql("cells", "cells")}) GROUP BY rid),
    words AS (
        SELECT rid, {pivot_aggregates_sql(UPLOAD_TEXT_COLUMNS, "coalesce(level, fill_text)")}
        FROM text JOIN ({text_imputation_plan_sql("text")}) USING (column_name) GROUP BY rid)
    SELECT upload_id, row_no, {render_per_column("n.@", UPLOAD_NUMERIC_COLUMNS)}, coalesce(sms_consent, false) AS sms_consent,
        {render_per_column("w.@", UPLOAD_TEXT_COLUMNS)}, flagged
    FROM uploads JOIN numeric n USING (rid) JOIN words w USING (rid)"""

_KNN_ONLY_PLAN = "SELECT grp, column_name, 'neighbours' AS strategy, avg(value) AS fill_number FROM cells GROUP BY ALL"

KNN_IMPUTATION = f"""WITH stored AS {numbered("leads")}, cells AS ({unpivot_numeric_sql("stored", SCORE_COLUMNS, _LEAD_ID_COLUMNS)})
    SELECT lead_number, {pivot_aggregates_sql(SCORE_COLUMNS)} FROM ({impute_by_tier_sql("cells", "cells", _KNN_ONLY_PLAN)}) GROUP BY rid, lead_number"""

PER_UPLOAD_PREPROCESSING = f"""WITH uploads AS {numbered("new_leads", "upload_id")},
    cells AS ({unpivot_numeric_sql("uploads", keep=_UPLOAD_ID_COLUMNS)}),
    whole AS MATERIALIZED ({impute_by_tier_sql("cells", "cells")})
    SELECT upload_id, row_no, {pivot_aggregates_sql(NUMERIC_COLUMNS)}, {FLAGGED_COLUMNS_EXPR} FROM ({deskew_and_cap_sql("whole", "grp, column_name")})
    GROUP BY upload_id, row_no"""

MEDIAN_MODE_IMPUTATION = f"""WITH stored AS {numbered(f"(SELECT * REPLACE ({encode_ordinals_sql(ORDINAL_LEVELS)}) FROM leads)")},
    cells AS ({unpivot_numeric_sql("stored", (*NUMERIC_COLUMNS, *ORDINAL_LEVELS), _LEAD_ID_COLUMNS)}),
    fillers AS (
        SELECT column_name, median(value) AS filler FROM cells WHERE column_name IN {NUMERIC_COLUMNS} GROUP BY ALL
        UNION ALL SELECT * FROM ({mode_sql("cells", "value")}) WHERE column_name NOT IN {NUMERIC_COLUMNS})
    SELECT lead_number, {pivot_aggregates_sql(NUMERIC_COLUMNS, "coalesce(value, filler)")}, {pivot_aggregates_sql(ORDINAL_LEVELS, "coalesce(value, filler)::INT")}
    FROM cells LEFT JOIN fillers USING (column_name) GROUP BY rid, lead_number"""

STANDARDISED = f"""SELECT lead_number,
        {render_per_column("IF(min(@) OVER () = max(@) OVER (), 0, (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()) AS @", NUMERIC_COLUMNS)}
    FROM ({MEDIAN_MODE_IMPUTATION})"""

DESKEWED_AND_CAPPED = f"WITH {TREATED_LEADS_CTES} SELECT lead_number, {pivot_aggregates_sql(NUMERIC_COLUMNS)} FROM treated GROUP BY rid, lead_number"

_MIN_MAX_EXPR = (
    "(value - scale_min) / IF(scale_max = scale_min, 1, scale_max - scale_min)"
)

MIN_MAX_SCALED = f"""SELECT upload_id, row_no, {pivot_aggregates_sql(NUMERIC_COLUMNS, _MIN_MAX_EXPR)}
    FROM ({unpivot_numeric_sql("new_leads", keep="upload_id, row_no,")})
    LEFT JOIN (SELECT column_name, min(value) AS scale_min, max(value) AS scale_max
        FROM ({unpivot_numeric_sql("leads")}) GROUP BY ALL)
        USING (column_name)
    GROUP BY ALL"""

_LEVEL_OR_UNKNOWN = "IF(level IS NULL OR level = 'Select', 'Unknown', level)"

RARE_LEVEL_GROUPS = f"""
    SELECT column_name, answer AS level, count(*) AS row_count, count(*) / (SELECT count(*) FROM leads) AS share,
        IF(10 * count(*) >= 3 * (SELECT count(*) FROM leads), answer, 'Other') AS grouped_level
    FROM (SELECT column_name, {_LEVEL_OR_UNKNOWN} AS answer FROM ({levels("leads", NOMINAL_COLUMNS)})) GROUP BY column_name, answer"""

ORDINAL_ENCODING = (
    f"SELECT lead_number, {encode_ordinals_sql(LEAD_ROLES.ranked)} FROM leads"
)

LABEL_ENCODING = f"""SELECT lead_number,
    {render_per_column("IF(@ IS NULL, NULL, dense_rank() OVER (ORDER BY @ NULLS LAST) - 1) AS @", (*NOMINAL_COLUMNS, *ORDINAL_LEVELS))}
        FROM leads"""

ONE_HOT_DROP_FIRST = f"""SELECT lead_number,
        list_filter([{render_per_column("CASE WHEN @ > min(@) OVER () THEN '@_' || @ END", NOMINAL_COLUMNS)}],
            lambda name: name IS NOT NULL) AS active,
        (SELECT {render_per_column("greatest(count(DISTINCT @) - 1, 0)", NOMINAL_COLUMNS, " + ")} FROM leads) AS width
    FROM leads"""

_ONE_HOT_INDICES_EXPR = (
    "coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS slots"
)


def _one_hot_index_sql(relation: str) -> str:
    return f"""SELECT *, row_number() OVER (ORDER BY list_position({list(NOMINAL_COLUMNS)}, column_name), level) - 1 AS slot
        FROM (SELECT DISTINCT column_name, level FROM {relation} WHERE level IS NOT NULL AND column_name IN {NOMINAL_COLUMNS})"""


ONE_HOT_INDICES = f"""WITH known AS ({_one_hot_index_sql(f"({levels('leads', NOMINAL_COLUMNS)})")})
    SELECT upload_id, row_no, {_ONE_HOT_INDICES_EXPR}, count(cells.level) - count(slot) AS unseen_count,
        (SELECT count(*) FROM known) AS width
    FROM ({levels(_UPLOADS, NOMINAL_COLUMNS, "upload_id, row_no,")}) cells LEFT JOIN known USING (column_name, level)
    GROUP BY upload_id, row_no"""

BOOLEAN_DOWNCAST_PLAN = render_per_column(
    """SELECT '@' AS column_name, count(*) FILTER (@ IS NULL OR isnan(@::DOUBLE)) AS missing_count,
        count(*) FILTER (@ = 0) AS zero_count, count(*) FILTER (@ = 1) AS one_count,
        count(*) - missing_count - zero_count - one_count AS other_count,
        CASE WHEN other_count = 0 THEN 'boolean' WHEN typeof(min(@)) = 'DOUBLE'
            THEN 'double' ELSE 'int' END AS narrowed_type
    FROM new_leads""",
    UPLOAD_NUMERIC_COLUMNS,
    " UNION ALL ",
)

_ORDINAL_WHEN_CLAUSES = " ".join(
    f"WHEN '{column}' THEN {rank('level', ordered_levels)}"
    for column, ordered_levels in LEAD_ROLES.ranked.items()
)
_ROLE_WHEN_CLAUSES = " ".join(
    f"WHEN '{column}' THEN '{LEAD_ROLES.role_of(column)}'"
    for column in LEAD_ROLES.features
)
_CODE, _ROLE = (
    f"CASE column_name {when_clauses} END"
    for when_clauses in (_ORDINAL_WHEN_CLAUSES, _ROLE_WHEN_CLAUSES)
)


def _impute_text_sql(relation: str) -> str:
    return f"SELECT c.* REPLACE (coalesce(level, fill_text) AS level) FROM {relation} c JOIN text_plan USING (column_name)"


_FITTED_PREPROCESSING_CTES = f"""stored AS {numbered("leads")},
    cells AS ({unpivot_numeric_sql("stored", keep="rid, grp,")}),
    text AS ({levels("stored", LEAD_ROLES.text)}),
    text_plan AS MATERIALIZED ({text_imputation_plan_sql("text")}),
    words AS ({_impute_text_sql("text")}),
    logged AS MATERIALIZED ({log_transform_sql(f"({impute_by_tier_sql('cells', 'cells')})")}),
    caps AS ({fences("logged")}),
    ranges AS (
        SELECT column_name, min({CAPPED_VALUE_EXPR}) AS scale_min, max({CAPPED_VALUE_EXPR}) AS scale_max
        FROM logged JOIN caps USING (column_name) GROUP BY ALL
        UNION ALL SELECT column_name, min({_CODE}), max({_CODE}) FROM words GROUP BY ALL)"""

PREPROCESSING_STATS = f"""WITH {_FITTED_PREPROCESSING_CTES}
    SELECT column_name, {_ROLE} AS role, strategy, lower_fence, upper_fence, scale_min, scale_max, level_count
    FROM (SELECT column_name, strategy FROM ({numeric_imputation_plan_sql("cells")}) UNION ALL SELECT column_name, strategy
        FROM text_plan)
    LEFT JOIN caps USING (column_name) LEFT JOIN ranges USING (column_name)
    LEFT JOIN (SELECT column_name, count(DISTINCT level) AS level_count FROM words
        WHERE column_name IN {NOMINAL_COLUMNS} GROUP BY ALL)
        USING (column_name)"""

PREPROCESSED_UPLOADS = f"""WITH {_FITTED_PREPROCESSING_CTES}, uploads AS {numbered(_UPLOADS)},
    new_cells AS ({unpivot_numeric_sql("uploads", keep=_UPLOAD_ID_COLUMNS)}),
    new_words AS ({_impute_text_sql(f"({levels('uploads', LEAD_ROLES.text, _UPLOAD_ID_COLUMNS)})")}),
    prepared AS (
        SELECT upload_id, row_no, column_name, {CAPPED_VALUE_EXPR} AS value, zeroed, NULL AS slot
        FROM ({log_transform_sql(f"({impute_by_tier_sql('new_cells', 'cells')})")}) JOIN caps USING (column_name)
        UNION ALL
        SELECT upload_id, row_no, column_name, {_CODE}, false, slot
        FROM new_words LEFT JOIN ({_one_hot_index_sql("words")}) USING (column_name, level))
    SELECT upload_id, row_no, {pivot_aggregates_sql((*NUMERIC_COLUMNS, *LEAD_ROLES.ranked), _MIN_MAX_EXPR)}, {_ONE_HOT_INDICES_EXPR}, {FLAGGED_COLUMNS_EXPR}
    FROM prepared JOIN ranges USING (column_name) GROUP BY upload_id, row_no"""

CLEANED_LEADS = f"""WITH {TREATED_LEADS_CTES},
    numeric AS (SELECT rid, label, {pivot_aggregates_sql(NUMERIC_COLUMNS)}, {FLAGGED_COLUMNS_EXPR}
        FROM ({impute_by_tier_sql("treated", "treated")}) GROUP BY rid, label),
    digits AS ({levels(f"(SELECT rid, {encode_ordinals_sql(ORDINAL_LEVELS)} FROM stored)", ORDINAL_LEVELS, "rid,")}),
    ordinal AS (
        SELECT rid, {pivot_aggregates_sql(ORDINAL_LEVELS, "coalesce(level, fill_text)")}
        FROM digits JOIN ({text_imputation_plan_sql("digits")}) USING (column_name) GROUP BY rid),
    nominal AS (
        SELECT rid, {pivot_aggregates_sql(NOMINAL_COLUMNS, "grouped_level")}
        FROM (SELECT rid, column_name, {_LEVEL_OR_UNKNOWN} AS level FROM ({levels("stored", NOMINAL_COLUMNS, "rid,")}))
        JOIN ({RARE_LEVEL_GROUPS}) USING (column_name, level) GROUP BY rid)
    SELECT lead_number, label, {render_per_column("numeric.@", NUMERIC_COLUMNS)}, {render_per_column("coalesce(@ = 'Yes', false) AS @", BINARY_COLUMNS)},
        {render_per_column("ordinal.@", ORDINAL_LEVELS)}, {render_per_column("nominal.@", NOMINAL_COLUMNS)}, flagged
    FROM stored JOIN numeric USING (rid) JOIN ordinal USING (rid) JOIN nominal USING (rid)"""
