"""DuckDB SQL for the expected results of the loading queries."""

from __future__ import annotations

from leadsmith.functions.records import MISSING_TOKENS
from leadsmith.plans.shared_sql import (
    LABEL,
    TOKEN_LABEL,
    parse_decimal_expr,
    render_per_column,
    finite_or_null_expr,
)
from leadsmith.schema import (
    INPUT_TYPES,
    LEAD_TYPES,
    UPLOAD_EXCLUDED_COLUMNS,
    NUMERIC_COLUMNS,
)

_CSV_FIELD_PATTERN = r'"(?:[^"]|"")*"|[^",\r\n]*'
_DOUBLE_COLUMNS = [column for column, dtype in LEAD_TYPES.items() if dtype == "double"]


def _split_csv_expr(line_expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({line_expr}, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN list_transform(
        regexp_extract_all({line_expr} || ',', '({_CSV_FIELD_PATTERN}),', 1),
        lambda f: IF(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) END"""


def _cast_number_expr(number_expr: str, dtype: str) -> str:
    return (
        number_expr
        if dtype == "double"
        else f"CASE WHEN {number_expr} = trunc({number_expr}) THEN try_cast({number_expr} AS {dtype}) END"
    )


def _cast_text_expr(text_expr: str, dtype: str) -> str:
    return (
        text_expr
        if dtype == "string"
        else _cast_number_expr(f"({parse_decimal_expr(text_expr)})", dtype)
    )


CSV_HEADER_NAMES = f"""
    WITH split AS (
        SELECT file_id, {_split_csv_expr("header")} AS names
        FROM (SELECT file_id, IF(starts_with(header_line, chr(65279)), header_line[2:], header_line) AS header
            FROM csv_files)
        WHERE header != ''),
    named AS (
        SELECT *, lower(trim(regexp_replace(regexp_replace(
            raw_name, '([a-z0-9])([A-Z])', '\\1_\\2', 'g'), '[^A-Za-z0-9]+', '_', 'g'), '_')) AS name
        FROM (SELECT file_id, generate_subscripts(names, 1) AS field_no, unnest(names) AS raw_name FROM split))
    SELECT file_id, field_no, raw_name,
        name || coalesce('_' || nullif(row_number() OVER (PARTITION BY file_id, name ORDER BY field_no) - 1, 0),
            '') AS clean_name,
        translate(raw_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ ', 'abcdefghijklmnopqrstuvwxyz_') AS light_name
    FROM named"""

_HAS_INVALID_NUMBER = " OR ".join(
    f"({c} IS NOT NULL AND {_cast_text_expr(c, dtype)} IS NULL)"
    for c, dtype in INPUT_TYPES.items()
    if dtype != "string"
)

VALIDATED_LINES_CTES = f"""headers AS MATERIALIZED ({CSV_HEADER_NAMES}),
    layouts AS (
        SELECT file_id, list(IF(clean_name = 'totalvisits', 'total_visits', clean_name) ORDER BY field_no) AS names,
            bool_or(clean_name NOT IN {tuple(LEAD_TYPES)}) AS has_unknown
        FROM headers GROUP BY ALL),
    split AS (
        SELECT *, list_transform({_split_csv_expr("line_text")}, lambda f: IF(f IN {MISSING_TOKENS}, NULL, f)) AS fields
        FROM csv_lines LEFT JOIN layouts USING (file_id)),
    judged AS MATERIALIZED (
        SELECT *, CASE WHEN coalesce(replace(line_text, ' ', ''), '') = '' THEN 'blank'
            WHEN names IS NULL THEN 'no_header' WHEN fields IS NULL THEN 'malformed'
            WHEN len(fields) > len(names) THEN 'surplus_fields' WHEN has_unknown THEN 'unknown_column'
            WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' ELSE 'accepted' END AS status
        FROM (SELECT *, {render_per_column("fields[list_position(names, '@')] AS @", LEAD_TYPES)} FROM split)),
    readable AS (SELECT * FROM judged WHERE status IN ('unknown_column', 'bad_number', 'accepted'))"""

LOADED_TARGET = f"CASE WHEN list_contains(names, 'converted') THEN {TOKEN_LABEL} END"
_TYPED_INPUT_COLUMNS = ", ".join(
    f"{_cast_text_expr(column, dtype)} AS {column}"
    for column, dtype in INPUT_TYPES.items()
)

CSV_LINE_VALIDATION = (
    f"WITH {VALIDATED_LINES_CTES} SELECT file_id, line_no, status FROM judged"
)

ALIGNED_UPLOADS = f"WITH {VALIDATED_LINES_CTES} SELECT file_id, line_no, {_TYPED_INPUT_COLUMNS} FROM readable"

INGESTED_LEADS = f"""WITH {VALIDATED_LINES_CTES} SELECT {", ".join(LEAD_TYPES)}
    FROM (SELECT {_TYPED_INPUT_COLUMNS}, {LOADED_TARGET} AS converted FROM judged WHERE status = 'accepted')"""

INFERRED_CSV_TYPES = f"""WITH {VALIDATED_LINES_CTES}
    SELECT file_id, field_no, clean_name, count(text) AS present_count, count(line_no) - count(text) AS missing_count,
        CASE WHEN count(text) = 0 THEN 'empty'
            WHEN count(text) = count(*) FILTER (
                regexp_full_match(text, ' *[+-]?\\d+ *') AND try_cast(trim(text) AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN count(text) = count({parse_decimal_expr("text")}) THEN 'double'
            WHEN bool_and(text IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) THEN 'boolean'
            ELSE 'string' END AS inferred_type
    FROM (SELECT h.*, line_no, fields[field_no] AS text FROM headers h LEFT JOIN readable USING (file_id))
    GROUP BY file_id, field_no, clean_name"""


def _decode_field_expr(column: str, dtype: str) -> str:
    string_expr, long_expr, boolean_expr, double_expr = (
        f"cells[list_position(names, '{column}')].{field_type}_value"
        for field_type in ("string", "long", "boolean", "double")
    )
    if dtype == "string":
        return string_expr
    return f"""CASE WHEN {string_expr} IS NOT NULL THEN {_cast_text_expr(string_expr, dtype)}
        WHEN {long_expr} IS NOT NULL THEN try_cast({long_expr} AS {dtype})
        WHEN {boolean_expr} IS NOT NULL THEN {boolean_expr}::INT ELSE {_cast_number_expr(f"({finite_or_null_expr(double_expr)})", dtype)} END"""


WAREHOUSE_RECORDS = f"""
    SELECT statement_id, page_no, record_no, {", ".join(f"{_decode_field_expr(c, dtype)} AS {c}" for c, dtype in LEAD_TYPES.items())}
    FROM (
        SELECT statement_id, page_no, generate_subscripts(records, 1) AS record_no, unnest(records) AS cells,
            list_transform(column_metadata,
                lambda m: IF(lower(m.name) = 'totalvisits', 'total_visits', lower(m.name))) AS names
        FROM (SELECT DISTINCT * FROM warehouse_pages))"""

TARGET_VALUE_COUNTS = """
    SELECT converted, count(*) AS row_count, (SELECT count(*) FROM leads) AS total_rows, 'int' AS converted_type
    FROM leads GROUP BY converted"""

TRAINING_TABLE = f"""
    SELECT * REPLACE ({render_per_column("IF(isfinite(@::DOUBLE), @, 0) AS @", ("lead_number", *NUMERIC_COLUMNS))}, {LABEL} AS converted)
    FROM leads"""

LATEST_OUTCOMES = f"""
    SELECT lead_number, count(*) AS entry_count, first(meaning ORDER BY recorded_at DESC, meaning DESC) AS label,
        max(recorded_at)::DATE AS recorded_day
    FROM (SELECT *, {TOKEN_LABEL} AS meaning FROM lead_outcomes) GROUP BY lead_number"""

ATTACHED_OUTCOMES = f"""
    SELECT upload_id, row_no, lead_number, coalesce(entry_count, 0) AS entry_count, label
    FROM new_leads LEFT JOIN ({LATEST_OUTCOMES}) USING (lead_number)"""

LEADS_WITH_LABELLED_UPLOADS = f"""
    SELECT * REPLACE ({render_per_column("IF(isnan(@), NULL, @) AS @", _DOUBLE_COLUMNS)}) FROM (
        SELECT * FROM leads
        UNION ALL BY NAME
        SELECT {", ".join(c for c in INPUT_TYPES if c not in UPLOAD_EXCLUDED_COLUMNS)}, label AS converted
        FROM new_leads JOIN ({LATEST_OUTCOMES}) USING (lead_number))"""

LABEL_RULES = f"""
    SELECT converted AS raw_text, row_count, {TOKEN_LABEL} AS token_label,
        coalesce(number = 1, false)::INT AS strict_label,
        coalesce(try_cast(trunc(number) AS BIGINT), 0) AS truncated_label,
        token_label = strict_label AND strict_label = truncated_label AS agree
    FROM (SELECT converted, count(*) AS row_count, {parse_decimal_expr("converted")} AS number
        FROM lead_outcomes GROUP BY converted)"""
