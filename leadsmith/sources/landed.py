"""Parse and validate landed CSV files, each with its own header.

The input is two tables: ``files`` (file_id, header_line) and ``lines`` (file_id, line_no,
line_text). Each header is parsed once into the positions of its lead columns. Lines are never
grouped by file, so one very large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from leadsmith.functions.numbers import parse_double, parse_integer_literal
from leadsmith.functions.records import (
    normalize_header_name,
    column_positions,
    snake_case,
    split_record,
    canonical_column_name,
    missing_token_to_null,
    strip_bom,
)
from leadsmith.functions.sql import aggregate, assign, literal, literal_array
from leadsmith.operators.joins import join_lookup
from leadsmith.runtime import store, task_count
from leadsmith.schema import INPUT_TYPES, LEAD_TYPES, LINE_KEY, TARGET_COLUMN
from leadsmith.sources.csv_files import cast_field_sql
from leadsmith.sources.text_files import write_text_files

IS_ACCEPTED = "status = 'accepted'"
IS_READABLE = "status IN ('unknown_column', 'bad_number', 'accepted')"

# Tokens treated as boolean during type inference.
BOOLEAN_TOKENS = ("True", "TRUE", "true", "False", "FALSE", "false")

_COLUMN_INDEX = {column: index for index, column in enumerate(LEAD_TYPES)}
_NUMERIC_INPUT_COLUMNS = [
    column for column, dtype in INPUT_TYPES.items() if dtype != "string"
]


def _split_headers(files: DataFrame, key: str = "file_id") -> DataFrame:
    headers = files.selectExpr(key, f"nullif({strip_bom('header_line')}, '') AS header")
    return headers.selectExpr(key, f"{split_record('header')} AS raw_names")


def parse_header_names(files: DataFrame) -> DataFrame:
    """Return one row per header field with its snake-case name. Duplicate names get a numeric suffix."""
    fields = _split_headers(files).selectExpr(
        "file_id", "posexplode(raw_names) AS (position, raw_name)"
    )
    normalized_fields = assign(fields, {"name": snake_case("raw_name")})
    ranked_fields = assign(
        normalized_fields,
        {
            "repeat": "row_number() OVER (PARTITION BY file_id, name ORDER BY position) - 1"
        },
    )
    return ranked_fields.selectExpr(
        "file_id",
        "position + 1 AS field_no",
        "raw_name",
        "IF(repeat = 0, name, concat(name, '_', repeat)) AS clean_name",
        f"{normalize_header_name('raw_name')} AS light_name",
    )


def infer_file_layouts(files: DataFrame) -> DataFrame:
    """Return each file's field count (``width``), lead column positions and whether it has unknown columns.

    Most files share their header with many others, so each distinct header is parsed only once.
    """
    headers = _split_headers(files.select("header_line").distinct(), "header_line")
    normalized_headers = headers.selectExpr(
        "header_line", f"transform(raw_names, r -> {snake_case('r')}) AS names"
    )
    canonical_headers = assign(
        normalized_headers,
        {"stored": f"transform(names, n -> {canonical_column_name('n')})"},
    )
    layouts = canonical_headers.selectExpr(
        "header_line",
        "array_size(names) AS width",
        f"{column_positions('stored', LEAD_TYPES)} AS positions",
        f"array_size(array_intersect(names, {literal_array(LEAD_TYPES)})) < array_size(names) AS has_unknown",
    )
    return join_lookup(
        files.select("file_id", "header_line"), layouts, ["header_line"], "inner"
    ).drop("header_line")


def _field_sql(column: str) -> str:
    return f"get(fields, positions[{_COLUMN_INDEX[column]}])"


def parse_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and add its file layout, typed numeric columns and validation ``status``."""
    split_lines = assign(lines, {"fields": split_record("line_text")})
    typed_lines = assign(
        join_lookup(split_lines, infer_file_layouts(files), ["file_id"]),
        {c: cast_field_sql(_field_sql(c), c) for c in _NUMERIC_INPUT_COLUMNS},
    )
    has_bad_number = " OR ".join(
        f"({c} IS NULL AND {missing_token_to_null(_field_sql(c))} IS NOT NULL)"
        for c in _NUMERIC_INPUT_COLUMNS
    )
    status_sql = f"""CASE
        WHEN coalesce(trim(line_text), '') = '' THEN 'blank'
        WHEN width IS NULL THEN 'no_header'
        WHEN fields IS NULL THEN 'malformed'
        WHEN size(fields) > width THEN 'surplus_fields'
        WHEN has_unknown THEN 'unknown_column'
        WHEN {has_bad_number} THEN 'bad_number'
        ELSE 'accepted'
    END"""
    return assign(typed_lines, {"status": status_sql})


def select_lead_columns(
    parsed: DataFrame,
    columns: Iterable[str],
    passthrough_columns: Iterable[str] = LINE_KEY,
) -> DataFrame:
    """Select typed lead columns from parsed lines. The target is null only if the file has no target column."""

    def build_column_sql(column: str) -> str:
        if column in _NUMERIC_INPUT_COLUMNS:
            return column
        cast_sql = cast_field_sql(_field_sql(column), column)
        return (
            f"IF(positions[{_COLUMN_INDEX[TARGET_COLUMN]}] < 0, NULL, {cast_sql})"
            if column == TARGET_COLUMN
            else cast_sql
        )

    return parsed.selectExpr(
        *passthrough_columns,
        *(f"{build_column_sql(column)} AS {column}" for column in columns),
    )


def validate_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse and materialize lines for reuse, with text, ``status``, lead columns and missing field count (``lacking``)."""
    passthrough_columns = [
        *LINE_KEY,
        "line_text",
        "status",
        "width - size(fields) AS lacking",
    ]
    return store(
        select_lead_columns(parse_lines(files, lines), LEAD_TYPES, passthrough_columns)
    )


def filter_to_matching_files(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Keep rows whose ``file_id`` appears in ``lines``. A range filter skips row groups outside the id range."""
    min_file_id, max_file_id = lines.selectExpr("min(file_id)", "max(file_id)").first()
    rows_in_range = df.where(
        f"file_id BETWEEN {literal(min_file_id)} AND {literal(max_file_id)}"
    )
    return join_lookup(
        rows_in_range, lines.select("file_id").distinct(), ["file_id"], "left_semi"
    )


def get_rejected_lines(parsed: DataFrame, kept: str = IS_ACCEPTED) -> DataFrame:
    return parsed.where(f"NOT ({kept})").selectExpr(
        *LINE_KEY, "line_text", "status AS reason"
    )


def align_uploads(
    parsed: DataFrame, passthrough_columns: Iterable[str] = LINE_KEY
) -> DataFrame:
    """Select the model input columns from every readable line."""
    return select_lead_columns(
        parsed.where(IS_READABLE), INPUT_TYPES, passthrough_columns
    )


def infer_types(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits each header field's values, and count present and missing values."""
    cells = parsed.where(IS_READABLE).selectExpr(
        "file_id", "posexplode(fields) AS (position, text)"
    )
    type_code_sql = f"""CASE
        WHEN {missing_token_to_null("text")} IS NULL THEN NULL
        WHEN {parse_integer_literal("text")} IS NOT NULL THEN 1
        WHEN {parse_double("text")} IS NOT NULL THEN 2
        WHEN text IN ({", ".join(map(literal, BOOLEAN_TOKENS))}) THEN 3
        ELSE 4
    END"""
    cell_types = cells.selectExpr(
        "file_id", "position + 1 AS field_no", f"{type_code_sql} AS kind"
    )
    field_key = ["file_id", "field_no"]
    field_stats = aggregate(
        cell_types,
        field_key,
        "count(1) AS cells",
        "count(kind) AS filled",
        "min(kind) AS low",
        "max(kind) AS high",
    )
    # Every line has a first field, so the maximum cell count across fields is the file's line count.
    return (
        parse_header_names(files)
        .join(field_stats, field_key, "left")
        .selectExpr(
            *field_key,
            "clean_name",
            "coalesce(filled, 0) AS present_count",
            "coalesce(max(cells) OVER (PARTITION BY file_id), 0) - coalesce(filled, 0) AS missing_count",
            """CASE
                WHEN high IS NULL THEN 'empty'
                WHEN high = 1 THEN 'bigint'
                WHEN high = 2 THEN 'double'
                WHEN low = 3 AND high = 3 THEN 'boolean'
                ELSE 'string'
            END AS inferred_type""",
        )
    )


def write_annotated_files(
    files: DataFrame,
    lines: DataFrame,
    annotation_sql: str,
    column_name: str,
    location: str,
    lines_per_part: int,
) -> None:
    """Write each file as CSV with an extra column, ``column_name``, computed from ``annotation_sql``.

    Each line is padded by its missing field count (``lacking``). Large files are split into parts of
    ``lines_per_part`` lines, each with the header.
    """
    data_lines = lines.selectExpr(
        "file_id",
        f"line_no DIV {lines_per_part} AS part",
        "line_no",
        f"concat(line_text, repeat(',', lacking + 1), {annotation_sql}) AS text",
    )
    headers = files.selectExpr(
        "file_id",
        f"concat({strip_bom('header_line')}, ',', {literal(column_name)}) AS text",
    )
    part_headers = (
        data_lines.select("file_id", "part").distinct().join(headers, "file_id")
    )
    output_lines = data_lines.unionByName(part_headers, allowMissingColumns=True)
    num_tasks = task_count(lines.sparkSession, lines.count())
    write_text_files(output_lines, ["file_id", "part"], "line_no", location, num_tasks)
