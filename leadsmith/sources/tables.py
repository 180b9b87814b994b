"""Read tables and align them to an expected schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from leadsmith.errors import InvalidDataError
from leadsmith.functions.labels import LABEL, strict_label
from leadsmith.functions.numbers import parse_number
from leadsmith.functions.sql import aggregate, assign, ident
from leadsmith.functions.values import nan_to_null, missing_to_null
from leadsmith.schema import (
    COLUMN_ALIASES,
    BINARY_COLUMNS,
    BINARY_LEVELS,
    LEAD_TYPES,
    TARGET_COLUMN,
)
from leadsmith.sources.csv_files import read_lead_csv
from leadsmith.sources.database import is_jdbc_location, read_database_table
from leadsmith.sources.folders import VersionedFolder, require_path


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet table, a ``jdbc:`` table or a ``.csv`` of leads, and lowercase the column names."""
    if is_jdbc_location(location):
        return lowercase_column_names(read_database_table(spark, location))
    require_path(spark, location, "table")
    if location.rstrip("/").lower().endswith(".csv"):
        return read_lead_csv(spark, location)
    df = spark.read.parquet(location)
    if "version" in df.columns and VersionedFolder(spark, location).versions():
        df = df.drop("version")
    return lowercase_column_names(df)


def lowercase_column_names(df: DataFrame) -> DataFrame:
    names = [COLUMN_ALIASES.get(name.lower(), name.lower()) for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def cast_column_sql(
    column: str,
    source_types: Mapping[str, str],
    target_type: str,
    binary_columns: Collection[str] = BINARY_COLUMNS,
) -> str:
    """Build SQL that casts a column to ``target_type``, yielding null for a missing column or a failed cast.

    When cast to string, numeric or boolean ``binary_columns`` map 1/true to Yes and 0/false to No.
    """
    if column not in source_types:
        return f"CAST(NULL AS {target_type})"
    if source_types[column] == target_type:
        return ident(column)
    if source_types[column] == "string" and target_type in ("int", "bigint", "double"):
        return parse_number(ident(column), target_type)
    if column in binary_columns and target_type == "string":
        no, yes = BINARY_LEVELS
        return f"CASE try_cast({ident(column)} AS double) WHEN 0 THEN '{no}' WHEN 1 THEN '{yes}' END"
    return f"try_cast({ident(column)} AS {target_type})"


def align_to_schema(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``column_types``, by name and in order, and cast them to those types."""
    source_types = dict(df.dtypes)
    return df.selectExpr(
        *(
            f"{cast_column_sql(c, source_types, dtype)} AS {ident(c)}"
            for c, dtype in column_types.items()
        )
    )


def align_for_storage(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Apply `align_to_schema` and convert NaN to null, which stored tables use for missing values."""
    return assign(
        align_to_schema(df, column_types),
        {
            column: nan_to_null(ident(column), dtype)
            for column, dtype in column_types.items()
        },
    )


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    missing_columns = [column for column in columns if column not in df.columns]
    if missing_columns:
        raise InvalidDataError(
            f"The {description} has no column {', '.join(missing_columns)}."
        )


def require_rows(df: DataFrame, description: str) -> None:
    if df.isEmpty():
        raise InvalidDataError(f"The {description} is empty.")


def require_both_classes(labelled_df: DataFrame) -> tuple[int, int]:
    """Return the total and positive row counts. Raise if either class is missing, since training needs both."""
    row_count, positive_count = aggregate(
        labelled_df, [], "count(1)", "count_if(label = 1)"
    ).first()
    if row_count == 0:
        raise InvalidDataError("The training table is empty.")
    if positive_count in (0, row_count):
        raise InvalidDataError("The training table has only one class; two are needed.")
    return row_count, positive_count


def with_label(leads_df: DataFrame) -> DataFrame:
    """Add ``label``: 1 where the target equals 1, else 0."""
    require_columns(leads_df, [TARGET_COLUMN], "lead table")
    return assign(
        leads_df,
        {
            "label": (
                strict_label(TARGET_COLUMN)
                if dict(leads_df.dtypes)[TARGET_COLUMN] == "string"
                else LABEL
            )
        },
    )


def with_event_date(df: DataFrame, event: str = "received") -> DataFrame:
    """Add ``<event>_day``, the calendar date of ``<event>_at``."""
    return assign(df, {f"{event}_day": f"to_date({event}_at)"})


def select_labelled_leads(df: DataFrame) -> DataFrame:
    """Select the lead columns and a ``label`` derived from the target."""
    return align_to_schema(with_label(df), {**LEAD_TYPES, "label": "int"})


def read_labelled_leads(spark: SparkSession, location: str) -> DataFrame:
    return select_labelled_leads(read_table(spark, location))


def prepare_training_leads(leads_df: DataFrame) -> DataFrame:
    """Return the lead columns with missing numeric values set to 0 and a strict 0/1 target. Both classes are required."""
    labelled_df = select_labelled_leads(leads_df)
    require_both_classes(labelled_df)
    fill_exprs = {
        c: f"coalesce({missing_to_null(c, dtype)}, 0)"
        for c, dtype in LEAD_TYPES.items()
        if dtype != "string"
    }
    return assign(labelled_df, {**fill_exprs, TARGET_COLUMN: "label"}).drop("label")
