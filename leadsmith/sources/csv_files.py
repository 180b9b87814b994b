"""CSV I/O for lead files that share a header and for exports that round-trip losslessly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from leadsmith.errors import InvalidDataError
from leadsmith.functions.labels import token_label
from leadsmith.functions.numbers import parse_number
from leadsmith.functions.records import (
    snake_case,
    split_record,
    canonical_column_name,
    missing_token_to_null,
    strip_bom,
)
from leadsmith.functions.sql import ident
from leadsmith.runtime import checkpoint_with_stats
from leadsmith.schema import LEAD_TYPES, TARGET_COLUMN, to_ddl
from leadsmith.sources.folders import require_path
from leadsmith.sources.inbox import read_csv_folder

_RFC_4180 = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Suffix duplicate names with _1, _2, ... Names are compared case-insensitively, as in Spark."""
    unique_names: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 0
        while candidate.lower() in unique_names:
            suffix += 1
            candidate = f"{name}_{suffix}"
        unique_names[candidate.lower()] = candidate
    return list(unique_names.values())


def cast_field_sql(field: str, column: str) -> str:
    """Build SQL that casts a CSV field to its storage type. Columns outside the lead schema remain strings."""
    if column == TARGET_COLUMN:
        return token_label(field)
    dtype = LEAD_TYPES.get(column, "string")
    return (
        missing_token_to_null(field)
        if dtype == "string"
        else parse_number(field, dtype)
    )


def read_lead_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a CSV file, or a directory of files sharing a header, with snake-case names and lead schema types.

    Fields may contain line breaks, and blank lines are skipped. A malformed record, or one with more fields
    than the header, raises InvalidDataError. Such files must be landed instead, which quarantines invalid lines.
    """
    files, lines = read_csv_folder(spark, location)
    header_fields = split_record(strip_bom("header_line"))
    headers = (
        files.selectExpr(
            f"transform({header_fields}, h -> {canonical_column_name(snake_case('h'))})"
        )
        .distinct()
        .take(2)
    )
    if not headers:
        return spark.createDataFrame([], to_ddl(LEAD_TYPES))
    if len(headers) > 1:
        raise InvalidDataError(
            f"The files at {location} differ in their headers, so they must be landed first."
        )
    if headers[0][0] is None:
        raise InvalidDataError(f"The header at {location} is malformed.")

    names = deduplicate_column_names(name or "unnamed" for name in headers[0][0])
    records = lines.where("trim(line_text) != ''").selectExpr(
        "line_no", f"{split_record('line_text')} AS fields"
    )
    is_malformed = f"fields IS NULL OR size(fields) > {len(names)}"
    records, malformed_stats = checkpoint_with_stats(
        records,
        count=f"count_if({is_malformed})",
        first=f"min(IF({is_malformed}, line_no + 1, NULL))",
    )
    if malformed_stats["count"]:
        raise InvalidDataError(
            f"{location} has {malformed_stats['count']} malformed records, from line {malformed_stats['first']} on."
        )
    return records.selectExpr(
        *(
            f"{cast_field_sql(f'get(fields, {i})', n)} AS {ident(n)}"
            for i, n in enumerate(names)
        )
    )


def write_csv_export(df: DataFrame, location: str) -> None:
    """Write CSV with a header, encoding nulls as empty fields and empty strings as a pair of quotes."""
    df.write.options(header=True, **_RFC_4180).csv(location)


def read_csv_export(
    spark: SparkSession, location: str, types: Mapping[str, str]
) -> DataFrame:
    """Read the output of `write_csv_export`. An unused null token keeps empty strings distinct from nulls."""
    reader = spark.read.options(
        header=True, multiLine=True, lineSep="\n", nullValue="\0", **_RFC_4180
    )
    return reader.csv(
        require_path(spark, location, "export"),
        schema=to_ddl(types),
        mode="FAILFAST",
        enforceSchema=False,
    )
