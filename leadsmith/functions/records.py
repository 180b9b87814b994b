"""SQL expressions for parsing CSV records and normalizing header names.

Spark's CSV functions require a fixed schema and tolerate stray quotes. Landed files have varying
headers and must be validated line by line, so records are parsed here according to RFC 4180.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from leadsmith.functions.sql import array_of, literal
from leadsmith.schema import COLUMN_ALIASES

# Field values treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "#N/A")

# Possessive quantifiers keep the regex engine from recursing on long fields.
_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+'
_RECORD_PATTERN = literal(rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z")
_NEXT_FIELD_PATTERN = literal(f"({_FIELD_PATTERN}),")
_UNQUOTED_RECORD_PATTERN = literal(r'\A[^"\r\n]*+\z')
_BOM_PATTERN = literal(r"\A\x{FEFF}")


def split_record(text: str) -> str:
    """Split a CSV record into unquoted fields, returning null if it is malformed."""
    unquote_expr = (
        """IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    )
    return f"""CASE
        WHEN {text} RLIKE {_UNQUOTED_RECORD_PATTERN} THEN split({text}, ',', -1)
        WHEN {text} RLIKE {_RECORD_PATTERN}
            THEN transform(regexp_extract_all(concat({text}, ','), {_NEXT_FIELD_PATTERN}, 1), f -> {unquote_expr})
    END"""


def opens_quoted_field(line: str) -> str:
    """Check whether a line starts a multiline record by leaving a quoted field open."""
    return f"""concat({line}, '"') RLIKE {_RECORD_PATTERN}"""


def closes_quoted_field(line: str) -> str:
    """Check whether a line that starts inside a quoted field completes the record."""
    return f"""concat('"', {line}) RLIKE {_RECORD_PATTERN}"""


def continues_quoted_field(line: str) -> str:
    """Check whether a line that starts inside a quoted field is well formed and also ends inside one."""
    return f"""(NOT contains({line}, '"') OR concat('"', {line}, '"') RLIKE {_RECORD_PATTERN})"""


def strip_bom(text: str) -> str:
    return f"regexp_replace({text}, {_BOM_PATTERN}, '')"


def missing_token_to_null(field: str) -> str:
    # Adding NULL makes the IN list long enough for Spark to use a hash set instead of a chain of comparisons.
    return f"IF({field} IN ({', '.join(map(literal, (*MISSING_TOKENS, None)))}), NULL, {field})"


def ascii_lower(text: str) -> str:
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def snake_case(name: str) -> str:
    """Convert a name to snake_case, e.g. 'TotalVisits' or ' Total  visits ' to 'total_visits'."""
    underscored = f"regexp_replace({name}, '(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+', '_')"
    return ascii_lower(f"trim(BOTH '_' FROM {underscored})")


def normalize_header_name(name: str) -> str:
    """Lowercase and replace spaces with underscores. CamelCase is not split: 'TotalVisits' becomes 'totalvisits'."""
    return f"replace({ascii_lower(name)}, ' ', '_')"


def canonical_column_name(name: str) -> str:
    """Resolve a lowercase name or alias to its canonical lead column name."""
    branches = " ".join(
        f"WHEN {literal(alias)} THEN {literal(column)}"
        for alias, column in COLUMN_ALIASES.items()
    )
    return f"CASE {name} {branches} ELSE {name} END"


def column_positions(names_expr: str, columns: Iterable[str]) -> str:
    """Return the zero-based index of each column's first occurrence in an array of names, or -1 if absent.

    The lookups are unrolled because, inside a lambda, Spark would re-evaluate ``names_expr`` for each column.
    """
    return array_of(
        f"int(array_position({names_expr}, {literal(column)})) - 1"
        for column in columns
    )
