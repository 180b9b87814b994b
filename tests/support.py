"""Shared test helpers for running SQL in DuckDB, comparing tables and overriding Spark configuration."""

from __future__ import annotations

import math
import re
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest

TABLES = (
    "leads",
    "baseline_leads",
    "new_leads",
    "lead_outcomes",
    "past_scores",
    "csv_files",
    "csv_lines",
    "warehouse_pages",
)

# Thresholds low enough that a few hundred rows trigger the execution plans meant for large tables.
TIGHT_LIMITS = {
    "rowsPerTask": 40,
    "broadcastBytes": 0,
    "fetchBytes": 0,
    "inlineLevels": 0,
    "leafPoints": 6,
}


def parametrize_queries(*queries):
    """Parametrize a test over the given queries, using their names as test IDs."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def run_sql(data_dir: str, sql: str):
    """Run SQL in DuckDB against the Parquet tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def load(data_dir: str, name: str):
    """Load a table from ``data_dir`` as a pandas DataFrame."""
    return run_sql(data_dir, f"FROM {name}").to_pandas()


def finite_values(column) -> np.ndarray:
    values = column.to_numpy(float)
    return np.sort(values[np.isfinite(values)])


def _sorted_rows(table) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [
            (value != value, 0 if value != value else round(value, 7))
            for value in row
            if isinstance(value, float)
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-10) or (
            actual != actual and expected != expected
        )
    return actual == expected


def assert_same_table(actual, expected) -> None:
    """Assert that two Arrow tables have the same rows, ignoring order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(
        _sorted_rows(actual),
        _sorted_rows(expected.cast(actual.schema.with_metadata({}), safe=True)),
    ):
        mismatches = {
            name: (a, b)
            for name, a, b in zip(actual.column_names, row, expected_row)
            if not _values_match(a, b)
        }
        assert not mismatches, f"{mismatches} in {row}"


@contextmanager
def settings(spark, values: dict):
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


def override_limits(spark, **values):
    return settings(
        spark, {f"spark.leadsmith.{name}": value for name, value in values.items()}
    )


def parse_reference_records(text: str) -> dict[int, str]:
    """Parse CSV text sequentially and return the header and records keyed by starting line number."""
    field_pattern = r'(?:"(?:[^"]|"")*+"|[^",\r\n]*+)'
    record_regex = re.compile(rf"({field_pattern}(?:,{field_pattern})*)\r?\n")
    line_regex = re.compile(r"([^\n]*?)\r?\n")
    records, offset, line_no = {}, 0, 1
    while offset < len(text):
        match = (offset and record_regex.match(text, offset)) or line_regex.match(
            text, offset
        )
        records[line_no], offset, line_no = (
            match[1],
            match.end(),
            line_no + match[0].count("\n"),
        )
    return records


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC from its definition by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    return float(
        (np.sign(scores[labels == 1][:, None] - scores[labels == 0]).mean() + 1) / 2
    )
