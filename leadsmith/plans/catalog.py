"""Locate and read the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.sources.tables import read_table


def location(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, location(data_dir, name))


def get_landing_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the landing tables for CSV headers and lines."""
    return location(data_dir, "csv_files"), location(data_dir, "csv_lines")
