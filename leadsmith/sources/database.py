"""Read and write lead tables in a relational database using Spark's JDBC data source.

A location has the form ``<JDBC URL>#<table>``, e.g. ``jdbc:postgresql://host/sales#public.leads``.
The user, password and any other JDBC options are read from the ``spark.leadsmith.jdbc.<option>``
session configuration, which keeps credentials out of code and location strings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from leadsmith.errors import MissingInputError
from leadsmith.runtime import limit, task_count

_SETTINGS_PREFIX = "spark.leadsmith.jdbc."
_DEFAULTS = {"fetchsize": "10000", "batchsize": "10000"}
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+)*")


def is_jdbc_location(location: str) -> bool:
    return location.startswith("jdbc:")


def jdbc_options(spark: SparkSession, location: str) -> dict[str, str]:
    """Build the Spark JDBC options for the table at the given location."""
    url, separator, table = location.rpartition("#")
    if not separator or not _TABLE_NAME_PATTERN.fullmatch(table):
        raise MissingInputError(
            "A database location must end in '#' and the name of a table."
        )
    settings = spark.conf.getAll
    overrides = {
        k.removeprefix(_SETTINGS_PREFIX): v
        for k, v in settings.items()
        if k.startswith(_SETTINGS_PREFIX)
    }
    return _DEFAULTS | overrides | {"url": url, "dbtable": table}


def jdbc_partition_options(
    spark: SparkSession,
    partition_column: str,
    lower_bound: int | None,
    upper_bound: int | None,
    rows: int,
) -> dict[str, str]:
    """Build the options for a range-partitioned read, capping the partition count at the connection limit."""
    if lower_bound == upper_bound:
        return {}
    num_partitions = min(task_count(spark, rows), limit(spark, "connections"))
    return {
        "partitionColumn": partition_column,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(num_partitions),
    }


def read_database_table(
    spark: SparkSession, location: str, partition_column: str = "lead_number"
) -> DataFrame:
    """Read a full table in parallel, partitioned by an integer column. Includes rows where that column is null."""
    options = jdbc_options(spark, location)
    bounds_query = f"(SELECT min({partition_column}) AS low, max({partition_column}) AS high, count(*) AS n FROM {options['dbtable']}) extent"
    lower_bound, upper_bound, row_count = spark.read.load(
        format="jdbc", **options | {"dbtable": bounds_query}
    ).first()
    return spark.read.load(
        format="jdbc",
        **jdbc_partition_options(
            spark, partition_column, lower_bound, upper_bound, row_count
        )
        | options,
    )


def append_to_database(rows: DataFrame, location: str) -> None:
    """Append rows by column name, creating the table if it does not exist. Each task commits independently."""
    spark = rows.sparkSession
    options = {"numPartitions": str(limit(spark, "connections"))} | jdbc_options(
        spark, location
    )
    rows.write.save(format="jdbc", mode="append", **options)
