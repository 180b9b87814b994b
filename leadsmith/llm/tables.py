"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.functions.sql import unique_column_name
from leadsmith.operators.joins import LookupTable
from leadsmith.runtime import get_checkpoint_dir, new_scratch_path
from leadsmith.sources.folders import staging

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Build a key that distinguishes documents even if their ids are null or collide. Only duplicate rows share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def select_id_and_text(documents: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only the columns an operator reads, to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_columns,
    )


def save(frame: DataFrame, location: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss.

    Its shuffle files are no longer needed after the write, so Spark is configured to clean them up immediately.
    """
    spark = frame.sparkSession
    location = location or new_scratch_path(spark, "corpus")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        frame.write.parquet(location, compression="zstd")
    finally:
        if previous_setting is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(frame.schema).parquet(location)


class ScratchTables:
    """Intermediate tables that are needed only until an operator has saved its output."""

    def __init__(self, folder: str):
        self.folder, self.tables = folder, 0

    def save(self, frame: DataFrame) -> DataFrame:
        self.tables += 1
        return save(frame, f"{self.folder}/step-{self.tables}")

    def save_in_turns(
        self, step: Callable[[Column], DataFrame], key: str, turns: int
    ) -> DataFrame:
        """Run and save ``step`` sequentially for ``turns`` hash buckets of ``key``, and union the results.

        ``step`` receives the bucket's filter condition and must process each key independently.
        Only one bucket's shuffle files are on disk at a time.
        """
        bucket = F.pmod(F.xxhash64(F.lit(turns), key), F.lit(turns))
        return reduce(
            DataFrame.union,
            [self.save(step(bucket == bucket_id)) for bucket_id in range(turns)],
        )

    def repeated(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Return the keys that occur in more than one row.

        Counts are aggregated map-side first. The result is materialized as a separate table, which
        lets Spark split skewed partitions when rows are joined to it.
        """
        return self.save(rows.groupBy(*keys).count().where("count > 1").select(*keys))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[ScratchTables]:
    with staging(spark, get_checkpoint_dir(spark)) as folder:
        yield ScratchTables(folder)


def exclude_by_row_key(documents: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the ``row_key`` column of ``excluded_df``."""
    key_column = unique_column_name(documents, "row_key")
    keys = LookupTable(
        excluded_df.select(F.col("row_key").alias(key_column)).distinct(), [key_column]
    )
    return (
        documents
        if keys.is_empty
        else keys.attach(documents.withColumn(key_column, row_key()), "left_anti").drop(
            key_column
        )
    )


def filter_kept_documents(documents: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags_df`` (``row_key``, ``kept``), retaining one copy of each duplicate row."""
    counts_df = keep_flags_df.groupBy("row_key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    dropped_or_duplicate_df = save(counts_df.where("NOT kept OR copies > 1"))
    unique_df = exclude_by_row_key(documents, dropped_or_duplicate_df)

    key_column = unique_column_name(documents, "row_key")
    duplicate_keys = LookupTable(
        dropped_or_duplicate_df.where("kept").select(
            F.col("row_key").alias(key_column)
        ),
        [key_column],
    )
    if duplicate_keys.is_empty:
        return unique_df
    return unique_df.union(
        duplicate_keys.attach(documents.withColumn(key_column, row_key()), "inner")
        .dropDuplicates([key_column])
        .drop(key_column)
    )
