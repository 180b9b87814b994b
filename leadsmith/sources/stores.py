"""Versioned Parquet tables with atomic appends: the lead table, the quarantine and incremental reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.sql import aggregate, assign, quote_identifiers
from leadsmith.runtime import create_small_dataframe
from leadsmith.schema import LEAD_TYPES, LINE_KEY_TYPES, LINE_TYPES, to_ddl
from leadsmith.sources.folders import VersionedFolder
from leadsmith.sources.tables import align_for_storage


class AppendOnlyTable:
    """A table with a declared schema and atomic appends. The first append creates it."""

    def __init__(self, spark: SparkSession, location: str, types: Mapping[str, str]):
        self.spark = spark
        self.types = dict(types)
        self.folder = VersionedFolder(spark, location)

    def append(self, df: DataFrame, run_id: str | None = None) -> int:
        """Append rows by column name, converting NaN to null. Idempotent per ``run_id``."""
        return self.folder.commit(
            align_for_storage(df, self.types).write.parquet, run_id
        )

    def history(self, since: int = 1) -> DataFrame:
        """Return the rows from version ``since`` onwards, each with the ``version`` that added it."""
        schema = to_ddl({**self.types, "version": "int"})
        version_paths = [
            self.folder.path(version)
            for version in self.folder.versions()
            if version >= since
        ]
        if not version_paths:
            return create_small_dataframe(self.spark, [], schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.folder.location)
            .parquet(*version_paths)
        )

    def read(self) -> DataFrame:
        return self.history().drop("version")


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table in which appends upsert by key, so only the changed rows are written.

    A full snapshot is written every ``SNAPSHOT_EVERY`` versions to bound read cost for long-running streams.
    """

    SNAPSHOT_EVERY = 32

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        types: Mapping[str, str],
        key: Sequence[str],
    ):
        super().__init__(spark, location, types)
        self.key = list(key)

    def append(self, df: DataFrame, run_id: str | None = None) -> int:
        version = self.folder.newest() + 1
        if version % self.SNAPSHOT_EVERY == 0:
            updates = assign(
                align_for_storage(df, self.types), {"version": str(version)}
            )
            df = self._newest_rows(self._since_snapshot().unionByName(updates))
        return super().append(df, run_id)

    def read(self) -> DataFrame:
        return self._newest_rows(self._since_snapshot())

    def _since_snapshot(self) -> DataFrame:
        return self.history(
            since=self.folder.newest() // self.SNAPSHOT_EVERY * self.SNAPSHOT_EVERY
        )

    def _newest_rows(self, history: DataFrame) -> DataFrame:
        value_columns = ", ".join(
            quote_identifiers(column for column in self.types if column not in self.key)
        )
        latest_rows = aggregate(
            history, self.key, f"max_by(struct({value_columns}), version) AS newest"
        )
        return latest_rows.select(*self.key, "newest.*").select(*self.types)


class LeadTable(AppendOnlyTable):
    """The stored leads. Rows from a landed file include their source file id and line number."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, {**LEAD_TYPES, **LINE_KEY_TYPES})

    def leads(self) -> DataFrame:
        return self.read().select(*LEAD_TYPES)


class Quarantine(AppendOnlyTable):
    """Rejected CSV lines with their raw text and rejection reason."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, {**LINE_TYPES, "reason": "string"})
