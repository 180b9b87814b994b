"""Read file streams and pass each micro-batch to a writer."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leadsmith.runtime import materialize
from leadsmith.schema import to_ddl
from leadsmith.sources.folders import is_file, require_path


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings. By default a job processes all available files and stops; with ``poll_seconds`` it keeps running."""

    poll_seconds: int | None = None
    files_per_batch: int = 1000


def read_file_stream(
    spark: SparkSession,
    source: str,
    column_types: Mapping[str, str],
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Stream a Parquet directory or a single file. Declared columns that are missing from a file are null."""
    if is_file(spark, require_path(spark, source, "source")):
        # A streaming file source must be a directory or a glob pattern.
        parent, separator, name = source.rpartition("/")
        source = f"{parent}{separator}{{{name}}}"
    return (
        spark.readStream.schema(to_ddl(column_types))
        .option("maxFilesPerTrigger", trigger_config.files_per_batch)
        .parquet(source)
    )


def run_foreach_batch(
    stream_df: DataFrame,
    output: str,
    trigger_config: TriggerConfig,
    write_batch: Callable[[DataFrame, str], None],
) -> None:
    """Call ``write_batch`` with each micro-batch's new or updated rows and a run id that is stable across replays.

    The checkpoint is stored under ``output`` so that it shares the lifecycle of the output tables. There
    is no watermark, since every row must count towards its event date however late it arrives.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also commits the streaming state, even if the writer then has nothing to do.
        write_batch(materialize(batch_df), f"batch-{batch_id}")

    trigger = (
        {"processingTime": f"{trigger_config.poll_seconds} seconds"}
        if trigger_config.poll_seconds
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    writer.option(
        "checkpointLocation", f"{output}/_checkpoint"
    ).start().awaitTermination()
