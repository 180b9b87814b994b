"""Streaming jobs that transform and store each incoming row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.labels import predicted
from leadsmith.functions.sql import aggregate, assign
from leadsmith.models.registry import ModelRegistry
from leadsmith.schema import LINE_TYPES, TARGET_COLUMN, UPLOAD_KEY_TYPES, UPLOAD_TYPES
from leadsmith.sources.landed import (
    IS_ACCEPTED,
    validate_lines,
    filter_to_matching_files,
    get_rejected_lines,
)
from leadsmith.sources.stores import AppendOnlyTable, LeadTable, Quarantine
from leadsmith.sources.tables import read_table
from leadsmith.streaming.feeds import TriggerConfig, read_file_stream, run_foreach_batch

_SCORE_TYPES = {
    **UPLOAD_KEY_TYPES,
    "lead_number": "bigint",
    "probability": "double",
    "predicted_conversion": "int",
}


def stream_scores(
    spark: SparkSession,
    registry: str,
    uploads: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score incoming uploads with the model being served at startup, and append the results to OUTPUT/scores."""
    model = ModelRegistry(spark, registry).load()
    scores_table = AppendOnlyTable(spark, f"{output}/scores", _SCORE_TYPES)

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        scores_table.append(
            assign(
                model.transform(batch_df),
                {"predicted_conversion": predicted("probability")},
            ),
            run_id,
        )

    run_foreach_batch(
        read_file_stream(spark, uploads, UPLOAD_TYPES, pace), output, pace, write_batch
    )
    return scores_table.read()


def stream_csv_lines(
    spark: SparkSession,
    files: str,
    lines: str,
    output: str,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Stream valid CSV lines into OUTPUT/leads and rejected lines into OUTPUT/quarantine, and count both per file."""
    leads_table = LeadTable(spark, f"{output}/leads")
    quarantine = Quarantine(spark, f"{output}/quarantine")

    def write_batch(batch_df: DataFrame, run_id: str) -> None:
        # Reload the headers for each batch so that new files can arrive while the job runs.
        validated_df = validate_lines(
            filter_to_matching_files(
                read_table(batch_df.sparkSession, files), batch_df
            ),
            batch_df,
        )
        quarantine.append(get_rejected_lines(validated_df), run_id)
        leads_table.append(validated_df.where(IS_ACCEPTED), run_id)

    run_foreach_batch(
        read_file_stream(spark, lines, LINE_TYPES, pace), output, pace, write_batch
    )
    stored_df = leads_table.read().selectExpr(
        "file_id", TARGET_COLUMN, "true AS stored"
    )
    return aggregate(
        stored_df.unionByName(
            quarantine.read().selectExpr("file_id", "false AS stored"),
            allowMissingColumns=True,
        ),
        ["file_id"],
        "count_if(stored) AS stored_rows",
        f"count_if({TARGET_COLUMN} = 1) AS converted_rows",
        f"count_if(stored AND {TARGET_COLUMN} IS NULL) AS unlabelled_rows",
        "count_if(NOT stored) AS refused_lines",
    )
