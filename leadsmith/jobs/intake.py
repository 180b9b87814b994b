"""Ingest and score leads from a directory of CSV files in a single job that is safe to rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.jobs.ingestion import store_judged
from leadsmith.jobs.scoring import score_validated_lines
from leadsmith.models.registry import ModelRegistry
from leadsmith.operators.joins import join_lookup
from leadsmith.runtime import materialize
from leadsmith.schema import LINE_KEY, TARGET_COLUMN
from leadsmith.sources.inbox import read_csv_folder
from leadsmith.sources.landed import IS_ACCEPTED, validate_lines
from leadsmith.sources.stores import LeadTable, Quarantine


def load_and_score_folder(
    spark: SparkSession, source: str, table: str, registry: str, output: str
) -> DataFrame:
    """Load new records from the CSV files in SOURCE into the lead table and score all parseable records.

    Rejected records are written to OUTPUT/quarantine with a rejection reason, and the files are written to
    OUTPUT/scored with a Prediction column. The result lists every record by its starting line number.
    """
    model = ModelRegistry(spark, registry).load()
    files_df, lines_df = read_csv_folder(spark, source, header_may_wrap=False)
    files_df = materialize(files_df)
    validated_df = validate_lines(files_df, lines_df)
    store_judged(
        validated_df, LeadTable(spark, table), Quarantine(spark, f"{output}/quarantine")
    )
    scored_df = score_validated_lines(model, files_df, validated_df, output)

    records_df = validated_df.select(
        *LINE_KEY, "line_text", "status", TARGET_COLUMN
    ).join(scored_df, list(LINE_KEY), "left")
    return join_lookup(
        records_df, files_df.select("file_id", "file_path"), ["file_id"]
    ).selectExpr(
        "file_path",
        "line_no + 1L AS first_line",
        "line_text AS record_text",
        "status",
        f"IF({IS_ACCEPTED}, {TARGET_COLUMN}, NULL) AS {TARGET_COLUMN}",
        "lead_number",
        "probability",
    )
