"""Queries that ingest landed files, warehouse result pages and sales outcomes into the lead table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.jobs import ingestion
from leadsmith.operators import outcomes
from leadsmith.plans.catalog import get_landing_paths, location, table
from leadsmith.runtime import new_scratch_path
from leadsmith.schema import UPLOAD_KEY
from leadsmith.sources.landed import (
    align_uploads,
    parse_header_names,
    infer_types,
    parse_lines,
)
from leadsmith.sources.stores import LeadTable
from leadsmith.sources.tables import prepare_training_leads


def ingest_csv_to_lead_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed CSV files into a new lead table, and return that table."""
    scratch_dir = new_scratch_path(spark, "ingest")
    ingestion.load_csv_files(
        spark,
        *get_landing_paths(data_dir),
        f"{scratch_dir}/leads",
        f"{scratch_dir}/quarantine",
    )
    return LeadTable(spark, f"{scratch_dir}/leads").leads()


def ingest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each stored target value to validate a load."""
    return ingestion.check_lead_table(spark, location(data_dir, "leads"))


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored leads with missing numeric values filled with 0 and a strict 0/1 target."""
    return prepare_training_leads(table(spark, data_dir, "leads"))


def warehouse_export_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the warehouse's result pages, export them as CSV, and return the lead rows."""
    return ingestion.export_warehouse_pages(
        spark, location(data_dir, "warehouse_pages"), new_scratch_path(spark, "export")
    )


def csv_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each header field of the landed files with its snake_case and lowercased names."""
    return parse_header_names(table(spark, data_dir, "csv_files"))


def csv_line_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed CSV line's validation status: accepted, or the rejection reason."""
    return ingestion.validate_csv_lines(
        spark, *get_landing_paths(data_dir), new_scratch_path(spark, "validation")
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each landed file from all of its values."""
    files = table(spark, data_dir, "csv_files")
    return infer_types(files, parse_lines(files, table(spark, data_dir, "csv_lines")))


def align_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align every parseable landed CSV line to the model's input schema."""
    return align_uploads(
        parse_lines(
            table(spark, data_dir, "csv_files"), table(spark, data_dir, "csv_lines")
        )
    )


def attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each uploaded lead to its latest recorded outcome."""
    uploads = table(spark, data_dir, "new_leads").select(*UPLOAD_KEY, "lead_number")
    labelled_uploads = outcomes.attach_outcomes(
        uploads, table(spark, data_dir, "lead_outcomes")
    )
    return labelled_uploads.select(*uploads.columns, "entry_count", "label")


def append_labelled_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploads with a known outcome to a copy of the stored leads, and return the combined table."""
    output_path = new_scratch_path(spark, "leads")
    ingestion.load_leads(spark, location(data_dir, "leads"), output_path)
    ingestion.append_labelled_uploads(
        spark,
        location(data_dir, "new_leads"),
        location(data_dir, "lead_outcomes"),
        output_path,
    )
    return LeadTable(spark, output_path).leads()


def label_normalisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three rules for parsing an outcome into a label, and show where they disagree."""
    return outcomes.compare_label_rules(table(spark, data_dir, "lead_outcomes"))
