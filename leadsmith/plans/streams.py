"""Streaming jobs that each run until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.plans.catalog import get_landing_paths, location
from leadsmith.plans.modelling import train_and_register_model
from leadsmith.runtime import new_scratch_path
from leadsmith.streaming import monitors, rows


def stream_score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming upload row."""
    return rows.stream_scores(
        spark,
        train_and_register_model(spark, data_dir),
        location(data_dir, "new_leads"),
        new_scratch_path(spark, "stream"),
    )


def stream_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming CSV lines and return the accepted and rejected counts per file."""
    return rows.stream_csv_lines(
        spark, *get_landing_paths(data_dir), new_scratch_path(spark, "stream")
    )


def stream_daily_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily drift for the nominal columns of incoming uploads."""
    return monitors.stream_drift(
        spark,
        location(data_dir, "leads"),
        location(data_dir, "new_leads"),
        new_scratch_path(spark, "stream"),
    )


def stream_missing_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's daily missing rate and flag imputation tiers that differ from training."""
    return monitors.stream_missing_shares(
        spark,
        location(data_dir, "leads"),
        location(data_dir, "new_leads"),
        new_scratch_path(spark, "stream"),
    )


def stream_attach_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest label for each uploaded lead after applying all outcomes and corrections."""
    return monitors.stream_labels(
        spark,
        location(data_dir, "new_leads"),
        location(data_dir, "lead_outcomes"),
        new_scratch_path(spark, "stream"),
    )


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily confusion matrix counts and rates per model version from the logged scores."""
    return monitors.stream_metrics(
        spark,
        location(data_dir, "leads"),
        location(data_dir, "past_scores"),
        new_scratch_path(spark, "stream"),
    )
