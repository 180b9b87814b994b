"""Queries that evaluate each model version's logged scores against outcomes and measure label delay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.operators import metrics
from leadsmith.operators.outcomes import (
    get_latest_scores,
    build_label_lookup,
    outcome_delays,
    join_scores_to_labels,
)
from leadsmith.plans.catalog import table
from leadsmith.schema import NOMINAL_COLUMNS

_VERSION_KEYS = ["model_version"]


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_to_labels(
        table(spark, data_dir, "past_scores"),
        build_label_lookup(table(spark, data_dir, "leads")),
    )


def binary_metrics_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return confusion counts, accuracy, precision, recall, F1 and exact ROC AUC per model version."""
    return metrics.binary_metrics(
        _load_labelled_scores(spark, data_dir), _VERSION_KEYS, "score"
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix with per-class and averaged precision, recall and F1."""
    return metrics.classification_report(
        metrics.confusion_counts(
            _load_labelled_scores(spark, data_dir), _VERSION_KEYS, "score"
        ),
        _VERSION_KEYS,
    )


def hot_lead_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the lowest score threshold whose selected leads have a conversion rate of at least 80%."""
    return metrics.hot_lead_threshold(
        _load_labelled_scores(spark, data_dir), _VERSION_KEYS, "score"
    )


def score_band_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual conversion rates, lift and cumulative gain for ten equal-width score bands."""
    return metrics.lift_by_score_band(
        _load_labelled_scores(spark, data_dir), _VERSION_KEYS, "score"
    )


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model version's ROC AUC and calibration bias per lead segment, such as a source or city."""
    labels = build_label_lookup(table(spark, data_dir, "leads"), NOMINAL_COLUMNS)
    labelled_scores = join_scores_to_labels(
        get_latest_scores(table(spark, data_dir, "past_scores")), labels
    )
    return metrics.metrics_by_segment(
        labelled_scores, _VERSION_KEYS, NOMINAL_COLUMNS, "score"
    )


def outcome_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload-to-outcome delay curve in days, showing when leads are ready for evaluation or retraining."""
    return outcome_delays(
        table(spark, data_dir, "new_leads"), table(spark, data_dir, "lead_outcomes")
    )
