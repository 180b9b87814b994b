"""Reproducible samples, train/test splits and cross-validation folds of the stored leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.values import nan_to_null
from leadsmith.operators import sampling
from leadsmith.plans.catalog import location
from leadsmith.schema import ID_COLUMNS, LEAD_TYPES, NUMERIC_COLUMNS
from leadsmith.sources.tables import read_labelled_leads


def _load_fingerprinted_leads(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Load leads with a full-row fingerprint so splits match those of the training jobs, which select more columns."""
    leads_df = sampling.with_fingerprint(
        read_labelled_leads(spark, location(data_dir, "leads")), LEAD_TYPES
    )
    return leads_df.select(*ID_COLUMNS, *columns, "fingerprint")


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded random sample of 500 leads for pair plots and spot checks."""
    sample_df = sampling.sample_rows(
        _load_fingerprinted_leads(spark, data_dir, *NUMERIC_COLUMNS), 500
    )
    return sample_df.selectExpr(
        "sample_no",
        *ID_COLUMNS,
        *(f"{nan_to_null(c, LEAD_TYPES[c])} AS {c}" for c in NUMERIC_COLUMNS),
    )


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign about 20% of the leads to the test set, without stratifying by label."""
    return sampling.random_split(
        _load_fingerprinted_leads(spark, data_dir, "label")
    ).select(*ID_COLUMNS, "label", "subset")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign exactly 20% of the leads in each class to the test set."""
    return sampling.stratified_split(
        _load_fingerprinted_leads(spark, data_dir, "label")
    ).select(*ID_COLUMNS, "label", "subset")


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the leads to five folds, stratified by label."""
    return sampling.stratified_folds(
        _load_fingerprinted_leads(spark, data_dir, "label")
    ).select(*ID_COLUMNS, "label", "fold")
