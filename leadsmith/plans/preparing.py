"""Feature imputation, transformation and encoding queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.jobs import features
from leadsmith.operators import encoding, imputation, treatment
from leadsmith.operators.counts import count_levels, count_numeric_values
from leadsmith.operators.encoding import Vocabulary
from leadsmith.operators.neighbours import find_approx_neighbours
from leadsmith.plans.catalog import location, table
from leadsmith.runtime import new_scratch_path
from leadsmith.schema import (
    LEAD_ROLES,
    LOG_TRANSFORM_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    ORDINAL_LEVELS,
    SCORE_COLUMNS,
    TEXT_FEATURES,
    UPLOAD_KEY,
    UPLOAD_KEY_TYPES,
    UPLOAD_NUMERIC_COLUMNS,
    UPLOAD_TEXT_COLUMNS,
)
from leadsmith.sources.tables import align_to_schema


def _load_leads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return table(spark, data_dir, "leads").select("lead_number", *columns)


def _load_uploads(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return table(spark, data_dir, "new_leads").select(*UPLOAD_KEY, *columns)


def fit_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the preprocessing pipeline, and return the fitted parameters for each feature."""
    return features.fit_preparation(
        spark, location(data_dir, "leads"), new_scratch_path(spark, "preparation")
    )


def apply_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform the uploads into model features with a preprocessing pipeline fitted on the stored leads."""
    scratch_dir = new_scratch_path(spark, "features")
    features.fit_preparation(
        spark, location(data_dir, "leads"), f"{scratch_dir}/preparation"
    )
    return features.apply_preparation(
        spark,
        f"{scratch_dir}/preparation",
        location(data_dir, "new_leads"),
        f"{scratch_dir}/output",
    )


def clean_dataset_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysts' modelling table, and return its rows before one-hot encoding."""
    return features.export_clean_dataset(
        spark, location(data_dir, "leads"), new_scratch_path(spark, "cleaned")
    )


def imputation_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imputation strategy and fill value for each column."""
    leads = table(spark, data_dir, "leads")
    return imputation.imputation_plan(
        count_numeric_values(leads, NUMERIC_COLUMNS), count_levels(leads, TEXT_FEATURES)
    )


def tiered_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute all missing values in the uploads, choosing each column's strategy by its missing rate."""
    uploads = _load_uploads(
        spark, data_dir, *UPLOAD_NUMERIC_COLUMNS, "sms_consent", *UPLOAD_TEXT_COLUMNS
    )
    return imputation.impute_by_tier(
        uploads, UPLOAD_NUMERIC_COLUMNS, UPLOAD_TEXT_COLUMNS, ["sms_consent"]
    )


def knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the two score columns from each lead's three nearest neighbours."""
    return imputation.knn_impute(
        _load_leads(spark, data_dir, *SCORE_COLUMNS), SCORE_COLUMNS
    )


def approx_knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three approximate nearest neighbours per missing numeric upload value, using all five numeric columns."""
    return find_approx_neighbours(
        table(spark, data_dir, "new_leads"), UPLOAD_KEY, NUMERIC_COLUMNS
    )


def mode_median_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with their median and encoded ordinal columns with their mode."""
    encoded_leads = encoding.encode_ordinals(
        _load_leads(spark, data_dir, *NUMERIC_COLUMNS, *ORDINAL_LEVELS), ORDINAL_LEVELS
    )
    return imputation.impute_median_and_mode(
        encoded_leads, NUMERIC_COLUMNS, list(ORDINAL_LEVELS)
    )


def median_fill_standardise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with their median and standardise them for linear models."""
    return treatment.standardise(
        imputation.impute_median_and_mode(
            _load_leads(spark, data_dir, *NUMERIC_COLUMNS), NUMERIC_COLUMNS
        ),
        NUMERIC_COLUMNS,
    )


def deskew_and_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-transform the skewed columns and cap numeric values at their outlier bounds."""
    return treatment.deskew_and_cap(
        _load_leads(spark, data_dir, *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        LOG_TRANSFORM_COLUMNS,
    )


def per_upload_preprocessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, deskew and cap each upload independently, using only its own statistics."""
    imputed_uploads = imputation.impute_groups_by_tier(
        _load_uploads(spark, data_dir, *NUMERIC_COLUMNS), "upload_id", NUMERIC_COLUMNS
    )
    return treatment.deskew_and_cap_groups(
        imputed_uploads, "upload_id", NUMERIC_COLUMNS, LOG_TRANSFORM_COLUMNS
    )


def min_max_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the uploads' numeric columns using the ranges of the stored leads."""
    return treatment.scale_to_range(
        _load_uploads(spark, data_dir, *NUMERIC_COLUMNS),
        table(spark, data_dir, "leads"),
        NUMERIC_COLUMNS,
    )


def rare_category_grouping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which nominal levels are retained and which are grouped as 'Other'."""
    return encoding.group_rare_levels(
        count_levels(table(spark, data_dir, "leads"), NOMINAL_COLUMNS)
    )


def encode_binary_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode Yes/No columns as 1/0 and ordinal categories as their ranks."""
    return encoding.encode_ordinals(
        _load_leads(spark, data_dir, *LEAD_ROLES.ranked), LEAD_ROLES.ranked
    )


def label_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its index in the column's sorted levels, for tree models."""
    leads = _load_leads(spark, data_dir, *NOMINAL_COLUMNS, *ORDINAL_LEVELS)
    return Vocabulary.of(leads, [*NOMINAL_COLUMNS, *ORDINAL_LEVELS]).encode(leads)


def one_hot_drop_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's active one-hot indicators, dropping the first level of each column."""
    return encoding.one_hot_encode_drop_first(
        _load_leads(spark, data_dir, *NOMINAL_COLUMNS), NOMINAL_COLUMNS
    ).drop(*NOMINAL_COLUMNS)


def one_hot_fitted_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads' one-hot indices from a vocabulary fitted on the stored leads. Unseen levels get no index."""
    uploads = align_to_schema(
        table(spark, data_dir, "new_leads"),
        {**UPLOAD_KEY_TYPES, **dict.fromkeys(NOMINAL_COLUMNS, "string")},
    )
    return encoding.add_one_hot_indices(
        uploads, Vocabulary.of(table(spark, data_dir, "leads"), NOMINAL_COLUMNS)
    ).drop(*NOMINAL_COLUMNS)


def narrow_binary_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric upload columns contain only 0 and 1, and write a copy with those cast to boolean."""
    return features.narrow_binary_columns(
        spark, location(data_dir, "new_leads"), new_scratch_path(spark, "narrowed")
    )
