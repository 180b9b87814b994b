"""Data profiling queries for the stored leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.jobs.exploration import explore
from leadsmith.operators import association, distributions, profile
from leadsmith.operators.counts import count_levels, count_numeric_values
from leadsmith.operators.treatment import raw_and_treated_counts, deskew_and_cap
from leadsmith.plans.catalog import location, table
from leadsmith.runtime import new_scratch_path
from leadsmith.schema import (
    ID_COLUMNS,
    LOG_TRANSFORM_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_FEATURES,
    UPLOAD_KEY,
)
from leadsmith.sources.tables import with_label


def _numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_numeric_values(table(spark, data_dir, "leads"), NUMERIC_COLUMNS)


def _load_treated_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    return deskew_and_cap(
        with_label(table(spark, data_dir, "leads")),
        NUMERIC_COLUMNS,
        LOG_TRANSFORM_COLUMNS,
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all exploration tables in one run and return a listing of them."""
    return explore(
        spark, location(data_dir, "leads"), new_scratch_path(spark, "exploration")
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and its missing, placeholder and distinct value counts."""
    return profile.table_profile(table(spark, data_dir, "leads"))


def column_role_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's role, identifying constant and ID-like columns that must not be used as features."""
    return profile.infer_column_roles(table_profile(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count in bounded memory."""
    return profile.approx_distinct_counts(table(spark, data_dir, "leads"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label distribution and balanced class weights for training."""
    return profile.class_balance(with_label(table(spark, data_dir, "leads")))


def missingness_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with each combination of missing columns."""
    return profile.missingness_patterns(table(spark, data_dir, "leads"))


def category_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text column's cardinality and up to ten example levels to help choose an encoding."""
    return profile.level_examples(
        count_levels(table(spark, data_dir, "leads"), ["prospect_id", *TEXT_FEATURES])
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent levels of each text feature."""
    return profile.top_levels(
        count_levels(table(spark, data_dir, "leads"), TEXT_FEATURES)
    )


def conversion_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion rate per level of each text feature."""
    return association.conversion_by_level(
        count_levels(
            with_label(table(spark, data_dir, "leads")), TEXT_FEATURES, ["label"]
        )
    )


def chi_square_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of independence from conversion for each text feature with fewer than ten levels."""
    return association.label_association(conversion_by_category(spark, data_dir))


def leakage_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text feature's information value and flag suspected target leakage."""
    return association.information_values(
        count_levels(
            with_label(table(spark, data_dir, "leads")), TEXT_FEATURES, ["label"]
        )
    )


def prospect_id_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate prospect IDs and report whether their rows conflict."""
    return profile.find_duplicate_prospects(table(spark, data_dir, "leads"))


def upload_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows and the total row count of each upload."""
    preview_columns = [*ID_COLUMNS, "lead_origin", "lead_source", "agent_note"]
    preview_df = profile.top_n_with_group_size(
        table(spark, data_dir, "new_leads"), "upload_id", "row_no", 5, "upload_rows"
    )
    return preview_df.select(*UPLOAD_KEY, "upload_rows", *preview_columns)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each numeric column."""
    return distributions.numeric_summary(_numbers(spark, data_dir))


def approx_numeric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and outlier fences in a single scan with bounded memory."""
    return distributions.approx_quartiles(
        table(spark, data_dir, "leads"), NUMERIC_COLUMNS
    )


def skew_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each numeric column's skewness and outlier count before and after log transformation and capping."""
    return distributions.skew_and_outliers(
        distributions.compute_distribution_stats(
            raw_and_treated_counts(_numbers(spark, data_dir), LOG_TRANSFORM_COLUMNS)
        )
    )


def box_plot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each numeric column before and after log transformation and capping."""
    return distributions.box_plot_stats(
        distributions.compute_distribution_stats(
            raw_and_treated_counts(_numbers(spark, data_dir), LOG_TRANSFORM_COLUMNS)
        )
    )


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 30-bin histogram for each numeric column before and after log transformation and capping."""
    return distributions.histograms(
        raw_and_treated_counts(_numbers(spark, data_dir), LOG_TRANSFORM_COLUMNS)
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smooth density curve for each numeric column."""
    return distributions.density_curves(_numbers(spark, data_dir))


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values outside their column's IQR fences, with their lead numbers."""
    return distributions.find_outliers(
        table(spark, data_dir, "leads"), NUMERIC_COLUMNS, ["lead_number"]
    )


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the deskewed and capped numeric columns by their correlation with conversion."""
    return association.label_correlation(
        _load_treated_leads(spark, data_dir), NUMERIC_COLUMNS
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the deskewed and capped numeric columns."""
    return association.correlation_matrix(
        _load_treated_leads(spark, data_dir), NUMERIC_COLUMNS
    )


def pair_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and conversions in 20x20 bins per pair of deskewed and capped columns, for an unsampled pair plot."""
    return association.pair_histograms(
        _load_treated_leads(spark, data_dir), NUMERIC_COLUMNS
    )
