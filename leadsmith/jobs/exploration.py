"""Exploratory data analysis (EDA) of a lead table in a single job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.operators import association, distributions, profile
from leadsmith.operators.counts import (
    count_levels,
    count_numeric_values,
    remap_value_counts,
)
from leadsmith.operators.encoding import group_rare_levels
from leadsmith.operators.imputation import imputation_plan
from leadsmith.operators.sampling import sample_rows
from leadsmith.operators.treatment import raw_and_treated_counts, deskew_and_cap
from leadsmith.runtime import run_in_parallel, materialize, create_small_dataframe
from leadsmith.schema import (
    ID_COLUMNS,
    LOG_TRANSFORM_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_FEATURES,
)
from leadsmith.sources.folders import replacing
from leadsmith.sources.tables import read_table, with_label


def explore(spark: SparkSession, data: str, output: str) -> DataFrame:
    """Write each EDA table to OUTPUT/<table> and return a manifest of their row counts and columns.

    The tables are derived from a few shared summaries to avoid rescanning the leads for each one.
    """
    leads = read_table(spark, data)
    labelled_df = with_label(leads)
    summary_builders = (
        lambda: profile.table_profile(leads),
        lambda: count_numeric_values(leads, NUMERIC_COLUMNS),
        lambda: count_levels(labelled_df, TEXT_FEATURES, ["label"]),
        lambda: deskew_and_cap(
            labelled_df.select("label", *NUMERIC_COLUMNS),
            NUMERIC_COLUMNS,
            LOG_TRANSFORM_COLUMNS,
        ),
    )
    profile_df, numeric_counts, counts_by_label, treated_df = run_in_parallel(
        spark, lambda build: materialize(build()), summary_builders
    )
    level_counts = remap_value_counts(counts_by_label, "level", "level")
    counts_by_stage = raw_and_treated_counts(numeric_counts, LOG_TRANSFORM_COLUMNS)
    stats_df = materialize(distributions.compute_distribution_stats(counts_by_stage))
    conversions_df = association.conversion_by_level(counts_by_label)

    table_builders = {
        ("profile", "columns"): lambda: profile_df,
        ("profile", "column_roles"): lambda: profile.infer_column_roles(profile_df),
        ("profile", "level_examples"): lambda: profile.level_examples(level_counts),
        ("profile", "top_levels"): lambda: profile.top_levels(level_counts),
        ("profile", "rare_levels"): lambda: group_rare_levels(
            level_counts.where(level_counts.column_name.isin(*NOMINAL_COLUMNS))
        ),
        ("balance", "class_balance"): lambda: profile.class_balance(labelled_df),
        ("distributions", "numeric_summary"): lambda: distributions.numeric_summary(
            numeric_counts
        ),
        ("distributions", "histograms"): lambda: distributions.histograms(
            counts_by_stage
        ),
        ("distributions", "density_curves"): lambda: distributions.density_curves(
            numeric_counts
        ),
        ("distributions", "pair_plot_sample"): lambda: sample_rows(
            labelled_df.select(*ID_COLUMNS, "label", *NUMERIC_COLUMNS), 500
        ),
        ("outliers", "box_plots"): lambda: distributions.box_plot_stats(stats_df),
        ("outliers", "skew_and_outliers"): lambda: distributions.skew_and_outliers(
            stats_df
        ),
        ("missingness", "gap_patterns"): lambda: profile.missingness_patterns(leads),
        ("missingness", "imputation_plan"): lambda: imputation_plan(
            numeric_counts, level_counts
        ),
        ("correlations", "correlation_matrix"): lambda: association.correlation_matrix(
            treated_df, NUMERIC_COLUMNS
        ),
        ("correlations", "target_correlation"): lambda: association.label_correlation(
            treated_df, NUMERIC_COLUMNS
        ),
        ("correlations", "pair_histograms"): lambda: association.pair_histograms(
            treated_df, NUMERIC_COLUMNS
        ),
        ("association", "conversion_by_level"): lambda: conversions_df,
        ("association", "chi_square_tests"): lambda: association.label_association(
            conversions_df
        ),
    }
    with replacing(spark, output) as output_dir:

        def write_table(table_key: tuple[str, str]) -> tuple:
            df = table_builders[table_key]()
            path = f"{output_dir}/{table_key[1]}"
            df.write.parquet(path)
            return (
                *table_key,
                spark.read.schema(df.schema).parquet(path).count(),
                df.columns,
            )

        manifest_rows = run_in_parallel(spark, write_table, table_builders)
    return create_small_dataframe(
        spark,
        manifest_rows,
        "section string, table_name string, row_count bigint, columns array<string>",
    )
