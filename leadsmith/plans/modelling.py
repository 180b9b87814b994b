"""Model training, comparison, explanation and scoring queries. Each query trains what it needs from scratch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.jobs import (
    backtest,
    experiments,
    features,
    ingestion,
    promotion,
    scoring,
    training,
)
from leadsmith.models.explain import forest_importance
from leadsmith.models.preparation import Preparation
from leadsmith.operators.outcomes import get_labelled_uploads, get_holdout_cases
from leadsmith.operators.sampling import random_split, with_fingerprint
from leadsmith.operators.treatment import deskew_and_cap
from leadsmith.plans.catalog import get_landing_paths, location, table
from leadsmith.runtime import run_in_parallel, materialize, new_scratch_path
from leadsmith.schema import (
    LEAD_TYPES,
    LOG_TRANSFORM_COLUMNS,
    NUMERIC_COLUMNS,
    UPLOAD_KEY,
)
from leadsmith.sources.stores import LeadTable
from leadsmith.sources.tables import read_labelled_leads


def create_feature_recipe(spark: SparkSession) -> str:
    """Save a new preprocessing recipe for lead features, and return its path."""
    recipe_path = new_scratch_path(spark, "preparation")
    features.declare_preparation(spark, recipe_path)
    return recipe_path


def train_and_register_model(
    spark: SparkSession, data_dir: str, table_name: str = "leads"
) -> str:
    """Train and register the production model on a lead table, and return the registry path."""
    registry_path = new_scratch_path(spark, "registry")
    training.train(
        spark,
        location(data_dir, table_name),
        create_feature_recipe(spark),
        registry_path,
    )
    return registry_path


def _export_cleaned_leads(spark: SparkSession, data_dir: str) -> str:
    export_path = new_scratch_path(spark, "cleaned")
    features.export_clean_dataset(spark, location(data_dir, "leads"), export_path)
    return export_path


def train_tuned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees by cross-validation, and score all leads with the best model."""
    scratch_dir = new_scratch_path(spark, "tuned")
    return training.train_tuned(
        spark,
        location(data_dir, "leads"),
        create_feature_recipe(spark),
        f"{scratch_dir}/registry",
        f"{scratch_dir}/reports",
    )


def train_tracked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the warehouse's leads, tune leaf-wise trees on the export, and score it with the best model."""
    scratch_dir = new_scratch_path(spark, "tracked")
    ingestion.export_warehouse_pages(
        spark, location(data_dir, "warehouse_pages"), f"{scratch_dir}/export"
    )
    return training.train_tracked(
        spark,
        f"{scratch_dir}/export",
        create_feature_recipe(spark),
        f"{scratch_dir}/registry",
    )


def retrain_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the production model on all leads, and report its version and out-of-fold metrics."""
    return training.retrain(
        spark,
        location(data_dir, "leads"),
        create_feature_recipe(spark),
        new_scratch_path(spark, "registry"),
    )


def retrain_from_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on all warehouse records, and return each record's out-of-fold and final model scores."""
    return training.retrain_from_warehouse(
        spark,
        location(data_dir, "warehouse_pages"),
        create_feature_recipe(spark),
        new_scratch_path(spark, "registry"),
    )


def promote_better_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the model trained on current leads if it beats the baseline model on a holdout set unseen by both."""
    training_tables = ("baseline_leads", "leads")
    holdout_path = new_scratch_path(spark, "leads")
    champion_registry, challenger_registry = run_in_parallel(
        spark,
        lambda name: train_and_register_model(spark, data_dir, name),
        training_tables,
    )
    labelled_uploads = get_labelled_uploads(
        table(spark, data_dir, "new_leads"), table(spark, data_dir, "lead_outcomes")
    )
    LeadTable(spark, holdout_path).append(
        get_holdout_cases(
            labelled_uploads,
            *(table(spark, data_dir, name) for name in training_tables),
        )
    )
    return promotion.promote_if_better(
        spark, challenger_registry, champion_registry, holdout_path
    )


def retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploads with a model retrained each Monday and a static model, and report both weekly AUCs."""
    table_paths = (
        location(data_dir, name) for name in ("leads", "new_leads", "lead_outcomes")
    )
    return backtest.backtest_retraining(
        spark, *table_paths, create_feature_recipe(spark)
    )


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's out-of-fold score using the production model configuration."""
    scores, _ = training.compute_out_of_fold_scores(
        read_labelled_leads(spark, location(data_dir, "leads")),
        Preparation(),
        ["lead_number"],
    )
    return scores.select("lead_number", "label", "fold", "probability", "prediction")


def model_smoke_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved model's predictions and metrics on a random sample of 300 leads."""
    return scoring.smoke_test(
        spark, train_and_register_model(spark, data_dir), location(data_dir, "leads")
    )


def score_leads_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all uploads, write them as JSON records, and return the scores."""
    scored_uploads = scoring.score_to_json(
        spark,
        train_and_register_model(spark, data_dir),
        location(data_dir, "new_leads"),
        new_scratch_path(spark, "scores"),
    )
    return scored_uploads.select(
        *UPLOAD_KEY,
        "lead_number",
        "probability",
        "predicted_conversion",
        "prediction_probability",
    )


def score_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the landed CSV files, write them out with predictions, and return the scores."""
    return scoring.score_csv_files(
        spark,
        train_and_register_model(spark, data_dir),
        *get_landing_paths(data_dir),
        new_scratch_path(spark, "scores"),
    )


def top_hot_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 100 uploaded leads by conversion probability."""
    return scoring.hot_leads(
        spark,
        train_and_register_model(spark, data_dir),
        location(data_dir, "new_leads"),
    )


def shapley_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tuned model's Shapley values in log-odds for each held-out lead, with overall feature ranks."""
    return training.explain_tuned(
        spark,
        location(data_dir, "leads"),
        create_feature_recipe(spark),
        new_scratch_path(spark, "shapley"),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model's features by the drop in holdout ROC AUC when each is permuted."""
    return training.rank_by_permutation(
        spark, location(data_dir, "leads"), create_feature_recipe(spark)
    )


def numeric_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the numeric columns by random forest feature importance."""
    leads = with_fingerprint(
        read_labelled_leads(spark, location(data_dir, "leads")), LEAD_TYPES
    )
    transformed_leads = deskew_and_cap(
        leads.select("label", "fingerprint", *NUMERIC_COLUMNS),
        NUMERIC_COLUMNS,
        LOG_TRANSFORM_COLUMNS,
    )
    return forest_importance(
        materialize(random_split(transformed_leads).where("subset = 'train'")),
        NUMERIC_COLUMNS,
    )


def logistic_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression, and return each standardised feature's coefficient and odds ratio."""
    return experiments.logistic_effects(
        spark, location(data_dir, "leads"), new_scratch_path(spark, "regression")
    )


def baseline_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the cleaned leads with a single unpruned decision tree."""
    return experiments.baseline_tree(
        spark,
        _export_cleaned_leads(spark, data_dir),
        new_scratch_path(spark, "baseline"),
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank six classifier families by ROC AUC on one holdout split of the cleaned leads."""
    return experiments.leaderboard(spark, _export_cleaned_leads(spark, data_dir))


def wide_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 72 boosted-tree hyperparameter combinations by five-fold ROC AUC on the cleaned leads."""
    return experiments.grid_search(
        spark, _export_cleaned_leads(spark, data_dir), new_scratch_path(spark, "search")
    )


def cross_validated_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold and mean metrics from five-fold cross-validation of one boosted-tree configuration."""
    return experiments.cross_validated_metrics(
        spark, _export_cleaned_leads(spark, data_dir)
    )


def stacked_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned lead's out-of-fold scores from three base models and their stacking meta-model."""
    return experiments.stacked_ensemble(
        spark, _export_cleaned_leads(spark, data_dir), new_scratch_path(spark, "stack")
    )
