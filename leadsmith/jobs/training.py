"""Training, tuning and explainability jobs for the lead scoring model."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from leadsmith.functions.labels import predicted
from leadsmith.functions.sql import aggregate, assign, literal
from leadsmith.jobs.features import get_latest_preparation_path
from leadsmith.jobs.reports import evaluate, publish, records
from leadsmith.models.boosting import BoostingParams, fit_many
from leadsmith.models.explain import (
    attribution_summary,
    permutation_importance,
    shapley_values,
)
from leadsmith.models.lead_model import (
    PRODUCTION_PARAMS,
    BoostedClassifier,
    LeadClassifier,
    LeadModel,
)
from leadsmith.models.preparation import Preparation, categorical_positions
from leadsmith.models.registry import ModelRegistry
from leadsmith.models.selection import best_setting, cross_validate, fold_aucs, grid
from leadsmith.operators.joins import join_column_stats
from leadsmith.operators.sampling import (
    NUM_FOLDS,
    fold_expr,
    shuffle_within_classes,
    with_fingerprint,
)
from leadsmith.runtime import (
    run_in_parallel,
    materialize,
    create_small_dataframe,
    repartition_for_work,
    store,
)
from leadsmith.schema import LEAD_ROLES, LEAD_TYPES, RECORD_KEY, ColumnRoles
from leadsmith.sources.csv_files import read_csv_export
from leadsmith.sources.folders import replacing
from leadsmith.sources.tables import (
    read_labelled_leads,
    read_table,
    require_both_classes,
    with_label,
)
from leadsmith.sources.warehouse import RECORD_TYPES, decode_pages, read_pages

TEST_FRACTION = 0.2
DEPTH_GRID = grid(trees=(100, 200), learning_rate=(0.05, 0.1), max_depth=(3, 5))
LEAF_GRID = grid(
    BoostingParams.leafwise,
    max_leaves=(31, 50),
    learning_rate=(0.05, 0.1),
    trees=(100, 200),
)

_OUT_OF_FOLD_EXPRS = {
    "probability": "probabilities[0]",
    "prediction": predicted("probabilities[0]"),
}
_RETRAIN_SUMMARY_SCHEMA = """model_version int, training_rows bigint, positive_rows bigint, tp bigint, fp bigint, fn bigint,
    tn bigint, accuracy double, precision double, recall double, f1 double, roc_auc double"""


def load_preparation_estimator(spark: SparkSession, preparation: str) -> Preparation:
    return Preparation.read_from(spark, get_latest_preparation_path(spark, preparation))


def assign_stratified_folds(
    leads: DataFrame,
    keep_cols: Sequence[str],
    roles: ColumnRoles = LEAD_ROLES,
    num_folds: int = NUM_FOLDS,
    test_share: float = 0,
) -> DataFrame:
    """Assign labelled leads to stratified folds numbered from 1, holding out the test set as fold 0."""
    row_count, _ = require_both_classes(leads)
    fingerprinted_df = with_fingerprint(leads, LEAD_TYPES).select(
        *keep_cols, "label", "fingerprint", *roles.features
    )
    return store(
        repartition_for_work(
            assign(
                shuffle_within_classes(fingerprinted_df),
                {"fold": fold_expr(num_folds, test_share)},
            ),
            row_count,
        )
    )


def compute_out_of_fold_scores(
    leads: DataFrame,
    preprocessor: Preparation,
    keep_cols: Sequence[str],
    refit: bool = False,
):
    """Return the production model's out-of-fold scores and, if ``refit`` is set, the model refitted on all folds."""
    cv_result = cross_validate(
        assign_stratified_folds(leads, keep_cols, preprocessor.roles),
        preprocessor,
        [PRODUCTION_PARAMS],
        NUM_FOLDS,
        keep_cols,
        refit,
    )
    return assign(cv_result.held_out, _OUT_OF_FOLD_EXPRS), next(
        iter(cv_result.refitted), None
    )


def fit_production_model(
    leads: DataFrame, preprocessor: Preparation
) -> tuple[LeadModel, dict[str, int]]:
    """Fit the production model on labelled leads and return it with the total and positive row counts."""
    row_count, positive_count = require_both_classes(leads)
    # Production trees do not subsample rows, so `draw` only needs to distribute rows across tasks.
    training_df = leads.selectExpr(
        "label",
        "xxhash64(monotonically_increasing_id()) AS draw",
        *preprocessor.roles.features,
    )
    return LeadClassifier(preprocessor).fit(
        repartition_for_work(training_df, row_count)
    ), {"training_rows": row_count, "positive_rows": positive_count}


def fit_production_models_with_additions(
    leads: DataFrame, additions: Sequence[DataFrame], preprocessor: Preparation
) -> list[tuple[LeadModel, dict[str, int]]]:
    """Like `fit_production_model`, but fit one model on the union of ``leads`` with each of ``additions``.

    Preprocessing is fitted separately for each model, but ``leads`` is counted once and all models
    share their training passes. Each additional DataFrame is scanned several times.
    """
    spark, (row_count, positive_count) = leads.sparkSession, require_both_classes(leads)
    input_dfs = [leads, *additions]
    part_ids = range(1, len(additions) + 1)
    tagged_dfs = [
        df.selectExpr(f"{part_id} AS part", "label", *preprocessor.roles.features)
        for part_id, df in enumerate(input_dfs)
    ]
    additions_df = reduce(DataFrame.union, tagged_dfs[1:])
    collected_counts = aggregate(
        additions_df,
        ["part"],
        f"{row_count} + count(1)",
        f"{positive_count} + count_if(label = 1)",
    ).collect()
    counts_by_part = dict.fromkeys(part_ids, (row_count, positive_count)) | {
        part_id: counts for part_id, *counts in collected_counts
    }
    combined_df = repartition_for_work(tagged_dfs[0], row_count).union(additions_df)
    filters = {part_id: f"part IN (0, {part_id})" for part_id in part_ids}
    fitted_preprocessors = dict(
        zip(
            part_ids, preprocessor.fit_each(combined_df, "part", list(filters.values()))
        )
    )

    def prepare_training_set(part_id: int) -> DataFrame:
        features_df = fitted_preprocessors[part_id].features(
            combined_df.where(filters[part_id]), ["label"]
        )
        return assign(features_df, {"training_sets": f"array({part_id})", "draw": "0"})

    training_df = reduce(
        DataFrame.union, run_in_parallel(spark, prepare_training_set, part_ids)
    )
    ensembles = fit_many(
        training_df, [PRODUCTION_PARAMS], categorical_positions(preprocessor.roles)
    )
    count_names = "training_rows", "positive_rows"
    return [
        (
            LeadModel(fitted_preprocessors[part_id], *ensembles[part_id]),
            dict(zip(count_names, counts_by_part[part_id])),
        )
        for part_id in part_ids
    ]


def train(
    spark: SparkSession,
    data: str,
    preparation: str,
    registry: str,
    run_id: str | None = None,
) -> dict:
    """Fit the production model on all leads and register it, without the cost of cross-validation."""
    preprocessor = load_preparation_estimator(spark, preparation)
    model, row_counts = fit_production_model(
        read_labelled_leads(spark, data), preprocessor
    )
    return ModelRegistry(spark, registry).register(model, "train", row_counts, run_id)


def export_pipeline(spark: SparkSession, data: str, output: str) -> None:
    """Fit preprocessing and the production classifier as a standard MLlib pipeline, and save it to OUTPUT/pipeline."""
    leads = read_table(spark, data)
    row_count, _ = require_both_classes(with_label(leads))
    pipeline_model = Pipeline(stages=[Preparation(), BoostedClassifier()]).fit(
        repartition_for_work(leads, row_count)
    )
    with replacing(spark, output) as output_dir:
        pipeline_model.save(f"{output_dir}/pipeline")


def retrain_and_register(
    leads: DataFrame,
    preprocessor: Preparation,
    registry: ModelRegistry,
    run_id: str | None = None,
) -> dict:
    """Cross-validate, fit and register the production model, unless ``run_id`` is already registered."""
    if run := registry.resume(run_id):
        return run
    scores_df, model = compute_out_of_fold_scores(leads, preprocessor, [], refit=True)
    metrics = evaluate(scores_df, "Out-of-fold metrics")
    positive_count = metrics["tp"] + metrics["fn"]
    row_counts = {
        "training_rows": positive_count + metrics["fp"] + metrics["tn"],
        "positive_rows": positive_count,
    }
    return registry.register(model, "retrain", row_counts | metrics, run_id)


def retrain(
    spark: SparkSession,
    data: str,
    preparation: str,
    registry: str,
    run_id: str | None = None,
) -> DataFrame:
    """Retrain the production model on all leads, log its out-of-fold metrics, and serve it as a new version."""
    leads = read_labelled_leads(spark, data)
    preprocessor = load_preparation_estimator(spark, preparation)
    run = retrain_and_register(
        leads, preprocessor, ModelRegistry(spark, registry), run_id
    )
    return create_small_dataframe(
        spark,
        [(run["model_version"], *run["metrics"].values())],
        _RETRAIN_SUMMARY_SCHEMA,
    )


def retrain_from_warehouse(
    spark: SparkSession, pages: str, preparation: str, registry: str
) -> DataFrame:
    """Train directly on paginated warehouse results and return each record's out-of-fold and final scores."""
    preprocessor = load_preparation_estimator(spark, preparation)
    model_registry = ModelRegistry(spark, registry)
    leads = store(with_label(decode_pages(read_pages(spark, pages))))
    scores_df, model = compute_out_of_fold_scores(
        leads, preprocessor, RECORD_KEY, refit=True
    )
    run = model_registry.register(
        model, "retrain_from_warehouse", evaluate(scores_df, "Out-of-fold metrics")
    )
    final_scores_df = model_registry.load(run["model_version"]).transform(leads)
    cv_scores_df = scores_df.selectExpr(
        *RECORD_KEY, "label", "fold", "probability AS cv_probability"
    )
    return cv_scores_df.join(
        final_scores_df.selectExpr(*RECORD_KEY, "probability AS final_probability"),
        list(RECORD_KEY),
    )


@dataclass(frozen=True)
class TuningResult:
    """The best model of a grid search, refitted on the training set, with its CV AUC and the fold-assigned rows."""

    model: LeadModel
    cv_auc: float | None
    rows: DataFrame

    def scores(self, keep_cols: Sequence[str]) -> DataFrame:
        scored_df = self.model.transform(self.rows)
        subset_expr = "IF(fold = 0, 'test', 'train') AS subset"
        return materialize(
            scored_df.selectExpr(
                *keep_cols,
                "label",
                subset_expr,
                "probability",
                f"{predicted('probability')} AS prediction",
            )
        )

    def attributions(self, keep_cols: Sequence[str]) -> DataFrame:
        """Return Shapley values for the test rows, each identified by ``label`` and ``position``."""
        return shapley_values(
            self.model,
            self.rows.where("fold = 0"),
            self.rows.where("fold > 0"),
            [*keep_cols, "label", "position"],
        )


def tune_hyperparameters(
    leads: DataFrame,
    preprocessor: Preparation,
    settings: Sequence[BoostingParams],
    num_folds: int,
    keep_cols: Sequence[str],
) -> TuningResult:
    """Hold out a test set and select the hyperparameters with the best mean cross-validated ROC AUC on the rest."""
    folds_df = assign_stratified_folds(
        leads, keep_cols, preprocessor.roles, num_folds, TEST_FRACTION
    )
    cv_result = cross_validate(folds_df, preprocessor, settings, num_folds, refit=True)
    best_index, cv_auc = best_setting(fold_aucs(cv_result.held_out))
    return TuningResult(cv_result.refitted[best_index], cv_auc, folds_df)


def train_tuned(
    spark: SparkSession,
    data: str,
    preparation: str,
    registry: str,
    output: str,
    settings: Sequence[BoostingParams] = DEPTH_GRID,
) -> DataFrame:
    """Tune depth, learning rate and tree count, register the best model, and report on the test set."""
    tuning_result = tune_hyperparameters(
        read_labelled_leads(spark, data),
        load_preparation_estimator(spark, preparation),
        settings,
        NUM_FOLDS,
        ["lead_number"],
    )
    scores_df = tuning_result.scores(["lead_number"])
    metrics = evaluate(scores_df.where("subset = 'test'"), "Test metrics") | {
        "cv_auc": tuning_result.cv_auc
    }
    ModelRegistry(spark, registry).register(tuning_result.model, "train_tuned", metrics)
    publish(
        spark,
        output,
        metrics=metrics,
        attributions=records(attribution_summary(tuning_result.attributions([]))),
    )
    best_params = tuning_result.model.trees.settings
    param_exprs = {
        name: literal(getattr(best_params, name))
        for name in ("trees", "learning_rate", "max_depth")
    }
    return assign(
        scores_df, {**param_exprs, "cv_auc": f"double({literal(tuning_result.cv_auc)})"}
    )


def train_tracked(
    spark: SparkSession,
    export: str,
    preparation: str,
    registry: str,
    settings: Sequence[BoostingParams] = LEAF_GRID,
) -> DataFrame:
    """Tune leaf-wise trees on a warehouse export with 3-fold cross-validation, and register the run and its model."""
    leads = store(with_label(read_csv_export(spark, f"{export}/records", RECORD_TYPES)))
    tuning_result = tune_hyperparameters(
        leads, load_preparation_estimator(spark, preparation), settings, 3, RECORD_KEY
    )
    scores_df = tuning_result.scores(RECORD_KEY)
    metrics = evaluate(scores_df.where("subset = 'test'"), "Test metrics") | {
        "cv_auc": tuning_result.cv_auc
    }
    ModelRegistry(spark, registry).register(
        tuning_result.model, "train_tracked", metrics
    )
    best_params = tuning_result.model.trees.settings
    return assign(
        scores_df,
        {
            name: literal(getattr(best_params, name))
            for name in ("max_leaves", "learning_rate", "trees")
        },
    )


def explain_tuned(
    spark: SparkSession,
    data: str,
    preparation: str,
    output: str,
    settings: Sequence[BoostingParams] = DEPTH_GRID,
) -> DataFrame:
    """Tune a model and write per-feature Shapley values for each test lead to OUTPUT/shapley."""
    tuning_result = tune_hyperparameters(
        read_labelled_leads(spark, data),
        load_preparation_estimator(spark, preparation),
        settings,
        NUM_FOLDS,
        ["lead_number"],
    )
    shapley_df = tuning_result.attributions(["lead_number"])
    ranked_df = join_column_stats(shapley_df, attribution_summary(shapley_df))
    case_exprs = (
        "2 * position + label AS case_id",
        "lead_number",
        "label",
        "probability",
        "base_value",
    )
    explanations_df = ranked_df.selectExpr(
        *case_exprs, "column_name", "contribution", "mean_abs_contribution", "rank_no"
    )
    with replacing(spark, output) as output_dir:
        explanations_df.write.parquet(f"{output_dir}/shapley")
    return spark.read.parquet(f"{output}/shapley")


def rank_by_permutation(spark: SparkSession, data: str, preparation: str) -> DataFrame:
    """Fit the production model on the training set and rank features by permutation importance on the test set."""
    preprocessor = load_preparation_estimator(spark, preparation)
    folds_df = assign_stratified_folds(
        read_labelled_leads(spark, data),
        [],
        preprocessor.roles,
        test_share=TEST_FRACTION,
    )
    return permutation_importance(
        LeadClassifier(preprocessor).fit(folds_df.where("fold > 0")),
        folds_df.where("fold = 0"),
    )
