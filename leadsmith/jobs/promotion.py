"""Jobs that promote a staged model based on evaluation results or roll back to an earlier version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadsmith.models.registry import ModelRegistry
from leadsmith.operators.drift import SIGNIFICANCE
from leadsmith.operators.metrics import compare_aucs
from leadsmith.runtime import create_small_dataframe, store
from leadsmith.sources.tables import read_labelled_leads, require_both_classes

_PROMOTION_DECISION_SCHEMA = """case_count bigint, positive_count bigint, served_auc double, staged_auc double, auc_gain double,
    standard_error double, p_value double, promoted boolean, served_version int"""


def promote_if_better(
    spark: SparkSession,
    staging: str,
    registry: str,
    data: str,
    run_id: str | None = None,
) -> DataFrame:
    """Promote the latest model in STAGING to REGISTRY if its ROC AUC is significantly higher than the served model's.

    DATA must be a holdout set of labelled leads that neither model was trained on. Rerunning with the
    same run id promotes at most once.
    """
    model_registry = ModelRegistry(spark, registry)
    if run := model_registry.resume(run_id):
        return create_small_dataframe(
            spark,
            [(*run["metrics"].values(), True, run["model_version"])],
            _PROMOTION_DECISION_SCHEMA,
        )

    served_model = model_registry.load()
    staged_model = ModelRegistry(spark, staging).load()
    leads = read_labelled_leads(spark, data)
    require_both_classes(leads)
    scored_df = staged_model.transform(
        store(served_model.transform(leads).withColumnRenamed("probability", "served"))
    )
    comparison = compare_aucs(
        scored_df.withColumnRenamed("probability", "staged"), "served", "staged"
    ).first()
    should_promote = (
        comparison.auc_gain > 0
        and comparison.p_value is not None
        and comparison.p_value < SIGNIFICANCE
    )
    if should_promote:
        model_registry.register(staged_model, "promote", comparison.asDict(), run_id)
    return create_small_dataframe(
        spark,
        [(*comparison, should_promote, model_registry.models.newest())],
        _PROMOTION_DECISION_SCHEMA,
    )


def restore_model(
    spark: SparkSession, registry: str, version: int, run_id: str | None = None
) -> dict:
    """Roll back to an earlier model version, re-registering it so the run log preserves the serving history."""
    model_registry = ModelRegistry(spark, registry)
    return model_registry.register(
        model_registry.load(version), "restore", {"restored_version": version}, run_id
    )


def list_runs(spark: SparkSession, registry: str) -> DataFrame:
    """List registered models with their parameters and metrics, starting with the served version."""
    return (
        ModelRegistry(spark, registry).runs().orderBy("model_version", ascending=False)
    )
