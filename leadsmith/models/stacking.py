"""Stacked generalisation (Wolpert, 1992), evaluated with nested cross-validation."""

from __future__ import annotations

from functools import partial, reduce
from threading import Semaphore

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.sql import array_of, assign, literal_array
from leadsmith.models.boosting import (
    BoostingParams,
    feature_array,
    fit_many,
    predict_probabilities,
)
from leadsmith.models.classifiers import logistic_regression
from leadsmith.models.forests import RANDOM_FOREST, fit_forest
from leadsmith.operators.sampling import NUM_FOLDS, inner_fold_expr
from leadsmith.runtime import (
    run_in_parallel,
    materialize,
    checkpoint_with_stats,
    task_count,
)

BASE_COLUMNS = ("logistic_probability", "forest_probability", "boosting_probability")

# Models for the training sets are fitted concurrently, so each fit needs only a few tasks.
_MIN_ROWS_PER_TASK = 100_000


def assign_nested_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add ``training_sets`` (the sets containing the row) and ``scored_by`` (the set that scores it, per outer fold).

    Each outer fold has ``num_folds + 1`` consecutive set IDs. The first set contains all rows outside
    the outer fold and is used to score it; each remaining set also holds out one inner fold to score.
    """
    sets_per_fold = num_folds + 1
    scored_by_expr = array_of(
        f"{(outer_fold - 1) * sets_per_fold} + IF(fold = {outer_fold}, 0, {inner_fold_expr(str(outer_fold), num_folds)})"
        for outer_fold in range(1, num_folds + 1)
    )
    membership_expr = array_of(
        f"IF(fold = {k + 1}, array(), array_remove({literal_array(range(k * sets_per_fold, (k + 1) * sets_per_fold))}, scored_by[{k}]))"
        for k in range(num_folds)
    )
    return assign(
        assign(df, {"scored_by": scored_by_expr}),
        {"training_sets": f"flatten({membership_expr})"},
    )


def cross_validate_stack(
    df: DataFrame,
    base_params: BoostingParams = BoostingParams(),
    meta_params: BoostingParams = BoostingParams(),
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Add out-of-fold predictions: the base model probabilities and the meta-model's ``probability``.

    ``df`` must come from `stratified_folds` and have a ``features`` column. Each row is stored once,
    however many training sets it belongs to, and all boosters share the same passes over the data.
    """
    spark = df.sparkSession
    set_ids = range(num_folds * (num_folds + 1))
    nested_df, stats = checkpoint_with_stats(assign_nested_folds(df, num_folds))
    coalesced_df = nested_df.coalesce(
        task_count(spark, stats["rows"], _MIN_ROWS_PER_TASK)
    )
    # A forest is about as large as its sample, so limit concurrent forests to two full samples' worth of memory.
    forest_semaphore = Semaphore(
        max(2, 2 * RANDOM_FOREST.sample_rows // max(stats["rows"], 1))
    )

    def score_with_logistic_and_forest(set_id: int) -> DataFrame:
        train_df = coalesced_df.where(f"array_contains(training_sets, {set_id})")
        held_out_df = coalesced_df.where(f"array_contains(scored_by, {set_id})").drop(
            "training_sets", "scored_by"
        )
        scored_df = logistic_regression(train_df).score(
            assign(held_out_df, {"scorer": str(set_id)}), BASE_COLUMNS[0]
        )
        with forest_semaphore:
            return fit_forest(train_df, RANDOM_FOREST).score_once(
                scored_df, BASE_COLUMNS[1]
            )

    fit_jobs = [
        partial(fit_many, nested_df, [base_params]),
        *(partial(score_with_logistic_and_forest, set_id) for set_id in set_ids),
    ]
    boosters, *scored_dfs = run_in_parallel(spark, lambda job: job(), fit_jobs)
    scored_df = reduce(DataFrame.unionByName, scored_dfs)
    scored_df = scored_df.withColumn(
        BASE_COLUMNS[2], predict_probabilities(boosters, F.col("scorer"))[0]
    )
    outer_fold_exprs = {
        "training_set": f"int(scorer DIV {num_folds + 1})",
        "held_out": f"scorer % {num_folds + 1} = 0",
    }
    stacked_df = materialize(
        assign(scored_df, {"features": feature_array(BASE_COLUMNS), **outer_fold_exprs})
    )

    meta_models = fit_many(
        assign(
            stacked_df.where("NOT held_out"), {"training_sets": "array(training_set)"}
        ),
        [meta_params],
    )
    predictions_df = stacked_df.where("held_out").withColumn(
        "probability", predict_probabilities(meta_models, F.col("training_set"))[0]
    )
    return predictions_df.drop("features", "training_set", "scorer", "held_out")
