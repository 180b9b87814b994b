"""Test the modelling queries end to end on leads with a synthetic signal, evaluating on held-out rows."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest

from leadsmith.jobs import features
from leadsmith.plans import modelling, streams
from leadsmith.schema import (
    LEAD_ROLES,
    LOG_TRANSFORM_COLUMNS,
    NOMINAL_COLUMNS,
    NUMERIC_COLUMNS,
)
from tests.support import parametrize_queries, load, pairwise_auc

PREDICTIVE_FEATURE = "total_time_spent_on_website"
AUC_THRESHOLD = 0.93


@pytest.fixture
def found(result_on, learnable_dir) -> pd.DataFrame:
    return result_on(learnable_dir).to_pandas()


@pytest.fixture(scope="module")
def labels(learnable) -> np.ndarray:
    return np.array([lead["converted"] == 1 for lead in learnable["leads"]], int)


def compute_regression_features(data_dir: str) -> pd.DataFrame:
    """Compute the standardised logistic regression features in pandas."""
    leads, columns = load(data_dir, "leads"), {}
    for name in NUMERIC_COLUMNS:
        values = leads[name].astype(float).where(np.isfinite)
        values = (
            np.log1p(values.where(values > -1))
            if name in LOG_TRANSFORM_COLUMNS
            else values
        )
        q1, q3 = values.quantile([0.25, 0.75])
        columns[name] = values.clip(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    for name, levels in LEAD_ROLES.ranked.items():
        columns[name] = leads[name].map(
            {level: rank for rank, level in enumerate(levels)}
        )
    numeric_df = pd.DataFrame(columns)
    nominal_df = (
        leads[list(NOMINAL_COLUMNS)].fillna("Unknown").replace("Select", "Unknown")
    )
    pooled_df = nominal_df.apply(
        lambda c: c.where(c.map(c.value_counts(normalize=True)) >= 0.3, "Other")
    )
    features_df = numeric_df.fillna(numeric_df.median()).join(
        pd.get_dummies(pooled_df, prefix_sep="=", dtype=float)
    )
    return (
        ((features_df - features_df.mean()) / features_df.std(ddof=0))
        .fillna(0)
        .assign(intercept=1.0)
    )


class TestQueries:
    @parametrize_queries(modelling.stacked_ensemble, modelling.out_of_fold_predictions)
    def test_out_of_fold_scores(self, found, labels, query):
        assert (len(found), found.label.sum(), set(found.fold)) == (
            len(labels),
            labels.sum(),
            {1, 2, 3, 4, 5},
        )
        assert (found.prediction == (found.probability > 0.5)).all()
        for column in found.filter(like="probability"):
            assert found[column].between(0, 1).all()
            assert AUC_THRESHOLD < pairwise_auc(found.label, found[column]) < 0.999

    @parametrize_queries(modelling.train_tuned_model, modelling.train_tracked_model)
    def test_tuned_models(self, found, query):
        for _, class_df in found.groupby("label"):
            assert (class_df.subset == "test").sum() == round(0.2 * len(class_df))
        test_df = found[found.subset == "test"]
        assert pairwise_auc(test_df.label, test_df.probability) > 0.9
        assert len(found[["trees", "learning_rate"]].drop_duplicates()) == 1

    @parametrize_queries(modelling.shapley_attributions)
    def test_shapley_contributions_sum_to_prediction(self, found, query):
        cases = found.groupby("case_id")
        assert set(cases.size()) == {len(LEAD_ROLES.features)}
        log_odds = (cases.base_value.first() + cases.contribution.sum()).to_numpy()
        assert 1 / (1 + np.exp(-log_odds)) == pytest.approx(
            cases.probability.first().to_numpy(), abs=1e-4
        )
        assert set(found[found.rank_no == 1].column_name) == {PREDICTIVE_FEATURE}

    @parametrize_queries(modelling.retrain_and_register)
    def test_retraining_metrics_cover_all_rows(self, found, labels, query):
        (run,) = found.itertuples()
        assert (run.model_version, run.training_rows, run.positive_rows) == (
            1,
            len(labels),
            labels.sum(),
        )
        assert (run.tp + run.fn, run.fp + run.tn) == (
            labels.sum(),
            len(labels) - labels.sum(),
        )
        assert run.roc_auc > AUC_THRESHOLD

    @parametrize_queries(modelling.promote_better_model)
    def test_promotion_requires_significant_auc_gain_on_deduplicated_holdout(
        self, found, learnable, query
    ):
        (run,) = found.itertuples()
        labelled_ids = {
            outcome["lead_number"] for outcome in learnable["lead_outcomes"]
        } - {None}
        training_ids = {
            lead["lead_number"]
            for name in ("leads", "baseline_leads")
            for lead in learnable[name]
        }
        assert run.case_count == len(
            {upload["lead_number"] for upload in learnable["new_leads"]}
            & labelled_ids - training_ids
        )
        assert run.auc_gain == pytest.approx(run.staged_auc - run.served_auc)
        assert (
            run.promoted == (run.auc_gain > 0 and run.p_value < 0.05)
            and run.served_version == 1 + run.promoted
        )

    @parametrize_queries(modelling.retrain_from_warehouse)
    def test_final_model_training_auc_exceeds_cv_auc(self, found, query):
        cv_auc, final_auc = (
            pairwise_auc(found.label, found[c])
            for c in ("cv_probability", "final_probability")
        )
        assert AUC_THRESHOLD < cv_auc < final_auc

    @parametrize_queries(modelling.score_leads_to_json, streams.stream_score_uploads)
    def test_upload_scoring_exceeds_auc_threshold(self, found, learnable, query):
        labels_by_key = {
            (row["upload_id"], row["row_no"]): row["converted"] == 1
            for row in learnable["new_leads"]
        }
        keys = list(zip(found.upload_id, found.row_no))
        assert sorted(keys) == sorted(labels_by_key)
        assert (
            pairwise_auc([labels_by_key[key] for key in keys], found.probability)
            > AUC_THRESHOLD
        )

    @parametrize_queries(modelling.permutation_importance)
    def test_permutation_importance_is_high_only_for_predictive_features(
        self, found, query
    ):
        importance = found.set_index("column_name").sort_values("rank_no").importance
        assert (importance.index[0], len(importance)) == (
            PREDICTIVE_FEATURE,
            len(LEAD_ROLES.features),
        )
        assert importance[PREDICTIVE_FEATURE] > 0.2 and abs(importance["city"]) < 0.01

    @parametrize_queries(modelling.numeric_feature_importance)
    def test_forest_importance(self, found, query):
        assert found.importance.sum() == pytest.approx(1)
        assert found.sort_values("rank_no").column_name.iloc[0] == PREDICTIVE_FEATURE

    @parametrize_queries(modelling.baseline_decision_tree)
    def test_unpruned_tree_fits_training_data_exactly(self, found, query):
        train_df = found[found.subset == "train"]
        test_df = found[found.subset == "test"]
        assert (train_df.prediction == train_df.label).all()
        assert pairwise_auc(test_df.label, test_df.probability) > 0.8

    @parametrize_queries(modelling.model_leaderboard)
    def test_leaderboard_ranks_all_models_on_same_rows(self, found, query):
        assert (
            len(found) == 6
            and (found.tp + found.fn).nunique() == (found.fp + found.tn).nunique() == 1
        )
        assert found.sort_values("rank_no").roc_auc.is_monotonic_decreasing
        assert found[found.model != "decision_tree"].roc_auc.min() > 0.9

    @parametrize_queries(modelling.cross_validated_metrics)
    def test_per_fold_and_mean_metrics(self, found, labels, query):
        folds = found[found.fold != "mean"]
        mean = found.set_index("fold").loc["mean"]
        assert folds.row_count.sum() == mean.row_count == len(labels)
        assert (
            mean.roc_auc == pytest.approx(folds.roc_auc.mean())
            and mean.roc_auc > AUC_THRESHOLD
        )

    @parametrize_queries(modelling.logistic_regression_fit)
    def test_coefficients_match_newtons_method(self, found, learnable_dir, query):
        features_df = compute_regression_features(learnable_dir)
        x = features_df.to_numpy()
        y = (load(learnable_dir, "leads").converted == 1).to_numpy()
        weights = np.zeros(x.shape[1])
        penalty = np.diag(features_df.columns != "intercept").astype(float)
        for _ in range(30):
            probability = 1 / (1 + np.exp(-x @ weights))
            hessian = x.T @ (x * (probability * (1 - probability))[:, None]) + penalty
            weights -= np.linalg.solve(
                hessian, x.T @ (probability - y) + penalty @ weights
            )
        assert dict(zip(found.feature, found.coefficient)) == pytest.approx(
            dict(zip(features_df, weights)), abs=1e-3
        )
