"""Tests that training and explanation avoid redundant per-row work and match the unoptimised results."""

from __future__ import annotations

import pytest

from leadsmith.jobs import training
from leadsmith.models import lead_model
from leadsmith.models.preparation import Preparation
from leadsmith.operators import imputation
from leadsmith.operators.sampling import with_draw
from leadsmith.plans.catalog import location
from leadsmith.runtime import store
from leadsmith.schema import NUMERIC_COLUMNS
from leadsmith.sources.tables import read_labelled_leads


@pytest.fixture(scope="module")
def leads(spark, learnable_dir):
    """Return leads with enough nulls in two numeric columns to trigger KNN imputation."""
    df = read_labelled_leads(spark, location(learnable_dir, "leads"))
    null_exprs = (
        f"IF(lead_number % 5 = {k}, NULL, {c} * (1 + label)) AS {c}"
        for k, c in enumerate(NUMERIC_COLUMNS[:2])
    )
    return store(df.selectExpr(*null_exprs, *df.drop(*NUMERIC_COLUMNS[:2]).columns))


@pytest.fixture(scope="module")
def model(leads):
    return training.fit_production_model(leads, Preparation())[0]


def test_categoricals_are_encoded_before_knn_join(leads, model, capsys):
    model.preparation.features(leads, ["label"]).explain()
    post_join_plan, pre_join_plan = capsys.readouterr().out.split("Join", 1)
    assert "array_position" in pre_join_plan and "array_position" not in post_join_plan


def test_classifier_without_subsampling_skips_random_key_shuffle(
    leads, model, monkeypatch
):
    monkeypatch.delattr(lead_model, "with_draw")
    stage = lead_model.BoostedClassifier().fit(model.preparation.transform(leads))
    assert stage.trees.to_json() == model.trees.to_json()


def test_jointly_fitted_models_share_counts_and_match_separate_fits(
    leads, model, monkeypatch
):
    original_counts = Preparation._counts
    calls = []
    additions_df = leads.where("lead_number % 3 = 0")
    monkeypatch.setattr(
        Preparation, "_counts", lambda *args: calls.append(1) or original_counts(*args)
    )
    (base_model, _), (extended_model, sizes) = (
        training.fit_production_models_with_additions(
            leads, [leads.limit(0), additions_df], Preparation()
        )
    )
    assert len(calls) == 1
    expected_model, expected_sizes = training.fit_production_model(
        leads.union(additions_df), Preparation()
    )
    assert (extended_model.trees.to_json(), sizes) == (
        expected_model.trees.to_json(),
        expected_sizes,
    )
    assert (
        base_model.trees.to_json()
        == model.trees.to_json()
        != extended_model.trees.to_json()
    )


def test_imputation_donors_are_counted_once_across_folds(leads, monkeypatch):
    original_donors_of = imputation.donors_of
    calls = []
    monkeypatch.setattr(
        imputation,
        "donors_of",
        lambda *args, **kwargs: calls.append(1) or original_donors_of(*args, **kwargs),
    )
    folds_df = leads.selectExpr("*", "pmod(hash(lead_number), 3) AS fold")
    preparations = Preparation().fit_without_each(folds_df, [0, 1])
    assert len(calls) == 1
    for fold, preparation in enumerate(preparations):
        expected_df = original_donors_of(
            folds_df.where(f"fold != {fold}"),
            list(preparation.imputer.tier("neighbours")),
        )
        assert sorted(map(repr, preparation.imputer.donors.collect())) == sorted(
            map(repr, expected_df.collect())
        )
