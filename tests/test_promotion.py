"""Tests for paired model comparison, model promotion and rollback."""

from __future__ import annotations

import math

import numpy as np
import pytest

from leadsmith import cli
from leadsmith.jobs import promotion
from leadsmith.models.boosting import BoostingParams
from leadsmith.models.lead_model import LeadClassifier
from leadsmith.models.preparation import Preparation
from leadsmith.models.registry import ModelRegistry
from leadsmith.operators.metrics import compare_aucs
from leadsmith.operators.outcomes import get_holdout_cases
from leadsmith.plans.catalog import location
from leadsmith.runtime import run_in_parallel, create_small_dataframe
from leadsmith.schema import ColumnRoles
from leadsmith.sources.tables import read_labelled_leads
from tests.support import TIGHT_LIMITS, override_limits

PAIRED_SCORES_SCHEMA = "label int, old double, new double"


@pytest.mark.parametrize("lowered", [{}, TIGHT_LIMITS], ids=["small", "large"])
def test_compare_aucs_matches_pairwise_reference(spark, lowered):
    rng = np.random.default_rng(0)
    labels = rng.integers(2, size=240)
    old, new = (np.round(rng.normal(labels * strength), 1) for strength in (0.8, 1.0))
    old[::3] = 0.5
    with override_limits(spark, **lowered):
        scores_df = create_small_dataframe(
            spark,
            zip(labels.tolist(), old.tolist(), new.tolist()),
            PAIRED_SCORES_SCHEMA,
        )
        result = compare_aucs(scores_df, "old", "new").first()

    old_wins, new_wins = (
        (np.sign(s[labels == 1][:, None] - s[labels == 0]) + 1) / 2 for s in (old, new)
    )
    delta = new_wins - old_wins
    std_error = math.sqrt(
        sum(
            means.var(ddof=1) / len(means)
            for means in (delta.mean(axis=0), delta.mean(axis=1))
        )
    )
    p_value = math.erfc(abs(delta.mean()) / std_error / math.sqrt(2))
    expected = (
        240,
        labels.sum(),
        old_wins.mean(),
        new_wins.mean(),
        delta.mean(),
        std_error,
        p_value,
    )
    assert tuple(result) == pytest.approx(expected)


@pytest.mark.parametrize(
    ("cases", "gain", "p_value"),
    [
        ([], None, None),
        ([(1, 0.1, 0.2)] * 3, None, None),
        ([(1, 0.1, 0.9), (0, 0.9, 0.1)], 1, None),
        ([(1, 0.7, 0.9), (0, 0.2, 0.1)] * 2, 0, 1),
    ],
    ids=["empty", "one label", "one of each", "same order"],
)
def test_compare_aucs_reports_no_significance_for_degenerate_inputs(
    spark, cases, gain, p_value
):
    result = compare_aucs(
        create_small_dataframe(spark, cases, PAIRED_SCORES_SCHEMA), "old", "new"
    ).first()
    assert (result.auc_gain, result.p_value) == (gain, p_value)


def test_promotes_only_better_model_and_supports_rollback(
    spark, learnable_dir, tmp_path, capsys
):
    production = str(tmp_path / "served")
    staging = str(tmp_path / "staging")
    labelled_df = read_labelled_leads(spark, location(learnable_dir, "leads"))
    holdout_path = str(tmp_path / "unseen")
    labelled_df.where("lead_number >= 1400").write.parquet(holdout_path)
    # In this dataset, visit count has no signal while time on site is strongly predictive.
    features = {
        production: ("total_visits",),
        staging: ("total_time_spent_on_website",),
    }

    def train(registry: str) -> None:
        preparation = Preparation(
            ColumnRoles(
                numeric=features[registry], logged=(), ordinal={}, nominal=("city",)
            )
        )
        model = LeadClassifier(preparation, BoostingParams(trees=3)).fit(
            labelled_df.where("lead_number < 1400")
        )
        ModelRegistry(spark, registry).register(model, "test", {})

    def get_production_features() -> tuple[str, ...]:
        return ModelRegistry(spark, production).load().preparation.roles.numeric

    run_in_parallel(spark, train, features)
    rejected = promotion.promote_if_better(
        spark, staging=production, registry=staging, data=holdout_path
    ).first()
    assert (rejected.promoted, rejected.served_version) == (
        False,
        1,
    ) and rejected.auc_gain < 0

    first, rerun = (
        promotion.promote_if_better(
            spark, staging, production, holdout_path, "monday"
        ).first()
        for _ in range(2)
    )
    assert first == rerun and (first.promoted, first.served_version) == (True, 2)
    assert (
        first.auc_gain == pytest.approx(-rejected.auc_gain)
        and get_production_features() == features[staging]
    )

    assert [
        cli.main(["restore-model", "--registry", production, "--version", v])
        for v in ("0", "1")
    ] == [1, 0]
    assert (
        "No saved model" in capsys.readouterr().err
        and get_production_features() == features[production]
    )
    runs = (
        promotion.list_runs(spark, production).select("model_version", "job").collect()
    )
    assert runs == [(3, "restore"), (2, "promote"), (1, "test")]


def test_holdout_excludes_training_leads_and_duplicate_uploads(spark):
    rows = [(1, 1, 10), (1, 2, 11), (1, 3, 12), (1, 4, 13), (2, 1, 10)]
    uploads_df = create_small_dataframe(
        spark, rows, "upload_id long, row_no int, lead_number long"
    )
    training_dfs = (
        create_small_dataframe(
            spark, [(number,), (number,), (None,)], "lead_number long"
        )
        for number in (11, 12)
    )
    holdout_df = get_holdout_cases(
        uploads_df.withColumn("received_at", uploads_df.upload_id), *training_dfs
    )
    assert sorted(holdout_df.select(*uploads_df.columns).collect()) == [
        (1, 1, 10),
        (1, 4, 13),
    ]
