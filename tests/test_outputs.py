"""Read back and validate the tables and reports written by jobs."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from leadsmith.jobs import features, training
from leadsmith.models.boosting import BoostingParams
from leadsmith.models.registry import ModelRegistry
from leadsmith.plans.catalog import location, table
from leadsmith.plans.modelling import create_feature_recipe
from leadsmith.runtime import run_in_parallel
from leadsmith.schema import LEAD_ROLES, UPLOAD_KEY
from tests.support import load


def test_binary_columns_are_cast_to_boolean_preserving_nulls(
    spark, sample_dir, tmp_path
):
    features.narrow_binary_columns(
        spark, location(sample_dir, "new_leads"), str(tmp_path)
    )
    narrowed_df = spark.read.parquet(str(tmp_path / "narrowed"))
    assert [
        dtype for _, dtype in narrowed_df.select("callback_asked", "quoted_fee").dtypes
    ] == ["boolean", "double"]
    uploads_df = table(spark, sample_dir, "new_leads")
    before_df, after_df = (
        df.select(*UPLOAD_KEY, "callback_asked") for df in (uploads_df, narrowed_df)
    )
    assert set(after_df.collect()) == set(before_df.collect())


def test_slot_metadata_maps_slots_to_original_values(spark, sample_dir, tmp_path):
    model_path = str(tmp_path / "fitted")
    features.fit_preparation(spark, location(sample_dir, "leads"), model_path)
    prepared_df = features.apply_preparation(
        spark, model_path, location(sample_dir, "new_leads"), str(tmp_path)
    )
    slot_metadata = pd.read_parquet(tmp_path / "slots")
    assert sorted(slot_metadata.slot) == list(range(len(slot_metadata)))
    active_slots = (
        prepared_df.selectExpr(*UPLOAD_KEY, "explode(slots) AS slot")
        .toPandas()
        .merge(slot_metadata)
    )
    cities = (
        active_slots[active_slots.column_name == "city"]
        .merge(load(sample_dir, "new_leads"))
        .dropna(subset="city")
    )
    assert len(cities) > 100 and cities.level.tolist() == cities.city.tolist()


def test_training_jobs_register_same_production_model_and_write_reports(
    spark, sample_dir, tmp_path
):
    leads_path = location(sample_dir, "leads")
    recipe = create_feature_recipe(spark)
    quick_dir, validated_dir, tuned_dir = (
        str(tmp_path / name) for name in ("quick", "validated", "tuned")
    )
    jobs = [
        lambda: training.train(spark, leads_path, recipe, quick_dir),
        lambda: training.retrain(spark, leads_path, recipe, validated_dir),
        lambda: training.train_tuned(
            spark,
            leads_path,
            recipe,
            tuned_dir,
            str(tmp_path),
            [BoostingParams(trees=10)],
        ),
    ]
    run_in_parallel(spark, lambda job: job(), jobs)
    assert (
        ModelRegistry(spark, quick_dir).load().trees.to_json()
        == ModelRegistry(spark, validated_dir).load().trees.to_json()
    )

    summary = pd.read_json(tmp_path / "attributions.json")
    assert (
        set(summary.column_name) == set(LEAD_ROLES.features)
        and summary.mean_abs_contribution[0] > 0
    )
    assert (
        summary.rank_no.is_monotonic_increasing
        and summary.mean_abs_contribution.is_monotonic_decreasing
    )
