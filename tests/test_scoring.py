"""Tests for the model registry and the output files of the scoring jobs."""

from __future__ import annotations

import csv
import json

import pandas as pd
import pytest

from leadsmith.errors import MissingInputError
from leadsmith.jobs import intake, scoring
from leadsmith.models.boosting import BoostingParams
from leadsmith.models.lead_model import LeadClassifier
from leadsmith.models.registry import ModelRegistry
from leadsmith.plans.catalog import get_landing_paths, location, table
from leadsmith.plans.loading_sql import ALIGNED_UPLOADS
from leadsmith.schema import LINE_KEY, UPLOAD_KEY
from leadsmith.sources.stores import LeadTable
from leadsmith.sources.tables import read_labelled_leads
from leadsmith.streaming.feeds import TriggerConfig
from leadsmith.streaming.rows import stream_scores
from tests.support import assert_same_table, pairwise_auc, run_sql

SCORE_OUTPUT_COLUMNS = [*UPLOAD_KEY, "probability"]


@pytest.fixture(scope="module")
def model(spark, learnable_dir):
    return LeadClassifier(settings=BoostingParams(trees=12)).fit(
        read_labelled_leads(spark, location(learnable_dir, "leads"))
    )


@pytest.fixture(scope="module")
def registry(spark, model, tmp_path_factory) -> str:
    registry_dir = str(tmp_path_factory.mktemp("registry"))
    ModelRegistry(spark, registry_dir).register(model, "test", {})
    return registry_dir


@pytest.fixture(scope="module")
def scores(spark, model, awkward_dir):
    """Score the edge-case uploads with the in-memory model, as a baseline for the saved model."""
    return model.transform(table(spark, awkward_dir, "new_leads")).toArrow()


def test_register_increments_version_and_is_idempotent_per_run_id(
    spark, model, tmp_path
):
    model_registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(MissingInputError, match="No saved model"):
        model_registry.load()
    runs = [
        model_registry.register(model, "test", {"roc_auc": 0.9}, run_id)
        for run_id in ("monday", "tuesday", "monday")
    ]
    assert [run["model_version"] for run in runs] == [1, 2, 1]
    logged_runs = (
        model_registry.runs()
        .selectExpr("run_id", "model_version", "settings.trees", "metrics.roc_auc")
        .collect()
    )
    assert sorted(logged_runs) == [("monday", 1, "12", 0.9), ("tuesday", 2, "12", 0.9)]


def test_json_output_contains_input_columns_and_saved_model_predictions(
    spark, registry, scores, awkward_dir, tmp_path
):
    scored_df = scoring.score_to_json(
        spark, registry, location(awkward_dir, "new_leads"), str(tmp_path)
    )
    assert_same_table(
        scored_df.select(*SCORE_OUTPUT_COLUMNS).toArrow(),
        scores.select(SCORE_OUTPUT_COLUMNS),
    )
    records = [
        json.loads(line)
        for part in tmp_path.glob("predictions/*.json")
        for line in part.read_bytes().splitlines()
    ]
    assert len(records) == scores.num_rows
    for record in records:
        assert set(scores.column_names) <= set(record)
        assert record["predicted_conversion"] == (record["probability"] > 0.5)
        assert record["prediction_probability"] == f"{record['probability']:.2%}"


def test_streaming_scores_match_batch_scores(
    spark, registry, scores, awkward_dir, tmp_path
):
    uploads_path = location(awkward_dir, "new_leads")
    for _ in range(2):
        streamed_df = stream_scores(
            spark,
            registry,
            uploads_path,
            str(tmp_path),
            TriggerConfig(files_per_batch=2),
        )
    assert_same_table(
        streamed_df.select(*SCORE_OUTPUT_COLUMNS).toArrow(),
        scores.select(SCORE_OUTPUT_COLUMNS),
    )


def test_score_csv_files_appends_prediction_column(
    spark, model, registry, awkward_dir, tmp_path
):
    scored = scoring.score_csv_files(
        spark, registry, *get_landing_paths(awkward_dir), str(tmp_path)
    ).toArrow()
    aligned_df = spark.createDataFrame(run_sql(awkward_dir, ALIGNED_UPLOADS))
    columns = [*LINE_KEY, "lead_number", "probability"]
    assert_same_table(
        scored.select(columns), model.transform(aligned_df).select(*columns).toArrow()
    )

    for file_id, lines in scored.to_pandas().sort_values("line_no").groupby("file_id"):
        (part,) = tmp_path.glob(f"scored/file_id={file_id}/*/part-*")
        with part.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header[-1] == "Prediction" and {len(record) for record in records} == {
            len(header)
        }
        assert [record[-1] for record in records] == lines.prediction.tolist()
    unreadable_pdf = pd.read_parquet(tmp_path / "unreadable")
    assert (
        len(unreadable_pdf) + scored.num_rows
        == table(spark, awkward_dir, "csv_lines").count()
    )


def test_incremental_load_does_not_drop_or_duplicate_lines(spark, registry, tmp_path):
    input_dir, leads_dir, output_dir = (
        tmp_path / name for name in ("inbox", "leads", "output")
    )
    input_dir.mkdir()

    def write_and_ingest(text: str, mode: str) -> list[int]:
        with (input_dir / "today.csv").open(mode, newline="") as file:
            file.write(text)
        records = intake.load_and_score_folder(
            spark, str(input_dir), str(leads_dir), registry, str(output_dir)
        ).toPandas()
        assert (
            records.probability.notna().tolist()
            == (records.status == "accepted").tolist()
        )
        return sorted(
            row.lead_number for row in LeadTable(spark, str(leads_dir)).read().collect()
        )

    # Synthetic file with an unescaped quote and a last record that is incomplete on the first run.
    assert write_and_ingest('Lead Number,City\n1,Pune\n2,5" disk\n3,"New\r\n', "w") == [
        1
    ]
    assert write_and_ingest('Delhi"\n4,Goa\n', "a") == [1, 3, 4]
    assert write_and_ingest("Lead Number,City\n5,Agra\n", "w") == [1, 3, 4, 5]
    assert "New\r\nDelhi" in set(pd.read_parquet(leads_dir).city)
    assert sorted(pd.read_parquet(output_dir / "quarantine").line_text) == [
        '2,5" disk',
        '3,"New',
    ]
    with pytest.raises(MissingInputError, match="No CSV folder"):
        intake.load_and_score_folder(
            spark, str(tmp_path / "none"), str(leads_dir), registry, str(output_dir)
        )


def test_hot_leads_returns_top_scores_per_day(spark, registry, scores, awkward_dir):
    result_pdf = scoring.hot_leads(
        spark, registry, location(awkward_dir, "new_leads"), count=7
    ).toPandas()
    ranked_pdf = scores.to_pandas().sort_values(
        ["probability", *UPLOAD_KEY], ascending=[False, True, True]
    )
    for day, group in ranked_pdf.groupby(ranked_pdf.received_at.dt.date):
        actual = result_pdf[result_pdf.received_day == day].sort_values("rank_no")
        assert (
            actual[SCORE_OUTPUT_COLUMNS].to_numpy().tolist()
            == group[SCORE_OUTPUT_COLUMNS].head(7).to_numpy().tolist()
        )
        assert set(actual.day_rows) == {len(group)}


def test_smoke_test_reports_sample_metrics(spark, registry, learnable_dir):
    result_pdf = scoring.smoke_test(
        spark, registry, location(learnable_dir, "leads")
    ).toPandas()
    assert sorted(result_pdf.sample_no) == list(range(1, 301))
    assert set(result_pdf.accuracy) == {
        round((result_pdf.label == result_pdf.prediction).mean(), 4)
    }
    assert set(result_pdf.roc_auc) == {
        round(pairwise_auc(result_pdf.label, result_pdf.probability), 4)
    }
