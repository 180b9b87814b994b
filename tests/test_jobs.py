"""Test job outputs, error handling and reruns."""

from __future__ import annotations

import json

import pandas as pd
import pytest

from leadsmith import cli
from leadsmith.jobs import exploration, features
from leadsmith.plans import profiling_sql
from leadsmith.plans.catalog import location
from leadsmith.schema import ID_COLUMNS
from tests.support import assert_same_table, load, run_sql, settings


def test_exploration_writes_tables_listed_in_manifest(spark, awkward_dir, tmp_path):
    manifest = exploration.explore(
        spark, location(awkward_dir, "leads"), str(tmp_path)
    ).collect()
    assert {row.table_name: row.row_count for row in manifest} == {
        p.name: len(pd.read_parquet(p)) for p in tmp_path.iterdir()
    }
    reference_queries = {
        "columns": profiling_sql.TABLE_PROFILE,
        "top_levels": profiling_sql.TOP_LEVELS,
        "box_plots": profiling_sql.BOX_PLOTS,
        "correlation_matrix": profiling_sql.CORRELATION_MATRIX,
        "chi_square_tests": profiling_sql.LABEL_ASSOCIATION,
    }
    for name, query in reference_queries.items():
        assert_same_table(
            spark.read.parquet(str(tmp_path / name)).toArrow(),
            run_sql(awkward_dir, query),
        )


def test_clean_export_has_indicator_columns_and_no_ids(spark, awkward_dir, tmp_path):
    cleaned = features.export_clean_dataset(
        spark, location(awkward_dir, "leads"), str(tmp_path)
    ).toPandas()
    exported = pd.concat(
        pd.read_csv(part_file) for part_file in tmp_path.glob("modelling/*.csv")
    )
    assert not set(ID_COLUMNS) & set(exported) and exported.notna().all().all()
    assert (len(exported), exported.converted.sum()) == (
        len(cleaned),
        cleaned.label.sum(),
    )
    assert (
        exported.filter(regex="^city_").sum().to_dict()
        == cleaned.city.value_counts().add_prefix("city_").to_dict()
    )
    flag_counts = (
        cleaned.flagged[cleaned.flagged != ""]
        .str.split(",")
        .explode()
        .value_counts()
        .add_suffix("_missing_flag")
    )
    assert (
        exported.filter(like="_missing_flag").sum().to_dict() == flag_counts.to_dict()
    )


def test_cli_runs_job(spark, awkward_dir, tmp_path, capsys):
    source_args = [
        "--baseline",
        location(awkward_dir, "leads"),
        "--current",
        location(awkward_dir, "new_leads"),
    ]
    assert (
        cli.main(["check-dataset-drift", *source_args, "--output", str(tmp_path)]) == 0
    )
    assert "dataset_drift" in capsys.readouterr().out
    decision = json.loads((tmp_path / "decision.json").read_text())
    assert decision["drift_detected"] is (
        2 * decision["drifted_columns"] >= decision["compared_columns"]
    )


def test_cli_reports_missing_source(spark, tmp_path, capsys):
    options = [
        "--data",
        str(tmp_path / "none"),
        "--scores",
        "x",
        "--output",
        "y",
        "--poll-seconds",
        "5",
    ]
    assert cli.main(["stream-metrics", *options]) == 1
    assert "No table at" in capsys.readouterr().err
