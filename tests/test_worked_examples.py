"""Tests against hand-computed results, independent of any reference implementation."""

from __future__ import annotations

import math
from datetime import datetime

import numpy as np
import pytest

from leadsmith.operators import neighbours
from leadsmith.operators.association import information_values, label_association
from leadsmith.operators.encoding import Vocabulary
from leadsmith.operators.imputation import knn_impute
from leadsmith.operators.outcomes import outcome_delays
from leadsmith.runtime import create_small_dataframe
from leadsmith.sources.landed import parse_header_names
from tests.support import override_limits


def test_knn_donors_tied_at_kth_distance_share_remaining_weight(spark):
    rows = [
        (5.0, None),
        (5.0, 10.0),
        (4.0, 20.0),
        (6.0, 30.0),
        (6.0, 70.0),
        (9.0, 1000.0),
    ]
    imputed_df = knn_impute(
        create_small_dataframe(spark, rows, "x double, y double"), ["x", "y"]
    ).where("x = 5 AND y != 10")
    assert imputed_df.first().y == pytest.approx((10 + 2 * (20 + 30 + 70) / 3) / 3)


def test_knn_search_radius_is_finite_when_leaf_has_too_few_donors(spark, monkeypatch):
    original_visit = neighbours._DonorTree.visit
    search_radii = []

    def visit_spy(tree, receivers):
        search_radii.append(receivers.selectExpr("max(reach)").first()[0])
        return original_visit(tree, receivers)

    monkeypatch.setattr(neighbours._DonorTree, "visit", visit_spy)
    rows = [(100.2, None), *((float(x), float(x)) for x in range(200))]
    with override_limits(spark, leafPoints=2):
        imputed_df = knn_impute(
            create_small_dataframe(spark, rows, "x double, y double"), ["x", "y"]
        ).where("x = 100.2")
        assert imputed_df.first().y == pytest.approx(100)
    assert 0 < max(search_radii) < 10


def test_chi_square_applies_yates_correction_to_2x2_table(spark):
    schema = (
        "column_name string, level string, converted_count long, unconverted_count long"
    )
    counts_df = create_small_dataframe(
        spark, [("city", "a", 20, 10), ("city", "b", 5, 15)], schema
    )
    statistic = 50 * (abs(20 * 15 - 10 * 5) - 50 / 2) ** 2 / (30 * 20 * 25 * 25)
    result = label_association(counts_df).first()
    assert (result.statistic, result.p_value) == pytest.approx(
        (statistic, math.erfc(math.sqrt(statistic / 2)))
    )


def test_column_populated_mostly_for_conversions_is_flagged_for_leakage(spark):
    rows = [
        ("tags", "won", 1, 7),
        ("tags", "won", 0, 2),
        ("tags", None, 1, 2),
        ("tags", None, 0, 7),
    ]
    result = information_values(
        create_small_dataframe(
            spark, rows, "column_name string, level string, label int, n long"
        )
    ).first()
    assert (result.information_value, result.gap_value) == pytest.approx(
        (math.log(3), math.log(3) / 2)
    ) and result.suspect


def test_outcome_delays_right_censors_leads_without_outcome(spark):
    def create_events_df(timestamp_column: str, lead_days: list[tuple]):
        rows = [(lead, datetime(2025, 3, day)) for lead, day in lead_days]
        return create_small_dataframe(
            spark, rows, f"lead_number long, {timestamp_column} timestamp_ntz"
        )

    uploads_df = create_events_df(
        "received_at", [(1, 1), (1, 4), (2, 1), (3, 1), (4, 4), (None, 1)]
    )
    outcomes_df = create_events_df("recorded_at", [(1, 2), (1, 3), (2, 6), (9, 20)])
    result = sorted(outcome_delays(uploads_df, outcomes_df).collect())
    assert [row[:3] for row in result] == [(1, 4, 1), (2, 3, 0), (5, 2, 1)]
    assert [row.recorded_share for row in result] == pytest.approx(
        [1 / 4, 1 / 4, 1 - 3 / 4 * 1 / 2]
    )


def test_header_cleaning(spark):
    header = '\ufeffTotalVisits," Lead  ID ",leadID2X,Lead-ID,"A, ""b""",Größe'
    result_df = parse_header_names(
        create_small_dataframe(spark, [(1, header)], "file_id long, header_line string")
    ).orderBy("field_no")
    expected_names = [
        "total_visits",
        "lead_id",
        "lead_id2_x",
        "lead_id_1",
        "a_b",
        "gr_e",
    ]
    assert [row.clean_name for row in result_df.collect()] == expected_names


def test_only_high_cardinality_columns_are_encoded_with_join(spark, capsys):
    df = spark.range(50).selectExpr(
        "id", "format_string('%02d', id) AS long", "string(id % 2) AS short"
    )
    with override_limits(spark, inlineLevels=10):
        encoded_df = Vocabulary.of(df, ["long", "short"]).encode(df)
    encoded_df.explain()
    assert capsys.readouterr().out.count("Join ") == 1
    assert sorted(encoded_df.collect()) == [(i, i, i % 2) for i in range(50)]
