"""Test that nearest neighbour search uses Spark codegen for per-row and per-donor operations."""

from __future__ import annotations

import pytest

from leadsmith import runtime
from leadsmith.operators import imputation, neighbours
from tests.support import override_limits


@pytest.fixture
def plans(monkeypatch, capsys):
    """Return a function that collects the query plan lines of a given DataFrame and all those checkpointed so far."""
    original_checkpoint = runtime.checkpoint
    monkeypatch.setattr(
        runtime, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    return lambda df: df.explain() or capsys.readouterr().out.splitlines()


@pytest.fixture
def line(spark):
    """Return points on the line y = x, with a null y at x = 20."""
    return spark.range(40).selectExpr(
        "id", "double(id) AS x", "IF(id = 20, NULL, double(id)) AS y"
    )


def test_knn_impute_counts_rows_and_joins_imputed_values_without_lambdas(line, plans):
    imputed_df = imputation.knn_impute(line, ["x", "y"])
    assert [
        plan_line
        for plan_line in plans(imputed_df)
        if "lambdafunction" in plan_line and "AS distances" not in plan_line
    ] == []
    assert imputed_df.where("id = 20").first().y == pytest.approx(20)


def test_sorts_donors_without_lambdas_and_ranks_only_query_point_leaves(
    spark, line, plans
):
    with override_limits(spark, leafPoints=8):
        neighbours_df = neighbours.find_approx_neighbours(line, ["id"], ["x", "y"])
    plan_lines = plans(neighbours_df)
    assert [
        plan_line
        for plan_line in plan_lines
        if "lambdafunction(knownfloatingpointnormalized" in plan_line
    ] == []
    assert sum("AS distances" in plan_line for plan_line in plan_lines) == 1
    (row,) = neighbours_df.collect()
    assert [donor.id for donor in row.donors] == [18, 19, 21]
