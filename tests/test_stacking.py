"""Tests that the nested folds used for stacking cause no data leakage."""

from __future__ import annotations

import weakref
from leadsmith.models.stacking import assign_nested_folds
from leadsmith.operators.sampling import stratified_folds


def test_stacked_models_are_not_trained_on_rows_they_score(spark):
    folds_df = stratified_folds(
        spark.range(103).selectExpr("id", "int(id % 3 = 0) AS label")
    )
    for row in assign_nested_folds(folds_df, 5).collect():
        outer_fold_keys = set(range(6 * row.fold - 6, 6 * row.fold))
        assert [key // 6 for key in row.scored_by] == [0, 1, 2, 3, 4]
        assert [key for key in row.scored_by if key % 6 == 0] == [min(outer_fold_keys)]
        assert sorted(row.training_sets) == sorted(
            set(range(30)) - outer_fold_keys - set(row.scored_by)
        )
