"""Tests for batch scoring with multiple models at once."""

from __future__ import annotations

import numpy as np
import pytest

from leadsmith.models import trees
from leadsmith.models.boosting import probabilities_from_margins


def test_shared_tree_prefix_is_evaluated_once(monkeypatch):
    stumps = [
        np.array(
            [(0, 0, k, 1, 0), (0, 0, 0, 0, 0.1), (0, 0, 0, 0, -0.3)], trees.NODE_DTYPE
        )
        for k in range(6)
    ]
    codes = np.arange(8, dtype=np.uint8)[None]
    models = [(0.5, stumps[:3]), (0.5, stumps), (0.5, stumps[1:3])]
    expected = [
        trees.add_tree_margins(np.float32(base), model_trees, codes).tolist()
        for base, model_trees in models
    ]
    original_leaves_of, calls = trees.leaves_of, []
    monkeypatch.setattr(
        trees, "leaves_of", lambda *args: calls.append(1) or original_leaves_of(*args)
    )
    assert trees.predict_margins(models, codes).tolist() == expected and len(calls) == 8


def test_scoring_uses_large_batches_and_preserves_row_order(spark):
    def compute_margins(batch):
        return np.array(
            [np.full(len(batch), len(batch) - 25_000), batch["id"].to_numpy() % 7],
            np.float32,
        )

    df = spark.range(25_000, numPartitions=1)
    scored_df = df.withColumn(
        "chances", probabilities_from_margins(compute_margins, id=df.id)
    )
    assert (
        scored_df.where(
            "chances[0] = 0.5 AND abs(chances[1] - 1 / (1 + exp(-(id % 7)))) < 1e-6"
        ).count()
        == 25_000
    )
