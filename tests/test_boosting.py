"""Test distributed boosting and its Shapley values against brute-force reference implementations."""

from __future__ import annotations

import json
import math

import numpy as np
import pytest

from leadsmith.models import boosting
from leadsmith.models.blocks import TrainingBlocks
from leadsmith.models.boosting import BoostedTrees, BoostingParams
from leadsmith.models.gradients import (
    BinnedMatrix,
    ResidentBinnedMatrix,
    SplitFinder,
    find_splits,
    log_loss_gradients,
    assign_leaf_slots,
)
from leadsmith.models.growth import BoostingState, NodeRows
from leadsmith.models.trees import (
    NODE_DTYPE,
    FeatureBinning,
    Bins,
    add_tree_margins,
    leaves_of,
)
from leadsmith.runtime import create_small_dataframe
from tests.support import TIGHT_LIMITS, override_limits, pairwise_auc

CATEGORICAL_FEATURE_INDEX = 2
DEFAULT_CONFIG = BoostingParams()
MORE_TREES_CONFIG = BoostingParams(trees=10, max_depth=3, learning_rate=0.3)
FEWER_TREES_CONFIG = BoostingParams(trees=4, max_depth=3, learning_rate=0.3)
SUBSAMPLED_CONFIG = BoostingParams(
    trees=10, max_depth=3, learning_rate=0.3, row_share=0.8, column_share=0.5
)
LEAFWISE_CONFIG = BoostingParams.leafwise(max_leaves=5, trees=5)
BOOSTING_CONFIGS = [
    DEFAULT_CONFIG,
    MORE_TREES_CONFIG,
    FEWER_TREES_CONFIG,
    SUBSAMPLED_CONFIG,
    LEAFWISE_CONFIG,
]


def make_classification_data(num_rows: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate labelled data with predictive numeric, nullable and categorical features, plus noise and a constant."""
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(cardinality, size=num_rows) for cardinality in (20, 10, 5, 6, 1)]
    ).astype(float)
    x[rng.random(num_rows) < 0.2, 1] = np.nan
    log_odds = (
        (x[:, 0] - 10) / 3
        + 2 * np.isnan(x[:, 1])
        - 2 * (x[:, CATEGORICAL_FEATURE_INDEX] == 3)
    )
    return x, (rng.logistic(size=num_rows) < log_odds).astype(int)


def create_training_df(
    spark, x: np.ndarray, labels: np.ndarray, training_sets: tuple[int, ...] = (0,)
):
    draws = np.random.default_rng(0).integers(-(2**62), 2**62, len(x)).tolist()
    features = np.where(np.isnan(x), None, x).tolist()
    rows = zip([training_sets] * len(x), labels.tolist(), draws, features)
    return create_small_dataframe(
        spark,
        rows,
        "training_sets array<int>, label int, draw bigint, features array<double>",
    )


def predict_log_odds(model: BoostedTrees, x: np.ndarray) -> np.ndarray:
    return add_tree_margins(model.base, model.trees, model.bins.encode(x))


def tree_depth(tree: np.ndarray, node: int = 0) -> int:
    left = tree["left"][node]
    return left and 1 + max(tree_depth(tree, left), tree_depth(tree, left + 1))


@pytest.fixture(scope="module")
def models(spark) -> dict[BoostingParams, BoostedTrees]:
    train_df = create_training_df(spark, *make_classification_data(400, 1)).unionByName(
        create_training_df(spark, *make_classification_data(90, 2), training_sets=(1,))
    )
    return dict(
        zip(
            BOOSTING_CONFIGS,
            boosting.fit_many(train_df, BOOSTING_CONFIGS, [CATEGORICAL_FEATURE_INDEX])[
                0
            ],
        )
    )


def reference_boosting_log_odds(
    x: np.ndarray, labels: np.ndarray, settings: BoostingParams
) -> np.ndarray:
    """Return training log-odds from second-order boosting with exhaustive split search and best-first growth."""
    split_masks = [
        x[:, CATEGORICAL_FEATURE_INDEX] == level
        for level in np.unique(x[:, CATEGORICAL_FEATURE_INDEX])
    ]
    for column in np.delete(x, CATEGORICAL_FEATURE_INDEX, axis=1).T:
        threshold_masks = [
            column <= threshold for threshold in (-np.inf, *np.unique(column))
        ]
        split_masks += [
            *threshold_masks,
            *(mask | np.isnan(column) for mask in threshold_masks),
        ]

    def fit_predict_tree(probability: np.ndarray) -> np.ndarray:
        gradient = probability - labels
        hessian = probability * (1 - probability)

        def score(*masks: np.ndarray) -> float:
            return sum(
                gradient[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in masks
            )

        def find_best_split(row_mask: np.ndarray, depth: int) -> tuple:
            splits = [
                (row_mask & mask, row_mask & ~mask)
                for mask in split_masks
                if depth != settings.max_depth
            ]
            valid_splits = [
                split
                for split in splits
                if min(hessian[child].sum() for child in split) >= 1
            ]
            best_split = max(
                [(row_mask,), *valid_splits], key=lambda split: score(*split)
            )
            return score(*best_split) - score(row_mask), row_mask, best_split, depth

        leaves = [find_best_split(np.ones(len(x), bool), 0)]
        while len(leaves) != settings.max_leaves and leaves[-1][0] > 0:
            _, _, children, depth = leaves.pop()
            leaves = sorted(
                [*leaves, *(find_best_split(child, depth + 1) for child in children)],
                key=lambda leaf: leaf[0],
            )
        return sum(
            row_mask * -gradient[row_mask].sum() / (hessian[row_mask].sum() + 1)
            for _, row_mask, _, _ in leaves
        )

    margin = np.full(
        len(x), math.log((labels.sum() + 0.5) / (len(x) - labels.sum() + 0.5))
    )
    for _ in range(settings.trees):
        margin += settings.learning_rate * fit_predict_tree(1 / (1 + np.exp(-margin)))
    return margin


@pytest.mark.parametrize(
    "settings",
    [DEFAULT_CONFIG, FEWER_TREES_CONFIG, LEAFWISE_CONFIG],
    ids=["default", "shorter", "leafwise"],
)
def test_predictions_match_reference_boosting(models, settings):
    x, labels = make_classification_data(400, 1)
    assert predict_log_odds(models[settings], x) == pytest.approx(
        reference_boosting_log_odds(x, labels, settings), abs=1e-4
    )


def test_leafwise_growth_has_no_depth_limit(spark):
    (x, _), rng = make_classification_data(6000, 5), np.random.default_rng(6)
    x[:, CATEGORICAL_FEATURE_INDEX] = rng.integers(40, size=len(x))
    labels = (
        rng.random(len(x)) < rng.random(40)[x[:, CATEGORICAL_FEATURE_INDEX].astype(int)]
    ).astype(int)
    settings = BoostingParams.leafwise(max_leaves=31, trees=2)
    model = boosting.fit(
        create_training_df(spark, x, labels), settings, [CATEGORICAL_FEATURE_INDEX]
    )
    assert all(len(tree) == 2 * 31 - 1 and tree_depth(tree) > 8 for tree in model.trees)
    assert predict_log_odds(model, x) == pytest.approx(
        reference_boosting_log_odds(x, labels, settings), abs=1e-4
    )


@pytest.mark.parametrize(
    "settings",
    [MORE_TREES_CONFIG, SUBSAMPLED_CONFIG, BoostingParams.leafwise(trees=3)],
    ids=["level", "sampled", "leaf"],
)
def test_histogram_subtraction_finds_same_splits_from_fewer_rows(settings):
    (x, labels), draws = make_classification_data(2000, 9), np.random.default_rng(
        9
    ).integers(2**32, size=2000).astype(np.uint32)
    bins = Bins(
        [
            (
                FeatureBinning([], 5)
                if feature == CATEGORICAL_FEATURE_INDEX
                else FeatureBinning(list(range(19)))
            )
            for feature in range(5)
        ]
    )
    codes = bins.encode(x)
    state = BoostingState(settings, 5)
    split_finder = SplitFinder(bins)
    reduced_count = 0
    full_count = 0
    matrix = BinnedMatrix(bins, codes)
    while request := state.request:
        gradients = log_loss_gradients(
            add_tree_margins(np.zeros(len(x)), state.trees, codes), labels
        )
        reduced_slots, full_slots = (
            assign_leaf_slots(split_request, codes, draws)
            for split_request in (split_finder.narrow(request), request)
        )
        splits = split_finder.findings(matrix.histogram(reduced_slots, gradients))
        assert (
            splits.tolist()
            == find_splits(
                bins, request, matrix.histogram(full_slots, gradients)
            ).tolist()
        )
        reduced_count = reduced_count + (reduced_slots >= 0).sum()
        full_count = full_count + (full_slots >= 0).sum()
        state.absorb(splits)
    assert reduced_count < 0.7 * full_count


def test_model_generalises_to_unseen_data(spark):
    x, labels = make_classification_data(3000, 3)
    model = boosting.fit(
        create_training_df(spark, *make_classification_data(2000, 1)),
        BoostingParams(trees=20),
        [CATEGORICAL_FEATURE_INDEX],
    )
    assert pairwise_auc(labels, predict_log_odds(model, x)) > 0.85


@pytest.mark.parametrize(
    "lowered",
    [TIGHT_LIMITS, {"rowsPerTask": 100}, {"rowsPerTask": 200, "fetchBytes": 6_000}],
    ids=["sums shuffled", "sums fetched", "both by turns"],
)
def test_model_is_independent_of_partitioning_and_other_models_in_batch(
    spark, models, lowered
):
    configs = [FEWER_TREES_CONFIG, SUBSAMPLED_CONFIG, LEAFWISE_CONFIG]
    with override_limits(spark, **lowered):
        refitted_models = boosting.fit_many(
            create_training_df(spark, *make_classification_data(400, 1)).repartition(7),
            configs,
            [CATEGORICAL_FEATURE_INDEX],
        )[0]
    assert [model.to_json() for model in refitted_models] == [
        models[settings].to_json() for settings in configs
    ]


def test_overlapping_training_sets_are_binned_independently(spark):
    (x, labels), configs = make_classification_data(600, 7), [
        BoostingParams(trees=3, max_bins=16)
    ]
    x[:, 0] += np.random.default_rng(8).random(len(x))
    dfs = [
        create_training_df(spark, x[k::3], labels[k::3], set_ids)
        for k, set_ids in enumerate([(1,), (1, 2), (2,)])
    ]
    with override_limits(spark, rowsPerTask=200):
        models_by_set = boosting.fit_many(
            dfs[0].union(dfs[1]).union(dfs[2]), configs, [CATEGORICAL_FEATURE_INDEX]
        )
    assert (
        models_by_set[1][0].to_json()
        == boosting.fit(
            dfs[0].union(dfs[1]), *configs, [CATEGORICAL_FEATURE_INDEX]
        ).to_json()
    )
    assert (
        len(models_by_set[1][0].bins.axes[0].edges) == 15
        and models_by_set[1][0].bins.axes != models_by_set[2][0].bins.axes
    )


def test_fit_recovers_from_checkpoint_after_cache_eviction(spark, models, monkeypatch):
    original_findings = TrainingBlocks.findings

    def evict_cache_and_find_splits(blocks, *args):
        blocks.cached.unpersist(blocking=True)
        return original_findings(blocks, *args)

    monkeypatch.setattr(TrainingBlocks, "findings", evict_cache_and_find_splits)
    monkeypatch.setattr(TrainingBlocks, "PASSES_PER_CACHING", 4)
    with override_limits(spark, rowsPerTask=200):
        model = boosting.fit(
            create_training_df(spark, *make_classification_data(400, 1)),
            MORE_TREES_CONFIG,
            [CATEGORICAL_FEATURE_INDEX],
        )
    assert model.to_json() == models[MORE_TREES_CONFIG].to_json()


def test_trees_respect_max_leaves_and_column_subsampling(models):
    assert {len(tree) for tree in models[LEAFWISE_CONFIG].trees} == {9}
    features_per_tree = [
        set(tree["feature"][tree["left"] > 0])
        for tree in models[SUBSAMPLED_CONFIG].trees
    ]
    assert max(map(len, features_per_tree)) <= 2 < len(set.union(*features_per_tree))


def test_json_round_trip_preserves_predictions(spark, models):
    x, labels = make_classification_data(50, 4)
    x[0] = [np.nan, 1e9, 77, -5, np.nan]
    loaded_model = BoostedTrees.from_json(
        json.loads(json.dumps(models[MORE_TREES_CONFIG].to_json()))
    )
    probabilities = [
        row[0]
        for row in create_training_df(spark, x, labels)
        .select(loaded_model.probability())
        .collect()
    ]
    assert probabilities == pytest.approx(
        1 / (1 + np.exp(-predict_log_odds(models[MORE_TREES_CONFIG], x))), abs=1e-6
    )


def test_learns_any_level_of_high_cardinality_feature(spark):
    codes = np.repeat(np.arange(1001.0), 200)[:, None]
    labels = np.isin(codes[:, 0], [0, 100, 255, 256, 500, 900, 999, 1000]).astype(int)
    model = boosting.fit(
        create_training_df(spark, codes, labels),
        BoostingParams.leafwise(max_leaves=9, trees=1),
        categorical=[0],
    )
    margins = predict_log_odds(model, codes)
    assert (
        model.bins.axes[0].levels == 1001
        and margins[labels == 1].min() > margins[labels == 0].max()
    )


def test_id_like_feature_needs_bins_only_for_levels_in_block(spark):
    codes = np.concatenate([np.arange(3000) * 1000, np.full(300, 1_500_000)]).astype(
        float
    )[:, None]
    labels = (codes[:, 0] == 1_500_000).astype(int)
    model = boosting.fit(
        create_training_df(spark, codes, labels),
        BoostingParams(trees=2, max_depth=1),
        categorical=[0],
    )
    assert pairwise_auc(labels, predict_log_odds(model, codes)) == 1


def test_bundling_low_cardinality_features_preserves_histogram():
    rng = np.random.default_rng(10)
    cardinalities = [2] * 12 + [5, 7, 200]
    bins = Bins([FeatureBinning([], cardinality) for cardinality in cardinalities])
    codes = bins.encode(
        np.column_stack(
            [rng.integers(cardinality, size=40_000) for cardinality in cardinalities]
        )
    )
    slots = rng.integers(-1, 3, size=40_000)
    labels = rng.integers(2, size=40_000)
    gradients = log_loss_gradients(rng.normal(size=40_000), labels)
    expected = np.zeros((4, bins.size), complex)
    for column, offset in zip(codes, bins.starts):
        np.add.at(expected, (slots, column + offset), gradients)
    matrix = BinnedMatrix(bins, codes)
    indices, sums = matrix.histogram(slots, gradients)
    assert (
        indices.tolist() == np.flatnonzero(expected[:3]).tolist()
        and (sums == expected.take(indices)).all()
    )
    assert len(matrix.bundles) <= 4


def test_training_passes_limit_tree_recomputation_and_release_caches(
    spark, models, monkeypatch
):
    original_search = TrainingBlocks._search
    pending_tree_counts = []
    caches = []

    def search_spy(blocks, pending_trees, requests):
        pending_tree_counts.append(max(map(len, pending_trees.values())))
        caches.append(blocks.cached)
        return original_search(blocks, pending_trees, requests)

    monkeypatch.setattr(TrainingBlocks, "_search", search_spy)
    monkeypatch.setattr(TrainingBlocks, "CACHINGS_PER_LINEAGE", 2)
    with override_limits(spark, rowsPerTask=200):
        model = boosting.fit(
            create_training_df(spark, *make_classification_data(400, 1)),
            MORE_TREES_CONFIG,
            [CATEGORICAL_FEATURE_INDEX],
        )
    assert model.to_json() == models[MORE_TREES_CONFIG].to_json()
    assert max(pending_tree_counts) <= 4 and not any(
        cache.is_cached for cache in caches
    )


def test_value_counts_are_preaggregated_per_training_set(spark):
    x, labels = make_classification_data(600, 11)
    train_df = create_training_df(spark, x[:400], labels[:400], (1, 3)).union(
        create_training_df(spark, x[400:], labels[400:], (3,))
    )
    (counts_batch,) = boosting._count_values(
        train_df.toArrow().combine_chunks().to_batches()
    )
    value_counts = counts_batch.to_pandas()
    assert len(value_counts) < 100 and value_counts.n.sum() == 5 * (400 + 600)
    for set_id, feature, value, n, positives in value_counts.itertuples(index=False):
        column = x[: 400 if set_id == 1 else 600, feature]
        value_mask = np.isnan(column) if np.isnan(value) else column == value
        assert (n, positives) == (
            value_mask.sum(),
            labels[: len(column)][value_mask].sum(),
        )


def test_fit_many_runs_per_level_jobs_only_when_data_exceeds_task_limit(
    spark, monkeypatch
):
    original_findings = TrainingBlocks.findings
    passes = []
    monkeypatch.setattr(
        TrainingBlocks,
        "findings",
        lambda *args: passes.append(1) or original_findings(*args),
    )
    train_df = create_training_df(spark, *make_classification_data(30_000, 12))
    configs = [
        BoostingParams(trees=2, max_depth=6, row_share=0.8),
        BoostingParams.leafwise(max_leaves=20, trees=2),
    ]
    single_task_models = boosting.fit_many(
        train_df, configs, [CATEGORICAL_FEATURE_INDEX]
    )[0]
    assert not passes
    with override_limits(spark, binnedBytes=100_000):
        distributed_models = boosting.fit_many(
            train_df, configs, [CATEGORICAL_FEATURE_INDEX]
        )[0]
    assert passes and [model.to_json() for model in single_task_models] == [
        model.to_json() for model in distributed_models
    ]


def test_fit_skips_per_level_jobs_when_data_fits_in_one_task(spark, monkeypatch):
    monkeypatch.delattr(TrainingBlocks, "findings")
    columns = (
        "int(id % 10 < 3) AS label",
        "xxhash64(id) AS draw",
        "array(double(id % 10)) AS features",
    )
    model = boosting.fit(
        spark.range(300_000).selectExpr(*columns), BoostingParams(trees=2)
    )
    assert (
        pairwise_auc(
            (np.arange(10) < 3).astype(int),
            predict_log_odds(model, np.arange(10.0)[:, None]),
        )
        == 1
    )


def test_resident_matrix_builds_same_histogram_with_fewer_bundles():
    rng = np.random.default_rng(13)
    cardinalities = [2] * 11 + [1, 40, 50, 300]
    num_rows = 300_000
    bins = Bins([FeatureBinning([], cardinality) for cardinality in cardinalities])
    codes = bins.encode(
        np.column_stack(
            [rng.integers(cardinality, size=num_rows) for cardinality in cardinalities]
        )
    )
    slots = rng.choice([-1, 0, 2], size=num_rows)
    gradients = log_loss_gradients(
        rng.normal(size=num_rows), rng.integers(2, size=num_rows)
    )
    baseline = BinnedMatrix(bins, codes)
    resident = ResidentBinnedMatrix(bins, codes)
    for rows_by_slot, row_slots in (
        ([np.flatnonzero(slots == slot) for slot in range(3)], slots),
        ([None], 0 * slots),
    ):
        actual = resident.histogram(rows_by_slot, gradients.astype(np.complex64))
        expected = baseline.histogram(row_slots, gradients)
        assert all(map(np.array_equal, actual, expected))
    assert len(resident.columns) < len(baseline.bundles)


def test_unbalanced_tree_does_not_materialise_row_indices_for_large_nodes():
    codes = np.random.default_rng(14).integers(100, size=(2, 10_000), dtype=np.uint8)
    chain_nodes = [
        node
        for step in range(30)
        for node in ((0, step, step, 2 * step + 1, 0), (0, 0, 0, 0, 0))
    ]
    tree = np.array([*chain_nodes, *[(0, 0, 0, 0, 0)] * 3], NODE_DTYPE)
    tree[1] = (1, 0, 49, 61, 0)
    node_rows = NodeRows(codes)
    assert node_rows.leaves(tree).tolist() == leaves_of(tree, codes).tolist()
    assert (
        0
        < sum(len(rows) for rows in node_rows.rows.values() if rows.dtype != bool)
        < 200
    )


@pytest.mark.parametrize("rows_per_task", [1000, 200], ids=["in a task", "by passes"])
def test_training_rows_are_computed_only_once(spark, models, rows_per_task):
    train_df = create_training_df(spark, *make_classification_data(400, 1))
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    with override_limits(spark, rowsPerTask=rows_per_task):
        (model,) = boosting.fit_many(
            train_df.mapInArrow(count_rows, train_df.schema),
            [FEWER_TREES_CONFIG],
            [CATEGORICAL_FEATURE_INDEX],
        )[0]
    assert (
        row_counter.value == 400
        and model.to_json() == models[FEWER_TREES_CONFIG].to_json()
    )
