"""Train gradient-boosted trees for multiple training sets and hyperparameter configurations at once.

MLlib's GBT implementation runs separate Spark jobs for every model, and supports neither a leaf limit nor
per-tree column sampling. As in MLlib, each tree here is fitted to the residuals of all previous trees,
but all models in a hyperparameter search share their passes over the data:

* Rows are binned once and stay distributed, regardless of how many training sets they belong to. In each
  pass, every task aggregates its gradients by node and bin for one tree level of every model.
  Only these histograms are shuffled, and one of each pair of siblings is derived by histogram subtraction.
* Configurations that differ only in the number of trees are trained once; smaller ensembles are prefixes of the largest.
* If every binned training set fits within the limits of a single task, no shuffle is needed between passes,
  so the models are distributed across tasks instead. Sums are exact, so both strategies produce identical trees.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadsmith.errors import InvalidDataError
from leadsmith.functions.batches import coalesce_batches
from leadsmith.functions.sql import aggregate, array_of, assign, literal_array
from leadsmith.models.blocks import TrainingBlocks, TrainingSetInfo, Trees
from leadsmith.models.chunks import iter_chunks, packed
from leadsmith.models.gradients import ResidentBinnedMatrix
from leadsmith.models.growth import BoostingParams, BoostingState, train_locally
from leadsmith.models.trees import (
    NODE_DTYPE,
    FeatureBinning,
    Bins,
    to_feature_matrix,
    predict_margins,
    take_unchecked,
    sigmoid,
)
from leadsmith.operators.ordering import running_totals
from leadsmith.runtime import limit, task_count

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Below this row count, the startup overhead of an extra task outweighs its share of the work in a pass.
_MIN_ROWS_PER_TASK = 25_000
# Binned rows are compact and read block by block, so a task can handle this multiple of the usual row count.
_BINNED_LOAD_FACTOR = 8
_OUTPUT_BATCH_ROWS = 10_000

_VALUE_COUNT_TYPES = {
    "training_set": "long",
    "feature": "long",
    "given": "double",
    "n": "long",
    "positives": "long",
}


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model, consisting of the base log-odds and an additive ensemble of trees."""

    settings: BoostingParams
    bins: Bins
    base: float
    trees: list[np.ndarray]

    def to_json(self) -> dict:
        trees = [tree.tolist() for tree in self.trees]
        return {
            "settings": asdict(self.settings),
            "axes": self.bins.axes,
            "base": self.base,
            "trees": trees,
        }

    @classmethod
    def from_json(cls, data: dict) -> BoostedTrees:
        trees = [np.array(list(map(tuple, tree)), NODE_DTYPE) for tree in data["trees"]]
        return cls(
            BoostingParams(**data["settings"]),
            Bins([FeatureBinning(*binning) for binning in data["axes"]]),
            data["base"],
            trees,
        )

    def probability(self, features: Column | None = None) -> Column:
        """Return the positive-class probability, using the ``features`` column by default."""
        return predict_probabilities({0: [self]}, F.lit(0), features)[0]

    def swapped_probabilities(
        self,
        features: Column,
        replacements: Column,
        feature_groups: Sequence[list[int]],
    ) -> Column:
        """Return a positive-class probability per group of feature indices, taking that group from ``replacements``."""
        bins, model = self.bins, (self.base, self.trees)

        def compute_margins(batch: pa.RecordBatch) -> np.ndarray:
            original_codes, replacement_codes = (
                bins.encode(to_feature_matrix(column)) for column in batch.columns
            )
            codes, margins = original_codes.copy(), []
            for indices in feature_groups:
                codes[indices] = replacement_codes[indices]
                margins.append(predict_margins([model], codes))
                codes[indices] = original_codes[indices]
            return np.concatenate(margins)

        return probabilities_from_margins(
            compute_margins, features=features, others=replacements
        )


def feature_array(expressions: Sequence[str]) -> str:
    """Build the SQL expression for the ``features`` column used in training and scoring."""
    return array_of(f"double({sql})" for sql in expressions)


def probabilities_from_margins(
    margin_fn: Callable[[pa.RecordBatch], np.ndarray], **inputs: Column
) -> Column:
    """Return an array of probabilities per row. ``margin_fn`` maps an input batch to log-odds (outputs x rows).

    Each tree node adds a few calls of overhead per batch, so small batches are coalesced first.
    """

    @F.arrow_udf("array<double>")
    def predict(rows: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in coalesce_batches(map(pa.RecordBatch.from_struct_array, rows)):
            probabilities = sigmoid(margin_fn(batch)).T
            for output_batch in np.split(
                probabilities, range(_OUTPUT_BATCH_ROWS, len(batch), _OUTPUT_BATCH_ROWS)
            ):
                offsets = np.arange(
                    0, output_batch.size + 1, output_batch.shape[1], np.int32
                )
                yield pa.ListArray.from_arrays(
                    offsets, output_batch.ravel().astype(float)
                )

    return predict(F.struct(*(column.alias(name) for name, column in inputs.items())))


def predict_probabilities(
    models: Mapping[int, Sequence[BoostedTrees]],
    training_set: Column,
    features: Column | None = None,
) -> Column:
    """Return an array per row with the positive-class probability from each model of the row's training set."""
    ensembles_by_set = {
        key: (set_models[0].bins, [(model.base, model.trees) for model in set_models])
        for key, set_models in models.items()
    }
    num_models = len(next(iter(models.values())))

    def compute_margins(batch: pa.RecordBatch) -> np.ndarray:
        keys = batch["key"].to_numpy()
        values = to_feature_matrix(batch["features"])
        margins = np.empty((num_models, len(batch)), np.float32)
        for key in np.unique(keys):
            (bins, ensembles), rows = ensembles_by_set[key], np.flatnonzero(keys == key)
            margins[:, rows] = predict_margins(
                ensembles,
                bins.encode(values if len(rows) == len(batch) else values[rows]),
            )
        return margins

    return probabilities_from_margins(
        compute_margins,
        key=training_set,
        features=F.col("features") if features is None else features,
    )


def _count_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the total and positive rows in each chunk by training set, feature and value."""
    for chunk in iter_chunks(batches):
        keys, (set_indices, rows), count_batches = (
            chunk.keys,
            np.nonzero(chunk.members),
            [],
        )
        group_ids = 2 * set_indices + take_unchecked(chunk.labels, rows)
        for feature, (dictionary, indices) in enumerate(
            zip(chunk.values, chunk.places)
        ):
            counts = np.bincount(
                group_ids * len(dictionary) + take_unchecked(indices, rows),
                minlength=2 * len(keys) * len(dictionary),
            )
            negatives, positives = counts.reshape(
                len(keys), 2, len(dictionary)
            ).swapaxes(0, 1)
            set_idx, value_idx = np.nonzero(n := negatives + positives)
            key_columns = (
                keys[set_idx].astype(np.int64),
                np.full(len(set_idx), feature),
                dictionary.take(value_idx),
            )
            count_batches.append(
                pa.record_batch(
                    [
                        *key_columns,
                        n[set_idx, value_idx],
                        positives[set_idx, value_idx],
                    ],
                    list(_VALUE_COUNT_TYPES),
                )
            )
        yield from pa.Table.from_batches(count_batches).combine_chunks().to_batches()


def _summarize_training_sets(
    rows: DataFrame, categorical: Sequence[int], max_bins: int
) -> dict[int, TrainingSetInfo]:
    """Compute the exact quantile bins, label log-odds and row count of each training set."""
    keys = ["training_set", "feature"]
    is_categorical = f"array_contains({literal_array([-1, *categorical])}, feature)"
    partial_counts_df = rows.mapInArrow(
        _count_values, ", ".join(map(" ".join, _VALUE_COUNT_TYPES.items()))
    )
    partial_counts_df = assign(
        partial_counts_df, {"value": f"IF({is_categorical}, NULL, given)"}
    )
    counts_df = aggregate(
        partial_counts_df,
        [*keys, "value"],
        "sum(n) AS n",
        "sum(positives) AS positives",
        "max(given) AS highest",
    )
    weights = {"filled": "IF(value IS NULL, 0, n)", "kinds": "int(value IS NOT NULL)"}
    is_bin_edge = f"""CASE
        WHEN filled_so_far = filled_total THEN false
        WHEN kinds_total <= {max_bins} THEN true
        ELSE filled_so_far * {max_bins} DIV filled_total > (filled_so_far - filled) * {max_bins} DIV filled_total
    END"""
    summary_df = aggregate(
        running_totals(counts_df, keys, "value", weights),
        keys,
        f"sort_array(collect_list(IF({is_bin_edge}, value, NULL))) AS edges",
        f"IF({is_categorical}, int(coalesce(max(highest), -1)) + 1, NULL) AS levels",
        "(sum(positives) + 0.5D) / (sum(n - positives) + 0.5D) AS odds",
        "sum(n) AS rows",
    )
    sets = {}
    for key, group in groupby(
        sorted(summary_df.collect(), key=lambda row: row[:2]),
        lambda row: row.training_set,
    ):
        features = list(group)
        bins = Bins(
            [FeatureBinning(feature.edges, feature.levels) for feature in features]
        )
        sets[key] = TrainingSetInfo(
            bins, float(np.float32(math.log(features[0].odds))), features[0].rows
        )
    return sets


def _train_data_parallel(
    rows: DataFrame,
    sets: Mapping[int, TrainingSetInfo],
    settings: Sequence[BoostingParams],
) -> Trees:
    states = {
        (key, params_idx): BoostingState(params, len(set_info.bins.axes))
        for key, set_info in sets.items()
        for params_idx, params in enumerate(settings)
    }
    trees = {model_key: state.trees for model_key, state in states.items()}
    spark = rows.sparkSession
    total_rows = sum(set_info.rows for set_info in sets.values())
    num_tasks = task_count(
        spark, total_rows, math.ceil(_MIN_ROWS_PER_TASK / len(settings))
    )
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = min(
        num_tasks, num_cores * math.ceil(num_tasks / num_cores / _BINNED_LOAD_FACTOR)
    )
    with TrainingBlocks(
        rows, sets, num_tasks, sampled=any(params.row_share < 1 for params in settings)
    ) as blocks:
        while requests := {
            model_key: state.request
            for model_key, state in states.items()
            if state.request
        }:
            for model_key, splits in blocks.findings(trees, requests).items():
                states[model_key].absorb(splits)
    return trees


def _train_task_parallel(
    rows: DataFrame,
    sets: Mapping[int, TrainingSetInfo],
    settings: Sequence[BoostingParams],
) -> Trees:
    keys, tasks_per_set = sorted(sets), len(settings)
    if all(set_info.rows <= _MIN_ROWS_PER_TASK for set_info in sets.values()):
        tasks_per_set = min(
            tasks_per_set,
            math.ceil(
                3 * rows.sparkSession.sparkContext.defaultParallelism / len(sets)
            ),
        )

    def bin_rows(batches):
        for chunk in iter_chunks(batches):
            for key, row_indices in zip(
                chunk.keys.tolist(), map(np.flatnonzero, chunk.members)
            ):
                arrays = chunk.codes(sets[key].bins), chunk.labels, chunk.draws
                payload = pickle.dumps(
                    [array.take(row_indices, axis=-1) for array in arrays]
                )
                yield pa.record_batch({"place": [keys.index(key)], "piece": [payload]})

    def train_partition(batches):
        table = pa.Table.from_batches(batches)
        set_idx, task_offset = divmod(table["task"][0].as_py(), tasks_per_set)
        bins, base_margin, _ = sets[keys[set_idx]]
        binned_chunks = (pickle.loads(payload.as_py()) for payload in table["piece"])
        codes, labels, draws = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*binned_chunks)
        )
        matrix = ResidentBinnedMatrix(bins, codes)
        for params_idx in range(task_offset, len(settings), tasks_per_set):
            trees = [
                tree.tobytes()
                for tree in train_locally(
                    settings[params_idx],
                    bins,
                    base_margin,
                    matrix,
                    codes,
                    labels,
                    draws,
                )
            ]
            yield pa.record_batch(
                {"key": [keys[set_idx]], "position": [params_idx], "trees": [trees]}
            )

    binned_df = rows.mapInArrow(bin_rows, "place long, piece binary")
    replicated_df = assign(
        binned_df,
        {
            "task": f"explode(sequence(int(place * {tasks_per_set}), int(place * {tasks_per_set} + {tasks_per_set - 1})))"
        },
    )
    replicated_df = replicated_df.repartitionById(len(keys) * tasks_per_set, "task")
    trees_df = replicated_df.mapInArrow(
        train_partition, "key long, position long, trees array<binary>"
    )
    return {
        (key, params_idx): [np.frombuffer(tree, NODE_DTYPE) for tree in trees]
        for key, params_idx, trees in trees_df.collect()
    }


def _fits_in_single_task(spark: SparkSession, set_info: TrainingSetInfo) -> bool:
    """Check whether a training set is small enough for one core to aggregate faster than Spark can schedule a pass."""
    size_bytes = set_info.rows * len(set_info.bins.axes) * set_info.bins.dtype.itemsize
    return set_info.rows <= limit(spark, "rowsPerTask") and size_bytes <= limit(
        spark, "binnedBytes"
    )


def fit_many(
    rows: DataFrame, settings: Sequence[BoostingParams], categorical: Sequence[int] = ()
) -> dict[int, list[BoostedTrees]]:
    """Fit every configuration on every training set, and return each set's models in the order of ``settings``.

    ``rows`` must have the columns ``training_sets`` (the sets a row belongs to), ``label``, ``draw`` (a random
    64-bit value) and ``features``. Features at the ``categorical`` indices are zero-based category codes,
    which are split as if one-hot encoded. The input is scanned only once.
    """
    if len({params.max_bins for params in settings}) != 1:
        raise ValueError(
            "Settings that are fitted together must have the same max_bins."
        )
    rows = packed(rows)
    sets = _summarize_training_sets(rows, categorical, settings[0].max_bins)
    if not sets:
        raise InvalidDataError("The training table is empty.")
    max_trees: dict[BoostingParams, int] = {}
    for params in settings:
        base_params = replace(params, trees=0)
        max_trees[base_params] = max(params.trees, max_trees.get(base_params, 0))

    use_task_parallel = all(
        _fits_in_single_task(rows.sparkSession, set_info) for set_info in sets.values()
    )
    train_fn = _train_task_parallel if use_task_parallel else _train_data_parallel
    trees = train_fn(
        rows,
        sets,
        [
            replace(base_params, trees=num_trees)
            for base_params, num_trees in max_trees.items()
        ],
    )
    params_indices = [
        list(max_trees).index(replace(params, trees=0)) for params in settings
    ]
    return {
        key: [
            BoostedTrees(
                params, set_info.bins, set_info.base, trees[key, i][: params.trees]
            )
            for i, params in zip(params_indices, settings)
        ]
        for key, set_info in sets.items()
    }


def fit(
    rows: DataFrame, settings: BoostingParams, categorical: Sequence[int] = ()
) -> BoostedTrees:
    """Fit a single model on a DataFrame with ``label``, ``draw`` and ``features`` columns."""
    return fit_many(
        assign(rows, {"training_sets": "array(0)"}), [settings], categorical
    )[0][0]
