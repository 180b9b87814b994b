"""Distributed blocks of binned training data for gradient boosting, and the histogram passes over them."""

from __future__ import annotations

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

from leadsmith.models.bundles import FeatureBundle, UnbundledView, bundle_features
from leadsmith.models.chunks import iter_chunks
from leadsmith.models.gradients import (
    EMPTY_HISTOGRAM,
    BinnedMatrix,
    Histogram,
    HistogramRequest,
    SplitFinder,
    add_histograms,
    find_splits,
    log_loss_gradients,
    assign_leaf_slots,
)
from leadsmith.models.trees import Bins, add_tree_margins, take_unchecked
from leadsmith.runtime import checkpoint, limit

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A model is identified by its training set key and the index of its hyperparameter configuration.
ModelKey = tuple[int, int]
Trees = Mapping[ModelKey, list[np.ndarray]]

_BYTES_PER_CELL = 24
# Large enough for per-row work to dominate per-bin overhead, and small enough to fit in the CPU cache.
_BLOCK_ROWS = 125_000
# Rows are repartitioned in pieces; each task needs several to balance the load.
_PIECES_PER_TASK = 16


class TrainingSetInfo(NamedTuple):
    """A training set's feature bins, base margin (initial log-odds) and row count."""

    bins: Bins
    base: float
    rows: int


def _bin_rows(
    shared: Bins, keys: list[int], step: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield pieces of at most ``step`` binned rows, grouped by the first training set each row belongs to."""
    for chunk in iter_chunks(batches):
        set_masks = np.zeros((len(keys), len(chunk.labels)), bool)
        set_masks[np.searchsorted(keys, chunk.keys)] = chunk.members
        arrays = chunk.codes(shared), chunk.labels, chunk.draws, set_masks
        first_sets = set_masks.argmax(axis=0)
        for first_set in np.unique(first_sets):
            rows = np.flatnonzero(first_sets == first_set)
            for piece_rows in np.split(rows, range(step, len(rows), step)):
                piece = pickle.dumps(
                    [array.take(piece_rows, axis=-1) for array in arrays]
                )
                yield pa.record_batch({"first": [first_set], "piece": [piece]})


def _pack_blocks(
    keys: list[int], sampled: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate pieces into blocks. Disjoint training sets share no block, and random draws are kept only for sampling."""

    def build_block(pieces: list) -> pa.RecordBatch:
        codes, labels, draws, set_masks = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*pieces)
        )
        set_masks = {
            key: np.packbits(mask) for key, mask in zip(keys, set_masks) if mask.any()
        }
        return pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (
                            bundle_features(codes),
                            labels,
                            draws if sampled else None,
                            set_masks,
                        )
                    )
                ]
            }
        )

    pending = {}
    for batch in batches:
        for first_set, piece in zip(batch["first"].to_pylist(), batch["piece"]):
            pending.setdefault(first_set, []).append(pickle.loads(piece.as_py()))
            if (
                sum(len(labels) for _, labels, _, _ in pending[first_set])
                >= _BLOCK_ROWS
            ):
                yield build_block(pending.pop(first_set))
    yield from map(build_block, pending.values())


def _deserialize_block(row: Row) -> tuple[tuple, dict]:
    return pickle.loads(row.block), {}


def _recode_bundles(
    bins: Bins, shared: Bins, bundles: list[FeatureBundle]
) -> list[FeatureBundle]:
    return [
        (features, bins.recode(shared, features, patterns), pattern_ids)
        for features, patterns, pattern_ids in bundles
    ]


def _update_margins(
    sets: Mapping[int, TrainingSetInfo], shared: Bins, newer: Trees, stored: tuple
) -> tuple[tuple, dict]:
    (block, margins), updated_margins, unpack_cache = stored, {}, {}
    bundles, labels, _, set_masks = block
    for key in set_masks:
        codes = UnbundledView(
            _recode_bundles(sets[key].bins, shared, bundles), unpack_cache
        )
        base_margins = np.full(len(labels), sets[key].base, np.float32)
        updated_margins |= {
            m: add_tree_margins(margins.get(m, base_margins), trees, codes)
            for m, trees in newer.items()
            if m[0] == key
        }
    return block, updated_margins


def _compute_histograms(
    sets: Mapping[int, TrainingSetInfo],
    shared: Bins,
    newer: Trees,
    requests: Mapping[ModelKey, HistogramRequest],
    stored: tuple,
) -> dict[ModelKey, Histogram]:
    """Compute one block's partial histograms for a pass. Gradients are computed only for the rows a request needs."""
    (bundles, labels, draws, set_masks), margins = stored
    histograms = dict.fromkeys(requests, EMPTY_HISTOGRAM)
    unpack_cache = {}
    for key, packed_mask in set_masks.items():
        matrix = BinnedMatrix(
            sets[key].bins, _recode_bundles(sets[key].bins, shared, bundles)
        )
        codes = UnbundledView(matrix.bundles, unpack_cache)
        in_set = np.unpackbits(packed_mask, count=len(labels)).view(bool)
        for model in (model for model in requests if model[0] == key):
            slots = assign_leaf_slots(requests[model], codes, draws)
            margin = add_tree_margins(margins[model], newer[model], codes)
            if (is_active := (slots >= 0) & in_set).all():
                histograms[model] = matrix.histogram_of(
                    None, slots, log_loss_gradients(margin, labels)
                )
            else:
                rows = np.flatnonzero(is_active)
                gradients = log_loss_gradients(
                    take_unchecked(margin, rows), take_unchecked(labels, rows)
                )
                histograms[model] = matrix.histogram_of(
                    rows, take_unchecked(slots, rows), gradients
                )
    return histograms


def _merge_histograms_by_model(some: dict, others: dict) -> dict:
    return {model: add_histograms(some[model], others[model]) for model in some}


class TrainingBlocks:
    """Binned rows and their training set membership, checkpointed once and never shuffled again.

    Each model's margins (log-odds) are cached with the blocks. They can be recomputed from the
    checkpoint and the completed trees, so losing an executor only requires recomputing its blocks.
    """

    # Trees added since the last cache refresh are reapplied on every pass, so refresh often.
    PASSES_PER_CACHING = 12
    # Each cached RDD derives from the previous one. Rebuilding from the checkpoint keeps the lineage short.
    CACHINGS_PER_LINEAGE = 9

    def __init__(
        self,
        rows: DataFrame,
        sets: Mapping[int, TrainingSetInfo],
        n_tasks: int,
        sampled: bool = True,
    ):
        self.sets = sets
        self.shared = Bins.refining(info.bins for info in sets.values())
        self.tasks = n_tasks
        self.fetch_bytes = limit(rows.sparkSession, "fetchBytes")
        rows_per_piece = math.ceil(
            max(info.rows for info in sets.values()) / n_tasks / _PIECES_PER_TASK
        )
        pieces_df = rows.mapInArrow(
            partial(_bin_rows, self.shared, sorted(sets), rows_per_piece),
            "first long, piece binary",
        )
        blocks_df = pieces_df.repartition(n_tasks).mapInArrow(
            partial(_pack_blocks, sorted(sets), sampled), "block binary"
        )
        self.binned = checkpoint(blocks_df).rdd.map(_deserialize_block)
        self.cached = self.binned
        self.cached_trees = {}
        self.passes = 0
        self.searches: dict[ModelKey, SplitFinder] = {}

    def __enter__(self) -> TrainingBlocks:
        return self

    def __exit__(self, *_) -> None:
        self.cached.unpersist()

    def findings(
        self, trees: Trees, requests: Mapping[ModelKey, HistogramRequest]
    ) -> dict[ModelKey, np.ndarray]:
        """Run one pass using the completed ``trees`` and return the best split for each pending node.

        Spark aggregates the blocks' histograms by model. Histograms known to be small are collected
        and cached on the driver, so the next pass can skip the rows of each split's larger child.
        Otherwise, split finding runs on the executors that aggregate them.
        """
        previous_rdd = self.cached
        if self.passes % self.PASSES_PER_CACHING == 0:
            self._cache({model: trees[model] for model in requests})
        self.passes += 1
        try:
            return self._search(
                {model: trees[model][self.cached_trees[model] :] for model in requests},
                requests,
            )
        finally:
            if previous_rdd is not self.cached:
                previous_rdd.unpersist()

    def _cache(self, trees: Trees) -> None:
        reset_lineage = (
            self.passes % (self.PASSES_PER_CACHING * self.CACHINGS_PER_LINEAGE) == 0
        )
        new_trees = {
            model: model_trees[0 if reset_lineage else self.cached_trees[model] :]
            for model, model_trees in trees.items()
        }
        updated_rdd = (self.binned if reset_lineage else self.cached).map(
            partial(_update_margins, self.sets, self.shared, new_trees)
        )
        self.cached = updated_rdd.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        self.cached_trees = {
            model: len(model_trees) for model, model_trees in trees.items()
        }

    def _search(
        self, newer: Trees, requests: Mapping[ModelKey, HistogramRequest]
    ) -> dict[ModelKey, np.ndarray]:
        sets = self.sets
        compute_histograms = partial(_compute_histograms, self.sets, self.shared, newer)
        histogram_bytes = _BYTES_PER_CELL * sum(
            len(request.waiting) * sets[key].bins.size
            for (key, _), request in requests.items()
        )
        if histogram_bytes <= self.fetch_bytes:
            self.searches = {
                model: self.searches.get(model) or SplitFinder(sets[model[0]].bins)
                for model in requests
            }
            narrowed_requests = {
                model: self.searches[model].narrow(request)
                for model, request in requests.items()
            }
            depth = 1 if histogram_bytes * self.tasks <= self.fetch_bytes else 2
            merged_histograms = self.cached.map(
                partial(compute_histograms, narrowed_requests)
            ).treeReduce(_merge_histograms_by_model, depth)
            return {
                model: self.searches[model].findings(histogram)
                for model, histogram in merged_histograms.items()
            }

        def find_model_splits(
            model_histogram: tuple[ModelKey, Histogram],
        ) -> tuple[ModelKey, np.ndarray]:
            model, histogram = model_histogram
            return model, find_splits(sets[model[0]].bins, requests[model], histogram)

        self.searches = {}
        histograms_rdd = self.cached.map(partial(compute_histograms, requests)).flatMap(
            dict.items
        )
        return (
            histograms_rdd.reduceByKey(add_histograms, min(self.tasks, len(requests)))
            .map(find_model_splits)
            .collectAsMap()
        )
