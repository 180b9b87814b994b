"""Boosting hyperparameters, and tree growth from the splits found in each pass."""

from __future__ import annotations

import heapq
import math
import sys
from dataclasses import dataclass

import numpy as np
from pyspark import cloudpickle

from leadsmith.models.gradients import (
    CACHED_ROWS,
    L2_PENALTY,
    MIN_LEAF_WEIGHT,
    HistogramRequest,
    ResidentBinnedMatrix,
    SplitFinder,
    subsample_mask,
    log_loss_gradients,
    node_path_ids,
)
from leadsmith.models.trees import NODE_DTYPE, Bins, goes_right, take_unchecked
from leadsmith.operators.sampling import SEED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# If a node holds more than this fraction of the rows, evaluating its split on all rows is faster than gathering its own.
_LARGE_NODE_FRACTION = 1 / 8


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for one model. Numeric features are discretized into at most ``max_bins`` quantile bins."""

    trees: int = 100
    max_depth: int | None = 3
    learning_rate: float = 0.1
    max_leaves: int | None = None
    row_share: float = 1.0
    column_share: float = 1.0
    max_bins: int = 255
    seed: int = SEED

    @classmethod
    def leafwise(cls, max_leaves: int = 31, **settings) -> BoostingParams:
        """Create parameters for leaf-wise (best-first) growth with no depth limit."""
        return cls(max_depth=None, max_leaves=max_leaves, **settings)


@dataclass
class _Node:
    """A candidate node for the current tree. ``gain`` is None until a pass has evaluated its splits."""

    depth: int
    sums: complex = 0j
    gain: float | None = None
    question: tuple[int, int, int] = (0, 0, 0)
    children: tuple[_Node, ...] = ()


class BoostingState:
    """The training state of one model. ``request`` is its next histogram request, or None once training is complete."""

    def __init__(self, settings: BoostingParams, features: int):
        self.settings, self.trees = settings, []
        row_rng, column_rng = (
            np.random.default_rng([settings.seed, stream]) for stream in range(2)
        )
        self._lotteries = (row_rng.integers(2**32, size=settings.trees) | 1).astype(
            np.uint32
        )
        features_per_tree = max(1, round(settings.column_share * features))
        self._visible = (
            column_rng.random((settings.trees, features)).argsort(axis=1)
            < features_per_tree
        )
        self._root = _Node(depth=0)
        self._advance()

    def absorb(self, splits: np.ndarray) -> None:
        for node, (total, gain, *condition, left) in zip(
            self._waiting, splits.tolist()
        ):
            node.sums, node.gain, node.question = total, gain, tuple(condition)
            node.children = tuple(
                self._child(node.depth + 1, sums) for sums in (left, total - left)
            )
        self._advance()

    def _child(self, depth: int, sums: complex) -> _Node:
        is_terminal = (
            depth == self.settings.max_depth or sums.imag < 2 * MIN_LEAF_WEIGHT
        )
        return _Node(depth, sums, 0.0 if is_terminal else None)

    def _best_first(self) -> tuple[list[_Node], dict[int, int], list[int]]:
        """Grow the tree best-first from the known splits. Return the nodes, left-child indices and pending node indices.

        A pending node has not been evaluated and could change every later choice. The tree is final once none remain.
        """
        nodes = [self._root]
        left_children = {}
        pending = []
        candidates = []
        new_indices = [0]
        while len(left_children) + 1 < (self.settings.max_leaves or math.inf):
            for node_idx in new_indices:
                if nodes[node_idx].gain is None:
                    pending.append(node_idx)
                elif nodes[node_idx].gain > 0:
                    heapq.heappush(candidates, (-nodes[node_idx].gain, node_idx))
            if not candidates:
                break
            _, best_idx = heapq.heappop(candidates)
            left_children[best_idx], new_indices = len(nodes), [
                len(nodes),
                len(nodes) + 1,
            ]
            nodes += nodes[best_idx].children
        return nodes, left_children, pending

    def _advance(self) -> None:
        if (tree_idx := len(self.trees)) == self.settings.trees:
            self.request = None
            return
        nodes, left_children, pending = self._best_first()
        leaf_values = (
            -self.settings.learning_rate
            * node.sums.real
            / (node.sums.imag + L2_PENALTY)
            for node in nodes
        )
        records = [
            (
                (*nodes[i].question, left_children[i], 0)
                if i in left_children
                else (0, 0, 0, 0, value)
            )
            for i, value in enumerate(leaf_values)
        ]
        tree, self._waiting = np.array(records, NODE_DTYPE), [
            nodes[node_idx] for node_idx in pending
        ]
        sampling_args = (
            self._visible[tree_idx],
            self._lotteries[tree_idx],
            self.settings.row_share,
        )
        self.request = HistogramRequest(
            tree, pending, [node.sums.imag for node in nodes], *sampling_args
        )
        if not pending:
            self.trees.append(tree)
            self._root = _Node(depth=0)
            self._advance()


class NodeRows:
    """Tracks the rows in each node of a growing tree, as a boolean mask for large nodes and an index array for small ones.

    Each node is partitioned only once, and a small node scans only its own rows.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.rows = {1: np.ones(codes.shape[1], bool)}
        self.few = _LARGE_NODE_FRACTION * codes.shape[1]

    def of(self, tree: np.ndarray, nodes: list[int]) -> list[np.ndarray]:
        """Return the row indices for each of the given nodes."""
        paths = node_path_ids(tree)
        rows_by_node = self._held(tree, nodes)
        row_indices = [
            np.flatnonzero(rows) if rows.dtype == bool else rows
            for rows in rows_by_node
        ]
        self.rows |= {
            paths[node]: rows
            for node, rows in zip(nodes, row_indices)
            if len(rows) <= self.few
        }
        return row_indices

    def leaves(self, tree: np.ndarray) -> np.ndarray:
        """Return the index of each row's leaf node."""
        leaf_by_row = np.zeros(self.codes.shape[1], np.min_scalar_type(len(tree)))
        leaves = np.flatnonzero(tree["left"] == 0).astype(leaf_by_row.dtype)
        for leaf, rows in zip(leaves, self._held(tree, leaves.tolist())):
            if rows.dtype == bool:
                leaf_by_row += rows.view(np.uint8) * leaf
            else:
                leaf_by_row[rows] = leaf
        return leaf_by_row

    def _held(self, tree: np.ndarray, nodes: list[int]) -> list[np.ndarray]:
        paths = node_path_ids(tree)
        nodes_by_path = dict(zip(paths, tree.tolist()))
        return [self._at(paths[node], nodes_by_path) for node in nodes]

    def _at(self, path: int, nodes_by_path: dict[int, tuple]) -> np.ndarray:
        if path not in self.rows:
            parent = path // 2
            child_rows = self._halves(
                self._at(parent, nodes_by_path), *nodes_by_path[parent][:3]
            )
            self.rows[2 * parent], self.rows[2 * parent + 1] = child_rows
        return self.rows[path]

    def _halves(
        self, rows: np.ndarray, feature: int, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        if rows.dtype == bool:
            if np.count_nonzero(rows) > self.few:
                right_mask = goes_right(self.codes, feature, low, high) & rows
                return rows ^ right_mask, right_mask
            rows = np.flatnonzero(rows)
        right_mask = goes_right(
            take_unchecked(self.codes[feature], rows)[None], 0, low, high
        )
        return take_unchecked(rows, np.flatnonzero(~right_mask)), take_unchecked(
            rows, np.flatnonzero(right_mask)
        )


def train_locally(
    settings: BoostingParams,
    bins: Bins,
    base_margin: float,
    matrix: ResidentBinnedMatrix,
    codes: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
) -> list[np.ndarray]:
    """Train all trees of one model on rows held in a single task's memory."""
    state = BoostingState(settings, len(codes))
    split_finder = SplitFinder(bins)
    margin = np.full(len(labels), base_margin, np.float32)
    batches = [
        slice(start, start + CACHED_ROWS)
        for start in range(0, len(labels), CACHED_ROWS)
    ]
    # Single precision is exact for individual quantized gradients, but not for their sums.
    gradients = np.empty(len(labels), np.complex64)
    while state.request:
        tree_idx = len(state.trees)
        node_rows = NodeRows(codes)
        for batch in batches:
            sample_mask = (
                subsample_mask(state.request, draws[batch])
                if settings.row_share < 1
                else None
            )
            log_loss_gradients(
                margin[batch], labels[batch], sample_mask, gradients[batch]
            )
        while len(state.trees) == tree_idx:
            request = split_finder.narrow(state.request)
            rows_by_node = (
                [None]
                if request.waiting == [0]
                else node_rows.of(request.sprout, request.waiting)
            )
            state.absorb(
                split_finder.findings(matrix.histogram(rows_by_node, gradients))
            )
        leaf_values = state.trees[tree_idx]["value"]
        leaf_by_row = node_rows.leaves(state.trees[tree_idx])
        for batch in batches:
            margin[batch] += take_unchecked(leaf_values, leaf_by_row[batch])
    return state.trees
