"""Vectorised feature binning and boosted tree traversal for batches of rows.

A tree is an array of nodes with the root first. A row goes to the child at index ``left`` if its
bin for ``feature`` is between ``low`` and ``high`` inclusive, and to ``left + 1`` otherwise. In a
leaf, ``left`` is 0 and ``value`` is the leaf's contribution to the log-odds.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Sequence
from operator import is_
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Serialise these functions with each task so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NODE_DTYPE = np.dtype(
    [
        ("feature", "<i4"),
        ("low", "<i4"),
        ("high", "<i4"),
        ("left", "<i4"),
        ("value", "<f4"),
    ]
)

# Rows per batch, small enough to stay in the CPU cache while being read column by column.
_BATCH_SIZE = 8_192


class FeatureBinning(NamedTuple):
    """Binning for one feature: by upper ``edges`` if numeric, or one bin for each of its ``levels`` if categorical.

    Bin 0 is reserved for missing values and levels not seen in training.
    """

    edges: list[float]
    levels: int | None = None

    @property
    def size(self) -> int:
        return len(self.edges) + 2 if self.levels is None else self.levels + 1

    def encode(self, values: np.ndarray) -> np.ndarray:
        if self.levels is None:
            return np.where(
                np.isnan(values), 0, np.searchsorted(self.edges, values) + 1
            )
        return np.where((values >= 0) & (values < self.levels), values + 1, 0)


class Bins:
    """Binning for all features. ``starts`` holds each feature's offset in a flattened histogram."""

    def __init__(self, axes: Sequence[FeatureBinning]):
        self.axes = list(axes)
        sizes = np.array([binning.size for binning in axes])
        self.starts = sizes.cumsum() - sizes
        self.size = int(sizes.sum())
        self.dtype = np.min_scalar_type(sizes.max())
        self.categorical = np.array([binning.levels is not None for binning in axes])

    @classmethod
    def refining(cls, bin_sets: Iterable[Bins]) -> Bins:
        """Build bins from the union of all edges in ``bin_sets``, so they can share one binned copy of the rows."""

        def merge_binnings(*axes: FeatureBinning) -> FeatureBinning:
            num_levels = (
                None
                if axes[0].levels is None
                else max(binning.levels for binning in axes)
            )
            return FeatureBinning(
                sorted({edge for binning in axes for edge in binning.edges}), num_levels
            )

        return cls(list(map(merge_binnings, *(bins.axes for bins in bin_sets))))

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Convert a (rows, features) matrix, with NaN for missing values, to (features, rows) bin codes."""
        codes = np.empty(values.shape[::-1], self.dtype)
        for start in range(0, len(values), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            for binning, column, feature_codes in zip(
                self.axes, values[batch].T.copy(), codes
            ):
                feature_codes[batch] = binning.encode(column)
        return codes

    def recode(
        self, source_bins: Bins, features: Sequence[int], codes: np.ndarray
    ) -> np.ndarray:
        """Map the codes of ``features`` from the finer ``source_bins`` (see `refining`) to these bins."""
        recoded = np.empty(codes.shape, self.dtype)
        for i, feature in enumerate(features):
            target = self.axes[feature]
            source = source_bins.axes[feature]
            same_edges = target.edges == source.edges
            recoded[i] = (
                codes[i]
                if same_edges
                else target.encode(np.array([np.nan, *source.edges, np.inf]))[codes[i]]
            )
        return recoded


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the elements at the indices ``places``, which must be valid. Skipping bounds checks halves the run time."""
    return values.take(places, axis=0, mode="clip")


def goes_right(codes: np.ndarray, feature: int, low: int, high: int) -> np.ndarray:
    if low == 0:
        return codes[feature] > high
    # Bin codes are unsigned, so those below ``low`` wrap around and also exceed ``high - low``.
    return codes[feature] - low > high - low


def leaves_of(tree: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Return the index of the leaf node that each row reaches."""
    row_nodes = np.zeros(codes.shape[1], np.min_scalar_type(len(tree)))
    for node, (feature, low, high, left, _) in enumerate(tree.tolist()):
        if left:
            child_offsets = goes_right(codes, feature, low, high).view(
                np.uint8
            ) + row_nodes.dtype.type(left - node)
            row_nodes += (row_nodes == node).view(np.uint8) * child_offsets
    return row_nodes


def add_tree_margins(
    margin: np.ndarray | np.float32, trees: Iterable[np.ndarray], codes: np.ndarray
) -> np.ndarray:
    """Return each row's log-odds after adding the leaf values of ``trees`` to ``margin``."""
    for tree in trees:
        margin = margin + take_unchecked(tree["value"], leaves_of(tree, codes))
    return margin


def predict_margins(
    models: Sequence[tuple[float, list[np.ndarray]]], codes: np.ndarray
) -> np.ndarray:
    """Return a (models, rows) matrix of log-odds, given each model's base margin and trees.

    A model that extends an earlier one reuses its margins and evaluates only the additional trees.
    """
    margins = np.empty((len(models), codes.shape[1]), np.float32)
    for index, (base_margin, trees) in enumerate(models):
        margin, num_reused = np.float32(base_margin), 0
        for prev_margin, (prev_base_margin, prev_trees) in zip(margins, models[:index]):
            if (
                prev_base_margin == base_margin
                and num_reused < len(prev_trees) <= len(trees)
                and all(map(is_, prev_trees, trees))
            ):
                margin, num_reused = prev_margin, len(prev_trees)
        margins[index] = add_tree_margins(margin, trees[num_reused:], codes)
    return margins


def sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -60, 60)))


def to_feature_matrix(features) -> np.ndarray:
    """Convert an Arrow array of equal-length lists to a (rows, features) matrix, with NaN for nulls."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
