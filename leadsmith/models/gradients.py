"""Executor-side steps of a boosting pass: build gradient histograms by node and bin, and find each node's best split.

A gradient and its hessian are summed as the real and imaginary parts of one complex number. Split gain
uses the second-order approximation of Chen and Guestrin (2016).
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

from leadsmith.models.bundles import FeatureBundle, bundle_features
from leadsmith.models.trees import Bins, leaves_of, take_unchecked, sigmoid

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The L2 regularization on leaf values, and the minimum hessian sum required on each side of a split.
L2_PENALTY = 1.0
MIN_LEAF_WEIGHT = 1.0

# Split search result for a node: its total sums, its best split and gain (0 if none), and the left child's sums.
SPLIT_DTYPE = np.dtype(
    [
        ("total", complex),
        ("gain", float),
        ("feature", int),
        ("low", int),
        ("high", int),
        ("left", complex),
    ]
)

# A sparse histogram: the sorted IDs of the non-empty cells (by pending node, then bin) and their sums.
Histogram = tuple[np.ndarray, np.ndarray]
EMPTY_HISTOGRAM = np.zeros(0, int), np.zeros(0, complex)

# Gradients are quantized to multiples of this step, so their sums are exact regardless of row order.
_GRADIENT_STEP = 2.0**-20
# Limits that keep a batch of rows and the per-pattern sums of bundles in the CPU cache.
CACHED_ROWS = 16_384
_CACHED_PATTERNS = 8_192


class HistogramRequest(NamedTuple):
    """A model's request for histograms of the pending leaves (``waiting``) of its partial tree (``sprout``).

    ``weights`` holds each node's hessian sum. ``visible`` is a mask of the features that the tree may
    split on, and ``lottery`` is the hash multiplier used for row subsampling.
    """

    sprout: np.ndarray
    waiting: list[int]
    weights: list[float]
    visible: np.ndarray
    lottery: np.uint32
    row_share: float


def log_loss_gradients(
    margin: np.ndarray,
    labels: np.ndarray,
    sample_mask: np.ndarray | None = None,
    out: np.ndarray | None = None,
) -> np.ndarray:
    """Compute each row's quantized gradient and hessian, or 0 for rows excluded by ``sample_mask``."""
    probabilities = sigmoid(margin)
    gradients = np.empty(len(labels), complex) if out is None else out
    step = (
        _GRADIENT_STEP
        if sample_mask is None
        else sample_mask * np.float32(_GRADIENT_STEP)
    )
    gradients.real = np.rint((probabilities - labels) / _GRADIENT_STEP) * step
    gradients.imag = (
        np.rint(probabilities * (1 - probabilities) / _GRADIENT_STEP) * step
    )
    return gradients


def subsample_mask(request: HistogramRequest, draws: np.ndarray) -> np.ndarray:
    """Return a mask of the rows sampled for the request's tree."""
    return draws * request.lottery < int(request.row_share * 2**32)


def assign_leaf_slots(
    request: HistogramRequest, codes: np.ndarray, draws: np.ndarray
) -> np.ndarray:
    """Return each row's index into the pending leaves, or -1 if the row is not sampled or its leaf is not pending."""
    leaves = leaves_of(request.sprout, codes)
    slots = np.full(len(leaves), -1, np.min_scalar_type(-1 - len(request.waiting)))
    for position, node in enumerate(request.waiting, 1):
        slots += (leaves == node).view(np.int8) * slots.dtype.type(position)
    if request.row_share < 1:
        slots[~subsample_mask(request, draws)] = -1
    return slots


class BinnedMatrix:
    """The binned features of one block, built from bin codes (features x rows) or existing bundles."""

    def __init__(self, bins: Bins, codes: np.ndarray | list[FeatureBundle]):
        self.size = bins.size
        self.bundles = (
            bundle_features(codes) if isinstance(codes, np.ndarray) else codes
        )
        self.columns = [
            patterns + bins.starts[features, None]
            for features, patterns, _ in self.bundles
        ]
        # A categorical feature may have far more levels than a block has rows.
        if bins.size > sum(columns.size for columns in self.columns):
            self.bins = np.unique(np.concatenate(self.columns, axis=None))
            self.columns = [
                np.searchsorted(self.bins, columns) for columns in self.columns
            ]
        else:
            self.bins = np.arange(bins.size)

    def histogram(self, slots: np.ndarray, gradients: np.ndarray) -> Histogram:
        """Build a histogram over all rows that are assigned to a slot."""
        rows = np.flatnonzero(slots >= 0)
        return self.histogram_of(rows, slots.take(rows), gradients.take(rows))

    def _by_pattern(
        self,
        rows: np.ndarray | None,
        slots: np.ndarray,
        gradients: np.ndarray,
        num_slots: int,
        stride: int,
    ) -> np.ndarray:
        """Sum gradients by bundle, slot and pattern, reusing each batch for all bundles while it is in the CPU cache."""
        sums = np.zeros((len(self.bundles), num_slots * stride), complex)
        for start in range(0, len(gradients), CACHED_ROWS):
            batch = slice(start, start + CACHED_ROWS)
            offsets = (
                slots[batch].astype(np.min_scalar_type(num_slots * stride)) * stride
            )
            for bundle_sums, (_, _, pattern_ids) in zip(sums, self.bundles):
                batch_patterns = (
                    pattern_ids[batch]
                    if rows is None
                    else take_unchecked(pattern_ids, rows[batch])
                )
                np.add.at(
                    bundle_sums,
                    (
                        batch_patterns + offsets if num_slots > 1 else batch_patterns
                    ).astype(np.intp),
                    gradients[batch],
                )
        return sums

    def histogram_of(
        self, rows: np.ndarray | None, slots: np.ndarray, gradients: np.ndarray
    ) -> Histogram:
        """Build a histogram over ``rows`` (None for all). ``slots`` and ``gradients`` must cover only those rows."""
        if not len(gradients):
            return EMPTY_HISTOGRAM
        num_slots = int(slots.max()) + 1
        num_bins = len(self.bins)
        dense_histogram = np.zeros(num_slots * num_bins, complex)
        stride = max(columns.shape[1] for columns in self.columns)
        for sums, columns in zip(
            self._by_pattern(rows, slots, gradients, num_slots, stride), self.columns
        ):
            nonzero = np.flatnonzero(sums != 0)
            nodes, pattern_ids = np.divmod(nonzero, stride)
            cell_ids = columns.take(pattern_ids, axis=1) + nodes * num_bins
            np.add.at(
                dense_histogram,
                cell_ids.T.ravel(),
                sums.take(nonzero).repeat(len(columns)),
            )
        nonzero = np.flatnonzero(dense_histogram != 0)
        nodes, columns = np.divmod(nonzero, num_bins)
        return nodes * self.size + self.bins[columns], dense_histogram.take(nonzero)


class ResidentBinnedMatrix:
    """Binned features that one task holds in memory for a whole fit, laid out for fast aggregation of row subsets.

    Pattern IDs are stored in row-major order, so each row is a single contiguous read. Each feature's most
    common bin is derived by subtracting its other bins from the total instead of being summed directly.
    """

    def __init__(self, bins: Bins, codes: np.ndarray):
        feature_groups, patterns, pattern_ids = zip(
            *bundle_features(codes, _CACHED_PATTERNS)
        )
        self.size = bins.size
        self.bounds = np.cumsum(
            [0, *(bundle_patterns.shape[1] for bundle_patterns in patterns)]
        )
        self.columns = pattern_ids
        self.rows = np.zeros(
            (codes.shape[1], 1 << (len(pattern_ids) - 1).bit_length()),
            np.result_type(*pattern_ids),
        )
        self.rows[:, : len(pattern_ids)] = np.column_stack(pattern_ids)

        bin_ids = []
        source_indices = []
        most_common_bins = []
        for start, features, bundle_patterns in zip(
            self.bounds, feature_groups, patterns
        ):
            for feature, feature_bins in zip(features, bundle_patterns):
                most_common_bin = np.bincount(feature_bins).argmax()
                other_patterns = np.flatnonzero(feature_bins != most_common_bin)
                most_common_bins.append(bins.starts[feature] + most_common_bin)
                bin_ids += [
                    bins.starts[feature] + feature_bins[other_patterns],
                    most_common_bins[-1:],
                ]
                # The sentinel entry after the last pattern always has a sum of 0.
                source_indices += [start + other_patterns, self.bounds[-1:]]
        order = np.argsort(bin_ids := np.concatenate(bin_ids), kind="stable")
        self.sources = np.concatenate(source_indices)[order]
        self.bins, self.bin_starts = np.unique(bin_ids[order], return_index=True)
        self.feature_starts, self.commonest = np.searchsorted(
            self.bins, [bins.starts, sorted(most_common_bins)]
        )

    def _sums(self, rows: np.ndarray | None, gradients: np.ndarray) -> np.ndarray:
        sums = np.zeros(self.bounds[-1] + 1, complex)
        sums_by_bundle = [sums[start:] for start in self.bounds[:-1].tolist()]
        for start in range(0, len(gradients if rows is None else rows), CACHED_ROWS):
            batch = slice(start, start + CACHED_ROWS)
            if rows is None:
                columns = [column[batch] for column in self.columns]
                batch_gradients = gradients[batch].astype(complex)
            else:
                columns = take_unchecked(self.rows, rows[batch]).T
                batch_gradients = take_unchecked(gradients, rows[batch]).astype(complex)
            for bundle_sums, column in zip(sums_by_bundle, columns):
                np.add.at(bundle_sums, column.astype(np.intp), batch_gradients)
        bin_sums = np.add.reduceat(take_unchecked(sums, self.sources), self.bin_starts)
        bin_sums[self.commonest] = sums[: self.bounds[1]].sum() - np.add.reduceat(
            bin_sums, self.feature_starts
        )
        return bin_sums

    def histogram(
        self, rows_by_node: list[np.ndarray | None], gradients: np.ndarray
    ) -> Histogram:
        """Build a histogram from each pending node's row indices (None for all) and the gradients of all rows."""
        dense_histogram = np.array(
            [self._sums(rows, gradients) for rows in rows_by_node]
        )
        nonzero = np.flatnonzero(dense_histogram != 0)
        nodes, columns = np.divmod(nonzero, len(self.bins))
        return nodes * self.size + self.bins[columns], dense_histogram.take(nonzero)


def add_histograms(one: Histogram, other: Histogram) -> Histogram:
    if not len(one[0]) or not len(other[0]):
        return one if len(one[0]) else other
    cell_ids, sums = map(np.concatenate, zip(one, other))
    order = np.argsort(cell_ids, kind="stable")
    group_starts = np.flatnonzero(np.diff(cell_ids[order], prepend=-1))
    return cell_ids[order[group_starts]], np.add.reduceat(sums[order], group_starts)


def _score(sums: np.ndarray) -> np.ndarray:
    return sums.real**2 / (sums.imag + L2_PENALTY)


def _compute_split_gains(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    right = total - left
    return (_score(left) + _score(right) - _score(total)) * (
        np.minimum(left.imag, right.imag) >= MIN_LEAF_WEIGHT
    )


def find_splits(
    bins: Bins, request: HistogramRequest, histogram: Histogram
) -> np.ndarray:
    """Return each pending node's best split as a `SPLIT_DTYPE` record, given the histogram over all rows.

    A categorical split sends one level left. A numeric split sends bins up to a threshold left, with or without missing values.
    """
    (cell_ids, sums), splits = histogram, np.zeros(len(request.waiting), SPLIT_DTYPE)
    if not len(cell_ids):
        return splits
    nodes, bin_ids = np.divmod(cell_ids, bins.size)
    features = np.searchsorted(bins.starts, bin_ids, "right") - 1
    high = bin_ids - bins.starts[features]
    is_categorical = bins.categorical[features]
    group_starts = np.flatnonzero(np.diff(cell_ids - high, prepend=-1))
    group_sizes = np.diff(group_starts, append=len(cell_ids))
    prefix_sums = sums.cumsum()
    totals = np.repeat(np.add.reduceat(sums, group_starts), group_sizes)

    low = high * is_categorical
    left = np.where(
        is_categorical,
        sums,
        prefix_sums - np.repeat((prefix_sums - sums)[group_starts], group_sizes),
    )
    gains = _compute_split_gains(left, totals)
    missing_sums = np.repeat(
        sums[group_starts] * ((high == 0) & ~is_categorical)[group_starts], group_sizes
    )
    missing_idx = np.flatnonzero(missing_sums != 0)
    missing_right_gains = _compute_split_gains(
        left[missing_idx] - missing_sums[missing_idx], totals[missing_idx]
    )
    improved_idx = missing_idx[missing_right_gains > gains[missing_idx]]
    gains[missing_idx], low[improved_idx], left[improved_idx] = (
        np.maximum(gains[missing_idx], missing_right_gains),
        1,
        left[improved_idx] - missing_sums[improved_idx],
    )
    gains *= request.visible[features]

    node_starts = np.flatnonzero(np.diff(nodes, prepend=-1))
    max_gain_idx = np.flatnonzero(
        gains
        == np.repeat(
            np.maximum.reduceat(gains, node_starts),
            np.diff(node_starts, append=len(cell_ids)),
        )
    )
    best_idx = max_gain_idx[np.searchsorted(max_gain_idx, node_starts)]
    for name, values in zip(
        SPLIT_DTYPE.names, (totals, gains, features, low, high, left)
    ):
        splits[name][nodes[best_idx]] = values[best_idx]
    return splits


def node_path_ids(tree: np.ndarray) -> list[int]:
    """Return node IDs that are stable as the tree grows: 1 for the root, with one bit appended per branch taken."""
    paths = [1] * len(tree)
    for node, left in enumerate(tree["left"].tolist()):
        if left:
            paths[left : left + 2] = 2 * paths[node], 2 * paths[node] + 1
    return paths


class SplitFinder:
    """Finds the splits for one model and caches the histograms of its partial tree.

    Only the sibling with the smaller hessian sum is aggregated. The other's histogram is derived by subtraction from the parent's.
    """

    def __init__(self, bins: Bins):
        self.bins, self.known = bins, {}

    def narrow(self, request: HistogramRequest) -> HistogramRequest:
        """Store a request and narrow it to the nodes that must be aggregated. A request for the root starts a new tree."""
        if request.waiting == [0]:
            self.known = {}
        self.request, self.paths = request, node_path_ids(request.sprout)
        self.summed = sorted(set(map(self._stand_in, request.waiting)))
        return request._replace(waiting=self.summed)

    def _stand_in(self, node: int) -> int:
        if self.paths[node] // 2 not in self.known:
            return node
        left = node - self.paths[node] % 2
        return min(left, left + 1, key=self.request.weights.__getitem__)

    def _histogram_of(self, path: int) -> Histogram:
        if path not in self.known:
            cell_ids, sums = self.known[path ^ 1]
            cell_ids, sums = add_histograms(self.known[path // 2], (cell_ids, -sums))
            self.known[path] = cell_ids[sums != 0], sums[sums != 0]
        return self.known[path]

    def findings(self, histogram: Histogram) -> np.ndarray:
        """Return a `SPLIT_DTYPE` record per pending node of the full request, given the narrowed request's histogram."""
        (cell_ids, sums), num_bins = histogram, self.bins.size
        bounds = np.searchsorted(cell_ids, num_bins * np.arange(len(self.summed) + 1))
        for node, start, stop in zip(self.summed, bounds, bounds[1:]):
            self.known[self.paths[node]] = (
                cell_ids[start:stop] % num_bins,
                sums[start:stop],
            )
        cell_ids, sums = zip(
            *(self._histogram_of(self.paths[node]) for node in self.request.waiting)
        )
        offset_cell_ids = [
            slot * num_bins + bin_ids for slot, bin_ids in enumerate(cell_ids)
        ]
        return find_splits(
            self.bins,
            self.request,
            (np.concatenate(offset_cell_ids), np.concatenate(sums)),
        )
