"""Feature bundling: encode several binned features as a single integer per row.

Most features have few bins, so a small group of them has few distinct bin combinations (*patterns*). Each row
then needs one pattern ID per bundle, and its gradient is accumulated once per bundle instead of once per feature.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from leadsmith.models.trees import take_unchecked

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The feature indices, their bin codes (features x patterns), and the pattern ID of each row.
FeatureBundle = tuple[list[int], np.ndarray, np.ndarray]

# Expanding per-pattern sums into per-feature histograms must stay much cheaper than aggregating the rows.
_ROWS_PER_PATTERN = 128
_MAX_PATTERNS = 1024
# Values below this limit are factorized with a lookup table instead of a sort.
_TABLE_SIZE = 2**18


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    if values.max() >= _TABLE_SIZE:
        distinct, indices = np.unique(values, return_inverse=True)
        return distinct, indices.astype(np.min_scalar_type(len(distinct)))
    is_present = np.bincount(values) > 0
    distinct = np.flatnonzero(is_present)
    return distinct.astype(values.dtype), (is_present.cumsum() - 1).astype(
        np.min_scalar_type(len(distinct))
    ).take(values)


def _joined(left: FeatureBundle, right: FeatureBundle) -> FeatureBundle:
    num_right_patterns = right[1].shape[1]
    pairs, pattern_ids = _factorize(
        left[2].astype(np.intp) * num_right_patterns + right[2]
    )
    return (
        left[0] + right[0],
        np.vstack(
            [
                left[1][:, pairs // num_right_patterns],
                right[1][:, pairs % num_right_patterns],
            ]
        ),
        pattern_ids,
    )


def bundle_features(
    codes: np.ndarray, max_patterns: int = _MAX_PATTERNS
) -> list[FeatureBundle]:
    """Bundle bin codes (features x rows) in order of increasing cardinality. High-cardinality features are not merged."""
    pattern_limit = min(max_patterns, codes.shape[1] // _ROWS_PER_PATTERN + 32)
    bundles = []
    singletons = [
        ([feature], bins[None], pattern_ids)
        for feature, (bins, pattern_ids) in enumerate(map(_factorize, codes))
    ]
    for singleton in sorted(singletons, key=lambda bundle: bundle[1].size):
        if (
            bundles
            and (merged := _joined(bundles[-1], singleton))[1].shape[1] <= pattern_limit
        ):
            bundles[-1] = merged
        else:
            bundles.append(singleton)
    return bundles


class UnbundledView(dict):
    """A lazy view of bundles as bin codes (features x rows). Each feature is unpacked on first access.

    Views of the same rows can share the ``unpacked`` cache to reuse features that they bin identically.
    """

    def __init__(self, bundles: list[FeatureBundle], unpacked: dict | None = None):
        self.packed = {
            f: (bins, pattern_ids)
            for features, patterns, pattern_ids in bundles
            for f, bins in zip(features, patterns)
        }
        self.shape = (len(self.packed), len(bundles[0][2]))
        self.unpacked = {} if unpacked is None else unpacked

    def __missing__(self, feature: int) -> np.ndarray:
        bins, pattern_ids = self.packed[feature]
        if (cache_key := (feature, bins.tobytes())) not in self.unpacked:
            self.unpacked[cache_key] = take_unchecked(bins, pattern_ids)
        return self.setdefault(feature, self.unpacked[cache_key])
