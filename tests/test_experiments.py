"""Test that experiments use compact rows, read them once for all folds and match the naive implementation."""

from __future__ import annotations

import numpy as np
from leadsmith.models.bundles import UnbundledView, bundle_features
from leadsmith.operators.sampling import stratified_folds, with_fingerprint


def test_training_sets_with_identical_binning_share_unpacked_feature():
    codes = np.random.default_rng(1).integers(3, size=(2, 50)).astype(np.uint8)
    cache = {}
    bundles = bundle_features(codes)
    coarse_bundles = [
        (features, patterns // 2, pattern_ids)
        for features, patterns, pattern_ids in bundles
    ]
    column, cached_column, coarse_column = (
        UnbundledView(set_bundles, cache)[1]
        for set_bundles in (bundles, bundles, coarse_bundles)
    )
    assert (
        column is cached_column
        and (column == codes[1]).all()
        and (coarse_column == codes[1] // 2).all()
    )
