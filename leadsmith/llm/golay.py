"""Fuzzy hashing of 64-bit fingerprints with the perfect (23, 12, 7) Golay code.

Each fingerprint is split into three segments, and each segment decodes to the 12-bit index of its
nearest codeword. By the pigeonhole principle, if two fingerprints differ in ``d`` bits, some ``m``
segments contain at most ``d * m // 3`` of those bits. On those segments, a midpoint word lies within
half that Hamming distance (rounded up) of both, so decoding every word in that radius guarantees a
shared key. The number of distinct keys stays small because neighbouring words mostly decode to the
same codeword.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

# Generator polynomial: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _bit_flip_masks(bit_positions: list[int] | range, max_flips: int) -> np.ndarray:
    """Return every mask with at most ``max_flips`` of the given bit positions set."""
    subsets = (
        subset
        for count in range(max_flips + 1)
        for subset in combinations(bit_positions, count)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in reversed(range(_CHECK_BITS, _LENGTH)):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


class GolayKeyGenerator:
    """Generates blocking keys so that any two fingerprints within Hamming distance ``max_distance`` share a key.

    Each key concatenates the codeword indices of ``segments_per_key`` segments. Using more segments
    produces more keys and far smaller buckets.
    """

    def __init__(self, max_distance: int, segments_per_key: int = 2):
        error_patterns = _bit_flip_masks(range(_LENGTH), 3).astype(np.int64)
        self.errors = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
        self.checks = _compute_syndromes(np.arange(1 << _INDEX_BITS) << _CHECK_BITS)
        radius = math.ceil(max_distance * segments_per_key // len(_SEGMENTS) / 2)
        self.tables = [
            (
                segments,
                _bit_flip_masks(
                    [
                        offset + bit
                        for offset, width in segments
                        for bit in range(width)
                    ],
                    radius,
                ),
            )
            for segments in combinations(_SEGMENTS, segments_per_key)
        ]

    def decode(self, words: np.ndarray) -> np.ndarray:
        """Return the index of the unique codeword within Hamming distance 3 of each 23-bit word."""
        syndromes = self.checks[words >> _CHECK_BITS] ^ (words & (1 << _CHECK_BITS) - 1)
        return (words ^ self.errors[syndromes]) >> _CHECK_BITS

    def __call__(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint indices and keys, with keys deduplicated per fingerprint."""
        index_arrays, key_arrays = [], []
        for table_id, (segments, flip_masks) in enumerate(self.tables):
            neighbours = fingerprints.view(np.uint64)[:, None] ^ flip_masks
            keys = table_id
            for offset, width in segments:
                keys = keys << _INDEX_BITS | self.decode(
                    (neighbours >> offset & (1 << width) - 1).astype(np.int64)
                )
            keys.sort(axis=1)
            is_distinct = np.diff(keys, axis=1, prepend=-1) != 0
            index_arrays.append(np.nonzero(is_distinct)[0])
            key_arrays.append(keys[is_distinct])
        return np.concatenate(index_arrays), np.concatenate(key_arrays)
