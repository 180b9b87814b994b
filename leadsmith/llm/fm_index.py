"""A compressed full-text index (FM-index, Ferragina and Manzini 2000) for one shard, with vectorised search."""

from __future__ import annotations

import numpy as np

from leadsmith.llm.texts import lengths_to_offsets, offsets_to_row_indices


class WaveletTree:
    """Answers rank queries (symbol counts in a prefix) in space close to the sequence's entropy.

    Each node splits its symbol range at the frequency-weighted median, so frequent symbols have
    short paths. The bits of all nodes are stored in one packed bit vector in level order.
    """

    def __init__(self, sequence: np.ndarray):
        self.smaller = cumulative_counts = lengths_to_offsets(
            np.bincount(sequence, minlength=2)
        )
        low = np.array([0])
        high = np.array([len(cumulative_counts) - 1])
        node = np.zeros(len(sequence), np.int32)
        levels, node_count = [], 0
        while len(low):
            pivot = np.clip(
                np.searchsorted(
                    cumulative_counts,
                    (cumulative_counts[low] + cumulative_counts[high]) // 2,
                ),
                low + 1,
                high - 1,
            )
            is_right = sequence >= pivot[node]
            sizes = cumulative_counts[high] - cumulative_counts[low]
            node_count = node_count + len(low)
            low = np.column_stack([low, pivot]).ravel()
            high = np.column_stack([pivot, high]).ravel()
            is_internal = high - low > 1
            internal_ids = np.cumsum(is_internal, dtype=np.int32) - 1
            levels.append(
                (
                    is_right,
                    pivot,
                    sizes,
                    np.where(is_internal, node_count + internal_ids, -1),
                )
            )

            child = 2 * node + is_right
            active = np.flatnonzero(is_internal[child])
            active = active[
                np.argsort(
                    child[active].astype(np.min_scalar_type(len(is_internal))),
                    kind="stable",
                )
            ]
            sequence = sequence[active]
            node = internal_ids[child[active]]
            low = low[is_internal]
            high = high[is_internal]

        bits, self.middles, sizes, self.children = map(np.concatenate, zip(*levels))
        self.bits = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self.ones = np.cumsum(np.bitwise_count(self.bits), dtype=np.uint32)
        self.starts = lengths_to_offsets(sizes)[:-1]
        self.ones_at_start = self._ones_before(self.starts)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        return self.ones.take(word_indices) - np.bitwise_count(
            self.bits.take(word_indices) >> (positions & 63).view(np.uint64)
        )

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of each symbol before its ``positions``, whose last axis aligns with ``symbols``."""
        counts, active, node = (
            np.empty_like(positions),
            np.arange(len(symbols)),
            np.zeros(len(symbols), np.int64),
        )
        while len(active):
            ones = self._ones_before(
                self.starts.take(node) + positions
            ) - self.ones_at_start.take(node)
            zeros = positions - ones
            is_right = symbols >= self.middles.take(node)
            positions, node = zeros + is_right * (ones - zeros), self.children.take(
                2 * node + is_right
            )
            if len(at_leaf := np.flatnonzero(node < 0)):
                counts[..., active.take(at_leaf)] = positions.take(at_leaf, axis=-1)
                at_internal = np.flatnonzero(node >= 0)
                active, symbols, positions, node = (
                    x.take(at_internal, axis=-1)
                    for x in (active, symbols, positions, node)
                )
        return counts


class RangeMinimumQuery:
    """Answers range minimum queries from precomputed minima of power-of-two-sized blocks."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while len(values) > 1:
            values = np.minimum(values[:-1:2], values[1::2])
            self.levels.append(values)

    def any_below(
        self, low: np.ndarray, high: np.ndarray, thresholds: np.ndarray
    ) -> np.ndarray:
        found = np.zeros(len(low), bool)
        active = np.arange(len(low))
        for values in self.levels:
            unresolved = (low < high) & ~found[active]
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
            if not len(active):
                break
            found[active] = (
                np.minimum(values[low], values[high - 1]) < thresholds[active]
            )
            low, high = (low + 1) >> 1, high >> 1
        return found


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Each passage ends in a 0 sentinel, and earlier sentinels sort first."""
    sentinel_counts = np.cumsum(text == 0)
    ranks = np.where(text == 0, sentinel_counts - 1, text + sentinel_counts[-1])
    offset = 1
    while True:
        rank_pairs = ranks << 32
        rank_pairs[:-offset] |= ranks[offset:]
        suffix_array = np.argsort(rank_pairs)
        ranks[suffix_array] = lengths_to_offsets(np.diff(rank_pairs[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == len(text) - 1:
            return suffix_array
        offset *= 2


class FmIndex:
    """An FM-index over passages of symbols, each of which belongs to a document."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray):
        text = np.insert(symbols + 1, offsets[1:], 0)
        suffix_array = _build_suffix_array(text)
        self.size = len(text)
        self.transform = WaveletTree(text[suffix_array - 1])
        self.doc_ids, doc_ranks = np.unique(doc_ids, return_inverse=True)
        doc_ranks = doc_ranks.astype(np.min_scalar_type(len(self.doc_ids)))
        self.oldest = RangeMinimumQuery(
            doc_ranks[offsets_to_row_indices(offsets + np.arange(len(offsets)))][
                suffix_array
            ]
        )

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """For each range of ``symbols``, return the length of its longest suffix in a document with a smaller id."""
        lengths = np.zeros(len(stops), np.int64)
        rank_thresholds = np.searchsorted(self.doc_ids, doc_ids)
        active = np.flatnonzero(stops > starts)
        low = np.zeros(len(active), np.int64)
        high = np.full(len(active), self.size)
        while len(active):
            query_symbols = symbols[stops[active] - lengths[active] - 1] + 1
            in_alphabet = query_symbols < len(self.transform.smaller) - 1
            query_symbols *= in_alphabet
            low, high = self.transform.smaller[query_symbols] + self.transform.rank(
                query_symbols, np.stack([low, high])
            )
            matched = in_alphabet & self.oldest.any_below(
                low, high, rank_thresholds[active]
            )
            lengths[active] += matched
            matched &= lengths[active] < stops[active] - starts[active]
            active = active[matched]
            low = low[matched]
            high = high[matched]
        return lengths
