"""Vectorized text processing within a task, using flat arrays of bytes or words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Translation tables for `split_words`: any byte mapped to a space is a word delimiter.
WHITESPACE_SPLIT_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWERCASE_WHITESPACE_SPLIT_TABLE = WHITESPACE_SPLIT_TABLE.lower()
LOWERCASE_PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()

# Odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Matches the seed of Spark's built-in xxhash64.
HASH_SEED = 42

# Masks for the first 0 to 8 bytes of a little-endian integer.
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def slice_batches(
    batches: Batches, column: str = "text", target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of text, to bound memory usage."""
    for batch in batches:
        if batch.num_rows:
            ends = np.cumsum(
                pc.binary_length(batch[column]).fill_null(0).to_numpy() + 1,
                dtype=np.int64,
            )
            for start, stop in pairwise(
                [
                    0,
                    *(np.flatnonzero(np.diff(ends // target_bytes)) + 1),
                    batch.num_rows,
                ]
            ):
                yield batch.slice(start, stop - start)


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit them. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def unflatten_bytes(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array without copying the data. Inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the first index and every index at which any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def hash_ranges(data: bytes, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the XXH64 hash of each byte range."""
    slices = map(data.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    return np.fromiter(
        map(xxhash.xxh64_intdigest, slices, repeat(HASH_SEED)), np.uint64, len(starts)
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer in which every input bit affects every output bit."""
    for _ in range(2):
        values = (values ^ values >> np.uint64(32)) * HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each sliding window of ``size`` hashes into one n-gram hash."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined = (
            combined ^ (combined >> np.uint64(29)) ^ hashes[offset : offset + count]
        ) * HASH_MULTIPLIER
    return combined


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, each stored in ``data`` with one trailing space."""

    data: bytes
    offsets: np.ndarray
    bounds: np.ndarray

    def array(self) -> pa.Array:
        return unflatten_bytes(self.data, self.offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as zero-based codes, which are comparable only within this batch."""
        return self.array().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Hashing is vectorized in 8-byte chunks; only long words are hashed individually."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets)
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        hashes = _mix_bits(
            uint64_view[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - offset
            next_chunks = uint64_view[
                starts[pending] + offset
            ] & _BYTE_PREFIX_MASKS.take(remaining_bytes, mode="clip")
            hashes[pending], pending = (
                _mix_bits(hashes[pending] ^ next_chunks),
                pending[remaining_bytes > 8],
            )
        hashes[pending] = hash_ranges(
            self.data, starts[pending], self.offsets[pending + 1]
        )
        return hashes


def split_words(
    texts: pa.Array, table: bytes = WHITESPACE_SPLIT_TABLE
) -> TokenizedTexts:
    """Apply a byte translation table to the texts and split them on spaces."""
    data, text_offsets = flatten_bytes(texts)
    values = np.insert(
        np.frombuffer(data.translate(table), np.uint8), text_offsets[1:], 32
    )
    keep_mask = values != 32
    word_ends = np.flatnonzero(keep_mask[:-1] > keep_mask[1:]) + 1
    keep_mask[word_ends] = True
    word_bytes = values[keep_mask]
    word_offsets = np.concatenate([[0], np.flatnonzero(word_bytes == 32) + 1])
    return TokenizedTexts(
        word_bytes.tobytes(),
        word_offsets,
        np.searchsorted(word_ends, text_offsets + np.arange(len(text_offsets))),
    )
