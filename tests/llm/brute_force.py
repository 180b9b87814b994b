"""Brute-force reference implementations of the corpus operators over (id, text) pairs."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict

import xxhash

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _sliding_windows(items, size: int) -> list:
    return [items[start : start + size] for start in range(len(items) - size + 1)]


def _coverage_mask(length: int, starts: list[int], size: int) -> bytearray:
    mask = bytearray(length)
    for start in starts:
        mask[start : start + size] = b"\1" * size
    return mask


def remove_duplicate_windows(rows: list[tuple], window: int = 13) -> list[tuple]:
    """Return (id, word count, removed word count, remaining text) after removing n-grams seen under a lower id."""
    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for ngram in _sliding_windows(tuple(words(text)), window):
            first_doc_ids.setdefault(ngram, doc_id)
    results = []
    for doc_id, text in rows:
        tokens = tuple(words(text))
        starts = [
            i
            for i, ngram in enumerate(_sliding_windows(tokens, window))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removal_mask = _coverage_mask(len(tokens), starts, window)
        results.append(
            (
                doc_id,
                len(tokens),
                sum(removal_mask),
                " ".join(
                    word
                    for word, is_removed in zip(tokens, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def remove_duplicate_byte_spans(rows: list[tuple], threshold: int = 400) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) after removing repeated spans."""
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        ngram
        for doc_id, data in encoded_rows
        if doc_id is not None
        for ngram in _sliding_windows(data, threshold)
    )
    results = []
    for doc_id, data in encoded_rows:
        starts = [
            i
            for i, ngram in enumerate(_sliding_windows(data, threshold))
            if doc_id is not None and ngram_counts[ngram] > 1
        ]
        removal_mask = _coverage_mask(len(data), starts, threshold)
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                (b"\0" + removal_mask).count(b"\0\1"),
                remaining_bytes,
            )
        )
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = _sliding_windows(tokens, shingle_size) or ([tokens] if tokens else [])
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance: int = 4) -> list[set[int]]:
    unvisited, components = set(fingerprints), []
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if (member ^ other).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.append(set(component))
    return components


def near_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (id, fingerprint, minimum id in the connected component) for each row."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    min_ids = {}
    for component in find_connected_components(
        fingerprint for _, fingerprint in fingerprints
    ):
        ids = [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in component and doc_id is not None
        ]
        min_ids |= dict.fromkeys(component, min(ids, default=None))
    return [
        (doc_id, f"{fingerprint:016x}", min_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def exact_duplicates(rows: list[tuple]) -> list[tuple]:
    """Return (id, retained id, group size, whether the row is retained, digest) for each row."""
    normalized_rows = [
        (doc_id, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for doc_id, text in rows
    ]
    ids_by_text = defaultdict(list)
    for doc_id, text in normalized_rows:
        ids_by_text[text].append(doc_id)
    min_ids = {
        text: min((i for i in ids if i is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (
            doc_id,
            min_ids[text],
            len(ids_by_text[text]),
            doc_id == min_ids[text],
            sha256(text),
        )
        for doc_id, text in normalized_rows
    ]


def detect_contamination(
    rows: list[tuple], benchmark_items: list[tuple], window: int = 13
) -> list[tuple]:
    """Return (id, word count, matched word count, matched item count, digest of item ids, contaminated flag) per row."""

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").translate(_ASCII_LOWERCASE_TABLE),
            )
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if tokens := tokenize(text):
            for ngram in _sliding_windows(tokens, min(window, len(tokens))):
                item_ids_by_ngram[ngram] |= (
                    {str(item_id)} if item_id is not None else set()
                )
    results = []
    for doc_id, text in rows:
        tokens = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(ngram) for ngram in item_ids_by_ngram}:
            for start, ngram in enumerate(_sliding_windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        results.append(
            (
                doc_id,
                len(tokens),
                len(matched_positions),
                len(matched_item_ids),
                sha256(",".join(sorted(matched_item_ids))),
                is_contaminated,
            )
        )
    return results


def best_fit_remaining_capacities(lengths: list[int], capacity: int) -> list[int]:
    """Return the sorted remaining bin capacities after best-fit packing."""
    remaining_capacities = []
    for length in lengths:
        candidates = [
            remaining for remaining in remaining_capacities if remaining >= length
        ]
        if candidates:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return sorted(remaining_capacities)
