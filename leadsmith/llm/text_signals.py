"""Quality signals that measure how closely a text resembles prose, for any space-delimited language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from leadsmith.llm.texts import (
    HASH_MULTIPLIER,
    flatten_bytes,
    ngram_hashes,
    offsets_to_row_indices,
    find_run_starts,
    split_words,
)

SIGNALS = (
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_mark_share",
    "exclamation_share",
    "comma_share",
    "line_break_share",
    "letter_share",
    "word_length",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "top_word_share",
    "vocabulary_growth",
    "repeated_trigram_share",
)

# Character classes by byte. Non-ASCII bytes count as lowercase letters, and unlisted bytes as symbols.
_CHAR_CLASSES = {
    "lower": bytes([*range(97, 123), *range(128, 256)]),
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "sentence_mark": b".?",
    "exclamation": b"!",
    "comma": b",;:",
    "line_break": b"\n",
    "neutral": b" \t\r'\"()-",
    "symbol": bytes(range(256)),
}
_CHAR_CLASS_TABLE = bytes(
    next(
        class_id
        for class_id, members in enumerate(_CHAR_CLASSES.values())
        if b in members
    )
    for b in range(256)
)
_IS_LETTER_TABLE = bytes(class_id < 2 for class_id in _CHAR_CLASS_TABLE)


def _count_distinct_and_max_frequency(
    hashes: np.ndarray, rows: np.ndarray, n_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's distinct hash count and the frequency of its most common hash."""
    keys = np.sort(
        rows.astype(np.uint64) << np.uint64(40)
        | hashes * HASH_MULTIPLIER >> np.uint64(24)
    )
    run_starts = find_run_starts(keys)
    rows = (keys[run_starts] >> np.uint64(40)).astype(np.int64)
    max_frequency = np.zeros(n_rows, np.int64)
    np.maximum.at(max_frequency, rows, np.diff(run_starts, append=len(keys)))
    return np.bincount(rows, minlength=n_rows), max_frequency


def compute_text_signals(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `SIGNALS` per text, computed over the full text, and each text's word count."""
    n_texts = len(texts)
    data, offsets = flatten_bytes(texts)
    flat_indices = offsets_to_row_indices(offsets) * len(_CHAR_CLASSES) + np.frombuffer(
        data.translate(_CHAR_CLASS_TABLE), np.uint8
    )
    class_counts = np.bincount(
        flat_indices, minlength=n_texts * len(_CHAR_CLASSES)
    ).reshape(n_texts, len(_CHAR_CLASSES))
    class_ratios = dict(
        zip(_CHAR_CLASSES, class_counts.T / np.maximum(np.diff(offsets), 1))
    )

    words = split_words(texts)
    rows = offsets_to_row_indices(words.bounds)
    hashes = words.hashes()
    n_words = np.diff(words.bounds)
    lengths = np.diff(words.offsets) - 1
    divisor = np.maximum(n_words, 1)
    has_letter = np.logical_or.reduceat(
        np.frombuffer(words.data.translate(_IS_LETTER_TABLE), bool), words.offsets[:-1]
    )
    repeats_previous = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    vocab_size, top_word_count = _count_distinct_and_max_frequency(
        hashes, rows, n_texts
    )
    in_same_text = rows[2:] == rows[:-2]
    n_distinct_trigrams, _ = _count_distinct_and_max_frequency(
        ngram_hashes(hashes, 3)[in_same_text], rows[2:][in_same_text], n_texts
    )

    signals = {
        "upper_case_share": class_ratios["upper"],
        "digit_share": class_ratios["digit"],
        "symbol_share": class_ratios["symbol"],
        "sentence_mark_share": class_ratios["sentence_mark"],
        "exclamation_share": class_ratios["exclamation"],
        "comma_share": class_ratios["comma"],
        "line_break_share": class_ratios["line_break"],
        "letter_share": class_ratios["lower"] + class_ratios["upper"],
        "word_length": np.log1p(np.bincount(rows, lengths, n_texts) / divisor),
        "short_word_share": np.bincount(rows, has_letter & (lengths <= 3), n_texts)
        / divisor,
        "letterless_word_share": np.bincount(rows, ~has_letter, n_texts) / divisor,
        "stutter_share": np.bincount(rows[1:], repeats_previous, n_texts) / divisor,
        "top_word_share": np.maximum(top_word_count - 1, 0) / divisor,
        "vocabulary_growth": np.log1p(vocab_size) / np.log1p(divisor),
        "repeated_trigram_share": (np.maximum(n_words - 2, 0) - n_distinct_trigrams)
        / divisor,
    }
    return np.column_stack([signals[name] for name in SIGNALS]), n_words
