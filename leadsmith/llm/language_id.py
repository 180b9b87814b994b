"""Language identification using error-correcting output codes (Dietterich and Bakiri 1995).

Each language has a codeword. One binary classifier over hashed byte n-grams predicts each bit, and
loss-weighted decoding (Escalera et al. 2010) selects the nearest codeword, weighting each bit by
its accuracy for that language. This makes the prediction robust to a few misclassified bits.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.errors import InvalidDataError
from leadsmith.llm.learning import (
    fit_logistic,
    list_array_to_matrix,
    matrix_to_list_array,
)
from leadsmith.llm.tables import select_id_and_text
from leadsmith.llm.texts import Batches, slice_batches, split_words
from leadsmith.operators.ordering import top_n_per_key

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_NGRAM_SIZES = (2, 3, 4)
_HASH_BITS = 16
_NUM_HASH_BUCKETS = 1 << _HASH_BITS
# Fraction of each language's probability mass spread uniformly over all hash buckets.
_SMOOTHING = 0.02
# Digits and ASCII punctuation carry no language signal.
_LETTERS_ONLY_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: an exhaustive code for few languages, else the best-separated random code."""
    if num_languages <= 5:
        splits = np.arange(1, 1 << max(num_languages - 1, 0))
        return 2 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(6 * math.log2(num_languages))
    balanced_code = np.repeat(np.resize([1, -1], (num_languages, 1)), num_bits, axis=1)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(200))
    return min(
        candidates,
        key=lambda code: (code @ code.T - 2 * num_bits * np.eye(num_languages)).max(),
    )


def _hash_ngrams(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's n-grams. N-grams include the spaces around words."""
    words = split_words(pc.utf8_lower(texts), _LETTERS_ONLY_TABLE)
    byte_windows = np.ndarray(
        len(words.data) + 1, "<u4", b" " + words.data + bytes(3), strides=1
    )
    buckets_by_size = [
        ((byte_windows & (1 << 8 * size) - 1) * np.uint32(0x9E3779B1))
        >> (32 - _HASH_BITS)
        for size in _NGRAM_SIZES
    ]
    offsets = words.offsets[words.bounds].tolist()
    for start, stop in zip(offsets, offsets[1:]):
        yield np.concatenate(
            [
                buckets[start : max(stop + 2 - size, start)]
                for size, buckets in zip(_NGRAM_SIZES, buckets_by_size)
            ]
        )


def _count_ngrams(batches: Batches) -> Batches:
    counts_by_language = defaultdict(lambda: np.zeros(_NUM_HASH_BUCKETS, np.int64))
    for batch in slice_batches(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            buckets = np.concatenate(
                list(
                    _hash_ngrams(
                        batch["text"].filter(pc.equal(batch["lang"], language))
                    )
                )
            )
            counts_by_language[language] += np.bincount(
                buckets, minlength=_NUM_HASH_BUCKETS
            )
    for language, counts in counts_by_language.items():
        buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(buckets)),
                "slot": buckets,
                "n": counts[buckets],
            }
        )


def _compute_margins(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Compute each bit's margin as the mean n-gram weight, shrunk towards zero for short texts."""
    margins = np.zeros((len(texts), weights.shape[1]))
    for row, buckets in enumerate(_hash_ngrams(texts)):
        if len(buckets) > _NUM_HASH_BUCKETS:
            total = (
                np.bincount(buckets, minlength=_NUM_HASH_BUCKETS).astype(np.float32)
                @ weights
            )
        else:
            total = np.ones(len(buckets), np.float32) @ weights.take(buckets, axis=0)
        margins[row] = total / (len(buckets) + 30)
    return margins


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``weights`` (bucket x bit) and ``biases`` give per-bit log-odds; ``trust`` (language x bit) holds decoding weights.
    """

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    trust: np.ndarray

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Compute each language's probability from the weighted loss of the predicted bits against its codeword."""
        positive_loss = np.logaddexp(0, -log_odds)
        negative_loss = np.logaddexp(0, log_odds)
        losses = (
            positive_loss @ (self.trust * (self.code > 0)).T
            + negative_loss @ (self.trust * (self.code < 0)).T
        )
        # Scale by 2: any two codewords differ in about half their bits, and all bits use the same features.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def _predict(self, min_score_gap: float, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            probs = self.decode(
                _compute_margins(self.weights, batch["text"]) + self.biases
            )
            sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0))), axis=1)
            has_letters = pc.match_substring_regex(batch["text"], r"\pL").to_numpy(
                zero_copy_only=False
            )
            labels = np.array([*self.languages, UNDETERMINED], object)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pa.array(
                        labels[np.where(has_letters, probs.argmax(axis=1), -1)],
                        pa.string(),
                    ),
                    "score": sorted_probs[:, -1] * has_letters,
                    "ambiguous": ~has_letters
                    | (sorted_probs[:, -1] - sorted_probs[:, -2] < min_score_gap),
                }
            )

    def predict(self, documents: DataFrame, min_score_gap: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, its probability ``score``, and ``ambiguous`` for each input row.

        A prediction is ambiguous if the top two probabilities differ by less than ``min_score_gap``. Only
        the text is used, without truncation. The result is ``und`` with score 0 if the text is null or has
        no letters, or if the model has no languages. Ties are broken alphabetically. Null and duplicate
        ids are passed through, and empty input returns no rows.
        """
        texts_df = select_id_and_text(documents).withColumn(
            "text", F.make_valid_utf8("text")
        )
        if not self.languages:
            return texts_df.selectExpr(
                "doc_id",
                f"'{UNDETERMINED}' AS lang_pred",
                "0D AS score",
                "true AS ambiguous",
            )
        schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
        return texts_df.mapInArrow(partial(self._predict, min_score_gap), schema)


def _fit_ngram_weights(
    labelled_df: DataFrame, languages: list[str], code: np.ndarray
) -> np.ndarray:
    """Fit Naive Bayes weights per bit on all texts: each bucket's log frequency ratio between the bit's two classes."""
    partial_counts_df = labelled_df.mapInArrow(
        _count_ngrams, "lang string, slot long, n long"
    )
    totals = (
        partial_counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros((len(languages), _NUM_HASH_BUCKETS))
    counts[
        pc.index_in(totals["lang"], pa.array(languages)).to_numpy(),
        totals["slot"].to_numpy(),
    ] = totals["n"]
    frequencies = (1 - _SMOOTHING) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _SMOOTHING / _NUM_HASH_BUCKETS
    ratios = [
        frequencies[bit > 0].max(axis=0) / frequencies[bit < 0].max(axis=0)
        for bit in code.T
    ]
    return np.ascontiguousarray(np.log(ratios).T, np.float32)


def _compute_sampling_thresholds(
    labelled_df: DataFrame, sample_size: int
) -> dict[str, int]:
    """Return hash thresholds, sorted by language, that each select about ``sample_size`` distinct texts (at least one)."""
    stats_df = labelled_df.groupBy("lang").agg(
        F.approx_count_distinct("draw"), F.min("draw")
    )
    stats = stats_df.orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    if len(stats) > MAX_LANGUAGES:
        raise InvalidDataError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    return {
        lang: max(
            (2**64 - 1) * sample_size // max(num_texts, sample_size) - 2**63, min_hash
        )
        for lang, num_texts, min_hash in stats
    }


def fit_language_model(
    documents: DataFrame, calibration_rows: int = 1_000
) -> LanguageModel:
    """Fit a language classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    N-grams are counted over all such rows. Each bit's scale, bias and decoding weights are fitted on a
    deduplicated sample of at most ``calibration_rows`` texts per language. Raises `InvalidDataError`
    for more than `MAX_LANGUAGES` distinct labels, which is too many to be language labels.
    """
    labelled_df = documents.select(
        F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    labelled_df = labelled_df.where(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    hashed_df = labelled_df.withColumn("draw", F.xxhash64("text"))
    thresholds = _compute_sampling_thresholds(hashed_df, calibration_rows)
    languages = list(thresholds)
    code = build_codewords(len(thresholds))
    if len(languages) < 2:
        return LanguageModel(
            languages,
            code,
            np.zeros((_NUM_HASH_BUCKETS, 0), np.float32),
            np.zeros(0),
            code,
        )
    weights = _fit_ngram_weights(labelled_df, languages, code)

    def compute_batch_margins(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield batch.drop_columns("text").append_column(
                "margins",
                matrix_to_list_array(_compute_margins(weights, batch["text"])),
            )

    threshold_col = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )[F.col("lang")]
    candidates_df = hashed_df.where(F.col("draw") <= threshold_col)
    sample = candidates_df.mapInArrow(
        compute_batch_margins, "lang string, draw long, margins array<double>"
    ).dropDuplicates(["lang", "draw"])
    sample = top_n_per_key(sample, ["lang"], "draw", calibration_rows).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()
    margins = list_array_to_matrix(sample["margins"], code.shape[1])
    target_bits = code[labels] > 0

    coefficients = np.array(
        [
            fit_logistic(margins[:, [bit]], target_bits[:, bit], ridge=0.1)
            for bit in range(code.shape[1])
        ]
    )
    scales = np.maximum(coefficients[:, 0], 1.0)
    biases = coefficients[:, 1]
    is_correct = (margins * scales + biases > 0) == target_bits
    accuracy = np.array(
        [
            (is_correct[labels == k].sum(axis=0) + 1) / ((labels == k).sum() + 2)
            for k in range(len(languages))
        ]
    )
    decoding_weights = accuracy / accuracy.sum(axis=1, keepdims=True)
    return LanguageModel(
        languages, code, weights * scales.astype(np.float32), biases, decoding_weights
    )
