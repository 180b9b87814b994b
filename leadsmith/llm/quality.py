"""A text quality classifier trained by positive-unlabelled (PU) learning, with no negative examples.

The unlabelled corpus is a mixture of good and bad text. Its fraction of good text, the class prior,
is found by best-bin estimation (Garg et al. 2021). The negative risk is then the unlabelled risk
minus the prior-weighted risk on trusted text, clamped at zero to prevent overfitting
(Kiryo et al. 2017).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.learning import (
    list_array_to_matrix,
    matrix_to_list_array,
    sigmoid,
    add_intercept,
)
from leadsmith.llm.tables import select_id_and_text, scratch_tables
from leadsmith.llm.text_signals import SIGNALS, compute_text_signals
from leadsmith.llm.texts import Batches, slice_batches

ACCEPTANCE_THRESHOLD = 0.7

# Word count at which a signal's sampling noise roughly equals its variation across writing styles.
_SHORT_TEXT_WORDS = 300
# Knots of the hinge features, in standard deviations from the median of the trusted texts.
_KNOTS = (2.0, 5.0, 12.0)
_PRIOR_BINS = 100
_LEARNING_RATE, _WEIGHT_DECAY = 0.05, 1e-4
_STEPS, _STEPS_PER_PASS = 400, 50
_SIGNALS_SCHEMA = "doc_id long, draw long, signals array<double>, n_words long"


@dataclass(frozen=True)
class SignalScaler:
    """Per-signal centre and spread of the trusted texts. Features measure deviation in either direction."""

    centres: np.ndarray
    spreads: np.ndarray

    @classmethod
    def of(cls, signals: np.ndarray, n_words: np.ndarray) -> SignalScaler:
        unscaled = cls(np.median(signals, axis=0), np.ones(len(SIGNALS)))
        spreads = (
            np.quantile(np.abs(unscaled._deviations(signals, n_words)), 0.95, axis=0)
            / 2
        )
        return cls(unscaled.centres, np.maximum(spreads, 0.005))

    def _deviations(self, signals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        return (
            (signals - self.centres)
            / self.spreads
            * np.sqrt(n_words / (n_words + _SHORT_TEXT_WORDS))[:, None]
        )

    def features(self, signals: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        deviations = self._deviations(signals, n_words)
        hinges = [
            np.maximum(sign * deviations - knot, 0) / knot
            for sign in (1, -1)
            for knot in _KNOTS
        ]
        return np.minimum(np.hstack(hinges), 2)


@dataclass(frozen=True)
class QualityModel:
    """A linear model over `SignalScaler` features. ``prior`` is the estimated fraction of good text in the corpus."""

    yardstick: SignalScaler
    weights: np.ndarray
    prior: float

    def _score(self, texts: pa.Array) -> pa.Array:
        scores = [np.zeros(0)]
        for batch in slice_batches([pa.record_batch({"text": texts})]):
            signals, n_words = compute_text_signals(batch["text"])
            log_odds = (
                add_intercept(self.yardstick.features(signals, n_words)) @ self.weights
            )
            scores.append(sigmoid(log_odds) * (n_words > 0))
        return pa.array(np.concatenate(scores))

    def _scores(self):
        def quality_score(texts: pa.Array) -> pa.Array:
            return self._score(texts)

        return F.arrow_udf(quality_score, "double")("text")

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column, which ranges from 0 to 1 and is higher for better text.

        Only the text is used, without truncation. Null text and text with no words score 0.
        """
        return documents.withColumn("score", self._scores())

    def keep_good(
        self, documents: DataFrame, threshold: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, preserving all columns."""
        return documents.where(self._scores() >= threshold)


def _compute_signal_batches(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        signals, n_words = compute_text_signals(batch["text"])
        columns = {"signals": matrix_to_list_array(signals), "n_words": n_words}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "draw": batch["draw"], **columns}
        ).filter(n_words > 0)


def _signals_to_numpy(
    batch: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        list_array_to_matrix(batch["signals"], len(SIGNALS)),
        batch["n_words"].to_numpy(),
    )


def _bin_scores(
    yardstick: SignalScaler, edges: np.ndarray, batches: Batches
) -> Batches:
    for batch in batches:
        scores = -yardstick.features(*_signals_to_numpy(batch)).sum(axis=1)
        bins, counts = np.unique(
            np.searchsorted(edges, scores, "right"), return_counts=True
        )
        yield pa.record_batch({"bin": bins, "n": counts})


def _estimate_prior(
    corpus: DataFrame, yardstick: SignalScaler, positive: np.ndarray
) -> float:
    """Estimate the class prior as the ratio of corpus to trusted fractions in a top bin assumed to be all positive."""
    trusted_scores = -positive.sum(axis=1)
    edges = (
        np.unique(
            np.quantile(
                trusted_scores, np.arange(_PRIOR_BINS) / _PRIOR_BINS, method="lower"
            )
        )
        - 1e-9
    )
    binned = corpus.mapInArrow(
        partial(_bin_scores, yardstick, edges), "bin long, n long"
    )
    totals = binned.groupBy("bin").agg(F.sum("n").alias("n")).toArrow()
    counts = np.bincount(
        totals["bin"].to_numpy(), totals["n"].to_numpy(), len(edges) + 1
    )

    corpus_tail = 1 - np.cumsum(counts)[:-1] / counts.sum()
    trusted_tail = (trusted_scores[:, None] >= edges).mean(axis=0)
    error_bound = np.sqrt(np.log(40) / (2 * counts.sum())) + np.sqrt(
        np.log(40) / (2 * len(positive))
    )
    best_bin = np.argmin((corpus_tail + error_bound) / trusted_tail)
    return float(np.clip(corpus_tail[best_bin] / trusted_tail[best_bin], 0.01, 0.99))


def _sum_loss_and_gradient(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the summed sigmoid loss against the negative label, followed by its gradient."""
    losses = sigmoid(features @ weights[:-1] + weights[-1])
    derivatives = losses * (1 - losses)
    return np.r_[losses.sum(), derivatives @ features, derivatives.sum()]


def _compute_corpus_loss(
    corpus: DataFrame, yardstick: SignalScaler, weights: np.ndarray
) -> np.ndarray:
    """Return the mean loss and gradient over the corpus, in the layout of `_sum_loss_and_gradient`."""

    def compute_partial_sums(batches: Batches) -> Batches:
        for batch in batches:
            sums = np.append(
                len(batch),
                _sum_loss_and_gradient(
                    yardstick.features(*_signals_to_numpy(batch)), weights
                ),
            )
            yield pa.record_batch({"term": np.arange(len(sums)), "part": sums})

    totals = (
        corpus.mapInArrow(compute_partial_sums, "term long, part double")
        .groupBy("term")
        .sum("part")
    )
    count, *sums = (total for _, total in sorted(totals.collect()))
    return np.array(sums) / count


def minimise_pu_risk(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    prior: float,
    corpus_loss_fn: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Minimise the non-negative PU risk under the sigmoid loss with Adam. Return the weights, intercept last.

    The unlabelled risk covers the whole corpus. Between full passes, its change is estimated from
    the ``unlabelled`` sample, as in SVRG (Johnson and Zhang 2013). Feature weights are constrained
    to be non-positive, so deviating from trusted text never raises the score.
    """
    weights, moment1, moment2 = np.zeros((3, positive.shape[1] + 1))
    for step in range(1, _STEPS + 1):
        pos_risk, sample_risk = (
            _sum_loss_and_gradient(rows, weights) / len(rows)
            for rows in (positive, unlabelled)
        )
        if step % _STEPS_PER_PASS == 1:
            sampling_error = sample_risk - corpus_loss_fn(weights)
        neg_risk = sample_risk - sampling_error - prior * pos_risk
        gradient = (
            neg_risk[1:] * (neg_risk[0] > 0)
            - prior * pos_risk[1:]
            + _WEIGHT_DECAY * weights
        )

        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        weights -= (
            _LEARNING_RATE
            * moment1
            / (1 - 0.9**step)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8)
        )
        weights[:-1] = np.minimum(weights[:-1], 0)
    return weights


def fit_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model with the documents in ``trusted_ids`` (``doc_id``) as positives and all documents as unlabelled.

    At most ``sample_rows`` trusted texts are used, sampled by hash. The unlabelled risk and, unless
    provided, the ``prior`` are computed over all documents. Texts are deduplicated so that a large
    group of duplicates cannot skew the distribution.

    Texts with no words are excluded, null ids never match ``trusted_ids``, and other columns are
    ignored. With no trusted text there is no basis for rejection, so any text with a word scores near 1.
    """
    texts = select_id_and_text(documents, F.xxhash64("text").alias("draw"))
    with scratch_tables(documents.sparkSession) as scratch:
        signals = scratch.save(
            texts.mapInArrow(_compute_signal_batches, _SIGNALS_SCHEMA)
        )
        trusted = signals.join(
            trusted_ids.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
        )
        trusted, corpus = trusted.drop("doc_id").distinct(), scratch.save(
            signals.drop("doc_id").distinct()
        )
        samples = (
            df.orderBy("draw").limit(sample_rows).toArrow() for df in (trusted, corpus)
        )
        trusted_sample, corpus_sample = (
            _signals_to_numpy(sample.sort_by("draw")) for sample in samples
        )
        if not len(trusted_sample[0]):
            weights = np.append(np.zeros(2 * len(_KNOTS) * len(SIGNALS)), 5.0)
            return QualityModel(
                SignalScaler(np.zeros(len(SIGNALS)), np.ones(len(SIGNALS))),
                weights,
                1.0,
            )

        scaler = SignalScaler.of(*trusted_sample)
        positive = scaler.features(*trusted_sample)
        unlabelled = scaler.features(*corpus_sample)
        prior = prior or _estimate_prior(corpus, scaler, positive)
        weights = minimise_pu_risk(
            positive, unlabelled, prior, partial(_compute_corpus_loss, corpus, scaler)
        )
    return QualityModel(scaler, weights, prior)
