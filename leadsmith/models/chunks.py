"""Pack training rows into columnar chunks, so that they are computed and transferred to Python only once.

Each feature in a chunk is dictionary-encoded as its distinct values and one index per row. This takes a
fraction of the original size, and only the distinct values need to be binned.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from leadsmith.functions.batches import coalesce_batches
from leadsmith.models.trees import Bins, take_unchecked
from leadsmith.runtime import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNPACKED_BYTES = 8 << 20


class Chunk(NamedTuple):
    """A dictionary-encoded batch of rows. ``members`` holds a row mask for each training set in ``keys``."""

    keys: np.ndarray
    members: np.ndarray
    labels: np.ndarray
    draws: np.ndarray
    values: list[pa.Array]
    places: list[np.ndarray]

    def codes(self, bins: Bins) -> np.ndarray:
        """Return the bin codes as a features x rows matrix."""
        binned_dictionaries = (
            binning.encode(dictionary.to_numpy(zero_copy_only=False))
            for binning, dictionary in zip(bins.axes, self.values)
        )
        return np.array(
            [
                take_unchecked(value_bins.astype(bins.dtype), indices)
                for value_bins, indices in zip(binned_dictionaries, self.places)
            ]
        )


def _batch_to_chunk(batch: pa.RecordBatch) -> Chunk:
    training_sets = batch["training_sets"]
    flat_features = batch["features"].flatten()
    keys = np.unique(training_sets.flatten().to_numpy())
    num_features = len(flat_features) // len(batch)
    membership = np.zeros((len(keys), len(batch)), bool)
    membership[
        np.searchsorted(keys, training_sets.flatten().to_numpy()),
        pc.list_parent_indices(training_sets).to_numpy(),
    ] = True
    columns = (
        flat_features.take(np.arange(feature, len(flat_features), num_features))
        for feature in range(num_features)
    )
    encoded_columns = [
        column.dictionary_encode(null_encoding="encode") for column in columns
    ]
    indices = [
        column.indices.to_numpy().astype(np.min_scalar_type(len(column.dictionary)))
        for column in encoded_columns
    ]
    labels = batch["label"].to_numpy().astype(np.uint8)
    draws = batch["draw"].to_numpy().astype(np.uint32)
    return Chunk(
        keys,
        membership,
        labels,
        draws,
        [column.dictionary for column in encoded_columns],
        indices,
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    """Yield chunks from batches of either raw training rows or `packed` output."""
    for batch in filter(len, batches):
        if batch.schema.names == ["chunk"]:
            yield from (Chunk(*pickle.loads(chunk.as_py())) for chunk in batch["chunk"])
        else:
            yield _batch_to_chunk(batch)


def _serialize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(coalesce_batches(batches, _UNPACKED_BYTES)):
        yield pa.record_batch({"chunk": [pickle.dumps(tuple(chunk))]})


def packed(df: DataFrame) -> DataFrame:
    """Checkpoint the ``training_sets``, ``label``, ``draw`` and ``features`` columns as serialized chunks."""
    training_df = df.selectExpr(
        "training_sets",
        "int(label) AS label",
        "draw",
        "CAST(features AS array<double>) features",
    )
    return checkpoint(training_df.mapInArrow(_serialize_chunks, "chunk binary"))
