"""Utilities for spans: half-open ranges of words or bytes within documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadsmith.llm.texts import lengths_to_offsets

SPAN_ARRAY_TYPE = "array<struct<start: int, stop: int>>"


def assign_run_ids(spans: DataFrame) -> DataFrame:
    """Assign the same ``run`` id to a document's overlapping or adjacent spans (``doc_id``, ``start``, ``stop``)."""
    window = Window.partitionBy("doc_id").orderBy("start")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "run", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
    )
    return flagged.withColumn(
        "run", F.count_if("run").over(window.rowsBetween(Window.unboundedPreceding, 0))
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    aggregations = F.min("start").alias("start"), F.max("stop").alias("stop")
    return assign_run_ids(spans).groupBy("doc_id", "run").agg(*aggregations).drop("run")


def attach_spans(texts: DataFrame, merged: DataFrame) -> DataFrame:
    """Add ``spans``, the sorted list of each document's merged spans."""
    doc_spans = merged.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )
    return texts.join(doc_spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array().cast(SPAN_ARRAY_TYPE))
    )


def compute_keep_mask(
    spans: pa.Array, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the flat array's elements outside their row's spans, and the row offsets after filtering."""
    lengths = np.diff(bounds)
    flat_spans = spans.flatten()
    rows = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
    starts, stops = (
        np.minimum(field.to_numpy(), lengths[rows]) + bounds[rows]
        for field in flat_spans.flatten()
    )
    edges = np.concatenate([[0], np.column_stack([starts, stops]).ravel(), bounds[-1:]])
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    return keep_mask, lengths_to_offsets(
        lengths - np.bincount(rows, stops - starts, len(lengths)).astype(np.int64)
    )
