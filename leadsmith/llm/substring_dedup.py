"""Word-level substring deduplication against earlier documents, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the corpus is sharded by content.
A window's *anchor* is its minimizer: the smallest hash among its short word n-grams. Equal windows
have equal anchors, and consecutive windows with the same anchor form a *passage*. Partitioning by
anchor co-locates all passages that could share a window.
"""

from __future__ import annotations

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.batches import coalesce_batches
from leadsmith.llm.fm_index import FmIndex
from leadsmith.llm.spans import (
    SPAN_ARRAY_TYPE,
    merge_spans,
    compute_keep_mask,
    attach_spans,
)
from leadsmith.llm.tables import ScratchTables, select_id_and_text, save, scratch_tables
from leadsmith.llm.texts import (
    HASH_MULTIPLIER,
    Batches,
    TokenizedTexts,
    unflatten_bytes,
    flatten_bytes,
    ngram_hashes,
    ranges,
    find_run_starts,
    slice_batches,
    sliding_minima,
    split_words,
)
from leadsmith.operators.joins import LookupTable

# Cap the passage length, since periodic text can keep the same anchor indefinitely.
_WINDOWS_PER_PASSAGE = 32
# Shuffled text uses more disk than the stored corpus, so text shuffles are split into this many rounds.
_NUM_ROUNDS = 3
# Approximate amount of text whose anchors are compared in a single bucket.
_BYTES_PER_BUCKET = 8 << 20

_PACKED_ANCHORS_SCHEMA = "bucket long, doc_ids binary, anchors binary, settled binary"
_PASSAGE_SCHEMA = "doc_id long, start int, n_words int, anchor long, passage binary"
_MATCH_SCHEMA = "anchor long, digest long, first_id long, of_first boolean, match_start int, match_stop int"


class _Passages(NamedTuple):
    """Parallel arrays of each passage's row index, range in the flattened word array, and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray


def _enumerate_windows(
    words: TokenizedTexts, window: int
) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    return np.repeat(np.arange(len(counts)), counts), ranges(words.bounds[:-1], counts)


def _passages(words: TokenizedTexts, window: int) -> _Passages:
    ngram_size, (rows, starts) = max(window // 2, 1), _enumerate_windows(words, window)
    anchors = sliding_minima(
        ngram_hashes(words.hashes(), ngram_size), window - ngram_size + 1
    )[starts].view(np.int64)
    runs = find_run_starts(rows, anchors)
    first_idx = np.flatnonzero(
        ranges(np.zeros_like(runs), np.diff(runs, append=len(starts)))
        % _WINDOWS_PER_PASSAGE
        == 0
    )
    stops = starts[first_idx] + np.diff(first_idx, append=len(starts)) + window - 1
    return _Passages(rows[first_idx], starts[first_idx], stops, anchors[first_idx])


def _build_passage_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    passages: _Passages,
    shift: np.ndarray | int = 0,
) -> pa.RecordBatch:
    byte_ranges = zip(
        words.offsets[passages.starts].tolist(), words.offsets[passages.stops].tolist()
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(passages.rows),
            "start": (passages.starts - words.bounds[passages.rows] + shift).astype(
                np.int32
            ),
            "n_words": (passages.stops - passages.starts).astype(np.int32),
            "anchor": passages.anchors,
            "passage": pa.array(
                [words.data[start:stop] for start, stop in byte_ranges], pa.binary()
            ),
        }
    )


def _extract_anchors(window: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        passages = _passages(split_words(batch["text"]), window)
        order = np.argsort(passages.anchors, kind="stable")
        distinct = np.sort(
            order[find_run_starts(passages.anchors[order], passages.rows[order])]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(passages.rows[distinct]),
                "anchor": passages.anchors[distinct],
            }
        )


def _pack_anchors(window: int, buckets: int, batches: Batches) -> Batches:
    """Pack each batch's anchors into one row per bucket, since a row per anchor costs far more than computing it.

    Only two occurrences of an anchor per batch are bucketed by anchor. The rest are already known to
    be shared (``settled``) and are bucketed by document id, so frequent anchors do not cause skew.
    """
    for batch in coalesce_batches(_extract_anchors(window, batches), _BYTES_PER_BUCKET):
        order = np.argsort(batch["anchor"].to_numpy())
        doc_ids, anchors = (column.to_numpy()[order] for column in batch.columns)
        known_shared = np.zeros(len(order), bool)
        known_shared[2:] = anchors[2:] == anchors[:-2]
        hashes = np.where(known_shared, doc_ids, anchors).view(
            np.uint64
        ) * HASH_MULTIPLIER >> np.uint64(32)
        bucket_ids = (hashes % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket_ids, kind="stable")
        bounds = np.append(find_run_starts(bucket_ids[order]), len(order))
        packed = (
            unflatten_bytes(x[order], bounds * x.itemsize).cast(pa.binary())
            for x in (doc_ids, anchors, known_shared)
        )
        bucket = bucket_ids[order[bounds[:-1]]].astype(np.int64)
        yield pa.record_batch(
            [bucket, *packed], ["bucket", "doc_ids", "anchors", "settled"]
        )


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return the bucket's (``doc_id``, ``anchor``) pairs whose anchor also occurs in another document."""
    dtypes = {"doc_ids": np.int64, "anchors": np.int64, "settled": bool}
    doc_ids, anchors, known_shared = (
        np.frombuffer(flatten_bytes(bucket[c].combine_chunks())[0], dtypes[c])
        for c in dtypes
    )
    order = np.argsort(anchors)
    is_shared = known_shared[order]
    equals_next = np.diff(anchors[order]) == 0
    is_shared[1:] |= equals_next
    is_shared[:-1] |= equals_next
    return pa.table(
        {"doc_id": doc_ids[order[is_shared]], "anchor": anchors[order[is_shared]]}
    )


def _extract_passages(window: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        passages = _passages(words, window)
        is_shared = np.isin(passages.anchors, batch["anchors"].flatten().to_numpy())
        yield _build_passage_batch(
            batch, words, _Passages(*(column[is_shared] for column in passages))
        )


def _split_into_windows(window: int, batches: Batches) -> Batches:
    """Split passages into one passage per window, using the hash of the full window as its anchor."""
    for batch in slice_batches(batches, "passage"):
        words = split_words(batch["passage"])
        rows, starts = _enumerate_windows(words, window)
        anchors = ngram_hashes(words.hashes(), window)[starts].view(np.int64)
        passages = _Passages(rows, starts, starts + window, anchors)
        yield _build_passage_batch(
            batch, words, passages, shift=batch["start"].to_numpy()[rows]
        )


def _search_shard(window: int, shard: pa.Table) -> pa.Table:
    """Index a shard's distinct passages and find earlier matches for each passage's first and later documents."""
    words = split_words(shard["passage"].combine_chunks())
    symbols = words.codes()
    first_ids = shard["first_id"].to_numpy()
    last_ids = shard["last_id"].to_numpy()
    index = FmIndex(symbols, words.bounds, first_ids)

    # All matches share the passage's anchor, so an anchor's earliest document cannot have an earlier match.
    order = np.lexsort((first_ids, shard["anchor"].to_numpy()))
    runs = find_run_starts(shard["anchor"].to_numpy()[order])
    later_rows = order[
        first_ids[order]
        > np.repeat(first_ids[order[runs]], np.diff(runs, append=len(order)))
    ]
    duplicate_rows = np.flatnonzero(last_ids > first_ids)
    rows = np.append(later_rows, duplicate_rows)
    doc_ids = np.append(first_ids[later_rows], last_ids[duplicate_rows])
    starts = words.bounds[rows]
    stops = words.bounds[rows + 1]
    lengths = index.matching_statistics(symbols, starts, stops, doc_ids)
    # Skip the inner positions of fully matched passages, since they cannot extend the match.
    inner_counts = np.where(lengths < stops - starts, stops - starts - window, 0)
    inner_idx = np.repeat(np.arange(len(rows)), inner_counts)
    inner_stops = ranges(starts + window, inner_counts)
    lengths = np.append(
        lengths,
        index.matching_statistics(
            symbols, starts[inner_idx], inner_stops, doc_ids[inner_idx]
        ),
    )

    is_match = lengths >= window
    query_idx = np.append(np.arange(len(rows)), inner_idx)[is_match]
    match_stops = np.append(stops, inner_stops)[is_match] - starts[query_idx]
    return pa.table(
        {
            **{
                name: shard[name].take(rows[query_idx])
                for name in ("anchor", "digest", "first_id")
            },
            "of_first": query_idx < len(later_rows),
            "match_start": (match_stops - lengths[is_match]).astype(np.int32),
            "match_stop": match_stops.astype(np.int32),
        }
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, shard_words: int, scratch: ScratchTables
) -> DataFrame:
    """Return the passages that may match another document, splitting those with hot anchors to avoid shard skew."""
    with scratch_tables(texts.sparkSession) as anchor_scratch:
        bucket_count = math.ceil(
            (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1)
            / _BYTES_PER_BUCKET
        )
        packed = texts.mapInArrow(
            partial(_pack_anchors, window, bucket_count), _PACKED_ANCHORS_SCHEMA
        )
        shared_anchors = packed.groupBy("bucket").applyInArrow(
            _find_shared_anchors, "doc_id long, anchor long"
        )
        # A document's anchors are spread across all buckets, so map-side aggregation would not help.
        by_document = shared_anchors.repartition("doc_id").groupBy("doc_id")
        doc_anchors = anchor_scratch.save(
            by_document.agg(F.collect_set("anchor").alias("anchors"))
        )

        def extract_candidates(round_filter: Column) -> DataFrame:
            candidate_texts = texts.where(round_filter).join(
                doc_anchors.where(round_filter), "doc_id"
            )
            candidates = candidate_texts.mapInArrow(
                partial(_extract_passages, window), _PASSAGE_SCHEMA
            )
            return candidates.withColumn("digest", F.xxhash64("passage"))

        passages = scratch.save_in_turns(extract_candidates, "doc_id", _NUM_ROUNDS)

    anchor_sizes = (
        passages.select("anchor", "digest", "n_words")
        .distinct()
        .groupBy("anchor")
        .agg(F.sum("n_words").alias("n"))
    )
    hot_anchors = LookupTable(
        anchor_sizes.where(F.col("n") > shard_words / 4).select("anchor"), ["anchor"]
    )
    if hot_anchors.is_empty:
        return passages
    windows = hot_anchors.attach(passages, "inner").mapInArrow(
        partial(_split_into_windows, window), _PASSAGE_SCHEMA
    )
    windows = scratch.save(windows.withColumn("digest", F.xxhash64("passage")))
    return hot_anchors.attach(passages, "left_anti").unionByName(windows)


def _find_matches(
    passages: DataFrame, window: int, shard_words: int, scratch: ScratchTables
) -> DataFrame:
    """Return the word ranges of each distinct passage that also occur in earlier documents."""
    id_bounds = F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")

    def deduplicate_passages(round_filter: Column) -> DataFrame:
        return (
            passages.where(round_filter)
            .groupBy("anchor", "digest", "n_words", "passage")
            .agg(*id_bounds)
        )

    with scratch_tables(passages.sparkSession) as dedup_scratch:
        distinct = dedup_scratch.save_in_turns(
            deduplicate_passages, "anchor", _NUM_ROUNDS
        )
        shard_count = math.ceil(
            (distinct.agg(F.sum("n_words")).first()[0] or 1) / shard_words / _NUM_ROUNDS
        )
        sharded = distinct.withColumn(
            "shard", F.pmod(F.xxhash64("anchor"), F.lit(shard_count))
        )

        def search_shards(round_filter: Column) -> DataFrame:
            shards = sharded.where(round_filter).groupBy("shard")
            return shards.applyInArrow(
                lambda shard: _search_shard(window, shard), _MATCH_SCHEMA
            )

        return scratch.save_in_turns(search_shards, "anchor", _NUM_ROUNDS)


def find_repeated_word_spans(
    documents: DataFrame, window: int = 13, shard_words: int = 200_000
) -> DataFrame:
    """Return the maximal word spans (``doc_id``, ``start``, ``stop``) covered by windows from earlier documents.

    ``shard_words`` is the average index size in words. It controls task memory and does not affect the result.
    """
    texts = select_id_and_text(documents).where("doc_id IS NOT NULL")
    with scratch_tables(documents.sparkSession) as scratch:
        passages = _find_candidate_passages(texts, window, shard_words, scratch)
        matches = _find_matches(passages, window, shard_words, scratch)

        matched_passages = passages.join(matches, ["anchor", "digest"]).where(
            "of_first = (doc_id = first_id)"
        )
        spans = matched_passages.selectExpr(
            "doc_id", "start + match_start AS start", "start + match_stop AS stop"
        )
        return save(merge_spans(spans))


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        keep_mask, kept_bounds = compute_keep_mask(batch["spans"], words.bounds)
        kept_words = pa.LargeListArray.from_arrays(
            kept_bounds, words.array().filter(keep_mask).cast(pa.binary())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": pc.ascii_rtrim(
                    pc.binary_join(kept_words, b"").view(pa.string()), " "
                ),
                "n_words": np.diff(words.bounds),
                "n_removed": np.diff(words.bounds) - np.diff(kept_bounds),
                "spans": batch["spans"],
            }
        )


def remove_repeated_words(
    documents: DataFrame, window: int = 13, shard_words: int = 200_000
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly. Returns one row per input row with ``doc_id``,
    ``text`` (the remaining words, joined by spaces), ``n_words``, ``n_removed`` and the removed ``spans``.

    Null text is treated as empty, and texts are never truncated. Each id must map to a single text;
    rows with the same id are not deduplicated against each other. Rows with a null id are excluded
    from matching and keep all their words. Other columns are ignored, and empty input returns no rows.
    """
    with_spans = attach_spans(
        select_id_and_text(documents),
        find_repeated_word_spans(documents, window, shard_words),
    )
    return with_spans.mapInArrow(
        _remove_spans,
        f"doc_id long, text string, n_words long, n_removed long, spans {SPAN_ARRAY_TYPE}",
    )
