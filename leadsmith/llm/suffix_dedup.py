"""Exact substring deduplication using prefix doubling over a sparse suffix array.

Sorting one suffix per byte would shuffle many dozen times the corpus size. Instead, suffixes are
sampled by content (winnowing; Schleimer et al. 2003), so identical text yields the same samples at
any offset. Spark then runs prefix doubling with discarding (Dementiev et al. 2008): it pairs the rank
of each sample with that of a sample near the end of its prefix, then sorts and re-ranks the pairs.
A suffix is discarded once its rank is unique, or reported as a repeat if it is still tied at the
threshold. This locates repeats to within a sampling gap; a final boundary check finds the exact offsets.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.spans import (
    SPAN_ARRAY_TYPE,
    merge_spans,
    compute_keep_mask,
    assign_run_ids,
    attach_spans,
)
from leadsmith.llm.tables import ScratchTables, select_id_and_text, save, scratch_tables
from leadsmith.llm.texts import (
    HASH_MULTIPLIER,
    Batches,
    unflatten_bytes,
    flatten_bytes,
    hash_ranges,
    ranges,
    find_run_starts,
    slice_batches,
    sliding_minima,
)
from leadsmith.operators.joins import LookupTable

_BLOCK_SIZE = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)

# Most samples are unique and are shuffled only to be discarded, so pack their position fields into one long.
_UNPACK_EXPRS = (
    "int(place >> 32) AS start",
    "int(place >> 24 & 255) AS hop",
    "int((place >> 32) - (place >> 16 & 255)) AS first",
    "int(place >> 8 & 255) AS gaps",
    "int(place & 255) AS windows",
)
_SAMPLE_SCHEMA = "doc_id long, seed long, place long"
_RANK_PAIR_SCHEMA = (
    "doc_id long, start int, rank long, next_rank long, hop int, length int"
)
_PASSAGE_SCHEMA = "doc_id long, first int, seed long, windows int, passage binary"
_RUN_SCHEMA = "seed long, digest long, shift int, run int"


class _MinimizerSampler(NamedTuple):
    """Samples the position with the lowest ``gram``-byte hash from every ``gap`` consecutive positions.

    A sample's initial rank is the hash of its ``seed`` bytes. A *window* is a substring of ``threshold``
    bytes; it is assigned to the minimizer of its first ``gap`` positions.
    """

    threshold: int
    gap: int
    gram: int
    seed: int

    @classmethod
    def of(cls, threshold: int) -> _MinimizerSampler:
        if threshold < 10:
            raise ValueError("A repeat must have at least 10 bytes.")
        return cls(
            threshold,
            min(threshold // 4, 160),
            min(threshold // 10, 8),
            min(threshold * 2 // 5, 255),
        )

    def samples(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted sample positions and the start of the first gap in which each is the minimizer."""
        grams = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
        samples, gap_starts = [], []
        for block_start in range(0, len(data) - self.gap + 1, _BLOCK_SIZE):
            block = grams[
                block_start : block_start + _BLOCK_SIZE + self.gap - 1
            ] & np.uint64((1 << 8 * self.gram) - 1)
            keys = (block * HASH_MULTIPLIER | _POSITION_MASK) - np.arange(
                len(block), dtype=np.uint64
            )
            minimizers = sliding_minima(keys, self.gap)
            run_starts = find_run_starts(minimizers)
            samples.append(
                block_start
                + (~minimizers[run_starts] & _POSITION_MASK).astype(np.int64)
            )
            gap_starts.append(block_start + run_starts)
        samples = np.concatenate(samples)
        gap_starts = np.concatenate(gap_starts)
        distinct_indices = find_run_starts(samples)
        return samples[distinct_indices], gap_starts[distinct_indices]


def _sample_suffixes(sampling: _MinimizerSampler, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        samples, gap_starts = sampling.samples(data)
        # The successor is the minimizer of the last gap fully inside the seed, so equal seeds have equal hops.
        last_gaps = samples + sampling.seed - sampling.gap - sampling.gram + 1
        hops = samples[np.searchsorted(gap_starts, last_gaps, "right") - 1] - samples
        rows = np.searchsorted(offsets, samples, "right") - 1
        stops = np.append(gap_starts[1:], samples[-1] + 1)
        gap_starts = np.maximum(gap_starts, offsets[rows])
        window_counts = (
            np.clip(offsets[rows + 1] - sampling.threshold + 1, gap_starts, stops)
            - gap_starts
        )
        starts = samples - offsets[rows]
        packed_positions = (
            starts << 32
            | hops << 24
            | (samples - gap_starts) << 16
            | (stops - gap_starts) << 8
            | window_counts
        )

        is_valid = (stops > gap_starts) & (samples + sampling.seed <= offsets[rows + 1])
        seeds = hash_ranges(
            data, samples[is_valid], samples[is_valid] + sampling.seed
        ).view(np.int64)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows[is_valid]),
                "seed": seeds,
                "place": packed_positions[is_valid],
            }
        )


def _find_tied_samples(
    texts: DataFrame, sampling: _MinimizerSampler, scratch: ScratchTables
) -> DataFrame:
    """Return the samples whose ``seed`` is not unique.

    ``start`` is the sample's offset. Counting from offset ``first``, ``gaps`` is the number of gaps
    in which it is the minimizer and ``windows`` is the number of windows assigned to it.
    """
    with scratch_tables(texts.sparkSession) as local_scratch:
        samples_df = local_scratch.save(
            texts.mapInArrow(partial(_sample_suffixes, sampling), _SAMPLE_SCHEMA)
        )
        tied_df = samples_df.join(
            local_scratch.repeated(samples_df, "seed"), "seed", "left_semi"
        )
        return scratch.save(tied_df.selectExpr("doc_id", "seed", *_UNPACK_EXPRS))


def _pair_ranks(threshold: int, batches: Batches) -> Batches:
    """Pair each suffix's rank with its successor's, given each document's sorted ``suffixes``.

    Only suffixes whose length is below the threshold and whose successor is still tied are emitted.
    """
    for batch in batches:
        start, rank, hop, length = (
            field.to_numpy() for field in batch["suffixes"].flatten().flatten()
        )
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["suffixes"]).to_numpy()
        )
        positions = rows << 32 | start
        successors = np.minimum(
            np.searchsorted(positions, positions + hop), len(positions) - 1
        )
        pairs = {
            "doc_id": batch["doc_id"].take(rows),
            "start": start,
            "rank": rank,
            "next_rank": rank[successors],
        }
        doubled = {"hop": hop + hop[successors], "length": hop + length[successors]}
        yield pa.record_batch(pairs | doubled).filter(
            (positions[successors] == positions + hop) & (length < threshold)
        )


def _run_prefix_doubling(
    tied_df: DataFrame, sampling: _MinimizerSampler, scratch: ScratchTables
) -> DataFrame:
    """Return the spans confirmed as repeats because their suffixes are still tied at or above the threshold.

    Suffixes with equal ``rank`` share a ``length``-byte prefix. Each suffix's successor starts ``hop`` bytes later.
    """
    suffixes_df = tied_df.selectExpr(
        "doc_id", "start", "seed AS rank", "hop", f"{sampling.seed} AS length"
    )
    repeat_dfs = [tied_df.selectExpr("doc_id", "start", "start AS stop").limit(0)]
    while not suffixes_df.where(F.col("length") < sampling.threshold).isEmpty():
        sorted_suffixes = F.sort_array(
            F.collect_list(F.struct("start", "rank", "hop", "length"))
        ).alias("suffixes")
        pairs_df = (
            suffixes_df.groupBy("doc_id")
            .agg(sorted_suffixes)
            .mapInArrow(partial(_pair_ranks, sampling.threshold), _RANK_PAIR_SCHEMA)
        )
        pairs_df = scratch.save(pairs_df)
        sorted_ties_df = (
            pairs_df.groupBy("rank", "next_rank")
            .count()
            .where("count > 1")
            .orderBy("rank", "next_rank")
        )
        ranks_df = scratch.save(
            sorted_ties_df.select(
                "rank", "next_rank", F.monotonically_increasing_id().alias("new_rank")
            )
        )
        reranked_df = pairs_df.join(ranks_df, ["rank", "next_rank"])
        suffixes_df = scratch.save(
            reranked_df.selectExpr(
                "doc_id", "start", "new_rank AS rank", "hop", "length"
            )
        )
        confirmed_df = suffixes_df.where(F.col("length") >= sampling.threshold)
        repeat_dfs.append(
            confirmed_df.selectExpr("doc_id", "start", "start + length AS stop")
        )
    return reduce(DataFrame.union, repeat_dfs)


def _find_boundary_samples(
    tied_df: DataFrame,
    confirmed_df: DataFrame,
    sampling: _MinimizerSampler,
    scratch: ScratchTables,
) -> DataFrame:
    """Collect each document's ``samples`` that may have repeats outside the confirmed spans, or share a seed with one."""
    # A window can only be a repeat if all its seeds are tied, which rules out the last windows of a tied run.
    tail_length = sampling.threshold - sampling.seed - sampling.gap + 1
    runs_df = assign_run_ids(
        tied_df.selectExpr(
            "doc_id", "seed", "windows", "first AS start", "first + gaps AS stop"
        )
    )
    windows_expr = f"least(windows, max(stop) OVER (PARTITION BY doc_id, run) - {tail_length} - start) AS windows"
    candidates_df = runs_df.selectExpr(
        "doc_id", "start AS first", "seed", windows_expr
    ).where("windows > 0")

    confirmed_ranges_df = confirmed_df.selectExpr(
        "doc_id AS id", "start AS low", f"stop - {sampling.threshold - 1} AS high"
    )
    joined_df = candidates_df.join(
        confirmed_ranges_df,
        F.expr("doc_id = id AND first >= low AND first + windows <= high"),
        "left",
    )
    samples_df = scratch.save(
        joined_df.select(*candidates_df.columns, F.isnull("id").alias("open"))
    )
    boundary_df = samples_df.join(
        scratch.save(samples_df.where("open").select("seed").distinct()),
        "seed",
        "left_semi",
    )
    return boundary_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "seed", "windows")).alias("samples")
    )


def _extract_passages(threshold: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        samples = pa.RecordBatch.from_struct_array(batch["samples"].flatten())
        rows = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["samples"]).to_numpy()
        )
        starts = offsets[rows] + samples["first"].to_numpy()
        stops = starts + samples["windows"].to_numpy() + threshold - 1
        passages = pa.array(
            [data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())],
            pa.binary(),
        )
        yield samples.add_column(0, "doc_id", batch["doc_id"].take(rows)).append_column(
            "passage", passages
        )


def _compare_windows(threshold: int, shard: pa.Table) -> pa.Table:
    """Return each distinct passage's runs of windows that occur more than once in the shard, counting passage copies."""
    (data, offsets), window_counts = (
        flatten_bytes(shard["passage"].combine_chunks()),
        shard["windows"].to_numpy(),
    )
    rows, starts = np.repeat(np.arange(len(shard)), window_counts), ranges(
        offsets[:-1], window_counts
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        np.frombuffer(data, np.uint8), threshold
    )[starts]
    window_codes = (
        unflatten_bytes(windows, threshold * np.arange(len(starts) + 1))
        .dictionary_encode()
        .indices.to_numpy()
    )
    is_repeated = (
        np.bincount(window_codes, shard["copies"].to_numpy()[rows])[window_codes] > 1
    )
    rows, starts = rows[is_repeated], starts[is_repeated]
    run_starts = find_run_starts(starts - np.arange(len(starts)))
    return pa.table(
        {
            **{name: shard[name].take(rows[run_starts]) for name in ("seed", "digest")},
            "shift": (starts[run_starts] - offsets[rows[run_starts]]).astype(np.int32),
            "run": np.diff(run_starts, append=len(starts)).astype(np.int32),
        }
    )


def _check_edges(
    texts: DataFrame,
    samples_df: DataFrame,
    threshold: int,
    shard_bytes: int,
    scratch: ScratchTables,
) -> DataFrame:
    """Return the spans of the samples' repeated windows. A sample's *passage* is the text covered by all its windows."""
    passages_df = texts.join(samples_df, "doc_id").mapInArrow(
        partial(_extract_passages, threshold), _PASSAGE_SCHEMA
    )
    passages_df = scratch.save(passages_df.withColumn("digest", F.xxhash64("passage")))
    distinct_df = scratch.save(
        passages_df.groupBy("seed", "digest", "windows", "passage").agg(
            F.count("*").alias("copies")
        )
    )

    seed_sizes_df = distinct_df.groupBy("seed").agg(
        (F.sum("windows") * threshold).alias("bytes")
    )
    skewed_seeds = LookupTable(
        seed_sizes_df.where(F.col("bytes") > shard_bytes / 2).select("seed"), ["seed"]
    )
    shard_count = math.ceil(
        (seed_sizes_df.agg(F.sum("bytes")).first()[0] or 1) / shard_bytes
    )
    shards_df = skewed_seeds.attach(distinct_df, "left_anti").withColumn(
        "shard", F.pmod("seed", F.lit(shard_count))
    )
    runs_df = scratch.save(
        shards_df.groupBy("shard").applyInArrow(
            lambda shard: _compare_windows(threshold, shard), _RUN_SCHEMA
        )
    )
    if not skewed_seeds.is_empty:
        # A skewed seed's passages would not fit in one task, so explode and count their windows instead.
        windows_df = skewed_seeds.attach(distinct_df, "inner").withColumn(
            "shift", F.expr("explode(sequence(0, windows - 1))")
        )
        hash_expr = f"xxhash64(substring(passage, shift + 1, {threshold})) AS name"
        windows_df = scratch.save(
            windows_df.selectExpr("seed", "digest", "shift", "copies", hash_expr)
        )
        duplicates_df = scratch.save(
            windows_df.groupBy("seed", "name")
            .agg(F.sum("copies").alias("n"))
            .where("n > 1")
        )
        skewed_runs_df = windows_df.join(duplicates_df, ["seed", "name"]).selectExpr(
            "seed", "digest", "shift", "1 AS run"
        )
        runs_df = runs_df.union(scratch.save(skewed_runs_df))
    matches_df = passages_df.join(runs_df, ["seed", "digest"])
    return matches_df.selectExpr(
        "doc_id",
        "first + shift AS start",
        f"first + shift + run + {threshold - 1} AS stop",
    )


def find_repeated_byte_spans(
    documents: DataFrame, threshold: int = 400, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Return the maximal byte spans (``doc_id``, ``start``, ``stop``) covered by repeats of ``threshold`` bytes.

    ``shard_bytes`` sets how much data a task compares at once in the boundary check. It does not affect the result.
    """
    sampling = _MinimizerSampler.of(threshold)
    texts = select_id_and_text(documents).where(
        f"doc_id IS NOT NULL AND octet_length(text) >= {threshold}"
    )
    with scratch_tables(documents.sparkSession) as scratch:
        with scratch_tables(documents.sparkSession) as local_scratch:
            tied_df = _find_tied_samples(texts, sampling, local_scratch)
            confirmed_df = scratch.save(
                merge_spans(_run_prefix_doubling(tied_df, sampling, local_scratch))
            )
            boundary_df = scratch.save(
                _find_boundary_samples(tied_df, confirmed_df, sampling, local_scratch)
            )
        return save(
            merge_spans(
                confirmed_df.union(
                    _check_edges(texts, boundary_df, threshold, shard_bytes, scratch)
                )
            )
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        keep_mask, kept_offsets = compute_keep_mask(batch["spans"], offsets)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": unflatten_bytes(
                    np.frombuffer(data, np.uint8)[keep_mask], kept_offsets
                ).cast(pa.binary()),
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(offsets) - np.diff(kept_offsets),
                "spans": batch["spans"],
            }
        )


def remove_repeated_bytes(
    documents: DataFrame, threshold: int = 400, shard_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every substring of ``threshold`` UTF-8 bytes that also occurs at another position in the corpus.

    All occurrences are removed, including those within one document. Returns one row per input row with
    ``doc_id``, ``kept`` (binary, since a span may split a character), ``n_bytes``, ``n_removed`` and the
    removed ``spans``.

    Null text is treated as empty, and texts are never truncated. Each id must identify a single text;
    duplicate rows count as repeats, so the text is removed from both. Rows with a null id are excluded
    from matching and returned intact. Other columns are ignored, and empty input returns no rows.
    """
    with_spans_df = attach_spans(
        select_id_and_text(documents),
        find_repeated_byte_spans(documents, threshold, shard_bytes),
    )
    return with_spans_df.mapInArrow(
        _remove_spans,
        f"doc_id long, kept binary, n_bytes long, n_removed long, spans {SPAN_ARRAY_TYPE}",
    )
