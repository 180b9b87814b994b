"""SimHash near-duplicate detection (Charikar 2002) with Golay-code blocking and Hamming distance verification."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.components import connected_components, union_edges
from leadsmith.llm.golay import GolayKeyGenerator
from leadsmith.llm.tables import (
    ScratchTables,
    select_id_and_text,
    row_key,
    save,
    scratch_tables,
    filter_kept_documents,
)
from leadsmith.llm.texts import (
    LOWERCASE_WHITESPACE_SPLIT_TABLE,
    Batches,
    hash_ranges,
    ranges,
    find_run_starts,
    slice_batches,
    split_words,
)
from leadsmith.operators.joins import join_lookup

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
# Above this many fingerprints, 24-bit keys collide so often that 36-bit keys are cheaper.
_WIDE_KEY_THRESHOLD = 500_000_000
_KEYS_PER_GROUP = 100_000
_ROWS_PER_STEP = 1_024


def _fingerprint_batches(shingle: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        words = split_words(batch["text"], LOWERCASE_WHITESPACE_SPLIT_TABLE)
        n_words = np.diff(words.bounds)
        n_shingles = np.maximum(n_words - shingle + 1, n_words > 0)
        rows, starts = np.repeat(np.arange(len(batch)), n_shingles), ranges(
            words.bounds[:-1], n_shingles
        )
        stops = np.minimum(starts + shingle, words.bounds[rows + 1])
        hash_bytes = hash_ranges(
            words.data, words.offsets[starts], words.offsets[stops] - 1
        ).view(np.uint8)
        histograms = (
            np.bincount(256 * rows + hash_bytes[byte::8], minlength=256 * len(batch))
            for byte in range(8)
        )
        n_ones = np.hstack(
            [histogram.reshape(-1, 256) @ _BYTE_TO_BITS for histogram in histograms]
        )
        fingerprints = (
            np.packbits(2 * n_ones > n_shingles[:, None], axis=1, bitorder="little")
            .view(np.int64)
            .ravel()
        )
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(fingerprints)
        )


def compute_fingerprints(documents: DataFrame, shingle: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key`` and 64-bit SimHash ``fingerprint`` over ``shingle``-word shingles."""
    df = select_id_and_text(documents, row_key().alias("row_key"))
    return df.mapInArrow(
        partial(_fingerprint_batches, shingle),
        df.drop("text").schema.add("fingerprint", "long"),
    )


def _generate_blocking_keys(keys_of: GolayKeyGenerator, batches: Batches) -> Batches:
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_STEP):
            fingerprints = batch["fingerprint"].slice(offset, _ROWS_PER_STEP).to_numpy()
            positions, keys = keys_of(fingerprints)
            yield pa.record_batch({"key": keys, "fingerprint": fingerprints[positions]})


def _verify_candidates(max_distance: int, group: pa.Table) -> pa.Table:
    """Compare fingerprints with the same key and tile, returning only a spanning forest of the matching pairs."""
    keys, tiles, fingerprints = (
        group[name].to_numpy() for name in ("key", "tile", "fingerprint")
    )
    order = np.lexsort((tiles, keys))
    tile_starts = find_run_starts(keys[order], tiles[order])
    tile_sizes = np.diff(tile_starts, append=len(order))
    tile_ends = np.repeat(tile_starts + tile_sizes, tile_sizes)
    fingerprints = fingerprints[order]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)

    roots = np.arange(len(distinct))
    active = np.arange(len(order))
    for offset in range(1, tile_sizes.max()):
        active = active[active + offset < tile_ends[active]]
        matches = active[
            np.bitwise_count(
                (fingerprints[active] ^ fingerprints[active + offset]).view(np.uint64)
            )
            <= max_distance
        ]
        roots = union_edges(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(distinct))
    return pa.table({"node": distinct[has_parent], "root": distinct[roots[has_parent]]})


def link_fingerprints(
    fingerprints: DataFrame,
    scratch: ScratchTables,
    max_distance: int = 4,
    block: int = 512,
    segments: int | None = None,
) -> DataFrame:
    """Return edges spanning the components of distinct ``fingerprints`` linked within ``max_distance`` bits.

    Oversized buckets are split into blocks of about ``block`` fingerprints. Each pair of blocks is
    compared in its own tile, so no task holds a large bucket and no comparison is missed.
    """
    segments = segments or (3 if fingerprints.count() > _WIDE_KEY_THRESHOLD else 2)
    generate_keys = partial(
        _generate_blocking_keys, GolayKeyGenerator(max_distance, segments)
    )
    keyed = scratch.save(
        fingerprints.select("fingerprint").mapInArrow(
            generate_keys, "key long, fingerprint long"
        )
    )

    hot_keys = (
        keyed.groupBy("key")
        .agg(F.ceil(F.count("*") / block).alias("blocks"))
        .where("blocks > 2")
    )
    salted = join_lookup(keyed, hot_keys, ["key"]).withColumn(
        "own", F.expr("pmod(xxhash64(fingerprint), blocks)")
    )
    other_blocks = "array_remove(sequence(0L, blocks - 1), own)"
    tiles = f"coalesce(transform({other_blocks}, other -> least(own, other) * blocks + greatest(own, other)), array(0L))"
    tiled = salted.selectExpr("key", "fingerprint", f"explode({tiles}) AS tile")

    group_count = math.ceil(max(tiled.count(), 1) / _KEYS_PER_GROUP)
    groups = tiled.withColumn(
        "group", F.pmod(F.xxhash64("key", "tile"), F.lit(group_count))
    ).groupBy("group")
    return groups.applyInArrow(
        lambda group: _verify_candidates(max_distance, group), "node long, root long"
    )


def find_near_duplicates(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Text is split on ASCII whitespace, with A-Z lowercased; a text with fewer than ``shingle`` words
    is a single shingle. Returns one row per input row with ``doc_id``, ``fingerprint``, ``component_id``
    (the smallest id in the group), ``kept`` (whether it is the group's representative) and ``row_key``.

    Null and empty texts have fingerprint 0 and are matched like any other; texts are never truncated.
    Null ids sort last in their group, so ``component_id`` is null only if every member's id is null.
    Duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    fingerprinted = save(compute_fingerprints(documents, shingle))
    with scratch_tables(documents.sparkSession) as scratch:
        first_row = F.min(
            F.struct(F.isnull("doc_id").alias("nameless"), "row_key")
        ).alias("first")
        distinct = scratch.save(fingerprinted.groupBy("fingerprint").agg(first_row))
        roots = connected_components(
            link_fingerprints(distinct, scratch, max_distance), scratch
        )
        components = distinct.join(
            roots.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        components = scratch.save(
            components.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives = scratch.save(
            components.groupBy("root").agg(F.min("first")["row_key"].alias("leader"))
        )
        representative_lookup = save(
            components.join(representatives, "root").select("fingerprint", "leader")
        )
    return fingerprinted.join(representative_lookup, "fingerprint").selectExpr(
        "doc_id",
        "fingerprint",
        "leader.doc_id AS component_id",
        "leader = row_key AS kept",
        "row_key",
    )


def drop_near_duplicates(
    documents: DataFrame, shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one row from each `find_near_duplicates` group, preserving all columns."""
    return filter_kept_documents(
        documents, find_near_duplicates(documents, shingle, max_distance)
    )
