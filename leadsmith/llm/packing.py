"""Best-fit packing (Ding et al. 2024): build training sequences, splitting only documents longer than one sequence."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadsmith.functions.sql import unique_column_name
from leadsmith.llm.tables import select_id_and_text, save
from leadsmith.llm.texts import (
    Batches,
    lengths_to_offsets,
    unflatten_bytes,
    ranges,
    slice_batches,
)
from leadsmith.llm.tokens import TextEncoder, default_tokenizer_path

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _tokenize_batches(
    encoder: TextEncoder, capacity: int, end_id: int, batches: Batches
) -> Batches:
    for batch in slice_batches(batches):
        token_ids, offsets = encoder(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        stops = (
            doc_lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        starts = np.maximum(stops - capacity, 0)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": stops - starts,
                "ids": unflatten_bytes(
                    token_ids, 4 * lengths_to_offsets(stops - starts)
                ).cast(pa.binary()),
            }
        )


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. Returns ``doc_id``, ``piece``,
    ``start``, ``length`` and ``ids`` (little-endian 32-bit integers). The tokenizer defaults to
    ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    Null and empty texts produce only ``end_id``. Duplicate rows and rows with a null id are processed
    normally. Other columns are ignored, and empty input returns no rows.
    """
    encoder = TextEncoder(tokenizer_file or default_tokenizer_path())
    return select_id_and_text(documents).mapInArrow(
        partial(_tokenize_batches, encoder, capacity, end_id), _PIECE_SCHEMA
    )


class OpenBins:
    """Open bins grouped by free space, with a segment tree tracking which groups are non-empty."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.exists = [False] * (2 * self.leaves)
        self.bins = [[] for _ in range(capacity + 1)]

    def put(self, free_space: int, bin_id: int) -> None:
        self.bins[free_space].append(bin_id)
        node = self.leaves + free_space
        while node and not self.exists[node]:
            self.exists[node] = True
            node >>= 1

    def take(self, required_space: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin and return its free space and id, or None if no bin has enough space."""
        exists = self.exists
        node = self.leaves + required_space
        while not exists[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not exists[2 * node])
        free_space = node - self.leaves
        bin_id = self.bins[free_space].pop()
        exists[node] = bool(self.bins[free_space])
        while node > 1 and not (exists[node] or exists[node ^ 1]):
            node >>= 1
            exists[node] = False
        return free_space, bin_id


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in input order, to the best-fitting bin and return the bin ids and offsets within the bins."""
    open_bins = OpenBins(capacity)
    num_bins = 0
    bin_ids = []
    offsets = []
    for length in lengths:
        free_space, bin_id = open_bins.take(length) or (capacity, num_bins)
        num_bins = max(num_bins, bin_id + 1)
        if free_space > length:
            open_bins.put(free_space - length, bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
    return bin_ids, offsets


def _pack_shard(capacity: int, num_shards: int, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by(
        [("length", "descending"), ("doc_id", "ascending"), ("row", "ascending")]
    )
    bin_ids, offsets = pack_best_fit(shard["length"].to_pylist(), capacity)
    sequence_ids = np.array(bin_ids) * num_shards + shard["shard"][0].as_py()
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def pack_sequences(
    pieces: DataFrame, capacity: int = 2048, pieces_per_shard: int = 200_000
) -> DataFrame:
    """Assign each piece (``doc_id``, ``length``) a ``sequence_id`` and ``offset`` using best-fit decreasing.

    Pieces are hash-partitioned into shards of about ``pieces_per_shard`` rows, so each shard follows the
    corpus length distribution and wastes little more than its last sequence. Length ties are broken by id.
    Existing ``sequence_id`` and ``offset`` columns are replaced; other columns are preserved. A length
    outside 1 to ``capacity`` raises an error.
    """
    row_id_col = unique_column_name(pieces, "row")
    is_valid_length = F.col("length").between(1, capacity)
    validated_length = F.when(is_valid_length, F.col("length")).otherwise(
        F.raise_error(f"A piece must have 1 to {capacity} tokens.")
    )
    unassigned_df = pieces.drop("sequence_id", "offset")
    indexed_df = save(
        unassigned_df.withColumns(
            {"length": validated_length, row_id_col: F.monotonically_increasing_id()}
        )
    )

    num_shards = math.ceil(max(indexed_df.count(), 1) / pieces_per_shard)
    sharded_df = indexed_df.selectExpr(
        f"{row_id_col} AS row",
        "doc_id",
        "length",
        f"pmod(xxhash64({row_id_col}), {num_shards}) AS shard",
    )
    assignments_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _pack_shard(capacity, num_shards, shard),
        "row long, sequence_id long, offset long",
    )
    return indexed_df.join(
        save(assignments_df).withColumnRenamed("row", row_id_col), row_id_col
    ).drop(row_id_col)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, with the pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )
