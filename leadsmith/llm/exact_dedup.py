"""Exact deduplication with an extendible hash index (Fagin et al. 1979) on shared storage, using only Spark SQL.

Each text is keyed by its hash. The leading bits of the key select a directory slot, which points to
a bucket, so each bucket covers a key range. The task processing a bucket compares texts with equal
keys byte for byte and resolves collisions by chaining. Texts with a unique key are not shuffled to it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadsmith.llm.tables import (
    ScratchTables,
    select_id_and_text,
    row_key,
    save,
    scratch_tables,
    filter_kept_documents,
)
from leadsmith.operators.joins import LookupTable, join_lookup
from leadsmith.runtime import new_scratch_path

# Matches every run of ASCII whitespace that is not already a single space.
_WHITESPACE_TO_NORMALIZE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_ENTRY_BYTES = 64
# Keys with more rows than this are pre-aggregated before repartitioning by bucket.
_HOT_KEY_THRESHOLD = 16


@dataclass(frozen=True)
class HashDirectory:
    """A directory of ``2 ** depth`` slots, each with its bucket's ``local_depth``. A bucket's id is its first slot."""

    slots: LookupTable
    depth: int
    key_bits: int

    @classmethod
    def build(
        cls, key_loads_df: DataFrame, key_bits: int, capacity: int
    ) -> HashDirectory:
        """Split buckets until each bucket's total ``load`` is within ``capacity`` or all key bits are used."""
        total_load = key_loads_df.agg(F.sum("load")).first()[0] or 0
        depth = min(int(math.log2(max(total_load / capacity, 1))), key_bits)
        slots_df = key_loads_df.sparkSession.range(1 << depth).selectExpr(
            "id AS slot", f"{depth} AS local_depth"
        )
        while True:
            directory = cls(LookupTable(slots_df, ["slot"]), depth, key_bits)
            bucket_status_df = (
                directory.locate(key_loads_df)
                .groupBy("bucket")
                .agg((F.sum("load") > capacity).alias("overfull"))
            )
            overflow_lookup = LookupTable(
                bucket_status_df.where("overfull"), ["bucket"]
            )
            if overflow_lookup.is_empty or depth == key_bits:
                return directory
            flagged_slots_df = overflow_lookup.attach(
                directory.slots.table.withColumn("bucket", directory.bucket())
            )
            local_depth_expr = "local_depth + int(overfull IS NOT NULL) AS local_depth"
            slots_df = flagged_slots_df.selectExpr(
                "explode(array(2 * slot, 2 * slot + 1)) AS slot", local_depth_expr
            )
            depth = depth + 1

    def bucket(self) -> Column:
        return F.expr(
            f"slot >> ({self.depth} - local_depth) << ({self.depth} - local_depth)"
        )

    def locate(self, keyed_df: DataFrame) -> DataFrame:
        """Add a ``bucket`` column by looking up each ``key`` in the directory."""
        with_slots_df = self.slots.attach(
            keyed_df.withColumn("slot", F.shiftright("key", self.key_bits - self.depth))
        )
        return with_slots_df.withColumn("bucket", self.bucket()).drop(
            "slot", "local_depth"
        )


def _build_hash_chains(entries_df: DataFrame, directory: HashDirectory) -> DataFrame:
    """Build a collision ``chain`` for each ``bucket`` and ``key``, with one entry per distinct text."""
    partitioned_df = directory.locate(entries_df).repartition("bucket")
    chain_entries_df = partitioned_df.groupBy("bucket", "key", "text").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    chains_df = chain_entries_df.groupBy("bucket", "key").agg(
        F.collect_list(F.struct("first", "copies", "text")).alias("chain")
    )
    # Retain the text only where it is needed to resolve a hash collision.
    pruned_chain_expr = "transform(chain, link -> struct(link.first, link.copies, if(size(chain) > 1, link.text, NULL) AS text))"
    return chains_df.withColumn(
        "chain", F.expr(pruned_chain_expr)
    ).sortWithinPartitions("bucket", "key")


def _build_hash_entries(
    texts_df: DataFrame, key_stats_df: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the hash index entries and the duplicate candidates (rows whose key is not unique)."""
    candidates_df = scratch.save(
        join_lookup(
            texts_df,
            key_stats_df.where("copies > 1").select("key", "copies"),
            ["key"],
            "inner",
        )
    )
    cold_key_df = candidates_df.where(F.col("copies") <= _HOT_KEY_THRESHOLD).selectExpr(
        "key", "text", "first", "1L AS copies"
    )
    hot_key_df = (
        candidates_df.where(F.col("copies") > _HOT_KEY_THRESHOLD)
        .groupBy("key", "text")
        .agg(F.min("first"), F.count("*"))
    )
    unique_key_df = key_stats_df.where("copies = 1").selectExpr(
        "key", "string(NULL)", "first", "copies"
    )
    return cold_key_df.union(hot_key_df).union(unique_key_df), candidates_df


def find_exact_duplicates(
    documents: DataFrame,
    index_path: str | None = None,
    bucket_bytes: int = 256 * 1024,
    key_bits: int = 63,
) -> DataFrame:
    """Group documents whose texts are identical after collapsing each run of ASCII whitespace to one space.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the minimum id in its group),
    ``group_size``, ``kept``, ``text_sha256`` (of the normalised text) and ``row_key``. The ``directory``
    and ``buckets`` tables are written to a new folder at ``index_path``, by default inside the shared
    folder. ``bucket_bytes`` and ``key_bits`` affect only the index layout, not the result.

    Null text is treated as empty, and long texts are never truncated. Null ids sort last within a
    group, so ``keep_id`` is null only if every id in the group is null. Identical rows are each counted
    and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    index_path = index_path or new_scratch_path(spark, "hash-index")
    texts_df = (
        select_id_and_text(
            documents,
            F.struct(
                F.isnull("doc_id").alias("nameless"), row_key().alias("row")
            ).alias("first"),
        )
        .withColumn(
            "text", F.regexp_replace("text", _WHITESPACE_TO_NORMALIZE_PATTERN, " ")
        )
        .select(
            "first",
            "text",
            F.shiftrightunsigned(F.xxhash64("text"), 64 - key_bits).alias("key"),
        )
    )
    row_hashes_df = save(
        texts_df.selectExpr(
            "key",
            "first",
            "octet_length(text) AS bytes",
            "sha2(text, 256) AS text_sha256",
        )
    )

    with scratch_tables(spark) as scratch:
        agg_exprs = (
            F.min("first").alias("first"),
            F.count("*").alias("copies"),
            F.max("bytes").alias("bytes"),
        )
        key_stats_df = scratch.save(row_hashes_df.groupBy("key").agg(*agg_exprs))
        # A key cannot be split across buckets, so cap its load to stop skewed keys repeatedly doubling the directory.
        shuffle_bytes_expr = f"{_ENTRY_BYTES} + if(copies > 1, bytes * least(copies, {_HOT_KEY_THRESHOLD}), 0)"
        key_loads_df = key_stats_df.selectExpr(
            "key", f"least({shuffle_bytes_expr}, {bucket_bytes / 8}D) AS load"
        )
        directory = HashDirectory.build(key_loads_df, key_bits, bucket_bytes)
        save(
            directory.slots.table.withColumn("bucket", directory.bucket()),
            f"{index_path}/directory",
        )

        entries_df, candidates_df = _build_hash_entries(texts_df, key_stats_df, scratch)
        buckets_df = save(
            _build_hash_chains(entries_df, directory), f"{index_path}/buckets"
        )
        chain_entries_df = buckets_df.select(
            "bucket", "key", F.posexplode("chain").alias("link", "entry")
        )
        collision_lookup = LookupTable(
            chain_entries_df.where("link > 0").select("key", "entry.text", "link"),
            ["key", "text"],
        )
        if collision_lookup.is_empty:
            row_hashes_df = row_hashes_df.withColumn("link", F.lit(0))
        else:
            collisions_df = (
                collision_lookup.attach(candidates_df, "inner")
                .select("first", "link")
                .distinct()
            )
            row_hashes_df = join_lookup(row_hashes_df, collisions_df, ["first"]).fillna(
                0, "link"
            )

    groups_df = chain_entries_df.selectExpr(
        "bucket", "key", "link", "entry.first.row AS keeper", "entry.copies"
    )
    return (
        directory.locate(row_hashes_df)
        .join(groups_df, ["bucket", "key", "link"])
        .selectExpr(
            "first.row.doc_id",
            "keeper.doc_id AS keep_id",
            "copies AS group_size",
            "keeper = first.row AS kept",
            "text_sha256",
            "first.row AS row_key",
        )
    )


def drop_exact_duplicates(
    documents: DataFrame, index_path: str | None = None
) -> DataFrame:
    """Keep one row per group found by `find_exact_duplicates`, with all columns unchanged."""
    return filter_kept_documents(
        documents, find_exact_duplicates(documents, index_path)
    )
