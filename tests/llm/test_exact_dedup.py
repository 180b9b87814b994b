"""Test exact deduplication and its hash index."""

from __future__ import annotations

from collections import Counter

import pandas as pd

from leadsmith.llm import queries
from leadsmith.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_documents_df, run_sql
from tests.support import TIGHT_LIMITS, override_limits


def test_groups_edge_case_rows_by_normalized_text(odd_documents, odd_rows):
    assert sort_rows(find_exact_duplicates(odd_documents).drop("row_key")) == sort_rows(
        brute_force.exact_duplicates(odd_rows)
    )


def test_resolves_hash_collisions_by_chaining_without_broadcast(
    odd_documents, odd_rows, tmp_path
):
    with override_limits(odd_documents.sparkSession, **TIGHT_LIMITS):
        actual = sort_rows(
            find_exact_duplicates(odd_documents, str(tmp_path), key_bits=4).drop(
                "row_key"
            )
        )
    assert actual == sort_rows(brute_force.exact_duplicates(odd_rows))
    assert pd.read_parquet(tmp_path / "buckets").chain.map(len).max() > 2


def test_splits_only_overflowing_buckets_into_contiguous_key_ranges(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(1000)]
    assert (
        find_exact_duplicates(
            create_documents_df(spark, rows), str(tmp_path), bucket_bytes=32 * 64
        )
        .where("kept")
        .count()
        == 1000
    )
    directory, buckets = (
        pd.read_parquet(tmp_path / name) for name in ("directory", "buckets")
    )

    global_depth = directory.local_depth.max()
    assert (
        sorted(directory.slot) == list(range(2**global_depth))
        and directory.local_depth.nunique() > 1
    )
    assert (
        directory.groupby("bucket").slot.transform("size")
        == 2 ** (global_depth - directory.local_depth)
    ).all()
    assert (
        buckets.bucket.value_counts().max() <= 32
        and buckets.sort_values("key").bucket.is_monotonic_increasing
    )


def test_keeps_one_unmodified_row_per_duplicate_group(odd_documents, odd_rows):
    deduplicated_rows = drop_exact_duplicates(odd_documents).collect()
    assert set(deduplicated_rows) <= set(odd_documents.collect())
    keep_id_by_digest = {
        digest: keep_id
        for _, keep_id, _, _, digest in brute_force.exact_duplicates(odd_rows)
    }
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(
        keep_id_by_digest.values()
    )


def test_deduplicates_heavily_repeated_row_and_preserves_columns_without_broadcast(
    spark,
):
    documents_df = create_documents_df(
        spark, [(1, "same")] * 200 + [(2, "same"), (3, "other")]
    )
    with override_limits(spark, **TIGHT_LIMITS):
        assert sort_rows(drop_exact_duplicates(documents_df)) == sort_rows(
            documents_df.where("doc_id != 2").distinct()
        )


def test_empty_input_returns_no_rows(no_documents):
    assert find_exact_duplicates(no_documents).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    assert sort_rows(queries.exact_duplicate_groups(spark, sample_dir)) == run_sql(
        sample_dir, queries.EXACT_DUPLICATE_GROUPS_SQL
    )
