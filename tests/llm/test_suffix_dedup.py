"""Test removal of duplicate byte spans against brute-force substring counting."""

from __future__ import annotations

import random

import pytest

from leadsmith.llm import queries, suffix_dedup
from leadsmith.llm.suffix_dedup import remove_repeated_bytes, find_repeated_byte_spans
from leadsmith.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_documents_df, prose

COLUMNS = ("doc_id", "n_bytes", "n_removed", "size(spans)", "kept")


def make_near_threshold_pairs(rng: random.Random) -> list[tuple]:
    """Build text pairs sharing a prefix, middle or suffix of a length below, at or above the 400-byte threshold."""
    texts = []
    for length in (399, 400, 401, 480, 700):
        for before, after in ((0, 0), (0, 40), (40, 0), (40, 40)):
            shared = prose(rng, 200)[:length]
            texts += [
                f"{prose(rng, before)}{delimiter * before}{shared}{delimiter * after}{prose(rng, after)}"
                for delimiter in "<>"
            ]
    text_to_split = prose(rng, 200)[:600]
    return list(
        enumerate(
            [
                *texts,
                text_to_split,
                prose(rng, 99) + text_to_split[:300],
                text_to_split[300:] + prose(rng, 99),
            ],
            3000,
        )
    )


def test_edge_cases_and_near_threshold_repeats_match_brute_force(spark, odd_rows):
    rows = odd_rows + make_near_threshold_pairs(random.Random(1))
    actual_df = remove_repeated_bytes(create_documents_df(spark, rows)).selectExpr(
        *COLUMNS
    )
    assert sort_rows(actual_df) == sort_rows(
        brute_force.remove_duplicate_byte_spans(rows)
    )


@pytest.mark.parametrize("threshold", [13, 31])
def test_removes_overlapping_repeats_with_small_alphabet(spark, threshold):
    rng = random.Random(threshold)
    fragments = ["a", "b", "é"] if threshold < 20 else ["abab", "aab", "b" * 9, "éa"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(90))))
        for doc_id in range(80)
    ]
    expected = brute_force.remove_duplicate_byte_spans(rows, threshold)
    assert (
        0.1 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.99
    )
    actual_df = remove_repeated_bytes(
        create_documents_df(spark, rows), threshold, shard_bytes=4000
    )
    assert sort_rows(actual_df.selectExpr(*COLUMNS)) == sort_rows(expected)


def test_prefix_doubling_finds_approximate_span_without_boundary_check(
    spark, monkeypatch
):
    empty_spans_df = create_small_dataframe(
        spark, [], "doc_id long, start int, stop int"
    )
    monkeypatch.setattr(suffix_dedup, "_check_edges", lambda *_: empty_spans_df)
    text = prose(random.Random(2), 2000)
    spans = find_repeated_byte_spans(
        create_documents_df(spark, [(1, f"<{text}"), (2, f">{text}")])
    ).collect()
    assert len(spans) == 2 and all(
        span.start < 100 and span.stop > len(text) - 250 for span in spans
    )


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_bytes(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (*row[:4], brute_force.sha256(row[4]))
        for row in brute_force.remove_duplicate_byte_spans(sample_rows)
    ]
    assert sort_rows(queries.repeated_bytes(spark, sample_dir)) == sort_rows(expected)
