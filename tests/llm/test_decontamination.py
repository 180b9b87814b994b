"""Test benchmark overlap detection against a brute-force reference. The benchmark items are synthetic."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from leadsmith.llm import decontamination, queries
from leadsmith.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from leadsmith.llm.tables import save
from leadsmith.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_documents_df, prose
from tests.support import TIGHT_LIMITS, override_limits

QUESTION = "Which of the 13 rivers of Élan flows north through the salt marsh?"
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, f"{QUESTION} Name its source."),
    (9, f"{QUESTION} Name its source."),
    (3, "spam, spam; SPAM"),
    (4, "12345"),
    (5, None),
    (6, "?!"),
    (None, "one"),
]
SUMMARY_EXPRS = (
    "size(hit_words)",
    "size(item_ids)",
    "sha2(array_join(item_ids, ','), 256)",
)


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_small_dataframe(spark, items, "item_id long, text string").selectExpr(
        "*", "1 AS words", "2 AS key"
    )


@pytest.fixture(scope="module")
def rows(odd_rows) -> list[tuple]:
    rng = random.Random(5)
    overlap_texts = [
        f"{prose(rng, 247)} {QUESTION}",
        f"{prose(rng, 248)} {QUESTION}",
        QUESTION.replace(" ", " -- ").replace("river", "RIVER"),
        QUESTION.lower(),
        QUESTION.removesuffix(" marsh?"),
        f"{QUESTION} {QUESTION} Name its source",
    ]
    return [
        *odd_rows,
        *enumerate(overlap_texts, 3000),
        (None, QUESTION),
        (3000, overlap_texts[0]),
    ]


@pytest.mark.parametrize(
    "lowered", [{}, TIGHT_LIMITS | {"rowsPerTask": 400}], ids=["broadcast", "shuffled"]
)
def test_contamination_matches_brute_force(spark, rows, lowered):
    with override_limits(spark, **lowered):
        actual = find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark)
        )
        actual = sort_rows(
            actual.selectExpr("doc_id", "n_words", *SUMMARY_EXPRS, "contaminated")
        )
    assert actual == sort_rows(brute_force.detect_contamination(rows, BENCHMARK_ITEMS))
    contaminated_by_id = {row[0]: row[-1] for row in actual}
    assert [contaminated_by_id[doc_id] for doc_id in range(3000, 3006)] == [
        True,
        False,
        True,
        False,
        False,
        True,
    ]


def test_scan_prunes_most_windows_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch
):
    rng, saved_dfs = random.Random(6), []
    items = [(i, prose(rng, 32)) for i in range(100)]
    rows = [(i, f"{prose(rng, 1000)} {items[i][1]}") for i in range(20)]
    monkeypatch.setattr(
        decontamination, "save", lambda df: saved_dfs.append(save(df)) or saved_dfs[-1]
    )
    with override_limits(spark, broadcastBytes=8000):
        actual = find_contamination(
            create_documents_df(spark, rows), create_benchmark_df(spark, items)
        )
        actual = sort_rows(
            actual.selectExpr("doc_id", "n_words", *SUMMARY_EXPRS, "contaminated")
        )
    assert actual == sort_rows(brute_force.detect_contamination(rows, items))
    true_match_count = 20 * 20
    window_count = 20 * 1020
    assert true_match_count < saved_dfs[-1].where("listed").count() < 0.1 * window_count


def test_drops_contaminated_rows_and_preserves_clean_rows(spark, rows):
    documents_df = create_documents_df(spark, rows)
    clean_df = drop_contaminated(documents_df, create_benchmark_df(spark))
    assert clean_df.columns == documents_df.columns
    expected = [
        row
        for row, result in zip(
            rows, brute_force.detect_contamination(rows, BENCHMARK_ITEMS)
        )
        if not result[-1]
    ]
    assert sort_rows(clean_df.select("doc_id", "text")) == sort_rows(expected)


def test_removes_contaminated_spans_from_original_text(spark):
    rows = [
        (1, f"«Dear»  Sir:\n{QUESTION}\tYours, É."),
        (2, QUESTION),
        (3, None),
        (4, " Clean. "),
        (5, "- One more"),
    ]
    clean_df = remove_contaminated_spans(
        create_documents_df(spark, rows), create_benchmark_df(spark)
    ).select("doc_id", "text", "hit_words")
    expected_texts = ["«Dear»  Sir:\nYours, É.", "", None, " Clean. ", "- more"]
    assert sort_rows(clean_df) == [
        (doc_id, text, "mine") for doc_id, text in enumerate(expected_texts, 1)
    ]


def test_empty_tables(spark, no_documents):
    assert find_contamination(no_documents, create_benchmark_df(spark)).collect() == []
    result_df = find_contamination(
        create_documents_df(spark, [(1, QUESTION)]), create_benchmark_df(spark, [])
    )
    assert sort_rows(result_df.drop("row_key")) == [(1, 13, [], [], False)]


def test_query_matches_brute_force_on_sample_tables(spark, sample_dir, sample_rows):
    items = pd.read_parquet(f"{sample_dir}/benchmark.parquet").to_numpy().tolist()
    assert sort_rows(queries.benchmark_overlap(spark, sample_dir)) == sort_rows(
        brute_force.detect_contamination(sample_rows, items)
    )
