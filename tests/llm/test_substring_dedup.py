"""Test the FM-index and removal of word sequences seen in earlier documents against brute force."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from leadsmith.llm import queries, substring_dedup, tables
from leadsmith.llm.fm_index import FmIndex, WaveletTree
from leadsmith.llm.substring_dedup import remove_repeated_words
from leadsmith.llm.texts import lengths_to_offsets, split_words
from tests.llm import brute_force
from tests.llm.corpora import sort_rows, create_documents_df

COLUMNS = ("doc_id", "n_words", "n_removed", "text")
many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@many_examples
@given(
    st.lists(
        st.none() | st.text(" \t\n\v\f\rab\u00a0é\0", max_size=12),
        min_size=2,
        max_size=6,
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = split_words(pa.array(texts, pa.string()).slice(1))
    flat_words = [word.decode()[:-1] for word in words.array().to_pylist()]
    assert [flat_words[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == list(
        map(brute_force.words, texts[1:])
    )


def test_word_hashes_are_position_independent_and_sensitive_to_every_byte():
    pad_lengths = [
        (before, length - before)
        for length in range(70)
        for before in range(length + 1)
    ]
    words = [
        f"{'a' * before}{char}{'a' * after}"
        for before, after in pad_lengths
        for char in "b\0"
    ]
    hashes = (
        split_words(pa.array([" ".join(words), None, "\n\t".join(reversed(words))]))
        .hashes()
        .tolist()
    )
    assert hashes == hashes[::-1] and len(set(hashes)) == len(words)
    assert split_words(pa.array([None, " "])).hashes().tolist() == []


@many_examples
@given(st.lists(st.integers(0, 40), min_size=1, max_size=150))
def test_wavelet_tree_rank_matches_prefix_counts(sequence):
    symbols, positions = np.array(
        [(s, p) for s in range(max(sequence) + 1) for p in range(len(sequence) + 1)]
    ).T
    counts = WaveletTree(np.array(sequence)).rank(symbols, positions)
    assert counts.tolist() == [
        sequence[:position].count(symbol)
        for symbol, position in zip(symbols, positions)
    ]


def test_wavelet_tree_size_is_close_to_entropy():
    sequence = np.random.default_rng(0).zipf(1.6, 50_000) % 4096
    probabilities = np.unique(sequence, return_counts=True)[1] / len(sequence)
    assert (
        64 * len(WaveletTree(sequence).bits) / len(sequence)
        < -(probabilities @ np.log2(probabilities)) + 1
        < 6
    )


@many_examples
@given(
    st.lists(
        st.tuples(st.integers(0, 5), st.text("abc", min_size=1, max_size=15)),
        min_size=1,
        max_size=8,
    ),
    st.text("abcd", min_size=1, max_size=15),
    st.integers(0, 6),
)
def test_matching_statistics_returns_longest_matches_in_earlier_documents(
    passages, query_text, doc_id
):
    def encode_symbols(text: str) -> np.ndarray:
        return np.array([ord(letter) - ord("a") for letter in text])

    ids, texts = zip(*passages)
    index = FmIndex(
        encode_symbols("".join(texts)),
        lengths_to_offsets(list(map(len, texts))),
        np.array(ids),
    )
    stops = np.arange(1, len(query_text) + 1)
    earlier_text = "|".join(text for i, text in passages if i < doc_id)
    actual = index.matching_statistics(
        encode_symbols(query_text), 0 * stops, stops, np.full(len(stops), doc_id)
    )
    assert actual.tolist() == [
        max(n for n in range(stop + 1) if query_text[stop - n : stop] in earlier_text)
        for stop in stops
    ]


def test_edge_case_deduplication_matches_brute_force(odd_documents, odd_rows):
    actual_df = remove_repeated_words(odd_documents, shard_words=600).select(*COLUMNS)
    assert sort_rows(actual_df) == sort_rows(
        brute_force.remove_duplicate_windows(odd_rows)
    )


def test_sharding_skewed_anchors_preserves_matches(spark):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randrange(60))))
        for doc_id in range(150)
    ]
    actual_df = remove_repeated_words(
        create_documents_df(spark, rows), window=8, shard_words=400
    ).select(*COLUMNS)
    assert sort_rows(actual_df) == sort_rows(
        brute_force.remove_duplicate_windows(rows, window=8)
    )


def test_shuffles_text_in_batches_and_deletes_intermediate_tables(spark, monkeypatch):
    original_save, writes = tables.save, []

    def save_and_record(df, location):
        saved_df = original_save(df, location)
        live_schemas = [
            write["columns"] for write in writes if Path(write["location"]).exists()
        ]
        writes.append(
            {
                "location": location,
                "columns": df.columns,
                "rows": saved_df.count(),
                "kept": live_schemas,
            }
        )
        return saved_df

    monkeypatch.setattr(tables, "save", save_and_record)
    rows = [
        (doc_id, " ".join(f"w{doc_id % 60}-{position}" for position in range(40)))
        for doc_id in range(120)
    ]
    actual_df = remove_repeated_words(create_documents_df(spark, rows)).select(*COLUMNS)
    assert sort_rows(actual_df) == sort_rows(brute_force.remove_duplicate_windows(rows))
    for id_column in ("doc_id", "first_id"):
        batch_writes = [
            write for write in writes if {id_column, "passage"} <= set(write["columns"])
        ]
        assert (
            max(write["rows"] for write in batch_writes)
            < sum(write["rows"] for write in batch_writes) / 2
        )
        assert not any(["doc_id", "anchor"] in write["kept"] for write in batch_writes)


def test_anchors_are_packed_per_bucket_without_hot_key_skew():
    texts = ["the same line"] * 3000 + [f"only{i}" for i in range(500)] + ["only7"]
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    tasks = (
        substring_dedup._pack_anchors(1, 16, [partition])
        for partition in (batch[:3200], batch[3200:])
    )
    packed_anchors = pa.Table.from_batches(
        [packed for task in tasks for packed in task]
    )
    shared_by_bucket = [
        substring_dedup._find_shared_anchors(
            packed_anchors.filter(packed_anchors["bucket"].to_numpy() == k)
        )
        for k in range(16)
    ]
    assert sorted(pa.concat_tables(shared_by_bucket)["doc_id"].to_pylist()) == [
        *np.arange(3000).repeat(3),
        3007,
        3500,
    ]
    assert len(packed_anchors) <= 2 * 16 and max(map(len, shared_by_bucket)) < 1000


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_words(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    expected = [
        (*row[:3], brute_force.sha256(row[3]))
        for row in brute_force.remove_duplicate_windows(sample_rows)
    ]
    assert sort_rows(queries.repeated_words(spark, sample_dir)) == sort_rows(expected)
