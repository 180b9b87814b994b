"""Test tokenization against the reference tokenizer, and sequence packing against brute-force best fit."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from leadsmith.llm import queries
from leadsmith.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_sequences,
    tokenize_and_split,
)
from leadsmith.llm.tokens import TextEncoder, default_tokenizer_path
from tests.llm import brute_force
from tests.llm.corpora import sort_rows

EDGE_CASE_FRAGMENTS = [
    *"  \n\t\u00a0\u2003a7.éßж×😀",
    "  ",
    "The",
    "'s",
    "<|endoftext|>",
]
many_examples = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request) -> tuple[TextEncoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return TextEncoder(path), Tokenizer.from_file(path)


@many_examples
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@many_examples
@given(
    st.integers(1, 70).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_segment_tree_finds_best_fit_bin(case):
    capacity, lengths = case
    used_by_bin = {}
    for length, bin_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        assert offset == used_by_bin.get(bin_id, 0)
        used_by_bin[bin_id] = offset + length
    assert sorted(
        capacity - used for used in used_by_bin.values()
    ) == brute_force.best_fit_remaining_capacities(lengths, capacity)


def test_edge_case_rows_round_trip_through_packing(odd_documents, odd_rows, ids_of):
    packed_df = pack_sequences(
        tokenize_and_split(odd_documents, capacity=256).selectExpr(
            "*", "1 AS row", "2 AS offset"
        ),
        256,
        1000,
    )
    sequences = {
        s.sequence_id: np.frombuffer(s.ids, "<u4").tolist()
        for s in assemble_sequences(packed_df).collect()
    }
    actual = [
        (p.doc_id, p.piece, p.start, sequences[p.sequence_id][p.offset :][: p.length])
        for p in packed_df.collect()
    ]

    expected = []
    for doc_id, text in odd_rows:
        ids = ids_of(text)
        starts = [0, *range((len(ids) - 1) % 256 + 1, len(ids) + 1, 256)]
        expected += [
            (doc_id, piece, start, ids[start:stop])
            for piece, (start, stop) in enumerate(pairwise(starts))
        ]
    assert sort_rows(actual) == sort_rows(expected)
    total_tokens = sum(len(row[3]) for row in expected)
    assert (
        max(map(len, sequences.values())) == 256
        and sum(map(len, sequences.values())) == total_tokens
    )
    assert len(sequences) < 1.01 * total_tokens / 256


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(Exception, match="1 to 8 tokens"):
        pack_sequences(
            spark.range(1).selectExpr("id AS doc_id", "9 AS length"), capacity=8
        )


def test_empty_input_returns_no_rows(no_documents):
    assert pack_sequences(tokenize_and_split(no_documents)).collect() == []


def test_query_sequence_count_matches_best_fit_decreasing(
    spark, sample_dir, sample_rows, ids_of
):
    pieces_pdf = queries.packed_pieces(spark, sample_dir).toPandas()
    ids_by_doc = {doc_id: np.array(ids_of(text), "<u4") for doc_id, text in sample_rows}
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(ids) for doc_id, ids in ids_by_doc.items()
    }
    assert all(
        p.ids_crc32 == zlib.crc32(ids_by_doc[p.doc_id][p.start :][: p.length])
        for p in pieces_pdf.itertuples()
    )
    assert pieces_pdf.sequence_id.nunique() == len(
        brute_force.best_fit_remaining_capacities(
            sorted(pieces_pdf.length, reverse=True), 2048
        )
    )
