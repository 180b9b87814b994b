"""Test Golay keys, fingerprint linking and connected components against brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from leadsmith.llm import queries
from leadsmith.llm.components import connected_components
from leadsmith.llm.golay import GolayKeyGenerator
from leadsmith.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicates,
)
from leadsmith.llm.tables import scratch_tables
from leadsmith.runtime import create_small_dataframe
from tests.llm import brute_force
from tests.llm.corpora import sort_rows


def flip_random_bits(rng: random.Random, value: int, num_bits: int) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))


def to_signed_int64(values) -> np.ndarray:
    return np.array(list(values), np.uint64).view(np.int64)


def test_golay_code_is_perfect():
    assert set(
        np.bincount(GolayKeyGenerator(4).decode(np.arange(1 << 23, dtype=np.int32)))
    ) == {1 + 23 + 253 + 1771}


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(0, 2), (3, 2), (4, 1), (4, 2), (4, 3), (6, 2)]
)
def test_fingerprints_within_max_distance_share_a_key(max_distance, segments):
    rng = random.Random(0)
    fingerprints = [rng.getrandbits(64) for _ in range(3000)]
    neighbours = [flip_random_bits(rng, value, max_distance) for value in fingerprints]
    key_generator = GolayKeyGenerator(max_distance, segments)
    shared_keys = set(zip(*key_generator(to_signed_int64(fingerprints)))) & set(
        zip(*key_generator(to_signed_int64(neighbours)))
    )
    assert len({position for position, _ in shared_keys}) == len(fingerprints)


def test_skewed_buckets_and_long_chains_preserve_connectivity(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for step in range(120):
        chain.append(flip_random_bits(rng, chain[-1], 5 if step % 40 == 39 else 4))
    fingerprints = {
        *chain,
        *(flip_random_bits(rng, centre, rng.randrange(8)) for _ in range(300)),
    }
    fingerprints_df = create_small_dataframe(
        spark, to_signed_int64(fingerprints)[:, None].tolist(), "fingerprint long"
    )
    with scratch_tables(spark) as scratch:
        actual = sort_rows(
            connected_components(
                link_fingerprints(fingerprints_df, scratch, block=8), scratch
            )
        )
    components = [
        sorted(to_signed_int64(component).tolist())
        for component in brute_force.find_connected_components(fingerprints)
    ]
    assert actual == sort_rows(
        (node, root) for root, *nodes in components for node in nodes
    )


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(500, 900)),
        (7, 7),
        (1000, 1000),
    ]
    with scratch_tables(spark) as scratch:
        actual = connected_components(
            create_small_dataframe(spark, edges, "a long, b long"), scratch
        ).collect()
    assert dict(actual) == {
        **dict.fromkeys(range(1, 200), 0),
        **dict.fromkeys(range(501, 901), 500),
    }


def test_edge_case_groups_match_brute_force(odd_documents, odd_rows):
    actual_df = find_near_duplicates(odd_documents).selectExpr(
        "doc_id", "printf('%016x', fingerprint)", "component_id"
    )
    assert sort_rows(actual_df) == sort_rows(brute_force.near_duplicates(odd_rows))


def test_keeps_one_row_per_group_and_preserves_columns(odd_documents, odd_rows):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    component_ids = {
        component_id for _, _, component_id in brute_force.near_duplicates(odd_rows)
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        component_ids
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, sample_dir, sample_rows):
    assert sort_rows(queries.near_duplicate_groups(spark, sample_dir)) == sort_rows(
        brute_force.near_duplicates(sample_rows)
    )
