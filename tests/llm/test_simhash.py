"""Test that SimHash fingerprints and groups match brute force regardless of search sharding."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stayledger.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from stayledger.llm.vantage import find_hamming_edges
from stayledger.operators.components import connected_components
from stayledger.session import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    records,
)
from tests.support import assert_rows, rows


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def group_by_pairwise_distance(
    fingerprints: list[int], max_distance: int
) -> list[list[int]]:
    """Group fingerprint indices into connected components by pairwise Hamming distance."""
    points = np.array([value % 2**64 for value in fingerprints], np.uint64)
    unvisited, groups = np.ones(len(points), bool), []
    while unvisited.any():
        group = [unvisited.argmax()]
        unvisited[group] = False
        for member in group:
            distances = np.bitwise_count(points ^ points[member])
            neighbors = np.flatnonzero(unvisited & (distances <= max_distance))
            unvisited[neighbors] = False
            group.extend(neighbors)
        groups.append(group)
    return groups


def expected_groups(docs: list[tuple]) -> list[tuple]:
    fingerprints = [compute_reference_simhash(text) for _, text in docs]
    expected = []
    for group in group_by_pairwise_distance(fingerprints, 4):
        canonical_id = min(
            (docs[n][0] for n in group if docs[n][0] is not None), default=None
        )
        expected += [
            (docs[n][0], f"{fingerprints[n]:016x}", canonical_id, len(group))
            for n in group
        ]
    return expected


@given(st.text("aBÉ.\u00a0\x1c \t\n\x0b"))
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == compute_reference_simhash(text)


@pytest.mark.parametrize(
    "max_distance, max_shard_points, sample_points",
    [
        (4, 9999, 9999),
        (4, 200, 9999),
        (4, 1500, 10),
        (3, 1000, 500),
        (7, 9999, 500),
        (0, 999, 99),
    ],
)
def test_connected_components_match_all_pairs_search(
    spark, max_distance, max_shard_points, sample_points
):
    rng = random.Random(3)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    random_values = [rng.getrandbits(64) for _ in range(3000)]
    boundary_values = [
        flip_random_bits(value, max_distance + n % 2)
        for n, value in enumerate(random_values)
    ]
    cluster_values = [
        flip_random_bits(random_values[0], rng.randrange(7)) for _ in range(3000)
    ]
    fingerprints = [
        value - 2**63 for value in {*random_values, *boundary_values, *cluster_values}
    ]

    fingerprints_df = create_small_df(spark, zip(fingerprints), "fingerprint bigint")
    edges_df = find_hamming_edges(
        fingerprints_df, max_distance, max_shard_points, sample_points
    )
    groups = [
        sorted(fingerprints[n] for n in indices)
        for indices in group_by_pairwise_distance(fingerprints, max_distance)
    ]
    expected = [(member, group[0]) for group in groups for member in group[1:]]
    assert_rows(connected_components(edges_df, "one", "other"), expected)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    fingerprints = {1 << i | 1 << j for i in range(63) for j in range(63)}
    edges_df = find_hamming_edges(
        create_small_df(spark, zip(fingerprints), "fingerprint bigint"), 4
    )
    assert edges_df.count() < 10 * len(fingerprints)


def test_groups_and_drops_near_duplicates_in_skewed_corpus(spark):
    edited_texts = [
        f"{generate_text(n % 30, 300)} {generate_text(n, n % 7)}" for n in range(200)
    ]
    docs = list(enumerate([*edited_texts, *["the same short text"] * 100]))
    expected = expected_groups(docs)
    assert_rows(near_duplicate_groups(create_documents_df(spark, docs)), expected)
    canonical_ids = {row[2] for row in expected}
    assert 30 < len(canonical_ids) < 100
    assert_rows(
        drop_near_duplicates(create_documents_df(spark, docs)).select("doc_id"),
        zip(canonical_ids),
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_rows(near_duplicate_groups(odd_docs), expected_groups(EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert_rows(
        deduplicated_df.select("doc_id"), zip([1, 4, 5, 6, 7, 7, None, -9, 2**63 - 1])
    )
    assert_columns_preserved(deduplicated_df, odd_docs)
    assert (
        records(near_duplicate_groups(no_docs))
        == rows(drop_near_duplicates(no_docs))
        == []
    )
