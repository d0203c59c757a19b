"""Test that fingerprint-based deduplication finds every duplicate and tolerates hash collisions."""

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from stayledger.llm import exact_dedup, golomb
from stayledger.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_duplicate_candidate_ids,
)
from stayledger.llm.selection import split_by_bloom_filter
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    records,
)
from tests.support import assert_rows, rows

DOCS = [(n, "hot" if n % 3 == 0 else f"Text {n % 2500}") for n in range(3000)]
DOCS += [(-1, "text 7"), (-2, "Text 7 "), (-3, "é"), (-4, "e\u0301")]


def expected_groups(docs: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[text or ""].append(doc_id)
    canonical_ids = {
        text: max(set(ids) - {None}, default=None) for text, ids in groups.items()
    }
    return [
        (doc_id, text, canonical_ids[text], len(ids), doc_id == canonical_ids[text])
        for text, ids in groups.items()
        for doc_id in ids
    ]


@given(st.lists(st.integers(0, 2**62)).map(sorted))
def test_golomb_round_trip(values):
    assert golomb.decode(golomb.encode(np.array(values, np.int64))).tolist() == values


def test_golomb_bits_per_hash_are_close_to_log2_of_mean_gap():
    values = np.unique(np.random.default_rng(1).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(golomb.encode(values)) / len(values) < 12


@pytest.mark.parametrize("false_suspect_rate", [0.001, 100])
def test_duplicate_groups_match_grouping_by_text(spark, false_suspect_rate):
    docs_df = create_documents_df(spark, DOCS, partitions=7)
    expected = expected_groups(DOCS)
    assert_rows(exact_duplicate_groups(docs_df, false_suspect_rate), expected)
    deduplicated_df = drop_exact_duplicates(docs_df, false_suspect_rate).select(
        "doc_id"
    )
    assert_rows(deduplicated_df, [row[:1] for row in expected if row[-1]])


def test_candidates_have_few_false_positives_when_partition_is_sent_in_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})
    monkeypatch.setattr(exact_dedup, "_HASHES_PER_SENDER", 250)
    duplicate_ids = {row[0] for row in expected_groups(DOCS) if row[3] > 1}
    candidate_ids = {
        doc_id
        for (doc_id,) in rows(
            find_duplicate_candidate_ids(create_documents_df(spark, DOCS, partitions=1))
        )
    }
    assert duplicate_ids <= candidate_ids and len(candidate_ids - duplicate_ids) < 20


@pytest.mark.parametrize("max_bytes, most_let_through", [(1, 50_000), (10**6, 1500)])
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_let_through
):
    ids_df = spark.range(50_000).selectExpr("nullif(id, 0) AS block")
    keys_df = ids_df.filter("block IS NULL OR block < 1000")
    candidates, unmatched = map(
        rows,
        split_by_bloom_filter(ids_df, col("block"), keys_df.union(keys_df), max_bytes),
    )
    assert set(rows(keys_df)) <= set(candidates) and len(candidates) <= most_let_through
    assert_rows(ids_df, candidates + unmatched)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert_rows(exact_duplicate_groups(odd_docs), expected_groups(EDGE_CASE_ROWS))
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert_rows(
        deduplicated_df.select("doc_id"),
        zip([2, 3, 4, 5, 6, 7, 7, None, -9, 2**63 - 1]),
    )
    assert_columns_preserved(deduplicated_df, odd_docs)
    assert (
        records(exact_duplicate_groups(no_docs))
        == rows(drop_exact_duplicates(no_docs))
        == []
    )


def test_bloom_filter_has_few_false_positives_at_two_bytes_per_key(spark):
    ids_df = spark.range(200_000)
    keys_df = spark.range(0, 200_000, 2)
    candidates_df, _ = split_by_bloom_filter(
        ids_df, col("id"), keys_df, max_bytes=200_000
    )
    counts_by_parity = dict(candidates_df.groupBy(col("id") % 2).count().collect())
    assert counts_by_parity[0] == 100_000 and counts_by_parity[1] < 500
