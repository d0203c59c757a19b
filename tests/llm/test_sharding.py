"""Test that shards are balanced, contiguous and stratified, and match a single-window ranking."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from stayledger.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df, records
from tests.support import assert_rows, rows

SOURCE_DOC_COUNTS = {"hot": 1700, "middle": 900, None: 350, "rare": 53}

SINGLE_WINDOW_SQL = """
    WITH spaced AS (
        SELECT doc_id,
            (row_number() OVER (
                    PARTITION BY source ORDER BY shiftrightunsigned(xxhash64(7, doc_id), 11))
                - 1 + shiftrightunsigned(xxhash64(7, struct(source)), 11) / pow(2, 53))
            / count(*) OVER (PARTITION BY source) AS fraction
        FROM {docs}),
    cut AS (
        SELECT *, (row_number() OVER (ORDER BY fraction) - 1) * 24 DIV count(*) OVER () AS shard
        FROM spaced)
    SELECT doc_id, shard, row_number() OVER (PARTITION BY shard ORDER BY fraction) - 1 FROM cut"""


@pytest.fixture(scope="module")
def docs(spark):
    sources = Counter(SOURCE_DOC_COUNTS).elements()
    return create_documents_df(
        spark, [(n, "text", None, source) for n, source in enumerate(sources)]
    )


def assert_shards_balanced_and_contiguous(
    assignments: list[dict], num_shards: int
) -> None:
    slots_by_shard = [
        sorted(row["slot"] for row in assignments if row["shard"] == n)
        for n in range(num_shards)
    ]
    sizes = list(map(len, slots_by_shard))
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)


def test_every_shard_preserves_source_distribution(docs):
    assignments = records(assign_shards(docs, 24))
    assert_shards_balanced_and_contiguous(assignments, 24)
    counts = Counter((row["shard"], row["source"]) for row in assignments)
    for source, total in SOURCE_DOC_COUNTS.items():
        assert all(abs(counts[shard, source] - total / 24) < 2.5 for shard in range(24))


@pytest.mark.parametrize("partitions", [1, 13])
def test_bucketed_ranking_matches_single_window_ranking(
    spark, docs, settings, partitions
):
    settings({"spark.sql.shuffle.partitions": partitions})
    sharded_df = assign_shards(docs.repartition(partitions), 24, seed=7)
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        rows(spark.sql(SINGLE_WINDOW_SQL, docs=docs)),
    )


def test_seed_changes_shard_assignments(docs):
    first_run, second_run = (
        set(rows(assign_shards(docs, 4, seed), "doc_id", "shard")) for seed in (1, 2)
    )
    assert len(first_run & second_run) < 0.3 * len(first_run)


def test_null_id_rows_are_distributed_across_shards(spark):
    docs_df = create_documents_df(
        spark, [(n if n % 3 else None, f"text {n}") for n in range(1800)]
    )
    null_id_counts = Counter(
        rows(assign_shards(docs_df, 6).filter("doc_id IS NULL"), "shard")
    )
    assert len(null_id_counts) == 6 and all(
        70 < count < 130 for count in null_id_counts.values()
    )


def test_shard_files_are_sorted_by_slot(docs, tmp_path, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_shards(assign_shards(docs, 3), str(tmp_path / "shards"))
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert len(files) > 1 and slots == list(range(1001))


@pytest.mark.parametrize("shards", [1, 4, 24])
def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, shards):
    sharded_df = assign_shards(odd_docs, shards)
    assert_rows(
        sharded_df.select("doc_id", "text", "rank"),
        [(*row, "rank") for row in EDGE_CASE_ROWS],
    )
    assert_shards_balanced_and_contiguous(records(sharded_df), shards)
    assert rows(sharded_df) == rows(assign_shards(odd_docs.repartition(5), shards))
    assert records(assign_shards(no_docs, shards)) == []
