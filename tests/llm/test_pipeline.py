"""Test that each pipeline stage removes exactly the expected documents. All texts are synthetic."""

import subprocess
import sys
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stayledger.llm import corpus
from stayledger.session import create_small_df
from stayledger.sources.scratch import materialize
from tests.llm.corpora import (
    assert_columns_preserved,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)
from tests.llm.test_toxicity import create_labels_df, text

QUESTION = generate_text(9999, 30)
LABELLED_DOCS = {n: text(n, n % 4 == 0) for n in range(200)}
INJECTED_DOCS = {
    1000: text(1000, True),
    1001: LABELLED_DOCS[1],
    1002: generate_text(1002, 2000),
    1003: f"{generate_text(1002, 2000)} and more",
    1004: f"{generate_text(1004, 50)}, {QUESTION.upper()}. {generate_text(1005, 50)}",
}
EXPECTED_REMOVED_IDS = [{*range(0, 200, 4), 1000}, {1}, {1003}, {1004}, set()]

LOW_MEMORY_DEDUP_SCRIPT = """
import sys
from pyspark.sql import SparkSession
from corpus_pipeline import without_copies

folder = sys.argv[1]
conf = {"spark.driver.memory": "600m", "spark.ui.enabled": False, "spark.checkpoint.dir": folder}
with SparkSession.builder.master("local[1]").config(map=conf).getOrCreate() as spark:
    docs = spark.read.parquet(f"{folder}/long.parquet")
    without_copies(spark, docs, folder).write.parquet(f"{folder}/kept")
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": create_documents_df(
            spark, (LABELLED_DOCS | INJECTED_DOCS).items()
        ),
        "labels": create_labels_df(
            spark, [(n, int(n % 4 == 0)) for n in LABELLED_DOCS]
        ),
        "benchmark": create_small_df(
            spark, [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_each_stage_processes_previous_stage_output(spark, folder, monkeypatch):
    ids_by_stage = [set(LABELLED_DOCS | INJECTED_DOCS)]

    def materialize_spy(df):
        materialized_df = materialize(df)
        ids_by_stage.append(
            {row.doc_id for row in materialized_df.select("doc_id").collect()}
        )
        return materialized_df

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    token_counts = collect_by_doc_id(corpus_pipeline.run(spark, folder), "n_tokens")
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == EXPECTED_REMOVED_IDS
    assert token_counts.keys() == ids_by_stage[-1] and all(token_counts.values())


@pytest.mark.parametrize("number, survivors", list(enumerate([14, 10, 9, 14, 14])))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, folder, odd_docs, no_docs, number, survivors
):
    _, stage = corpus_pipeline.STAGES[number]
    result_df = materialize(stage(spark, odd_docs, folder))
    assert result_df.count() == survivors
    if stage is not corpus_pipeline.tokenized:
        assert_columns_preserved(result_df, odd_docs)
    assert materialize(stage(spark, no_docs, folder)).isEmpty()


def test_deduplicates_long_documents_with_small_heap(tmp_path):
    ids, body = range(4096), "word " * 20_000
    docs = pa.table({"doc_id": ids, "text": [f"{n % 4090} {body}" for n in ids]})
    pq.write_table(
        docs, tmp_path / "long.parquet", use_dictionary=False, write_batch_size=8
    )
    command = [sys.executable, "-c", LOW_MEMORY_DEDUP_SCRIPT, tmp_path]
    subprocess.run(
        command, cwd=Path(corpus_pipeline.__file__).parent, check=True, timeout=600
    )
    deduplicated = pq.read_table(tmp_path / "kept", columns=["doc_id"])
    assert sorted(deduplicated["doc_id"].to_pylist()) == list(ids[6:])


def test_preserves_user_configured_batch_sizes(spark, settings):
    user_conf = {
        "spark.sql.parquet.columnarReaderBatchSize": "1000",
        "spark.sql.execution.arrow.maxBytesPerBatch": "20m",
    }
    settings(user_conf)
    corpus.limit_text_batch_sizes(spark)
    assert {key: spark.conf.get(key) for key in user_conf} == user_conf
