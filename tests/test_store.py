"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from stayledger.sources.scratch import (
    materialize,
    create_scratch_folder,
    temporary_table,
)
from stayledger.sources.store import (
    MissingTableError,
    SchemaMismatchError,
    Store,
    append_table,
    read_or_empty,
    read_table,
    register_views,
    replace_table,
)
from tests.support import rows

TABLE = "silver/numbers"


def test_failed_replace_preserves_existing_rows(spark, store):
    replace_table(spark.range(2), store, TABLE)
    with pytest.raises((PySparkException, Py4JJavaError)):
        replace_table(
            spark.range(9).filter(assert_true(col("id") < 8).isNull()), store, TABLE
        )
    assert rows(read_table(store, TABLE)) == [(0,), (1,)]
    assert rows(replace_table(spark.range(1), store, TABLE)) == [(0,)]


def test_replace_can_read_from_target_and_removes_old_versions(spark, store):
    replace_table(spark.range(1), store, TABLE)
    for _ in range(4):
        replace_table(read_table(store, TABLE).selectExpr("id + 1 AS id"), store, TABLE)
    assert rows(read_table(Store(spark, store.root), TABLE)) == [(4,)]
    assert len({file.parent for file in Path(store.root).rglob("*.parquet")}) == 2


def test_append_creates_table_then_enforces_schema(spark, store):
    append_table(spark.range(1), store, TABLE)
    assert rows(append_table(spark.range(2), store, TABLE)) == [(0,), (0,), (1,)]
    with pytest.raises(SchemaMismatchError):
        append_table(spark.range(1).selectExpr("string(id) AS id"), store, TABLE)


def test_missing_table_raises_unless_using_read_or_empty(spark, store):
    schema = spark.range(0).schema
    assert read_or_empty(store, TABLE, schema).dtypes == [("id", "bigint")]
    assert read_or_empty(store, TABLE, schema).isEmpty()
    with pytest.raises(MissingTableError):
        read_table(store, TABLE)


def test_stored_tables_can_be_queried_with_sql(spark, store):
    replace_table(spark.range(3), store, TABLE)
    register_views(store, [TABLE, "gold/absent"])
    assert rows(spark.sql("SELECT sum(id) FROM silver_numbers")) == [(3,)]


def test_catalog_views_refresh_after_replace_and_append(spark, tmp_path):
    store = Store(spark, str(tmp_path), {TABLE: "silver.numbers"})
    replace_table(spark.range(5), store, TABLE)
    replace_table(spark.range(2), store, TABLE)
    assert spark.table("silver.numbers").count() == 2
    append_table(spark.range(1), store, TABLE)
    assert spark.table("silver.numbers").count() == 3


def test_append_registers_view_for_existing_table(spark, store):
    append_table(spark.range(2), store, TABLE)
    append_table(
        spark.range(1), Store(spark, store.root, {TABLE: "later.numbers"}), TABLE
    )
    assert spark.table("later.numbers").count() == 3


def test_temporary_table_is_cleaned_up_on_exception(spark):
    with pytest.raises(InterruptedError), temporary_table(spark.range(3)) as temp_df:
        written_files = [
            Path(file.removeprefix("file://")) for file in temp_df.inputFiles()
        ]
        assert written_files and all(file.exists() for file in written_files)
        raise InterruptedError
    assert not any(file.parents[1].exists() for file in written_files)


def test_version_returns_latest_published_version(store):
    for version in range(20):
        assert store.version(TABLE) == version
        store.publish(TABLE, version + 1)


def test_materialize_writes_to_checkpoint_directory(spark):
    materialized_df = materialize(spark.range(3))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file
        for file in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_folder_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}))
