"""Scratch space on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayledger.sources.files import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayledger-"))
    return sc.getCheckpointDir()


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_shared_root(spark).rstrip('/')}/stayledger-{uuid.uuid4().hex}"


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder under the checkpoint directory that is deleted on application exit."""
    folder = _new_scratch_path(spark)
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and return a DataFrame that reads from it.

    This truncates the lineage like a checkpoint, and also gives downstream steps column pruning
    and accurate size statistics for join planning.
    """
    return _materialize_to_parquet(df, f"{create_scratch_folder(df.sparkSession)}/rows")


def materialize_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark clean up its shuffle files immediately."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a `materialize` variant for long-running jobs; its tables are deleted on block exit."""
    folder = _new_scratch_path(spark)
    try:
        yield lambda df: _materialize_to_parquet(df, f"{folder}/{uuid.uuid4().hex}")
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` to a temporary table that is deleted on block exit."""
    with temporary_tables(df.sparkSession) as materialize_temp:
        yield materialize_temp(df)
