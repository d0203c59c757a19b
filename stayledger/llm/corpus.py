"""Read the tables in a corpus directory and train models from them."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from tokenizers import Tokenizer

from stayledger.llm.bpe import load_tokenizer
from stayledger.llm.sampling import assign_fold
from stayledger.llm.toxicity import ToxicityModel, train_toxicity_model
from stayledger.operators.partitioning import repartition_if_needed

TOKENIZER_FILE = "word_bpe_49k.json"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it has fewer partitions than cores."""
    return repartition_if_needed(read_table(spark, corpus_dir, "documents"))


def is_language_holdout() -> Column:
    """Return a predicate for the third of documents held out from language ID training."""
    return assign_fold("doc_id", 3).eqNullSafe(1)


def is_toxicity_holdout() -> Column:
    """Return a predicate for the fifth of documents held out from toxicity training."""
    return assign_fold("doc_id", 5).eqNullSafe(0)


def build_toxicity_model(spark: SparkSession, corpus_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, corpus_dir, "labels").filter(~is_toxicity_holdout())
    return train_toxicity_model(read_table(spark, corpus_dir, "documents"), labels)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless a size is already configured.

    Tokenization chains two Python UDFs, and each buffers both an input and an output batch.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "7m")


def limit_text_batch_sizes(spark: SparkSession) -> None:
    """Limit the Arrow and Parquet reader batch sizes, unless they are already configured.

    Spark's default of 4,096 rows suits short values. With long texts, every scan task would need
    a single array of hundreds of megabytes.
    """
    limit_arrow_batch_size(spark)
    if spark.conf.get(_PARQUET_BATCH_SIZE_CONF, None) is None:
        spark.conf.set(_PARQUET_BATCH_SIZE_CONF, 256)


def load_word_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the BPE tokenizer with end-of-word markers from `tokenizer_dir` or $TOKENIZER_DIR."""
    return load_tokenizer(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
