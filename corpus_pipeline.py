"""Pipeline that filters, deduplicates and tokenizes raw documents for model training.

Each stage takes the session, the previous stage's output, and the corpus directory containing the
labels and the benchmark. The four filters return their input columns unchanged, regardless of
column names. Null text is treated as an empty, clean text, so one such document is retained.
Duplicate rows are reduced to one, null ids are regular ids, and empty input gives empty output.

Every stage scans full texts, so each lowers the session's batch sizes unless explicitly configured.
"""

from pyspark.sql import DataFrame, SparkSession

from stayledger.llm import corpus
from stayledger.llm.decontamination import extract_benchmark_items, drop_contaminated
from stayledger.llm.exact_dedup import drop_exact_duplicates
from stayledger.llm.queries import token_digests
from stayledger.llm.simhash import drop_near_duplicates
from stayledger.llm.toxicity import drop_toxic
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.sources.scratch import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model built from the labels in `sf_dir`."""
    corpus.limit_text_batch_sizes(spark)
    return drop_toxic(docs, corpus.build_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest id."""
    corpus.limit_text_batch_sizes(spark)
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component."""
    corpus.limit_text_batch_sizes(spark)
    return drop_near_duplicates(docs)


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in `sf_dir`."""
    corpus.limit_text_batch_sizes(spark)
    return drop_contaminated(
        docs, extract_benchmark_items(corpus.read_table(spark, sf_dir, "benchmark"))
    )


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    corpus.limit_text_batch_sizes(spark)
    return token_digests(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("simhash_near_dedup", without_near_copies),
    ("benchmark_decontamination", without_benchmark_text),
    ("bpe_encoding_and_decoding", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_if_needed(docs), sf_dir))
    return docs
