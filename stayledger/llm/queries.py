"""Queries that run each operator on a corpus directory and summarize it as counts and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from stayledger.llm import corpus
from stayledger.llm.bpe import decode_ids, encode_texts
from stayledger.llm.decontamination import extract_benchmark_items, find_contamination
from stayledger.llm.exact_dedup import exact_duplicate_groups
from stayledger.llm.language_id import identify_language, train_language_profiles
from stayledger.llm.license_templates import COMMON_NAMES, TEMPLATES
from stayledger.llm.licenses import scan_licenses
from stayledger.llm.secret_scan import RULES, scan_secrets
from stayledger.llm.sharding import assign_shards
from stayledger.llm.simhash import near_duplicate_groups
from stayledger.llm.texts import to_utf8_bytes
from stayledger.llm.toxicity import score_toxicity

SHARDS = 24
ROW_OVERHEAD_BYTES = 8


def _format_labels(matches: Column) -> Column:
    return array_join(sort_array(array_distinct(matches["label"])), ",")


def _format_spans(findings: Column) -> Column:
    spans = transform(
        findings,
        lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
    )
    return array_join(spans, ",")


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences and where it names one of the three most common."""
    matches = col("licenses")
    common_indices = list(map(TEMPLATES.index, COMMON_NAMES))
    base_matches = F.filter(
        matches, lambda match: match["template"].isin(common_indices)
    )
    return scan_licenses(corpus.read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        _format_labels(base_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    is_holdout = corpus.is_language_holdout()
    profiles = train_language_profiles(
        corpus.read_table(spark, sf_dir, "documents").filter(~is_holdout)
    )
    predictions_df = identify_language(corpus.read_documents(spark, sf_dir), profiles)
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's plaintext secrets, plus the spans of all secrets.

    The span of an assignment runs from the credential name to the end of its value.
    """
    rules = [rule._replace(whole_match=True) for rule in RULES]
    plaintext_findings = F.filter(
        "secrets", lambda finding: size(finding["wrappings"]) == 0
    )

    def count_findings(kind: str) -> Column:
        matching_findings = F.filter(
            plaintext_findings, lambda finding: finding["kind"] == kind
        )
        return size(matching_findings).cast("long").alias(f"n_{kind}")

    return scan_secrets(corpus.read_documents(spark, sf_dir), rules).select(
        "doc_id",
        *(count_findings(rule.kind) for rule in rules),
        sha2(_format_spans(plaintext_findings), 256).alias("base_sha256"),
        _format_spans(col("secrets")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return near_duplicate_groups(corpus.read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained on four fifths of the labels."""
    model = corpus.build_toxicity_model(spark, sf_dir)
    is_holdout = corpus.is_toxicity_holdout().alias("held_out")
    scored_df = score_toxicity(corpus.read_documents(spark, sf_dir), model)
    return scored_df.select("doc_id", is_holdout, "score", "predicted")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and the id of the document to keep."""
    groups_df = exact_duplicate_groups(corpus.read_table(spark, sf_dir, "documents"))
    return groups_df.withColumn("text_sha256", sha2("text", 256)).drop("text")


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    items = extract_benchmark_items(corpus.read_table(spark, sf_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(corpus.read_documents(spark, sf_dir), items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def token_digests(docs: DataFrame) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    corpus.limit_arrow_batch_size(docs.sparkSession)
    tokenizer = corpus.load_word_tokenizer()
    return decode_ids(encode_texts(docs, tokenizer), tokenizer).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a BPE encode/decode round trip on each document."""
    return token_digests(corpus.read_documents(spark, sf_dir))


def training_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of equal row count, stratified by source."""
    manifest_df = corpus.read_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        (length(to_utf8_bytes("text")).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    return assign_shards(manifest_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )
