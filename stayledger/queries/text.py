"""Queries for cleaning and scoring review text and validating the scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions.text import KEPT, is_single_line, text_filter_reason
from stayledger.models.pretrained import score_incrementally, load_default_model
from stayledger.operators.analysis import label_results
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.operators.scorers import (
    ScorerFactory,
    apply_text_udf,
    exclamation_scorer,
)
from stayledger.operators.sentiment import score_sentiment
from stayledger.plans.silver import REVIEW_TEXT, silver_reviews, with_clean_text
from stayledger.queries.dataset import Dataset
from stayledger.reports import scoring_quality
from stayledger.sources.store import Store


def clean_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw comment and return it with the outcome of the review filters."""
    cleaned = with_clean_text(Dataset(spark, data_dir).comments)
    text = col(REVIEW_TEXT)
    filter_reason = text_filter_reason(text).alias("verdict")
    classified = cleaned.select(col("id").alias("review_id"), text, filter_reason)
    return classified.withColumn(
        "kept_single_line", (col("verdict") == KEPT) & is_single_line(text)
    )


def detect_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned review's detected language and the number of words matching it."""
    return Dataset(spark, data_dir).detected.select(
        "review_id", "detected_lang", "hits"
    )


def score_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned review with the sentiment lexicon, regardless of language."""
    dataset = Dataset(spark, data_dir)
    scored = score_sentiment(dataset.reviews, REVIEW_TEXT, dataset.lexicon)
    return scored.select("review_id", "rated_words", "compound")


def custom_text_scorer(
    spark: SparkSession,
    data_dir: str,
    scorer_factory: ScorerFactory = exclamation_scorer,
) -> DataFrame:
    """Score and label every raw comment with a user-supplied scorer."""
    raw_comments = Dataset(spark, data_dir).comments
    return label_results(
        apply_text_udf(raw_comments, "comments", scorer_factory)
    ).select(
        col("id").alias("review_id"),
        "detected_lang",
        "sentiment_score",
        "sentiment_label",
    )


def pretrained_text_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score earlier deliveries with the default model, then add the latest one incrementally."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    model = load_default_model(spark)
    earlier_comments = dataset.comments.filter(
        col("snapshot_date") < dataset.run_dates("reviews_raw")[-1]
    )
    score_incrementally(silver_reviews(earlier_comments), store, model)
    return score_incrementally(dataset.reviews, store, model).drop("results")


def stale_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews edited after scoring and report whether their label would change."""
    dataset = Dataset(spark, data_dir)
    return scoring_quality.stale_scored_reviews(dataset.comments, dataset.analyzer)


def sentiment_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and manual labels at the default threshold and at stricter ones."""
    dataset = Dataset(spark, data_dir)
    labels = dataset.table("review_labels")
    return scoring_quality.sentiment_label_agreement(
        dataset.labelled_reviews, labels, dataset.analyzer
    )


def language_detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the detected and declared languages of long documents."""
    dataset = Dataset(spark, data_dir)
    documents = repartition_if_needed(dataset.table("documents"), min_splits_per_core=2)
    return scoring_quality.language_detection_accuracy(documents, dataset.profiles)
