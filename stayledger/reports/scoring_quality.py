"""Quality reports for language detection and sentiment labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from stayledger.functions.labels import label_sentiment
from stayledger.functions.text import clean_text
from stayledger.operators.analysis import Analyzer
from stayledger.operators.counting import count_by_key, share_of_group_total
from stayledger.operators.language import detect_language
from stayledger.operators.word_lists import WordList
from stayledger.plans.gold import gold_review_sentiment
from stayledger.plans.silver import REVIEW_TEXT, review_dedup_order, review_versions

THRESHOLD_PERCENTS = (5, 10, 25, 50)


def stale_scored_reviews(raw_reviews_df: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Find reviews edited since their first delivery, which an append-only table never rescores.

    Only edited reviews are scored, using both their original and their current text.
    """
    versions_df = review_versions(raw_reviews_df, keep=["snapshot_date"])
    edited_df = (
        versions_df.groupBy("review_id")
        .agg(
            F.min(struct("snapshot_date", *review_dedup_order())).alias("stored"),
            F.min(struct(*review_dedup_order())).alias("latest"),
        )
        .filter(f"stored.{REVIEW_TEXT} != latest.{REVIEW_TEXT}")
    )
    unpivoted_df = edited_df.selectExpr(
        "review_id",
        "stored.snapshot_date AS scored_on",
        f"""stack(2, 'stored', stored.{REVIEW_TEXT}, 'current', latest.{REVIEW_TEXT})
            AS (wording, {REVIEW_TEXT})""",
    )
    return (
        gold_review_sentiment(unpivoted_df, analyzer)
        .groupBy("review_id", "scored_on")
        .pivot("wording", ["stored", "current"])
        .agg(
            F.max("sentiment_label").alias("label"),
            F.max("sentiment_score").alias("score"),
        )
        .withColumn("label_changed", col("stored_label") != col("current_label"))
    )


def sentiment_label_agreement(
    reviews_df: DataFrame,
    hand_labels_df: DataFrame,
    analyzer: Analyzer,
    thresholds: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Build the confusion matrix of `analyzer` against hand labels at each percentage threshold.

    Only the labelled reviews are scored.
    """
    labels_df = hand_labels_df.select(
        "review_id", col("sentiment").alias("hand_label")
    ).dropna()
    predicted_label = label_sentiment(
        col("detected_lang"), col("sentiment_score"), col("threshold_percent") / 100
    )
    predictions_df = (
        gold_review_sentiment(reviews_df.join(labels_df, "review_id"), analyzer)
        .withColumn("threshold_percent", explode(lit(list(thresholds))))
        .withColumn("predicted_label", predicted_label)
    )
    group_keys = ["threshold_percent", "hand_label"]
    matrix_df = count_by_key(
        predictions_df, [*group_keys, "predicted_label"], "reviews"
    )
    return matrix_df.withColumn(
        "hand_label_share", share_of_group_total("reviews", group_keys)
    )


def language_detection_accuracy(
    documents_df: DataFrame, profiles: WordList
) -> DataFrame:
    """Clean `text`, detect its language and build a confusion matrix against the known `lang`."""
    cleaned_df = documents_df.select(
        col("lang").alias("stated_lang"), clean_text(col("text")).alias("text")
    )
    detected_df = detect_language(cleaned_df, "text", profiles)
    matrix_df = count_by_key(detected_df, ["stated_lang", "detected_lang"], "doc_count")
    return matrix_df.withColumn(
        "stated_share", share_of_group_total("doc_count", ["stated_lang"])
    )
