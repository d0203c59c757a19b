"""Individual gold build steps, for tracing how a score or metric was computed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions import text
from stayledger.operators import (
    columns,
    counting,
    incremental,
    joins,
    language,
    scorers,
    sentiment,
)
from stayledger.plans import gold, tables
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.queries.dataset import Dataset
from stayledger.sources.store import Store


def is_scorable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw comment is long enough to score."""
    raw = Dataset(spark, data_dir).table("reviews_raw")
    return raw.select("id", text.is_scorable(col("comments")).alias("scorable"))


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned review's text and detected language."""
    data = Dataset(spark, data_dir)
    texts = data.reviews.select("review_id", REVIEW_TEXT)
    return language.detect_language(texts, REVIEW_TEXT, data.profiles)


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cleaned review's text and sentiment score."""
    data = Dataset(spark, data_dir)
    texts = data.reviews.select("review_id", REVIEW_TEXT)
    return sentiment.score_sentiment(texts, REVIEW_TEXT, data.lexicon)


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analyzer on each cleaned review and return the language and score in `results`."""
    data = Dataset(spark, data_dir)
    return data.analyzer(data.reviews, REVIEW_TEXT).select("review_id", "results.*")


def apply_text_udf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Python scorer UDF on each cleaned review and return both `results` fields."""
    reviews = Dataset(spark, data_dir).reviews
    scored = scorers.apply_text_udf(reviews, REVIEW_TEXT, scorers.exclamation_scorer)
    return scored.select("review_id", "results.*")


def unpack_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned reviews with the `results` struct flattened into top-level columns."""
    data = Dataset(spark, data_dir)
    field_mapping = {"lang": "detected_lang", "score": "sentiment_score"}
    analyzed = data.analyzer(data.reviews, REVIEW_TEXT)
    return columns.unpack_result(analyzed, "results", field_mapping).drop("results")


def label_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's sentiment label and the language and score it is derived from."""
    scored = Dataset(spark, data_dir).scored
    return scored.select(
        "review_id", "detected_lang", "sentiment_score", "sentiment_label"
    )


def unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the latest reviews delivery whose id is not in any earlier delivery."""
    data = Dataset(spark, data_dir)
    latest_date = data.run_dates("reviews_raw")[-1]
    prior_reviews = data.table("reviews_raw").filter(col("snapshot_date") < latest_date)
    return joins.unseen_rows(
        data.delivery("reviews_raw", latest_date), prior_reviews, ["id"]
    )


def enrich_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build a table of review ids and their first-seen snapshot dates."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    for date in data.run_dates("reviews_raw"):
        review_arrivals = incremental.enrich_incrementally(
            data.delivery("reviews_raw", date),
            store,
            tables.REVIEW_ARRIVALS,
            ["id"],
            lambda new_rows: counting.count_by_key(
                new_rows, ["id", "snapshot_date"], "versions"
            ),
        )
    return review_arrivals


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned reviews per listing."""
    return counting.count_by_key(
        Dataset(spark, data_dir).reviews, ["listing_id"], gold.TOTAL_COUNT
    )


def count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each guest's reviews by sentiment label."""
    scored = Dataset(spark, data_dir).scored
    return counting.count_by_label(
        scored, ["reviewer_id"], "sentiment_label", gold.LABEL_COUNTS, gold.TOTAL_COUNT
    )


def match_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's licence and its matching registration number, if any."""
    data = Dataset(spark, data_dir)
    return gold.match_registry(
        data.listings.select("listing_id", "str_license"), data.registry
    )


def license_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's licence, declared licence type and registry status."""
    listings = Dataset(spark, data_dir).licensed
    return listings.select(
        "listing_id", "str_license", "license_type", "license_status"
    )


def estimate_annual_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's revenue estimate with its availability and price inputs."""
    return Dataset(spark, data_dir).earning.select(
        "listing_id", "availability_365", "price_per_night", "my_est_annual_revenue"
    )


def attach_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's three published review counts."""
    return Dataset(spark, data_dir).reviewed.select(
        "listing_id", *gold.PUBLISHED_COUNTS.values()
    )


def zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw review rows per listing, filling missing counts with 0."""
    data = Dataset(spark, data_dir)
    counts = counting.count_by_key(
        data.table("reviews_raw"), ["listing_id"], "review_rows"
    )
    joined = data.listings.select("listing_id").join(counts, "listing_id", "left")
    return columns.zero_fill(joined, ["review_rows"])
