"""Queries that analyse reviews by listing, guest, location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions.labels import ENGLISH
from stayledger.plans import gold, history, tables
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.queries.dataset import Dataset
from stayledger.reports import estimates, guests, sentiment
from stayledger.sources.scratch import materialize
from stayledger.sources.store import Store, replace_table


def listing_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per listing for each of the four sentiment labels."""
    return gold.sentiment_counts(Dataset(spark, data_dir).scored)


def monthly_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review volume and sentiment by neighbourhood and month."""
    data = Dataset(spark, data_dir)
    return sentiment.monthly_sentiment_trend(data.scored, data.listings)


def review_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of review languages by year."""
    return sentiment.review_language_mix(Dataset(spark, data_dir).detected)


def sentiment_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between text sentiment and the four star ratings."""
    data = Dataset(spark, data_dir)
    return sentiment.sentiment_rating_correlation(data.scored, data.listings)


def most_criticised_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 listings with the strongest evidence of negative sentiment."""
    return sentiment.most_criticised_listings(Dataset(spark, data_dir).reviewed)


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words distinctive of negative reviews, excluding stop words and lexicon tokens."""
    data = Dataset(spark, data_dir)
    stop_words = (
        data.table("language_words").filter(col("lang") == ENGLISH).select("word")
    )
    lexicon_tokens = data.table("sentiment_lexicon").select("token")
    return sentiment.complaint_words(data.scored, stop_words.union(lexicon_tokens))


def rolling_listing_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's review count and negative share over a trailing 90-day window."""
    return sentiment.rolling_listing_sentiment(Dataset(spark, data_dir).scored)


def review_listing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its listing's price and licence as of the review date."""
    data = Dataset(spark, data_dir)
    listing_history = history.listing_history(data.table("listings_raw"))
    return history.review_listing_as_of(data.reviews, listing_history)


def guest_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning reviewers per year, in cohorts by year of first review."""
    return guests.guest_return_cohorts(Dataset(spark, data_dir).reviews)


def listing_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each listing's active rental periods from its reviews."""
    return guests.listing_activity_spells(Dataset(spark, data_dir).reviews)


def guest_adjusted_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing sentiment adjusted for reviewer bias."""
    return guests.guest_adjusted_scores(Dataset(spark, data_dir).scored)


def approx_distinct_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a guest sketch per neighbourhood and year, and estimate distinct counts from them."""
    data = Dataset(spark, data_dir)
    sketches = estimates.guest_sketches(data.reviews, data.listings)
    stored = replace_table(sketches, Store.scratch(spark), tables.GUEST_SKETCHES)
    return estimates.approx_distinct_guests(stored)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams for each sentiment label."""
    return estimates.frequent_phrases(Dataset(spark, data_dir).scored)


def sentiment_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of reviews, stratified by language and label."""
    required_columns = ["review_id", REVIEW_TEXT, "detected_lang", "sentiment_label"]
    scored = materialize(Dataset(spark, data_dir).scored.select(*required_columns))
    return estimates.sentiment_audit_sample(scored, seed=seed)
