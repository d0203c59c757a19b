"""Queries that train the models and apply them to the input tables."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.labels import is_english
from stayledger.models import (
    lexicon_additions,
    prices,
    review_classifiers,
    segments,
    topics,
)
from stayledger.operators.columns import compute_once
from stayledger.queries.dataset import Dataset
from stayledger.sources.store import Store


def _train_and_predict(
    classifier: review_classifiers.ReviewClassifier, data: Dataset
) -> DataFrame:
    labels = data.table("review_labels")
    store = Store.scratch(data.spark)
    return classifier.learn(data.reviews, labels, store, labelled=data.labelled_reviews)


def learn_review_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a language detector, and apply it to every review."""
    return _train_and_predict(review_classifiers.LANGUAGE, Dataset(spark, data_dir))


def learn_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment classifier, and apply it to every review."""
    return _train_and_predict(review_classifiers.SENTIMENT, Dataset(spark, data_dir))


def learn_nightly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's actual price and the price predicted from location, type and size."""
    return prices.predict_prices(Dataset(spark, data_dir).listings)


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into six market segments."""
    return segments.listing_segments(Dataset(spark, data_dir).listings)


def learn_lexicon_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose new sentiment lexicon tokens and weights from the manually labelled reviews."""
    data = Dataset(spark, data_dir)
    labels = data.table("review_labels")
    return lexicon_additions.propose_lexicon_additions(
        data.labelled_reviews, labels, data.lexicon
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's distribution of positive and negative review topics."""
    data = Dataset(spark, data_dir)
    english_reviews = compute_once(data.detected, "english", is_english()).filter(
        "english"
    )
    return topics.review_topics(english_reviews, data.lexicon)
