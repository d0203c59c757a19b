"""Incremental scoring with pretrained models, appending to a table scored by the same model."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayledger.models.stock import stock_language_words, stock_lexicon
from stayledger.operators.analysis import Analyzer, build_word_list_analyzer
from stayledger.operators.incremental import enrich_incrementally
from stayledger.plans import tables
from stayledger.plans.gold import gold_review_sentiment
from stayledger.schemas import STRING, schema_of
from stayledger.sources.store import Store, read_or_empty


class TextModel(NamedTuple):
    """An analyzer and the model name stored with each of its scores."""

    name: str
    analyzer: Analyzer


class ModelMismatchError(ValueError):
    """Raised when a table would mix scores from two models, which are not comparable."""


def load_default_model(spark: SparkSession) -> TextModel:
    """Build a model from Spark's stop words and the starter lexicon, embedded in the query plan."""
    analyzer = build_word_list_analyzer(
        stock_language_words(spark), stock_lexicon(spark)
    )
    return TextModel("stock-word-lists", analyzer)


def score_incrementally(
    reviews: DataFrame, store: Store, model: TextModel
) -> DataFrame:
    """Append scores for new cleaned reviews, tagged with `scored_by`, and return the table."""
    table = tables.PRETRAINED_SCORES
    existing_row = read_or_empty(store, table, schema_of(scored_by=STRING)).first()
    if existing_row and existing_row.scored_by != model.name:
        raise ModelMismatchError(
            f"{table} holds scores of {existing_row.scored_by}, not {model.name}"
        )

    def score_reviews(new_reviews: DataFrame) -> DataFrame:
        scored = gold_review_sentiment(new_reviews, model.analyzer)
        return scored.withColumn("scored_by", lit(model.name))

    return enrich_incrementally(reviews, store, table, ["review_id"], score_reviews)
