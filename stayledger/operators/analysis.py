"""Combined language detection and sentiment scoring for the scored reviews table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from stayledger.functions.labels import is_english, label_sentiment
from stayledger.functions.text import words
from stayledger.operators.columns import compute_once, unpack_result
from stayledger.operators.language import (
    detect_language_from_tokens,
    build_language_profiles,
)
from stayledger.operators.sentiment import (
    sentiment_lexicon,
    score_sentiment_from_tokens,
)
from stayledger.operators.word_lists import WordList

RESULTS_TYPE = "struct<lang: string, score: double>"

# Takes a DataFrame and the name of its text column, and adds a `results` column.
Analyzer = Callable[[DataFrame, str], DataFrame]


def analyze_text(
    df: DataFrame, column: str, profiles: WordList, lexicon: WordList
) -> DataFrame:
    """Add `results` with the language and sentiment score of `column`. Non-English text scores 0."""
    tokenized = df.withColumn("_words", words(col(column)))
    with_language = detect_language_from_tokens(tokenized, column, profiles)
    english_only = with_language.withColumn("_words", when(is_english(), col("_words")))
    scored = score_sentiment_from_tokens(english_only, column, lexicon)
    results = struct(col("detected_lang").alias("lang"), col("compound").alias("score"))
    return compute_once(scored, "results", results).select(*df.columns, "results")


def build_word_list_analyzer(language_words: DataFrame, lexicon: DataFrame) -> Analyzer:
    """Bind `analyze_text` to these two tables, which are read once and reused across calls."""
    return partial(
        analyze_text,
        profiles=build_language_profiles(language_words),
        lexicon=sentiment_lexicon(lexicon),
    )


def label_results(df: DataFrame) -> DataFrame:
    """Add `detected_lang`, `sentiment_score` and `sentiment_label` from the `results` column."""
    flattened = unpack_result(
        df, "results", {"lang": "detected_lang", "score": "sentiment_score"}
    )
    label = label_sentiment(col("detected_lang"), col("sentiment_score"))
    return flattened.withColumn("sentiment_label", label)
