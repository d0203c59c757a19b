"""Built-in word lists for teams that do not have their own yet."""

import re

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession

from stayledger.functions.labels import ENGLISH
from stayledger.operators.sentiment import DEGREE, NEGATION, VALENCE
from stayledger.session import create_small_df

# Language code -> name of Spark's built-in stop-word list.
STOP_WORD_LISTS = {
    "de": "german",
    "en": "english",
    "es": "spanish",
    "fr": "french",
    "it": "italian",
    "nl": "dutch",
    "pt": "portuguese",
}

# Starter lexicon for accommodation reviews: (kind, weight) -> whitespace-separated words.
STARTER_LEXICON = {
    (
        VALENCE,
        3.0,
    ): """amazing awesome best brilliant excellent exceptional fabulous fantastic
        gorgeous immaculate love loved outstanding perfect stunning superb wonderful""",
    (
        VALENCE,
        2.0,
    ): """attentive beautiful charming clean comfortable comfy cosy cozy delightful
        enjoyed friendly gem generous good gracious great happy helpful hospitable kind lovely
        peaceful recommend relaxing responsive spotless thoughtful welcoming""",
    (
        VALENCE,
        1.0,
    ): """affordable airy bright calm convenient decent easy fine fresh handy liked
        modern nice pleasant polite prompt quiet safe smooth spacious stylish thank thanks tidy""",
    (
        VALENCE,
        -1.0,
    ): """confusing cramped damp dated difficult dusty expensive loud missing noisy
        overpriced problem slow stuffy tired worn""",
    (
        VALENCE,
        -2.0,
    ): """annoying avoid bad broken careless dirty disappointed disappointing leaking
        misleading moldy mouldy poor refund regret rude smelly stained uncomfortable unhelpful
        unpleasant unresponsive""",
    (
        VALENCE,
        -3.0,
    ): """appalling awful bedbugs cockroaches dangerous disgusting dreadful filthy
        hated horrible nightmare scam terrible unacceptable unsafe worst""",
    (
        DEGREE,
        0.293,
    ): "absolutely extremely highly incredibly really so super totally truly very",
    (DEGREE, -0.293): "barely fairly mildly slightly somewhat",
    (
        NEGATION,
        0.0,
    ): """arent cannot cant couldnt didnt doesnt dont hardly isnt never no not wasnt
        werent without wont wouldnt""",
}


def stop_words(lang: str) -> list[str]:
    """Return Spark's stop words for `lang`, normalized to match cleaned text."""
    raw_words = StopWordsRemover.loadDefaultStopWords(STOP_WORD_LISTS[lang])
    return sorted({re.sub("[^a-z]", "", word) for word in raw_words} - {""})


def _starter_entries() -> list[tuple[str, str, float]]:
    return [
        (word, *key) for key, words in STARTER_LEXICON.items() for word in words.split()
    ]


def stock_lexicon(spark: SparkSession) -> DataFrame:
    """Return the starter lexicon as a DataFrame of `token`, `kind` and `weight`."""
    return create_small_df(
        spark, _starter_entries(), "token string, kind string, weight double"
    )


def stock_language_words(spark: SparkSession) -> DataFrame:
    """Return (`word`, `lang`) rows. Valence words count as English, for texts like "Great place"."""
    entries = {(word, lang) for lang in STOP_WORD_LISTS for word in stop_words(lang)}
    entries |= {
        (word, ENGLISH) for word, kind, _ in _starter_entries() if kind == VALENCE
    }
    return create_small_df(spark, sorted(entries), "word string, lang string")
