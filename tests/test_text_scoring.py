"""Tests for language detection, sentiment rules and Python scorers, using synthetic reviews."""

import math

import pytest
from pyspark.errors import PythonException

from stayledger.models.stock import stock_language_words, stock_lexicon
from stayledger.operators.analysis import (
    analyze_text,
    label_results,
    build_word_list_analyzer,
)
from stayledger.operators.language import detect_language, build_language_profiles
from stayledger.operators.scorers import apply_text_udf
from stayledger.operators.sentiment import score_sentiment, sentiment_lexicon
from stayledger.operators.word_lists import MAX_INLINE_ENTRIES, JoinedWordList
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.queries.dataset import Dataset
from stayledger.reports.scoring_quality import language_detection_accuracy
from stayledger.session import create_small_df
from tests.awkward_data import LANGUAGE_WORDS, LEXICON
from tests.support import create_input_df, rows

parametrize_inline_and_joined = pytest.mark.parametrize(
    "max_inline", [MAX_INLINE_ENTRIES, 0], ids=["inline", "joined"]
)


def create_text_df(spark, values):
    return create_small_df(spark, [[value] for value in values], "text string")


@parametrize_inline_and_joined
def test_detects_language_with_most_word_matches(spark, max_inline):
    expected = {
        "It was THE one": ("en", 3),
        "in a": ("en", 2),
        "the und": ("en", 1),
        "la de": ("es", 2),
        "the et et": ("fr", 2),
        "xyz": ("unknown", 0),
        "\tit\n": ("unknown", 0),
        None: ("unknown", 0),
    }
    profiles = build_language_profiles(
        create_input_df(spark, "language_words", LANGUAGE_WORDS * 2), max_inline
    )
    detected = rows(detect_language(create_text_df(spark, expected), "text", profiles))
    assert {text: (lang, hits) for text, lang, hits in detected} == expected


@parametrize_inline_and_joined
def test_each_sentiment_rule(spark, max_inline):
    raw_scores = {
        "great": 2.8,
        "so GREAT": 2.8 + 0.733,
        "SO GREAT": 2.8,
        "so DIRTY": -1.7 - 0.733,
        "very dirty": -1.7 - 0.293,
        "slightly. Great": 2.8 - 0.293,
        "very much great": 2.8,
        "didn't seem so great": 2.8 * -0.74,
        "not not great": 2.8 * -0.74,
        "not one two three great": 2.8,
        "great but dirty but bad": 2.8 * 0.5 - (1.7 + 2.3) * 1.5,
        "bad!!": -2.3 - 2 * 0.292,
        "great!!!!!!": 2.8 + 4 * 0.292,
        "very MEH!": 0,
        "nothing rated!": 0,
        None: 0,
    }
    lexicon = sentiment_lexicon(
        create_input_df(spark, "sentiment_lexicon", LEXICON), max_inline
    )
    scored_df = score_sentiment(create_text_df(spark, raw_scores), "text", lexicon)
    scores = dict(rows(scored_df, "text", "compound"))
    assert scores == {
        text: round(s / math.sqrt(s * s + 15), 4) for text, s in raw_scores.items()
    }


def test_all_caps_boost_applies_to_single_letter_words(spark):
    entries = [{"token": "a", "kind": "valence", "weight": 0.267}]
    lexicon = sentiment_lexicon(create_input_df(spark, "sentiment_lexicon", entries))
    assert rows(score_sentiment(create_text_df(spark, ["an A"]), "text", lexicon)) == [
        ("an A", 1, 0.25)
    ]


def test_word_lists_can_be_empty_or_contain_special_characters(spark):
    analyzer = build_word_list_analyzer(
        create_input_df(spark, "language_words", [{"word": "') OR ('", "lang": "x'y"}]),
        create_input_df(spark, "sentiment_lexicon", []),
    )
    assert rows(
        analyzer(create_text_df(spark, ["it was great"]), "text"), "results.*"
    ) == [("unknown", 0.0)]


def test_joined_word_lists_match_inline_results(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    profiles = build_language_profiles(data.table("language_words"), max_inline=3)
    lexicon = sentiment_lexicon(data.table("sentiment_lexicon"), max_inline=3)
    assert isinstance(profiles, JoinedWordList) and isinstance(lexicon, JoinedWordList)
    joined_df = analyze_text(data.reviews, REVIEW_TEXT, profiles, lexicon)
    assert rows(joined_df) == rows(data.analyzer(data.reviews, REVIEW_TEXT))


def test_builtin_word_lists_label_simple_reviews(spark):
    expected = {
        "The flat was great and the host was very kind.": "Positive",
        "Great place": "Positive",
        "The room was dirty and the bed was terrible.": "Negative",
        "The place was not good at all.": "Negative",
        "We stayed there for two nights in the spring.": "Neutral",
        "Le logement est trs proche de la gare et des cafs.": "Non-English",
        "Die Wohnung ist sauber und der Gastgeber war nett.": "Non-English",
        "ok": "Non-English",
    }
    analyzer = build_word_list_analyzer(
        stock_language_words(spark), stock_lexicon(spark)
    )
    labelled_df = label_results(analyzer(create_text_df(spark, expected), "text"))
    assert dict(rows(labelled_df, "text", "sentiment_label")) == expected


def test_builtin_word_lists_detect_language_of_long_documents(spark, sample_dir):
    documents_df = Dataset(spark, sample_dir).table("documents")
    confusion_df = language_detection_accuracy(
        documents_df, build_language_profiles(stock_language_words(spark))
    )
    correct_count = sum(
        count
        for expected, detected, count, _ in rows(confusion_df)
        if expected == detected
    )
    assert correct_count / documents_df.count() >= 0.98


def test_scorer_udf_handles_bad_input_and_replaces_existing_registration(spark):
    def make_scorer_factory(score):
        def score_text(text):
            return {"lang": text.split()[0], "score": score / text.count("!")}

        return lambda: score_text

    expected = {
        "en !!": ("en", 0.5),
        "fr !!": ("fr", 0.0),
        "en fails": ("unknown", 0.0),
        " !!\n": ("unknown", 0.0),
        None: ("unknown", 0.0),
    }
    scored_df = apply_text_udf(
        create_text_df(spark, expected), "text", make_scorer_factory(1), name="judge"
    )
    assert {
        t: (lang, score) for t, lang, score in rows(scored_df, "text", "results.*")
    } == expected
    apply_text_udf(
        create_text_df(spark, []), "text", make_scorer_factory(-1), name="judge"
    )
    assert rows(spark.sql("SELECT judge('en !').score")) == [(-1.0,)]


def test_scorer_initialization_error_fails_job(spark):
    def failing_factory():
        raise OSError("no model file")

    with pytest.raises(PythonException, match="no model file"):
        apply_text_udf(
            create_text_df(spark, ["some text"]), "text", failing_factory
        ).collect()
