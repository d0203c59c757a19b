"""Lexicon-based sentiment scoring using the VADER rules (Hutto and Gilbert, ICWSM 2014).

Weights and factors are fixed-point integers (thousandths and hundredths respectively), so a text's
total is exact and labels are unaffected by floating-point error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, when

from stayledger.functions.labels import SCORE_DECIMAL_PLACES
from stayledger.functions.quoting import quoted
from stayledger.functions.text import words, extract_cased_words
from stayledger.operators.word_lists import (
    MATCHED_ENTRIES_COLUMN,
    MAX_INLINE_ENTRIES,
    WordList,
    build_word_list,
)

# Kinds of lexicon entries.
VALENCE = "valence"
DEGREE = "degree"
NEGATION = "negation"

# Emphasis boosts, in thousandths.
CAPITALS_BOOST = 733
EXCLAMATION_BOOST = 292
MAX_EXCLAMATIONS = 4

# Scale factors, in percent.
IDENTITY_SCALE_PERCENT = 100
NEGATION_SCALE_PERCENT = -74
BEFORE_CONTRAST_SCALE_PERCENT = 50
AFTER_CONTRAST_SCALE_PERCENT = 150

NEGATION_WINDOW = 3
CONTRAST_WORD = "but"

# The larger this is, the more slowly the compound score approaches -1 and 1.
NORMALIZATION_ALPHA = 15

_WEIGHT_SCALE = 1000


def sentiment_lexicon(df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES) -> WordList:
    """Build a word list from a DataFrame of unique `token`, `kind` and `weight` entries."""
    weight_sql = f"bigint(round(weight * {_WEIGHT_SCALE})) AS weight"
    return build_word_list(
        df.selectExpr("kind AS group", "token AS word", weight_sql), max_inline
    )


def _cased_tokens_if_emphasized(text: Column, lexicon: WordList) -> Column:
    """Return case-preserved tokens if a valence word may have all-caps emphasis (rare), else null."""
    caps_pattern = "[A-Z]" if lexicon.shortest(VALENCE) == 1 else "[A-Z]['A-Z]"
    return when(
        text.rlike(caps_pattern) & text.rlike("[a-z]"), extract_cased_words(text)
    )


def is_negated_sql(lexicon: WordList) -> str:
    """Return SQL that tests for a negation in the `NEGATION_WINDOW` tokens before `_words[i]`."""
    preceding_words = [
        f"get(_words, i - {offset})" for offset in range(1, NEGATION_WINDOW + 1)
    ]
    return " OR ".join(lexicon.contains(word, [NEGATION]) for word in preceding_words)


def _token_scores_sql(lexicon: WordList) -> str:
    """Return SQL for the score of each valence word, where `w` is the word and `i` its index."""
    previous_word = "get(_words, i - 1)"
    weight = lexicon.weight("w", VALENCE)
    caps_boost = f"IF(get(_written, i) = upper(w), {CAPITALS_BOOST}, 0)"
    degree_boost = f"IF({lexicon.contains(previous_word, [DEGREE])}, {lexicon.weight(previous_word, DEGREE)}, 0)"
    return f"""
        array_compact(transform(_words, (w, i) -> IF(
            {lexicon.contains("w", [VALENCE])},
            ({weight} + bigint(sign({weight})) * ({caps_boost} + {degree_boost}))
                * IF({is_negated_sql(lexicon)}, {NEGATION_SCALE_PERCENT}, {IDENTITY_SCALE_PERCENT})
                * CASE WHEN _contrast_at < 0 OR _contrast_at = i THEN {IDENTITY_SCALE_PERCENT}
                       WHEN _contrast_at > i THEN {BEFORE_CONTRAST_SCALE_PERCENT}
                       ELSE {AFTER_CONTRAST_SCALE_PERCENT} END,
            NULL)))"""


def score_sentiment_from_tokens(
    df: DataFrame, column: str, lexicon: WordList
) -> DataFrame:
    """Like `score_sentiment`, for a DataFrame with `column` already tokenized into `_words`."""
    quoted_column = quoted(column)
    context_columns = {
        "_written": when(
            isnotnull("_words"),
            _cased_tokens_if_emphasized(col(quoted_column), lexicon),
        ),
        "_contrast_at": expr(f"int(array_position(_words, '{CONTRAST_WORD}')) - 1"),
    }
    exclamation_count_sql = (
        f"(size(split({quoted_column}, '!', {MAX_EXCLAMATIONS + 1})) - 1)"
    )
    raw_score_sql = f"""
        aggregate(_values, 0L, (total, value) -> total + value, total ->
            (total + sign(total) * {exclamation_count_sql} * {EXCLAMATION_BOOST * IDENTITY_SCALE_PERCENT**2})
            / {_WEIGHT_SCALE * IDENTITY_SCALE_PERCENT**2})"""
    compound_sql = f"round(_strength / sqrt(_strength * _strength + {NORMALIZATION_ALPHA}), {SCORE_DECIMAL_PLACES})"
    score_columns = {
        "rated_words": expr("coalesce(array_size(_values), 0L)"),
        "compound": expr(f"coalesce({compound_sql}, 0D)"),
    }
    return (
        lexicon.attach(df, "_words")
        .withColumns(context_columns)
        .withColumn("_values", expr(_token_scores_sql(lexicon)))
        .withColumn("_strength", expr(raw_score_sql))
        .withColumns(score_columns)
        .drop("_values", "_strength", MATCHED_ENTRIES_COLUMN, *context_columns)
    )


def score_sentiment(df: DataFrame, column: str, lexicon: WordList) -> DataFrame:
    """Add `rated_words`, the valence word count, and `compound`, the polarity from -1 to 1.

    A valence word is boosted by all caps and by a preceding degree modifier, inverted by a negation
    shortly before it, and weighted less before the first "but" and more after it. Exclamation marks
    amplify the total.
    """
    tokenized_df = df.withColumn("_words", words(col(column)))
    return score_sentiment_from_tokens(tokenized_df, column, lexicon).drop("_words")
