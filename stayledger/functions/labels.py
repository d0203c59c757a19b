"""Language codes and sentiment labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, try_divide, when

ENGLISH = "en"
UNKNOWN = "unknown"

# Values of `sentiment_label`.
POSITIVE = "Positive"
NEGATIVE = "Negative"
NEUTRAL = "Neutral"
NON_ENGLISH = "Non-English"

# Scores with an absolute value below this threshold are neutral.
NEUTRAL_THRESHOLD = 0.05

# Sentiment scores have four decimal places.
SCORE_DECIMAL_PLACES = 4


def label_sentiment(
    lang: Column, score: Column, threshold: Column | float = NEUTRAL_THRESHOLD
) -> Column:
    """Map an English text's score to a sentiment label. Other or unknown languages are Non-English."""
    polarity = when(score >= 0, POSITIVE).otherwise(NEGATIVE)
    english_label = when(F.abs(score) >= threshold, polarity).otherwise(NEUTRAL)
    return when(lang == ENGLISH, english_label).otherwise(NON_ENGLISH)


def has_label(label: str) -> Column:
    """Check whether a scored review has the given sentiment `label`."""
    return col("sentiment_label") == label


def is_english() -> Column:
    """Check whether a scored review is in English and therefore has a meaningful score."""
    return col("detected_lang") == ENGLISH


def scaled_score() -> Column:
    """Scale a review's score by 10,000 to an integer, so sums do not depend on row order."""
    return rint(col("sentiment_score") * 10**SCORE_DECIMAL_PLACES).cast("bigint")


def mean_score(scaled_sum: Column, review_count: Column) -> Column:
    """Compute the mean score from a sum of `scaled_score` values; null if there are no reviews."""
    return try_divide(scaled_sum, review_count * 10**SCORE_DECIMAL_PLACES)
