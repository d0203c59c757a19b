"""Language detection by counting common words (Grefenstette, 1995)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, get, lit, when

from stayledger.functions.labels import ENGLISH, UNKNOWN
from stayledger.functions.text import is_scorable, words
from stayledger.operators.word_lists import (
    MATCHED_ENTRIES_COLUMN,
    MAX_INLINE_ENTRIES,
    WordList,
    build_word_list,
)


def build_language_profiles(
    df: DataFrame, max_inline: int = MAX_INLINE_ENTRIES
) -> WordList:
    """Build a word list from a DataFrame with `word` and `lang` columns."""
    return build_word_list(
        df.selectExpr("lang AS group", "word", "1L AS weight"), max_inline
    )


def detect_language_from_tokens(
    df: DataFrame, column: str, profiles: WordList
) -> DataFrame:
    """Like `detect_language`, for a DataFrame with `column` already tokenized into `_words`."""
    non_english_langs = [lang for lang in profiles.groups if lang != ENGLISH]
    langs_by_priority = [ENGLISH, *non_english_langs]

    def build_hit_count_sql(lang: str) -> str:
        return f"size(filter(_words, w -> {profiles.contains('w', [lang])}))"

    # Another language can only outscore English with a word that is not in the English profile.
    # Most reviews have no such word, so they skip the per-language counts.
    has_non_english_sql = f"exists(_words, w -> {profiles.contains('w', non_english_langs, unless=[ENGLISH])})"
    counts = expr(
        f"IF({has_non_english_sql}, array({', '.join(map(build_hit_count_sql, langs_by_priority))}), NULL)"
    )
    top_lang_index = expr("int(array_position(_counts, array_max(_counts))) - 1")
    has_english = expr(f"exists(_words, w -> {profiles.contains('w', [ENGLISH])})")
    lang = coalesce(
        get(lit(langs_by_priority), top_lang_index),
        when(has_english, ENGLISH),
        lit(UNKNOWN),
    )
    hits = expr(f"bigint(coalesce(array_max(_counts), {build_hit_count_sql(ENGLISH)}))")
    scorable = is_scorable(col(column))
    result_columns = {
        "detected_lang": when(scorable, lang).otherwise(UNKNOWN),
        "hits": when(scorable, hits).otherwise(0),
    }
    counts_df = profiles.attach(df, "_words").withColumn("_counts", counts)
    return counts_df.withColumns(result_columns).drop("_counts", MATCHED_ENTRIES_COLUMN)


def detect_language(df: DataFrame, column: str, profiles: WordList) -> DataFrame:
    """Add `detected_lang`, the language matching the most words in `column`, and that count, `hits`.

    Ties go to English, then to the alphabetically first code. Text that is very short or has no
    matching words is `unknown`.
    """
    tokenized_df = df.withColumn("_words", words(col(column)))
    return detect_language_from_tokens(tokenized_df, column, profiles).drop("_words")
