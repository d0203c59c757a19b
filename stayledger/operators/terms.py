"""Explode text into words and bigrams."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode_outer

from stayledger.functions.text import words


def explode_words(df: DataFrame, column: str) -> DataFrame:
    """Return one row per `word` of the cleaned text in `column`, with the bigram `phrase` it ends.

    `phrase` is null for the first word. Text without words yields a single row with nulls.
    """
    exploded_df = df.withColumn("_words", words(col(column))).select(
        "*", posexplode_outer("_words").alias("_index", "word")
    )
    bigram = expr("concat(get(_words, _index - 1), ' ', word)")
    return exploded_df.withColumn("phrase", bigram).drop("_words", "_index")
