"""Fuzzy matching of strings within edit distance 1, without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    explode,
    length,
    levenshtein,
    lit,
    overlay,
    sequence,
    transform,
    xxhash64,
)


def _deletion_variants(df: DataFrame, column: str) -> DataFrame:
    """Explode each distinct string into hashes of itself and its single-character deletions."""
    positions = sequence(lit(1), length(column) + 1)
    hashes = transform(
        positions, lambda pos: xxhash64(overlay(column, lit(""), pos, 1))
    )
    return (
        df.select(column)
        .distinct()
        .withColumn("_variant", explode(array_distinct(hashes)))
    )


def match_within_one_edit(
    left_df: DataFrame, left_column: str, right_df: DataFrame, right_column: str
) -> DataFrame:
    """Return all distinct pairs of left and right strings with an `edit_distance` of 0 or 1.

    Matching strings always share a deletion variant. The number of strings per variant is bounded
    by its possible single-character insertions, so common prefixes and duplicates cause no skew.
    """
    return (
        _deletion_variants(left_df, left_column)
        .join(_deletion_variants(right_df, right_column), "_variant")
        .select(left_column, right_column)
        .withColumn(
            "edit_distance", levenshtein(left_column, right_column, threshold=1)
        )
        .filter("edit_distance >= 0")
        .distinct()
    )
