"""Row filters for the cleaning stage."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from stayledger.functions.parsing import has_value
from stayledger.functions.text import (
    PLACEHOLDER_PHRASE,
    has_alphanumeric,
    is_placeholder,
    is_single_line,
)


def require_value(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where `column` is neither null nor empty."""
    return df.filter(has_value(col(column)))


def drop_null_text(df: DataFrame, column: str) -> DataFrame:
    """Drop rows where `column` is null. Empty strings are kept."""
    return df.filter(isnotnull(column))


def drop_placeholder_text(
    df: DataFrame, column: str, phrase: str = PLACEHOLDER_PHRASE
) -> DataFrame:
    """Drop rows where `column` is null or contains `phrase`, ignoring case."""
    return df.filter(~is_placeholder(col(column), phrase))


def require_alphanumeric(
    df: DataFrame, column: str, single_line: bool = False
) -> DataFrame:
    """Keep rows where `column` has a letter or digit and, if `single_line` is set, no line feed."""
    filtered_df = df.filter(has_alphanumeric(col(column)))
    return (
        filtered_df.filter(is_single_line(col(column))) if single_line else filtered_df
    )
