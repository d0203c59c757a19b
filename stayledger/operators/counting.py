"""Counts per key. Map-side aggregation means a hot key shuffles only one row per task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if


def count_by_key(df: DataFrame, keys: Sequence[str], count_column: str) -> DataFrame:
    """Count rows per `keys` into `count_column`."""
    return df.groupBy(*keys).agg(count("*").alias(count_column))


def count_by_label(
    df: DataFrame,
    keys: Sequence[str],
    label_column: str,
    columns_by_label: Mapping[str, str],
    total_column: str,
) -> DataFrame:
    """Count rows per `keys`, in total and for each label in `columns_by_label`."""
    label_counts = [
        count_if(col(label_column) == label).alias(name)
        for label, name in columns_by_label.items()
    ]
    return df.groupBy(*keys).agg(count("*").alias(total_column), *label_counts)


def share_of_group_total(count_column: str, keys: Sequence[str]) -> Column:
    """Return each row's share of the `count_column` total per `keys`. Expects aggregated input."""
    return col(count_column) / F.sum(count_column).over(Window.partitionBy(*keys))
