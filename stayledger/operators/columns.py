"""Helpers for projecting columns and avoiding repeated expression evaluation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, lit

from stayledger.functions.quoting import quoted


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select the keys of `column_mapping` in order, renaming each to its mapped value."""
    return df.select(*map(quoted, column_mapping)).toDF(*column_mapping.values())


def zero_fill(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in count `columns`, typically after an outer join."""
    return df.withColumns({name: coalesce(name, lit(0)) for name in columns})


def unpack_result(
    df: DataFrame, column: str, field_mapping: Mapping[str, str]
) -> DataFrame:
    """Extract fields of the struct `column` into top-level columns named by `field_mapping`."""
    return df.withColumns(
        {name: col(column)[field] for field, name in field_mapping.items()}
    )


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, without re-evaluating an expensive `expr` in later filters.

    Predicate pushdown inlines a projected expression into the filter once per reference. Exploding
    a single-element array prevents this, as Spark cannot push the filter through the generator.
    """
    return df.withColumn(name, expr).withColumn(name, explode(array(name)))
