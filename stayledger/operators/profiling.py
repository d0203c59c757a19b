"""Column profiling and row previews for exploring a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, get, lit, posexplode

from stayledger.functions.quoting import quoted


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and non-null count, using a single scan."""
    non_null_counts = array(*(count(quoted(name)) for name in df.columns))
    totals_df = df.agg(count("*").alias("row_count"), non_null_counts.alias("filled"))
    return totals_df.select("row_count", posexplode("filled")).select(
        get(lit([name.lower() for name in df.columns]), "pos").alias("column_name"),
        (col("pos") + 1).alias("column_position"),
        get(lit([dtype for _, dtype in df.dtypes]), "pos").alias("data_type"),
        "row_count",
        col("col").alias("non_null_count"),
    )


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return any `n` rows, or the first `n` by `order_by`, which is repeatable without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
