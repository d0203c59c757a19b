"""Top-N selection and deduplication per group.

Spark applies a limit on `row_number` in every map task before the shuffle, so even a key that holds
a third of the table shuffles only a few rows from each task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_first,
    posexplode,
    sort_array,
    struct,
)

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows per `keys` by `order_by`, numbered from 1 in `rank_column`."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(col(rank_column) <= n)


def top_n_overall(
    df: DataFrame, sort_keys: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first `n` rows by ascending `sort_keys`, numbered from 1 in `rank_column`."""
    sortable_row = struct(*sort_keys, struct(*df.columns).alias("row"))
    top_df = (
        df.orderBy(*sort_keys)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("all"))
    )
    return top_df.select(posexplode("all.row")).select(
        "col.*", (col("pos") + 1).alias(rank_column)
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare as equal."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def latest_first_order(
    recency_column: str, tiebreak_columns: Sequence[str]
) -> list[Column]:
    """Order by `recency_column` descending (nulls first), then by `tiebreak_columns` ascending.

    Breaking ties on every output column makes the result independent of input row order.
    """
    return [desc_nulls_first(recency_column), *map(asc_nulls_last, tiebreak_columns)]
