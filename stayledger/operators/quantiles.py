"""Exact medians, quartiles and ranks for groups of any size.

Sorting a group, or counting its values in one aggregation buffer, puts the whole group into one
task. Instead, rows are first counted per value, running totals are computed within narrow value
buckets, and only the bucket totals are sorted across the group.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    isnotnull,
    lit,
    log1p,
    signum,
    struct,
    when,
)

from stayledger.operators.joins import skew_join
from stayledger.session import create_small_df

# Each bucket is about 1.6% wider than the last, so 38-digit decimals need at most 12,000 buckets.
_BUCKETS_PER_LOG_UNIT = 64


def _value_counts(
    df: DataFrame, group_columns: Sequence[Column], value_column: str
) -> DataFrame:
    """Return the row count (`_rows`) and log-scale bucket (`_band`) per group and non-null value."""
    numeric_value = col(value_column).cast("double")
    bucket = floor(
        signum(numeric_value) * log1p(F.abs(numeric_value)) * _BUCKETS_PER_LOG_UNIT
    )
    counts_df = (
        df.filter(isnotnull(value_column))
        .groupBy(*group_columns, value_column)
        .agg(count("*").alias("_rows"))
    )
    return counts_df.withColumn("_band", coalesce(bucket, lit(0)))


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    rank_fns: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return `group_size` and the value at each requested rank, per `keys`.

    `rank_fns` maps each output column name to a function from group size to 1-based rank. Null keys
    are grouped like any other key.
    """
    counts_df = _value_counts(df, [struct(*keys).alias("_group")], value_column)
    bucket_keys = ["_group", "_band"]
    group_window = Window.partitionBy("_group")
    bucket_totals_df = counts_df.groupBy(*bucket_keys).agg(
        F.sum("_rows").alias("_rows")
    )
    offsets_df = bucket_totals_df.select(
        *bucket_keys,
        (F.sum("_rows").over(group_window.orderBy("_band")) - col("_rows")).alias(
            "_below"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*bucket_keys).orderBy(value_column)
    )
    cumulative_df = counts_df.withColumn("_running", running_count).join(
        offsets_df, bucket_keys
    )
    max_rank = col("_below") + col("_running")
    agg_exprs = [
        F.min(when(max_rank >= rank_fn(col("group_size")), col(value_column))).alias(
            name
        )
        for name, rank_fn in rank_fns.items()
    ]
    result_df = cumulative_df.groupBy("_group", "group_size").agg(*agg_exprs)
    return result_df.select("_group.*", "group_size", *rank_fns)


def exact_median(
    df: DataFrame, keys: Sequence[str], value_column: str, output_column: str
) -> DataFrame:
    """Return the median per `keys` as a double, averaging the middle values of even-sized groups."""
    middle_ranks = {"lower": lambda n: ceil(n / 2), "upper": lambda n: floor(n / 2) + 1}
    median = expr("double(lower + upper) / 2").alias(output_column)
    return values_at_ranks(df, keys, value_column, middle_ranks).select(*keys, median)


def with_descending_rank(
    df: DataFrame, value_column: str, rank_column: str
) -> DataFrame:
    """Add `rank_column`: 1 plus the number of rows with a greater value. Scans `df` three times."""
    counts_df = _value_counts(df, [], value_column)
    bucket_totals = dict(counts_df.groupBy("_band").sum("_rows").collect())
    buckets = sorted(bucket_totals, reverse=True)
    offsets = accumulate((bucket_totals[bucket] for bucket in buckets), initial=0)
    offsets_df = create_small_df(
        df.sparkSession, zip(buckets, offsets), "_band bigint, _above bigint"
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy("_band").orderBy(desc(value_column))
    )
    rank = col("_above") + running_count - col("_rows") + 1
    ranks_df = counts_df.join(offsets_df, "_band").select(
        value_column, rank.alias(rank_column)
    )
    return skew_join(df, ranks_df, [value_column], "left").select(
        *df.columns, rank_column
    )
