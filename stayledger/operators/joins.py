"""Joins that tolerate skewed keys.

None of them forces a broadcast. Spark broadcasts a side once it has measured it as small, and
shuffles both sides otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    equal_null,
    explode,
    isnull,
    last,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)


def skew_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_nulls_by: str | None = None,
) -> DataFrame:
    """Run an inner or left equi-join that splits the hot keys of `facts_df` across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a
    shuffle, which a lookup just grouped by `keys` does not. Adding one bit of the key hash to the
    join key gives each side its own shuffle. Facts with a null key never match, so they are salted
    by the `spread_nulls_by` column to keep them from landing in a single partition.
    """
    shuffle_key = fact_shuffle_key = xxhash64(*keys).bitwiseAND(1)
    if spread_nulls_by:
        has_null_key = array_contains(array(*map(isnull, keys)), True)
        fact_shuffle_key = when(has_null_key, xxhash64(spread_nulls_by)).otherwise(
            shuffle_key
        )
    keyed_df = facts_df.withColumn("_route", fact_shuffle_key)
    return keyed_df.join(
        lookup_df.withColumn("_route", shuffle_key), [*keys, "_route"], how
    ).drop("_route")


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: str,
    num_salts: int = 8,
) -> DataFrame:
    """Inner join with each key salted into `num_salts` buckets, replicating the lookup per bucket.

    Intended for stateful streams, where AQE does not split hot keys.
    """
    salted_df = facts_df.withColumn("_salt", pmod(F.hash(salt_by), lit(num_salts)))
    replicated_df = lookup_df.withColumn("_salt", explode(lit(list(range(num_salts)))))
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def _filter_by_key(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    keys_df = other_df.select(*(col(key).alias(f"_known_{key}") for key in keys))
    return df.join(keys_df, [equal_null(key, f"_known_{key}") for key in keys], how)


def unseen_rows(
    df: DataFrame, processed_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are not in `processed_df`.

    The anti join is null-safe. With `NOT IN`, one stored null would filter out every later row; with
    a plain anti join, a row with a null key would be returned on every run.
    """
    return _filter_by_key(df, processed_df, keys, "left_anti")


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose `keys` are in `keys_df`, using null-safe equality.

    Duplicates in `keys_df` do not affect the result, but each is still shuffled or broadcast.
    """
    return _filter_by_key(df, keys_df, keys, "left_semi")


def as_of_join(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    event_date: str,
    valid_from: str,
    event_id: str,
) -> DataFrame:
    """Join each event to the latest version of its key as of `event_date`.

    Versions are matched to a key's distinct dates rather than to its events, so the window sorts at
    most two rows per calendar day, even for a hot key. Unmatched events are kept, with nulls.
    Assumes at most one version per key and `valid_from`.
    """
    payload_columns = [name for name in versions_df.columns if name != key]
    version_starts_df = versions_df.select(
        key, col(valid_from).alias(event_date), struct(*payload_columns).alias("_start")
    )
    event_dates_df = events_df.select(key, event_date).distinct()
    date_window = Window.partitionBy(key).orderBy(event_date, isnull("_start"))
    forward_fill_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    effective_versions_df = (
        version_starts_df.unionByName(event_dates_df, allowMissingColumns=True)
        .withColumn(
            "_version", last("_start", ignorenulls=True).over(forward_fill_window)
        )
        .filter("_start IS NULL AND _version IS NOT NULL")
        .select(key, event_date, "_version.*")
    )
    return skew_join(
        events_df,
        effective_versions_df,
        [key, event_date],
        "left",
        spread_nulls_by=event_id,
    )


def join_group_values(
    df: DataFrame, group_values_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each row of `df` to its group's values in `group_values_df`, matching null keys too.

    Equivalent to a window over `keys`, without shuffling a whole group into one task.
    """
    group_key = struct(*keys)
    lookup_df = group_values_df.withColumn("_group", group_key).drop(*keys)
    return skew_join(df.withColumn("_group", group_key), lookup_df, ["_group"]).drop(
        "_group"
    )
