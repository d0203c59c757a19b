"""Incremental processing: run expensive transforms on new rows only."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, isnull, lit

from stayledger.operators.joins import null_safe_semi_join, unseen_rows
from stayledger.sources.scratch import temporary_tables
from stayledger.sources.store import Store, append_table, read_table


def anti_join_by_keys(
    df: DataFrame,
    processed_df: DataFrame,
    keys: Sequence[str],
    keep: Callable[[DataFrame], DataFrame],
    candidate_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Anti join like `unseen_rows`, optimized for a small number of new keys.

    A plain anti join with a large table shuffles all of `df` only to discard most of it. This finds
    the new keys from the key columns alone, so full rows are not shuffled if few keys are new.
    `keep` materializes a DataFrame, which gives Spark its size statistics.

    `candidate_keys_df` holds the distinct keys to check and defaults to all keys in `df`. If it has
    each key's first `snapshot_date`, deliveries before the earliest new key are not rescanned.
    """
    unseen_df = unseen_rows(
        df.select(*keys).distinct() if candidate_keys_df is None else candidate_keys_df,
        processed_df,
        keys,
    )
    if "snapshot_date" not in unseen_df.columns:
        return null_safe_semi_join(df, keep(unseen_df), keys)
    observation = Observation()
    new_keys_df = keep(
        unseen_df.observe(observation, F.min("snapshot_date").alias("date")).select(
            *keys
        )
    )
    return null_safe_semi_join(
        filter_delivered_since(df, observation.get["date"]), new_keys_df, keys
    )


def enrich_incrementally(
    df: DataFrame,
    store: Store,
    table: str,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] | None = None,
    candidate_keys_df: DataFrame | None = None,
) -> DataFrame:
    """Transform and append the rows whose `keys` are not yet in `table`, and return the table.

    The table is the only processing state, so reruns and resumed runs are idempotent and
    late-arriving rows are still picked up. Existing rows are never updated. `candidate_keys_df` is
    passed to `anti_join_by_keys` and may omit only rows that `transform` drops.
    """
    with temporary_tables(store.spark) as materialize:
        if store.has(table):
            processed_df = read_table(store, table, df.select(*keys).schema)
            df = anti_join_by_keys(
                df, processed_df, keys, materialize, candidate_keys_df
            )
        return append_table(transform(df) if transform else df, store, table)


def filter_delivered_since(history_df: DataFrame, date: dt.date | None) -> DataFrame:
    """Keep rows whose `snapshot_date` is null or, if `date` is given, on or after `date`."""
    return history_df.filter(isnull("snapshot_date") | (col("snapshot_date") >= date))


def get_delivery_dates(history_df: DataFrame) -> list[dt.date]:
    """Collect the distinct `snapshot_date` values in ascending order (at most one per day)."""
    return sorted(
        row[0] for row in history_df.select("snapshot_date").distinct().collect()
    )


def offset_delivery_date(dates: Sequence[dt.date], offset: int) -> Column:
    """Return the date `offset` deliveries after a row's `snapshot_date`, or null if out of range."""
    date_array = lit([date.isoformat() for date in dates]).cast("array<date>")
    index = array_position(date_array, col("snapshot_date")).cast("int") - 1
    return get(date_array, index + offset)
