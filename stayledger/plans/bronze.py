"""Bronze layer: raw feeds, typed but not cleaned. Malformed records are skipped without error."""

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from stayledger.operators.conform import check_types
from stayledger.plans import tables
from stayledger.schemas import FEEDS, LISTINGS_FEED, REGISTRY_FEED, REVIEWS_FEED, Feed
from stayledger.session import run_concurrently
from stayledger.sources.csv_feeds import scan_snapshot, parse_feed_records
from stayledger.sources.deliveries import Deliveries
from stayledger.sources.store import Store, replace_table

_TABLE_BY_FILE_NAME = {
    LISTINGS_FEED.file_name: tables.BRONZE_LISTINGS,
    REVIEWS_FEED.file_name: tables.BRONZE_REVIEWS,
    REGISTRY_FEED.file_name: tables.BRONZE_REGISTRATIONS,
}


def _replace(fields: DataFrame, feed: Feed, store: Store) -> DataFrame:
    return replace_table(
        parse_feed_records(fields, feed), store, _TABLE_BY_FILE_NAME[feed.file_name]
    )


def reload_snapshot(
    store: Store, landing_root: str, feed: Feed, date: dt.date | None = None
) -> DataFrame:
    """Overwrite a feed's bronze table with the snapshot for `date`, even if already loaded.

    If the file is missing, the job fails and the existing table is left unchanged.
    """
    return _replace(scan_snapshot(store.spark, landing_root, feed, date), feed, store)


def reload_all(store: Store, landing_root: str, date: dt.date) -> list[DataFrame]:
    """Overwrite the bronze listings, reviews and registrations tables.

    If any feed is missing, no table is written.
    """
    spark = store.spark
    scan_tasks = [
        partial(scan_snapshot, spark, landing_root, feed, date) for feed in FEEDS
    ]
    snapshots = run_concurrently(spark, scan_tasks)
    load_tasks = [
        partial(_replace, fields, feed, store) for fields, feed in zip(snapshots, FEEDS)
    ]
    return run_concurrently(spark, load_tasks)


def _find_feed_rejects(deliveries: Deliveries, feed: Feed) -> DataFrame:
    checked_df = check_types(deliveries.fields(feed), feed.schema)
    fits_header = col("fits_header")
    return checked_df.filter(~fits_header | isnotnull("bad_column")).select(
        "record_id",
        "snapshot_date",
        lit(feed.file_name).alias("file_name"),
        when(fits_header, "type").otherwise("width").alias("reason"),
        when(fits_header, col("bad_column")).alias("bad_column"),
        "record_text",
    )


def find_rejected_records(deliveries: Deliveries) -> DataFrame:
    """Return all delivered records that a bronze load skips, with the rejection reason."""
    return reduce(
        DataFrame.union, (_find_feed_rejects(deliveries, feed) for feed in FEEDS)
    )


def quarantine_rejects(deliveries: Deliveries, store: Store) -> DataFrame:
    """Overwrite the quarantine table with the output of `find_rejected_records`."""
    return replace_table(
        find_rejected_records(deliveries), store, tables.REJECTED_RECORDS
    )
