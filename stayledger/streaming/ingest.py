"""Streaming jobs that load, score and refresh data as deliveries land.

The stream only detects new files. Each delivery is read in full once it has completely landed,
because its header defines the column mapping and its ids are deduplicated across the delivery.
Results are therefore independent of how files are split into micro-batches.
"""

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from stayledger.operators.analysis import Analyzer
from stayledger.plans import tables
from stayledger.plans.gold import score_bronze_reviews
from stayledger.plans.refresh import refresh_all
from stayledger.schemas import (
    DATE,
    FEEDS,
    REVIEWS_FEED,
    REVIEWS_SCHEMA,
    with_snapshot_date_field,
    schema_of,
)
from stayledger.session import create_small_df
from stayledger.sources.csv_feeds import scan_snapshot, parse_feed_records
from stayledger.sources.landing import (
    DATE_FOLDER_PATTERN,
    RECEIPTS_FOLDER,
    write_landing_receipt,
    has_landed,
)
from stayledger.sources.store import (
    Store,
    read_date_partitions,
    read_or_empty,
    replace_date,
    replace_table,
)
from stayledger.streaming.io import NO_AGE_LIMIT, start_stream

log = logging.getLogger(__name__)

TYPED_REVIEWS = "reviews.parquet"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _start_delivery_stream(
    on_delivery: Callable[[dt.date], object],
    root: str,
    file_names: Sequence[str],
    store: Store,
    table: str,
    interval: str | None,
) -> StreamingQuery:
    """Call `on_delivery` for each date with new files, oldest first, once all `file_names` land.

    The callback must be idempotent: it runs again if a file is redelivered or a batch is replayed.
    """
    file_dates_df = (
        store.spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("maxFileAge", NO_AGE_LIMIT)
        .load(
            f"{root}/{{{DATE_FOLDER_PATTERN},{RECEIPTS_FOLDER}/{DATE_FOLDER_PATTERN}}}/{{{','.join(file_names)}}}"
        )
        .select(regexp_extract("path", f".*/({DATE_FOLDER_PATTERN})/", 1).cast("date"))
    )

    def process_complete_deliveries(batch_df: DataFrame, _batch_id: int) -> None:
        for (date,) in sorted(batch_df.distinct().collect()):
            if all(
                has_landed(store.spark, f"{root}/{date}/{name}") for name in file_names
            ):
                on_delivery(date)

    return start_stream(
        file_dates_df, process_complete_deliveries, store, table, interval
    )


def read_review_history(store: Store) -> DataFrame:
    """Read the bronze reviews written by `load_landed_reviews`, including `snapshot_date`."""
    return read_date_partitions(
        store, tables.BRONZE_REVIEW_HISTORY, with_snapshot_date_field(REVIEWS_SCHEMA)
    )


def load_landed_reviews(
    store: Store, landing_root: str, interval: str | None = None
) -> StreamingQuery:
    """Load each reviews file that lands in a date folder into the review history exactly once.

    Each date partition is overwritten atomically, so readers never see partial or duplicate loads.
    """
    table = tables.BRONZE_REVIEW_HISTORY

    def load_snapshot(date: dt.date) -> None:
        fields_df = scan_snapshot(store.spark, landing_root, REVIEWS_FEED, date)
        reviews_df = parse_feed_records(fields_df, REVIEWS_FEED).withColumn(
            "snapshot_date", lit(date)
        )
        replace_date(reviews_df, store, table, date)

    return _start_delivery_stream(
        load_snapshot, landing_root, [REVIEWS_FEED.file_name], store, table, interval
    )


def deliver_reviews(raw_reviews: DataFrame, inbox: str, date: dt.date) -> None:
    """Write bronze reviews and their landing receipt to `inbox` for `score_arriving_reviews`."""
    raw_reviews.select(*REVIEWS_SCHEMA.names).write.parquet(
        f"{inbox}/{date}/{TYPED_REVIEWS}"
    )
    write_landing_receipt(raw_reviews.sparkSession, inbox, f"{date}/{TYPED_REVIEWS}")


def score_arriving_reviews(
    store: Store, inbox: str, analyzer: Analyzer, interval: str | None = None
) -> StreamingQuery:
    """Clean and score each complete delivery of bronze reviews in `inbox`.

    Appends to the same scored table as the scheduled refresh. That table tracks processed ids, so
    neither a replayed batch nor the scheduled job rescores a review.
    """

    def score_delivery(date: dt.date) -> None:
        raw_reviews = store.spark.read.schema(REVIEWS_SCHEMA).parquet(
            f"{inbox}/{date}/{TYPED_REVIEWS}"
        )
        score_bronze_reviews(raw_reviews, store, analyzer, date)

    return _start_delivery_stream(
        score_delivery, inbox, [TYPED_REVIEWS], store, tables.SCORED_REVIEWS, interval
    )


def refresh_on_landing(
    store: Store, landing_root: str, analyzer: Analyzer, interval: str | None = None
) -> StreamingQuery:
    """Run the entire refresh pipeline for each date as soon as all three feeds have landed.

    An incomplete date does not block later dates. If it completes after a later date has been
    published, it is skipped so that the report never reverts to an older snapshot.
    """
    table = tables.LIVE_REFRESH_DATE

    def refresh_snapshot(date: dt.date) -> None:
        last_published = read_or_empty(store, table, schema_of(date=DATE)).first()
        if last_published and date < last_published.date:
            log.warning(
                "Passing over %s, since %s is published", date, last_published.date
            )
            return
        refresh_all(store, landing_root, analyzer, date)
        replace_table(
            create_small_df(store.spark, [(date,)], "date date"), store, table
        )

    file_names = [feed.file_name for feed in FEEDS]
    return _start_delivery_stream(
        refresh_snapshot, landing_root, file_names, store, table, interval
    )
