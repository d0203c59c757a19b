"""Live tables tracking the top-ranked version of each listing and review, in any arrival order.

Spark's state store holds the top-ranked version per key, so each micro-batch looks up and writes
only the keys it contains.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, negative, struct
from pyspark.sql.streaming import StreamingQuery

from stayledger.operators.analysis import Analyzer
from stayledger.plans import tables
from stayledger.plans.gold import (
    LABEL_COUNTS,
    TOTAL_COUNT,
    gold_review_sentiment,
    sentiment_counts,
    with_license_status,
    with_revenue,
)
from stayledger.plans.silver import (
    LISTING_COLUMNS,
    ascending_listing_dedup_order,
    listing_versions,
    review_dedup_order,
    review_versions,
)
from stayledger.sources.scratch import temporary_table
from stayledger.sources.store import Store
from stayledger.streaming.io import KeyedTable, start_stream

_COUNT_COLUMNS = [TOTAL_COUNT, *LABEL_COUNTS.values()]


def get_live_listings_table(store: Store) -> KeyedTable:
    """Return the table maintained by `track_listing_status`."""
    return KeyedTable(store, tables.LIVE_LISTINGS, ["listing_id"])


def _get_live_counts_table(store: Store) -> KeyedTable:
    aggregates = dict.fromkeys(_COUNT_COLUMNS, F.sum)
    return KeyedTable(store, tables.LIVE_SENTIMENT_COUNTS, ["listing_id"], aggregates)


def read_live_sentiment_counts(store: Store) -> DataFrame:
    """Read the counts maintained by `track_sentiment_counts` for listings that have reviews."""
    return _get_live_counts_table(store).read().filter(col(TOTAL_COUNT) > 0)


def _select_best_versions(
    versions_df: DataFrame, key: str, ascending_order: Sequence[Column]
) -> DataFrame:
    """Deduplicate by `key`, returning the lowest sort key (`best`) and a `repeated` flag."""
    best_version = F.min(struct(*ascending_order)).alias("best")
    return versions_df.groupBy(key).agg(
        best_version, (count("*") > 1).alias("repeated")
    )


def track_listing_status(
    raw_listings: DataFrame,
    registry: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each listing's top-ranked scrape with its licence status and revenue estimate."""
    table = get_live_listings_table(store)
    deduped_df = _select_best_versions(
        listing_versions(raw_listings), "listing_id", ascending_listing_dedup_order()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(with_revenue(with_license_status(batch_df, registry)), batch_id)

    updates_df = deduped_df.select("best.*").select(*LISTING_COLUMNS)
    return start_stream(updates_df, process_batch, store, table.table, interval)


def track_sentiment_counts(
    raw_reviews: DataFrame,
    store: Store,
    analyzer: Analyzer,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain per-listing label counts, adjusting them when a review's listing or label changes.

    Each batch applies deltas to the counts. Only a duplicate id can have a previous count to
    retract, which is looked up in a table of listing ids and labels that omits the review text.
    """
    reviews_table = KeyedTable(store, tables.LIVE_REVIEWS, ["review_id"])
    counts_table = _get_live_counts_table(store)
    deduped_df = _select_best_versions(
        review_versions(raw_reviews), "review_id", review_dedup_order()
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = gold_review_sentiment(batch_df, analyzer)
        labels_df = scored_df.select(
            "review_id", "listing_id", "sentiment_label", "repeated"
        )
        with temporary_table(labels_df) as staged_df:
            deltas_df = sentiment_counts(staged_df)
            if (
                batch_id
                and not (duplicates_df := staged_df.filter("repeated")).isEmpty()
            ):
                retractions_df = sentiment_counts(
                    reviews_table.rows_after(batch_id, duplicates_df)
                )
                deltas_df = deltas_df.union(
                    retractions_df.select("listing_id", *map(negative, _COUNT_COLUMNS))
                )
            reviews_table.apply(staged_df.drop("repeated"), batch_id)
            counts_table.apply(deltas_df, batch_id)

    updates_df = deduped_df.select("review_id", "best.*", "repeated")
    return start_stream(updates_df, process_batch, store, counts_table.table, interval)
