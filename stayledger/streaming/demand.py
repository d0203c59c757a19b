"""Streaming metrics aggregated by calendar week and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trunc
from pyspark.sql.streaming import StreamingQuery

from stayledger.functions.labels import NEGATIVE, has_label
from stayledger.functions.parsing import parse_date
from stayledger.operators.analysis import Analyzer
from stayledger.operators.incremental import enrich_incrementally
from stayledger.operators.joins import salted_join
from stayledger.plans import tables
from stayledger.plans.gold import gold_review_sentiment
from stayledger.plans.silver import review_versions
from stayledger.sources.scratch import temporary_table
from stayledger.sources.store import Store
from stayledger.streaming.io import KeyedTable, start_stream


def get_weekly_volume_table(store: Store) -> KeyedTable:
    """Return the table maintained by `track_weekly_volume`."""
    aggregates = {"row_count": F.sum, "reviews": F.sum}
    return KeyedTable(
        store, tables.LIVE_WEEKLY_VOLUME, ["neighbourhood", "week_start"], aggregates
    )


def track_weekly_volume(
    raw_reviews: DataFrame,
    listings: DataFrame,
    store: Store,
    interval: str | None = None,
) -> StreamingQuery:
    """Count rows and distinct reviews per neighbourhood and review week.

    Spark's state store tracks the ids seen for each week, so a redelivered review increments
    `row_count` but not `reviews`. Each batch adds only its own counts to the table.
    """
    volume_table = get_weekly_volume_table(store)
    week_start = trunc(parse_date(col("date")), "week").alias("week_start")
    review_weeks_df = raw_reviews.select("listing_id", "id", week_start).dropna()
    neighbourhoods_df = listings.select("listing_id", "neighbourhood")
    joined_df = salted_join(
        review_weeks_df, neighbourhoods_df, "listing_id", salt_by="id"
    ).select(*volume_table.keys, "id")
    increments_df = joined_df.selectExpr(
        *volume_table.keys, "1L AS row_count", "0L AS reviews"
    ).union(
        joined_df.dropDuplicates([*volume_table.keys, "id"]).selectExpr(
            *volume_table.keys, "0L", "1L"
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        volume_table.apply(volume_table.merge(batch_df), batch_id)

    return start_stream(
        increments_df, process_batch, store, volume_table.table, interval
    )


def raise_negative_review_alerts(
    raw_reviews: DataFrame,
    store: Store,
    analyzer: Analyzer,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert when a listing has two distinct negative reviews in a calendar month.

    The state per listing and month is just the min and max negative review id: they differ once
    there are two reviews, and duplicates do not affect them. Each batch is scored as a static
    DataFrame, so any analyzer works, including one that joins a large word list.
    """
    keys = ["listing_id", "alert_month"]
    aggregates = {"smallest": F.min, "greatest": F.max}
    state_table = KeyedTable(store, tables.LIVE_NEGATIVE_MONTHS, keys, aggregates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        negative_df = gold_review_sentiment(batch_df, analyzer).filter(
            has_label(NEGATIVE)
        )
        ids_df = negative_df.select(
            "listing_id", trunc("review_date", "month"), *["review_id"] * 2
        )
        with temporary_table(
            state_table.merge(ids_df.toDF(*keys, *aggregates))
        ) as updates_df:
            state_table.apply(updates_df, batch_id)
            alerts_df = state_table.rows_after(batch_id + 1, updates_df).filter(
                "smallest < greatest"
            )
            enrich_incrementally(
                alerts_df.select(*keys), store, tables.NEGATIVE_REVIEW_ALERTS, keys
            )

    valid_df = review_versions(raw_reviews).dropna(
        subset=["review_id", "listing_id", "review_date"]
    )
    return start_stream(
        valid_df, process_batch, store, tables.NEGATIVE_REVIEW_ALERTS, interval
    )
