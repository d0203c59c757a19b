"""SCD Type 2 history of listing prices and licences. Silver keeps only the latest version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    equal_null,
    lag,
    lead,
    row_number,
    struct,
)

from stayledger.operators.joins import as_of_join
from stayledger.operators.ranking import keep_latest
from stayledger.plans import tables
from stayledger.plans.silver import listing_versions
from stayledger.sources.store import Store, replace_table

TRACKED_COLUMNS = ["price_per_night", "str_license"]


def listing_history(raw: DataFrame) -> DataFrame:
    """Return one row per listing and period of unchanged price and licence.

    `valid_to` is exclusive, and null for the current period. Scrapes are first deduplicated to one
    per listing and day, which bounds the size of each window partition.
    """
    scrapes = listing_versions(raw).select(
        "listing_id", "scraped_date", *TRACKED_COLUMNS
    )
    keys = ["listing_id", "scraped_date"]
    daily_scrapes = keep_latest(
        scrapes.dropna(subset=keys), keys, [*map(asc_nulls_last, TRACKED_COLUMNS)]
    )
    listing_window = Window.partitionBy("listing_id")
    ordered_window = listing_window.orderBy("scraped_date")
    tracked_values = struct(*TRACKED_COLUMNS)
    period_starts = daily_scrapes.select(
        "*",
        row_number().over(ordered_window).alias("day_number"),
        count("*").over(listing_window).alias("all_days"),
        equal_null(tracked_values, lag(tracked_values).over(ordered_window)).alias(
            "unchanged"
        ),
    ).filter("NOT unchanged")
    next_start = coalesce(lead("day_number").over(ordered_window), col("all_days") + 1)
    return period_starts.select(
        "listing_id",
        col("scraped_date").alias("valid_from"),
        lead("scraped_date").over(ordered_window).alias("valid_to"),
        *TRACKED_COLUMNS,
        (next_start - col("day_number")).alias("scrape_days"),
    )


def build_listing_history(raw: DataFrame, store: Store) -> DataFrame:
    """Rebuild the history table from all scrapes delivered so far."""
    return replace_table(listing_history(raw), store, tables.LISTING_HISTORY)


def review_listing_as_of(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Join each review to its listing's price and licence as of the review date."""
    events = reviews.select("review_id", "listing_id", "review_date")
    periods = history.select("listing_id", "valid_from", *TRACKED_COLUMNS)
    joined = as_of_join(
        events, periods, "listing_id", "review_date", "valid_from", "review_id"
    )
    return joined.select(*events.columns, "valid_from", *TRACKED_COLUMNS)
