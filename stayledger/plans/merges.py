"""Update tables by merging in changes instead of rebuilding them."""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    equal_null,
    isnull,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from stayledger.operators.analysis import RESULTS_TYPE, Analyzer, label_results
from stayledger.plans import tables
from stayledger.plans.silver import (
    REVIEW_TEXT,
    deduplicate_listings,
    listing_dedup_order,
    listing_versions,
)
from stayledger.sources.landing import resolve_date
from stayledger.sources.scratch import materialize
from stayledger.sources.store import Store, read_or_empty, replace_table


def upsert_listings(delivery: DataFrame, date: dt.date, store: Store) -> DataFrame:
    """Upsert one delivery of bronze listings into the merged listings table, and return the table.

    An existing row is replaced only by one that sorts strictly before it in deduplication order, so
    stale scrapes and replayed deliveries are no-ops. The audit columns `first_seen`, `last_changed`
    and `updates` track each row's history.
    """
    delivery_date = lit(date.isoformat()).cast("date")
    incoming = deduplicate_listings(listing_versions(delivery)).withColumns(
        {
            "first_seen": delivery_date,
            "last_changed": delivery_date,
            "updates": lit(0).cast("bigint"),
        }
    )
    existing = read_or_empty(store, tables.MERGED_LISTINGS, incoming.schema)
    # Each window partition has at most two rows. On a tie, the existing row is kept.
    dedup_window = Window.partitionBy("listing_id").orderBy(
        *listing_dedup_order(), "offered"
    )

    def carry_forward(column_name: str, value_on_update: Column) -> Column:
        return coalesce(when(col("offered"), value_on_update), column_name)

    merge_columns = {
        "place": row_number().over(dedup_window),
        "first_seen": carry_forward(
            "first_seen", lead("first_seen").over(dedup_window)
        ),
        "updates": carry_forward("updates", lead("updates").over(dedup_window) + 1),
    }
    merged = (
        existing.withColumn("offered", lit(False))
        .union(incoming.withColumn("offered", lit(True)))
        .withColumns(merge_columns)
        .filter("place = 1")
        .drop("place", "offered")
    )
    return replace_table(merged, store, tables.MERGED_LISTINGS)


def _merge_action() -> Column:
    def has_changed(column_name: str) -> Column:
        return ~equal_null(f"old.{column_name}", f"new.{column_name}")

    return (
        when(isnull("old"), "inserted")
        .when(isnull("new"), "deleted")
        .when(has_changed(REVIEW_TEXT), "rescored")
        .when(
            has_changed("listing_id")
            | has_changed("review_date")
            | has_changed("reviewer_id"),
            "updated",
        )
        .otherwise("kept")
    )


def sync_scored_reviews(
    snapshot: DataFrame, store: Store, analyzer: Analyzer
) -> DataFrame:
    """Sync the scored table to a full snapshot of cleaned reviews, scoring only new or edited text.

    Unlike the append-only load, this also applies updates and deletes. Returns the `action` taken
    for each review, with its old and new sentiment.
    """
    today = lit(resolve_date())
    unscored = label_results(
        snapshot.withColumn("results", lit(None).cast(RESULTS_TYPE))
    )
    schema = unscored.withColumn("scored_on", today).schema
    existing = read_or_empty(store, tables.SCORED_REVIEWS, schema).select(
        struct("*").alias("old")
    )
    incoming = snapshot.select(struct("*").alias("new"))
    joined = existing.join(
        incoming, equal_null("old.review_id", "new.review_id"), "full"
    )
    needs_score = col("action").isin("inserted", "rescored")
    to_score = joined.withColumn("action", _merge_action()).withColumn(
        "changed_text", when(needs_score, col(f"new.{REVIEW_TEXT}"))
    )
    scored_reviews = analyzer(to_score, "changed_text").select(
        "new.*",
        when(needs_score, col("results"))
        .otherwise(col("old.results"))
        .alias("results"),
        when(needs_score, today).otherwise(col("old.scored_on")).alias("scored_on"),
        "action",
        col("old.review_id").alias("old_id"),
        col("old.sentiment_label").alias("old_label"),
        col("old.sentiment_score").alias("old_score"),
    )
    merged = label_results(materialize(scored_reviews))
    not_deleted = col("action") != "deleted"
    replace_table(
        merged.filter(not_deleted).select(*schema.names), store, tables.SCORED_REVIEWS
    )
    return merged.select(
        coalesce("review_id", "old_id").alias("review_id"),
        "action",
        "old_label",
        "old_score",
        when(not_deleted, col("sentiment_label")).alias("new_label"),
        when(not_deleted, col("sentiment_score")).alias("new_score"),
    )
