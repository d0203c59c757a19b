"""Queries that build, refresh and merge the silver and gold tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.operators.columns import zero_fill
from stayledger.operators.counting import count_by_key
from stayledger.operators.scorers import load_analyzer
from stayledger.plans import gold, history, merges, publishing, refresh, silver, tables
from stayledger.queries.dataset import Dataset
from stayledger.schemas import FEEDS, REVIEWS_FEED
from stayledger.session import create_small_df
from stayledger.sources.scratch import create_scratch_folder
from stayledger.sources.store import Store, read_table

_REPORT_METRIC_COLUMNS = [
    "license_status",
    "my_est_annual_revenue",
    *gold.PUBLISHED_COUNTS.values(),
]
_PUBLISHED_TOTALS_SCHEMA = """
    snapshot_date date, layer string, table_name string, row_count bigint, id_sum decimal(38,0)"""


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned listings table."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return silver.build_listings(raw, Store.scratch(spark))


def silver_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned reviews table."""
    return silver.build_reviews(Dataset(spark, data_dir).comments, Store.scratch(spark))


def silver_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned licence registry."""
    raw = Dataset(spark, data_dir).table("str_reg_raw")
    return silver.build_registrations(raw, Store.scratch(spark))


def gold_review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the scored reviews table from the cleaned reviews."""
    data = Dataset(spark, data_dir)
    scored = gold.score_new_reviews(data.reviews, Store.scratch(spark), data.analyzer)
    return scored.drop("results", "scored_on")


def gold_sentiment_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score reviews incrementally per delivery, repeating the last run to exercise idempotency.

    Each run reads all rows delivered to date, so it also catches up on any skipped run.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dates = data.run_dates("reviews_raw")
    for date in [*dates, dates[-1]]:
        reviews_to_date = data.delivered_by("reviews_raw", date)
        scored = gold.score_bronze_reviews(reviews_to_date, store, data.analyzer, date)
    return scored.drop("results")


def gold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each listing with its licence status, estimated revenue and review counts."""
    data = Dataset(spark, data_dir)
    return gold.publish_listings(
        data.listings, data.registry, data.scored, Store.scratch(spark)
    )


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest delivery, write all eight tables from it and return the report."""
    data = Dataset(spark, data_dir)
    return refresh.refresh_all(
        Store.scratch(spark),
        create_scratch_folder(spark),
        data.analyzer,
        data.run_date,
        data.deliveries,
    )


def refresh_bronze_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the latest delivery, and return the six tables' control totals."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    refresh.refresh_bronze_silver(store, data.land(*FEEDS), data.run_date)
    return refresh.control_totals(store)


def refresh_gold_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery by stopping the last delivery's run after scoring and rerunning."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    reviews = data.table("reviews_raw")
    latest_date = data.run_dates("reviews_raw")[-1]
    prior_reviews = reviews.filter(col("snapshot_date") < latest_date)
    silver_tables = refresh.refresh_silver(
        data.table("listings_raw"), prior_reviews, data.table("str_reg_raw"), store
    )
    refresh.refresh_gold(store, data.analyzer, silver_tables)

    gold.score_new_reviews(
        silver.build_reviews(reviews, store, since=latest_date), store, data.analyzer
    )

    return refresh.refresh_gold(store, data.analyzer).select(
        "listing_id", *_REPORT_METRIC_COLUMNS
    )


def refresh_with_scorer(
    spark: SparkSession,
    data_dir: str,
    scorer: str = "stayledger.operators.scorers:punctuation_scorer",
) -> DataFrame:
    """Return the report after an incremental refresh with a custom scorer.

    The word-list analyzer scores the first delivery. `caller_scored` counts each listing's
    remaining reviews, which are scored by `scorer`.
    """
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    analyzer = load_analyzer(scorer)
    dates = data.run_dates("reviews_raw")
    initial_reviews = data.delivery("reviews_raw", dates[0])
    gold.score_bronze_reviews(initial_reviews, store, data.analyzer, dates[0])

    raw_tables = data.table("listings_raw"), data.comments, data.table("str_reg_raw")
    report = refresh.refresh_gold(
        store, analyzer, refresh.refresh_silver(*raw_tables, store), dates[-1]
    )
    appended = read_table(store, tables.SCORED_REVIEWS).filter(
        col("scored_on") > dates[0]
    )
    counts = count_by_key(appended, ["listing_id"], "caller_scored")
    metrics = report.select("listing_id", *_REPORT_METRIC_COLUMNS)
    return zero_fill(metrics.join(counts, "listing_id", "left"), ["caller_scored"])


def refresh_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill one store from all deliveries in date order and return the run log."""
    data = Dataset(spark, data_dir)
    dates = data.deliveries.dates()
    return refresh.backfill(
        Store.scratch(spark),
        create_scratch_folder(spark),
        data.analyzer,
        dates,
        data.deliveries,
    )


def publish_bi_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight published tables' totals as seen by a new reader after each refresh."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    landing_root = create_scratch_folder(spark)
    prefix, totals = f"store_{uuid.uuid4().hex}_", []
    for date in data.deliveries.dates():
        refresh.refresh_if_complete(
            store, landing_root, data.analyzer, date, data.deliveries
        )
        totals += [
            (date, *row)
            for row in publishing.get_published_table_totals(spark, store.root, prefix)
        ]
    return create_small_df(spark, totals, _PUBLISHED_TOTALS_SCHEMA)


def upsert_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each delivery into the listings table and return it with change-tracking columns."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    for date in data.run_dates("listings_raw"):
        merged = merges.upsert_listings(
            data.delivery("listings_raw", date), date, store
        )
    return merged.select(
        "listing_id",
        "scraped_date",
        "price_per_night",
        "availability_365",
        "str_license",
        "license_type",
        "first_seen",
        "last_changed",
        "updates",
    )


def sync_scored_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the first reviews snapshot, merge in the latest one and return the changes."""
    data = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    dates = data.deliveries.dates(having=[REVIEWS_FEED])
    initial_reviews = silver.silver_reviews(
        data.deliveries.rows(REVIEWS_FEED, dates[:1])
    )
    latest_reviews = silver.silver_reviews(
        data.deliveries.rows(REVIEWS_FEED, dates[-1:])
    )
    gold.score_new_reviews(initial_reviews, store, data.analyzer)
    return merges.sync_scored_reviews(latest_reviews, store, data.analyzer)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history table of each listing's price and licence validity periods."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return history.build_listing_history(raw, Store.scratch(spark))
