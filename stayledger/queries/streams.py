"""Streaming queries that run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayledger.operators.partitioning import repartition_stream_if_needed
from stayledger.plans import tables
from stayledger.queries.dataset import Dataset
from stayledger.schemas import REVIEWS_FEED
from stayledger.sources.landing import land_deliveries
from stayledger.sources.scratch import materialize, create_scratch_folder
from stayledger.sources.store import Store, read_or_empty, read_table
from stayledger.streaming import current, demand, ingest

_REPORT_SCHEMA = """
    listing_id bigint, neighbourhood string, price_per_night decimal(10,2), str_license string,
    license_status string, my_est_annual_revenue decimal(38,2), total_reviews bigint,
    pos_reviews bigint, neg_reviews bigint"""


def stream_landed_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the review backlog, restart to load the latest file, and return the review history."""
    deliveries = Dataset(spark, data_dir).deliveries
    store = Store.scratch(spark)
    landing_root = create_scratch_folder(spark)
    dates = deliveries.dates(having=[REVIEWS_FEED])
    for batch_dates in (dates[:-1], dates[-1:]):
        land_deliveries(deliveries, landing_root, batch_dates, [REVIEWS_FEED])
        ingest.load_landed_reviews(store, landing_root).awaitTermination()
    return ingest.read_review_history(store)


def stream_score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the backlog, restart to score the latest delivery, and return the scored reviews."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    inbox_dir = create_scratch_folder(spark)
    dates = dataset.run_dates("reviews_raw")
    for batch_dates in (dates[:-1], dates[-1:]):
        for date in batch_dates:
            ingest.deliver_reviews(
                dataset.delivery("reviews_raw", date), inbox_dir, date
            )
        ingest.score_arriving_reviews(
            store, inbox_dir, dataset.analyzer
        ).awaitTermination()
    return read_table(store, tables.SCORED_REVIEWS).drop("results")


def stream_refresh_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the feed backlog, restart to process the latest feeds, and return the gold report."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    landing_root = create_scratch_folder(spark)
    dates = dataset.deliveries.dates()
    for batch_dates in (dates[:-1], dates[-1:]):
        land_deliveries(dataset.deliveries, landing_root, batch_dates)
        ingest.refresh_on_landing(
            store, landing_root, dataset.analyzer
        ).awaitTermination()
    return read_or_empty(
        store, tables.GOLD_LISTINGS, StructType.fromDDL(_REPORT_SCHEMA)
    )


def stream_listing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream scrapes and return each listing's current licence status and revenue estimate."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    registry = materialize(dataset.registry.select("registration_number"))
    current.track_listing_status(
        dataset.stream("listings_raw"), registry, store
    ).awaitTermination()
    listings = current.get_live_listings_table(store).read()
    return listings.select(
        "listing_id",
        "scraped_date",
        "neighbourhood",
        "price_per_night",
        "str_license",
        "license_type",
        "license_status",
        "my_est_annual_revenue",
    )


def stream_sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews and their edits and return current sentiment label counts per listing."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    reviews = repartition_stream_if_needed(
        dataset.stream("reviews_raw"), dataset.table("reviews_raw")
    )
    current.track_sentiment_counts(reviews, store, dataset.analyzer).awaitTermination()
    return current.read_live_sentiment_counts(store)


def stream_weekly_review_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews and return counts per neighbourhood and week of the review date."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    listings = materialize(dataset.listings.select("listing_id", "neighbourhood"))
    demand.track_weekly_volume(
        dataset.stream("reviews_raw"), listings, store
    ).awaitTermination()
    return demand.get_weekly_volume_table(store).read()


def stream_negative_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream reviews and return alerts for listings with several negative reviews in one month."""
    dataset = Dataset(spark, data_dir)
    store = Store.scratch(spark)
    reviews = repartition_stream_if_needed(
        dataset.stream("reviews_raw"), dataset.table("reviews_raw")
    )
    demand.raise_negative_review_alerts(
        reviews, store, dataset.analyzer
    ).awaitTermination()
    return read_table(store, tables.NEGATIVE_REVIEW_ALERTS)
