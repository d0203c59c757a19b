"""Queries that validate, land and load the delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from stayledger.plans import bronze
from stayledger.queries.dataset import Dataset
from stayledger.reports import feeds
from stayledger.schemas import LISTINGS_FEED, REGISTRY_FEED, REVIEWS_FEED, Feed
from stayledger.session import create_small_df
from stayledger.sources.landing import land_deliveries
from stayledger.sources.scratch import create_scratch_folder
from stayledger.sources.store import Store

_LANDING_LOG_SCHEMA = "landed_path string, snapshot_date date, file_name string, records bigint, record_bytes bigint"


def land_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every delivered feed in its snapshot date folder and return the landing log."""
    landed_files = land_deliveries(
        Dataset(spark, data_dir).deliveries, create_scratch_folder(spark)
    )
    return create_small_df(spark, landed_files, _LANDING_LOG_SCHEMA)


def _land_and_load(data: Dataset, feed: Feed) -> DataFrame:
    return bronze.reload_snapshot(
        Store.scratch(data.spark), data.land(feed), feed, data.run_date
    )


def bronze_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest listings file into its bronze table."""
    return _land_and_load(Dataset(spark, data_dir), LISTINGS_FEED)


def bronze_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest reviews file into its bronze table."""
    return _land_and_load(Dataset(spark, data_dir), REVIEWS_FEED)


def bronze_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest registry file into its bronze table."""
    return _land_and_load(Dataset(spark, data_dir), REGISTRY_FEED)


def bronze_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the records rejected by the bronze loads, across all snapshot dates."""
    return bronze.quarantine_rejects(
        Dataset(spark, data_dir).deliveries, Store.scratch(spark)
    )


def snapshot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivery's missing feeds, missing columns and field count mismatches."""
    return feeds.snapshot_completeness(Dataset(spark, data_dir).deliveries)


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each delivered file from all of its values."""
    return feeds.infer_feed_schemas(Dataset(spark, data_dir).deliveries)


def preview_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first records of each delivered file, field by field."""
    return feeds.preview_feeds(Dataset(spark, data_dir).deliveries)
