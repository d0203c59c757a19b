"""Individual landing, loading and storage steps, for tracing the source of a bad value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from stayledger.functions import records
from stayledger.operators import conform, profiling
from stayledger.operators.counting import count_by_key
from stayledger.plans import bronze, tables
from stayledger.queries.dataset import Dataset
from stayledger.schemas import (
    LISTINGS_FEED,
    REGISTRY_FEED,
    REVIEWS_FEED,
    STRING,
    Feed,
    schema_of,
)
from stayledger.sources import csv_feeds, landing, store
from stayledger.sources.scratch import create_scratch_folder
from stayledger.sources.store import Store


def _land_and_get_path(data: Dataset, feed: Feed) -> str:
    return f"{data.land(feed)}/{landing.landed_path(feed, data.run_date)}"


def _conform_as_strings(raw: DataFrame, feed: Feed) -> DataFrame:
    return conform.conform_by_name(
        raw, schema_of(**dict.fromkeys(feed.schema.names, STRING))
    )


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot path and record count of each non-empty delivered file."""
    deliveries = Dataset(spark, data_dir).deliveries
    record_counts = count_by_key(deliveries.filled_records(), ["file_id"], "records")
    key = records.snapshot_key(col("file_name"), col("snapshot_date"))
    return deliveries.files.join(record_counts, "file_id").select(
        key.alias("snapshot_key"), "records"
    )


def land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bronze reviews as today's gzip CSV snapshot and read them back."""
    reviews = Dataset(spark, data_dir).table("reviews_raw")
    root = create_scratch_folder(spark)
    path = landing.land_snapshot(reviews, root, REVIEWS_FEED)
    return csv_feeds.parse_feed_records(
        csv_feeds.read_feed(spark, REVIEWS_FEED, path), REVIEWS_FEED
    )


def read_csv_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest reviews file as strings, padding short records and truncating long ones."""
    path = _land_and_get_path(Dataset(spark, data_dir), REVIEWS_FEED)
    return _conform_as_strings(csv_feeds.read_csv_lenient(spark, path), REVIEWS_FEED)


def read_csv_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest registry file as strings, dropping records with the wrong field count."""
    path = _land_and_get_path(Dataset(spark, data_dir), REGISTRY_FEED)
    return _conform_as_strings(csv_feeds.read_csv_strict(spark, path), REGISTRY_FEED)


def scan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run date's reviews as strings from a landing zone containing all snapshots."""
    data = Dataset(spark, data_dir)
    root = create_scratch_folder(spark)
    landing.land_deliveries(data.deliveries, root, feeds=[REVIEWS_FEED])
    return _conform_as_strings(
        csv_feeds.scan_snapshot(spark, root, REVIEWS_FEED, data.run_date), REVIEWS_FEED
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of the latest landed listings file with Spark's CSV reader."""
    return csv_feeds.infer_csv_schema(
        spark, _land_and_get_path(Dataset(spark, data_dir), LISTINGS_FEED)
    )


def nullify_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace empty strings and the string NULL with nulls in the bronze reviews."""
    return conform.nullify_tokens(Dataset(spark, data_dir).table("reviews_raw"))


def conform_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all records in the latest reviews file to bronze types; failed casts become null."""
    raw = csv_feeds.read_csv_lenient(
        spark, _land_and_get_path(Dataset(spark, data_dir), REVIEWS_FEED)
    )
    return conform.conform_by_name(conform.nullify_tokens(raw), REVIEWS_FEED.schema)


def skip_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the listing records from all snapshots to those that can be cast to the schema."""
    raw = Dataset(spark, data_dir).deliveries.fields(LISTINGS_FEED)
    valid_rows = conform.filter_castable_rows(raw, LISTINGS_FEED.schema)
    return valid_rows.select("record_id", "snapshot_date", "record_text")


def reload_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest registry file into bronze twice to exercise idempotency."""
    data = Dataset(spark, data_dir)
    scratch_store = Store.scratch(spark)
    root = data.land(REGISTRY_FEED)
    bronze.reload_snapshot(scratch_store, root, REGISTRY_FEED, data.run_date)
    return bronze.reload_snapshot(scratch_store, root, REGISTRY_FEED, data.run_date)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze listings table, then overwrite it with its own distinct rows."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    scratch_store = Store.scratch(spark)
    stored = store.replace_table(raw, scratch_store, tables.BRONZE_LISTINGS)
    return store.replace_table(stored.distinct(), scratch_store, tables.BRONZE_LISTINGS)


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze reviews table by appending each delivery in order."""
    data = Dataset(spark, data_dir)
    scratch_store = Store.scratch(spark)
    for date in data.run_dates("reviews_raw"):
        delivery = data.delivery("reviews_raw", date)
        stored = store.append_table(delivery, scratch_store, tables.BRONZE_REVIEWS)
    return stored


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze registry and read it back through a new `Store` with the same root."""
    raw = Dataset(spark, data_dir).table("str_reg_raw")
    root = create_scratch_folder(spark)
    store.replace_table(raw, Store(spark, root), tables.BRONZE_REGISTRATIONS)
    return store.read_table(Store(spark, root), tables.BRONZE_REGISTRATIONS)


def read_or_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review ids in a store before its initial load (none) and after it."""
    ids = Dataset(spark, data_dir).table("reviews_raw").select("id")
    scratch_store = Store.scratch(spark)

    def read_stored_ids(phase: str) -> DataFrame:
        stored_ids = store.read_or_empty(
            scratch_store, tables.BRONZE_REVIEWS, ids.schema
        )
        return stored_ids.withColumn("moment", lit(phase))

    ids_before_load = read_stored_ids("before")
    store.append_table(ids, scratch_store, tables.BRONZE_REVIEWS)
    return ids_before_load.union(read_stored_ids("after"))


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten bronze reviews, sorted by all columns."""
    raw = Dataset(spark, data_dir).table("reviews_raw")
    return profiling.preview(raw, 10, [*map(asc_nulls_last, raw.columns)])
