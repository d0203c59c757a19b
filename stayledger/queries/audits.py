"""Data quality audits for the bronze tables and the effects of cleaning them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stayledger.operators import profiling
from stayledger.queries.dataset import Dataset
from stayledger.reports import audits

_BRONZE_TABLES = ("listings_raw", "reviews_raw", "str_reg_raw")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, row count and non-null count of each column present in the bronze files."""

    def profile_table(table_name: str) -> DataFrame:
        df = spark.read.parquet(Dataset(spark, data_dir).path(table_name))
        return profiling.profile_columns(df).select(
            lit(table_name).alias("table_name"), "*"
        )

    return reduce(DataFrame.union, map(profile_table, _BRONZE_TABLES))


def silver_cast_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the unparseable prices and dates that would fail a strict silver build."""
    dataset = Dataset(spark, data_dir)
    return audits.find_cast_failures(
        dataset.table("listings_raw"), dataset.table("reviews_raw")
    )


def silver_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account for every bronze row by its outcome in the silver build."""
    return audits.silver_row_accounting(
        *map(Dataset(spark, data_dir).table, _BRONZE_TABLES)
    )


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported and loaded review counts for each listing."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.table("listings_raw")
    return audits.review_count_reconciliation(raw, dataset.listings, dataset.reviews)


def late_review_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new, redelivered and late-arriving reviews per delivery."""
    dataset = Dataset(spark, data_dir)
    return audits.late_review_arrivals(
        dataset.table("reviews_raw"), dataset.run_dates("reviews_raw")
    )


def delivery_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings added, removed, repriced or relicensed in each delivery."""
    dataset = Dataset(spark, data_dir)
    raw = dataset.table("listings_raw")
    return audits.delivery_listing_changes(raw, dataset.run_dates("listings_raw"))
