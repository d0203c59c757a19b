"""Queries that check listings against the licence registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayledger.queries.dataset import Dataset
from stayledger.reports import hosts, licensing, maps
from stayledger.schemas import LISTINGS_FEED, REGISTRY_FEED


def classify_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and classify every licence string entered by hosts."""
    return licensing.classify_licenses(Dataset(spark, data_dir).table("listings_raw"))


def license_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listings and revenue by neighbourhood, licence type and registry status."""
    return licensing.license_compliance(Dataset(spark, data_dir).licensed)


def shared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registered licence numbers used by multiple listings."""
    data = Dataset(spark, data_dir)
    return licensing.shared_licenses(data.earning, data.registry)


def ward_registration_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count used and unused registrations per ward."""
    data = Dataset(spark, data_dir)
    return licensing.ward_registration_usage(data.earning, data.registry)


def license_near_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match unmatched licences to likely registration numbers."""
    data = Dataset(spark, data_dir)
    return licensing.license_near_matches(data.licensed, data.registry)


def unregistered_recent_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings with no active licence and a review in the year up to the latest delivery."""
    data = Dataset(spark, data_dir)
    latest_date = data.table("reviews_raw").agg(F.max("snapshot_date")).scalar()
    return licensing.unregistered_recent_stays(data.licensed, data.reviews, latest_date)


def license_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licences gained and lost between deliveries with both listings and registry feeds."""
    deliveries = Dataset(spark, data_dir).deliveries
    dates = deliveries.dates(having=[LISTINGS_FEED, REGISTRY_FEED])
    return licensing.license_status_changes(
        deliveries.rows(LISTINGS_FEED, dates),
        deliveries.rows(REGISTRY_FEED, dates),
        dates,
    )


def operator_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group host accounts into operators by shared registered licence numbers."""
    return hosts.operator_networks(Dataset(spark, data_dir).licensed)


def unlicensed_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous map areas with a high density of listings without an active licence."""
    return maps.unlicensed_hot_spots(Dataset(spark, data_dir).licensed)
