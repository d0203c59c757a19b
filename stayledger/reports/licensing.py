"""Check listings against the licence registry. Results are inspection leads, not legal findings."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    isnull,
    lag,
    length,
    lit,
    negative,
    struct,
)

from stayledger.functions.licenses import (
    classify_license,
    is_active,
    normalize_license_number,
    normalize_key,
)
from stayledger.functions.measures import sum_money, total_revenue
from stayledger.operators.counting import count_by_key, share_of_group_total
from stayledger.operators.incremental import offset_delivery_date
from stayledger.operators.joins import skew_join
from stayledger.operators.near_match import match_within_one_edit
from stayledger.plans.gold import with_license_status
from stayledger.plans.silver import (
    deduplicate_listings,
    listing_versions,
    registration_versions,
)


def classify_licenses(raw_listings: DataFrame) -> DataFrame:
    """Return each distinct raw licence value with its normalised form, type and row count."""
    raw_license = col("license")
    return count_by_key(raw_listings, ["license"], "row_count").select(
        raw_license,
        normalize_key(raw_license).alias("str_license"),
        classify_license(raw_license).alias("license_type"),
        "row_count",
    )


def license_compliance(gold: DataFrame) -> DataFrame:
    """Aggregate listings and revenue by neighbourhood, stated licence type and registry status."""
    totals = gold.groupBy("neighbourhood", "license_type", "license_status").agg(
        count("*").alias("listings"),
        count_distinct("host_id").alias("hosts"),
        total_revenue(),
    )
    return totals.withColumn(
        "listing_share", share_of_group_total("listings", ["neighbourhood"])
    )


def shared_licenses(gold: DataFrame, registry: DataFrame) -> DataFrame:
    """Find registration numbers used by multiple listings, with their registered addresses."""
    usage = gold.groupBy("str_license").agg(
        count("*").alias("listings"),
        count_distinct("host_id").alias("hosts"),
        count_distinct("neighbourhood").alias("neighbourhoods"),
        total_revenue(),
    )
    registrations = registry.selectExpr(
        "registration_number AS str_license", "address", "ward_name"
    )
    return usage.filter("listings > 1").join(registrations, "str_license")


def ward_registration_usage(gold: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each ward's registrations, split by whether any listing uses them."""
    usage = gold.groupBy(col("str_license").alias("registration_number")).agg(
        count("*").alias("listings"), total_revenue()
    )
    totals_by_ward_name = (
        registry.dropna(subset="registration_number")
        .join(usage, "registration_number", "left")
        .groupBy("ward_number", "ward_name")
        .agg(
            count("*").alias("registrations"),
            count("listings").alias("used"),
            coalesce(F.sum("listings"), lit(0)).alias("listings"),
            F.sum("est_revenue").alias("est_revenue"),
        )
    )
    frequency_sort_key = struct(
        isnull("ward_name"), negative("registrations"), "ward_name"
    )
    return totals_by_ward_name.groupBy("ward_number").agg(
        F.min(frequency_sort_key)["ward_name"].alias("ward_name"),
        F.sum("registrations").alias("registrations"),
        F.sum("used").alias("used_registrations"),
        (F.sum("registrations") - F.sum("used")).alias("unused_registrations"),
        F.sum("listings").alias("listings"),
        sum_money("est_revenue").alias("est_revenue"),
    )


def license_near_matches(
    gold: DataFrame, registry: DataFrame, min_length: int = 8
) -> DataFrame:
    """Fuzzy match unmatched licences to registry numbers within one edit, ignoring punctuation."""

    def with_match_key(df: DataFrame, column: str, key_col: str) -> DataFrame:
        return df.withColumn(key_col, normalize_license_number(col(column))).filter(
            length(key_col) >= min_length
        )

    unmatched = with_match_key(gold.filter(~is_active()), "str_license", "typed")
    registrations = with_match_key(
        registry.select("registration_number"), "registration_number", "granted"
    )
    matches = match_within_one_edit(unmatched, "typed", registrations, "granted").join(
        registrations, "granted"
    )
    return skew_join(unmatched, matches, ["typed"]).select(
        "listing_id", "registration_number", "str_license", "edit_distance"
    )


def unregistered_recent_stays(
    gold: DataFrame, reviews: DataFrame, as_of: Column, lookback_days: int = 365
) -> DataFrame:
    """Find listings without an active licence reviewed in the `lookback_days` up to `as_of`."""
    recent_activity = (
        reviews.filter(datediff(as_of, "review_date").between(0, lookback_days - 1))
        .groupBy("listing_id")
        .agg(
            count("*").alias("recent_reviews"),
            F.max("review_date").alias("last_review_date"),
        )
    )
    unlicensed = gold.filter(~is_active()).select(
        "listing_id",
        "host_id",
        "neighbourhood",
        "license_type",
        "minimum_nights",
        "my_est_annual_revenue",
    )
    return unlicensed.join(recent_activity, "listing_id")


def license_status_changes(
    raw_listings: DataFrame, raw_registry: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Report which listings gained or lost an active licence between consecutive `dates`, and why.

    Both inputs hold a full bronze export for each `snapshot_date`.
    """
    snapshot_keys = ["snapshot_date"]
    listings = deduplicate_listings(
        listing_versions(raw_listings, snapshot_keys), snapshot_keys
    )
    statuses = with_license_status(
        listings.dropna(subset="listing_id"),
        registration_versions(raw_registry, snapshot_keys),
        snapshot_keys,
    )
    state = struct("snapshot_date", "str_license", "license_status")
    previous_state = lag(state).over(
        Window.partitionBy("listing_id").orderBy("snapshot_date")
    )
    return (
        statuses.withColumn("before", previous_state)
        .filter(col("before.snapshot_date") == offset_delivery_date(dates, -1))
        .filter("before.license_status != license_status")
        .selectExpr(
            "snapshot_date",
            "listing_id",
            "before.snapshot_date AS previous_date",
            "before.str_license AS old_license",
            "str_license AS new_license",
            "license_status AS new_status",
            "IF(before.str_license <=> str_license, 'registry', 'listing') AS cause",
        )
    )
