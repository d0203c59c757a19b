"""Pipeline audits for dropped rows, late-arriving data and changes between deliveries."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    equal_null,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_arrays,
    struct,
    when,
)

from stayledger.functions.licenses import normalize_key
from stayledger.functions.parsing import (
    has_value,
    is_unreadable_date,
    is_unreadable_price,
    parse_date,
)
from stayledger.functions.text import (
    KEPT,
    NO_ALPHANUMERIC,
    NULL_TEXT,
    PLACEHOLDER,
    text_filter_reason,
)
from stayledger.operators.columns import compute_once, zero_fill
from stayledger.operators.counting import count_by_key
from stayledger.operators.incremental import offset_delivery_date
from stayledger.plans.silver import (
    REVIEW_TEXT,
    is_malformed_listing,
    deduplicate_listings,
    listing_versions,
    with_clean_text,
)

NO_PRICE = "no_price"
UNREADABLE = "unreadable"
SUPERSEDED = "superseded"


def find_cast_failures(raw_listings: DataFrame, raw_reviews: DataFrame) -> DataFrame:
    """Return the distinct bronze prices and dates that fail to parse, with their row counts."""
    checks = [
        (raw_listings, "listings_raw", "price", is_unreadable_price),
        (raw_listings, "listings_raw", "last_scraped", is_unreadable_date),
        (raw_reviews, "reviews_raw", "date", is_unreadable_date),
    ]
    invalid_prices, invalid_scrape_dates, invalid_review_dates = (
        df.filter(is_invalid(col(column))).select(lit(table_name), lit(column), column)
        for df, table_name, column, is_invalid in checks
    )
    failures = (
        invalid_prices.union(invalid_scrape_dates)
        .union(invalid_review_dates)
        .toDF("table_name", "column_name", "raw_value")
    )
    return count_by_key(failures, failures.columns, "row_count")


def _count_row_outcomes(
    df: DataFrame,
    table_name: str,
    key: Column,
    drop_reason: Column,
    reasons: Sequence[str],
) -> DataFrame:
    """Count dropped rows by `drop_reason`, and the rest as kept (one per `key`) or superseded."""
    is_valid = isnull("reason")
    # A struct is never null, so a null key counts as one distinct value.
    kept_count = count_distinct(when(is_valid, struct(key)))
    counts = {name: count_if(col("reason") == name) for name in reasons}
    counts |= {SUPERSEDED: count_if(is_valid) - kept_count, KEPT: kept_count}
    totals = compute_once(df, "reason", drop_reason).agg(
        map_from_arrays(lit(list(counts)), array(*counts.values())).alias("counts")
    )
    return totals.select(
        lit(table_name).alias("table_name"),
        explode("counts").alias("outcome", "row_count"),
    )


def silver_row_accounting(
    raw_listings: DataFrame, raw_reviews: DataFrame, raw_registry: DataFrame
) -> DataFrame:
    """Count bronze rows by outcome: kept in silver, superseded, or dropped for a given reason."""
    listing_drop_reason = when(~has_value(col("price")), NO_PRICE).when(
        is_malformed_listing(), UNREADABLE
    )
    listing_counts = _count_row_outcomes(
        raw_listings,
        "listings_raw",
        col("id"),
        listing_drop_reason,
        [NO_PRICE, UNREADABLE],
    )
    filter_reason = col("verdict")
    review_counts = _count_row_outcomes(
        with_clean_text(raw_reviews).withColumn(
            "verdict", text_filter_reason(col(REVIEW_TEXT))
        ),
        "reviews_raw",
        col("id"),
        when(filter_reason != KEPT, filter_reason).when(
            is_unreadable_date(col("date")), UNREADABLE
        ),
        [NULL_TEXT, PLACEHOLDER, NO_ALPHANUMERIC, UNREADABLE],
    )
    registry_key = normalize_key(col("operator_registration_number"))
    registry_counts = _count_row_outcomes(
        raw_registry, "str_reg_raw", registry_key, lit(None).cast("string"), []
    )
    return listing_counts.union(review_counts).union(registry_counts)


def review_count_reconciliation(
    raw_listings: DataFrame, listings: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Reconcile each listing's stated review count with the number of reviews loaded.

    Reviews of an `unknown_listing` or a `dropped_listing` are excluded from the gold report.
    """
    stated_counts = listings.dropna(subset="listing_id").selectExpr(
        "listing_id", "number_of_reviews AS stated_reviews", "true AS cleaned"
    )
    loaded_counts = count_by_key(
        reviews.dropna(subset="listing_id"), ["listing_id"], "found_reviews"
    )
    delivered_ids = raw_listings.selectExpr(
        "id AS listing_id", "true AS delivered"
    ).distinct()
    joined = stated_counts.join(loaded_counts, "listing_id", "full").join(
        delivered_ids, "listing_id", "left"
    )
    return zero_fill(joined, ["found_reviews"]).selectExpr(
        "listing_id",
        "stated_reviews",
        "found_reviews",
        """CASE WHEN delivered IS NULL THEN 'unknown_listing'
                WHEN cleaned IS NULL THEN 'dropped_listing'
                WHEN stated_reviews IS NULL THEN 'not_stated'
                WHEN found_reviews < stated_reviews THEN 'fewer'
                WHEN found_reviews > stated_reviews THEN 'more'
                ELSE 'equal' END AS status""",
    )


def late_review_arrivals(raw_reviews: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Count new, resent and late reviews per delivery.

    A late review is new but dated before the previous delivery, so a date cut-off would miss it.
    """
    review_snapshots = raw_reviews.groupBy("id", "snapshot_date").agg(
        count("*").alias("copies"), F.min(parse_date(col("date"))).alias("day")
    )
    is_first = col("snapshot_date") == F.min("snapshot_date").over(
        Window.partitionBy("id")
    )
    days_late = datediff(offset_delivery_date(dates, -1), "day")
    return (
        review_snapshots.withColumn("new", when(isnotnull("id"), is_first))
        .withColumn("days_late", when(col("new") & (days_late > 0), days_late))
        .groupBy("snapshot_date")
        .agg(
            F.sum("copies").alias("row_count"),
            count_if("new").alias("new_reviews"),
            count_if(~col("new")).alias("resent_reviews"),
            count("days_late").alias("late_reviews"),
            F.max("days_late").alias("max_days_late"),
        )
    )


def delivery_listing_changes(
    raw_listings: DataFrame, dates: Sequence[dt.date]
) -> DataFrame:
    """Find listings added, removed, repriced or relicensed between consecutive deliveries."""
    versions = listing_versions(raw_listings, ["snapshot_date"]).dropna(
        subset="listing_id"
    )
    snapshots = deduplicate_listings(versions, ["snapshot_date"]).select(
        "listing_id",
        "snapshot_date",
        struct("price_per_night", "str_license").alias("terms"),
        offset_delivery_date(dates, -1).alias("previous_date"),
        offset_delivery_date(dates, 1).alias("next_date"),
    )
    window = Window.partitionBy("listing_id").orderBy("snapshot_date")
    in_previous_delivery = lag("snapshot_date").over(window) == col("previous_date")
    window_columns = {
        "before": when(in_previous_delivery, lag("terms").over(window)),
        "leaves": ~equal_null(lead("snapshot_date").over(window), "next_date"),
    }
    # Each row yields up to two events: its addition or update, and its removal in the next delivery.
    events = snapshots.withColumns(window_columns).selectExpr(
        "listing_id",
        """stack(2,
            IF(previous_date IS NOT NULL, snapshot_date, NULL), before, terms,
            IF(leaves, next_date, NULL), terms, NULL) AS (step_date, old, new)""",
    )
    return events.filter("step_date IS NOT NULL AND NOT old <=> new").selectExpr(
        "step_date AS snapshot_date",
        "listing_id",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change_type""",
        "old.price_per_night AS old_price",
        "new.price_per_night AS new_price",
        "old.str_license AS old_license",
        "new.str_license AS new_license",
    )
