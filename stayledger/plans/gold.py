"""Gold layer: review sentiment scores and the listings table used by dashboards."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stayledger.functions.labels import NEGATIVE, NEUTRAL, NON_ENGLISH, POSITIVE
from stayledger.functions.licenses import license_status
from stayledger.functions.measures import estimate_annual_revenue
from stayledger.operators.analysis import Analyzer, label_results
from stayledger.operators.columns import select_and_rename, zero_fill
from stayledger.operators.counting import count_by_label
from stayledger.operators.incremental import enrich_incrementally
from stayledger.operators.joins import skew_join
from stayledger.operators.partitioning import repartition_stream_if_needed
from stayledger.plans import tables
from stayledger.plans.silver import REVIEW_TEXT, review_arrivals, silver_reviews
from stayledger.sources.landing import resolve_date
from stayledger.sources.store import Store, replace_table

TOTAL_COUNT = "total_reviews_processed"
LABEL_COUNTS = {
    POSITIVE: "count_positive",
    NEGATIVE: "count_negative",
    NEUTRAL: "count_neutral",
    NON_ENGLISH: "count_non_english",
}

# Maps each published count column to its name in the listings table.
PUBLISHED_COUNTS = {
    TOTAL_COUNT: "total_reviews",
    LABEL_COUNTS[POSITIVE]: "pos_reviews",
    LABEL_COUNTS[NEGATIVE]: "neg_reviews",
}

# Output columns of the listings table. Dashboards depend on these.
REPORT_COLUMNS = [
    "listing_id",
    "listing_url",
    "host_id",
    "host_name",
    "host_response_time",
    "host_acceptance_rate",
    "host_is_superhost",
    "neighbourhood",
    "latitude",
    "longitude",
    "property_type",
    "room_type",
    "accommodates",
    "price_per_night",
    "minimum_nights",
    "maximum_nights",
    "availability_30",
    "availability_365",
    "number_of_reviews",
    "estimated_occupancy_l365d",
    "estimated_revenue_l365d",
    "review_scores_rating",
    "str_license",
    "license_type",
    "license_status",
    "my_est_annual_revenue",
    *PUBLISHED_COUNTS.values(),
]


def gold_review_sentiment(reviews: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Add the language, sentiment score and label to cleaned reviews."""
    return label_results(analyzer(reviews, REVIEW_TEXT))


def _score_reviews(
    reviews: DataFrame, analyzer: Analyzer, date: dt.date | None
) -> DataFrame:
    scored_on = lit(resolve_date(date).isoformat()).cast("date")
    return gold_review_sentiment(reviews, analyzer).withColumn("scored_on", scored_on)


def score_new_reviews(
    reviews: DataFrame, store: Store, analyzer: Analyzer, date: dt.date | None = None
) -> DataFrame:
    """Score and append cleaned reviews not yet in the scored table, and return the table.

    `scored_on` is set to the run `date`, which defaults to today in UTC.
    """
    score = partial(_score_reviews, analyzer=analyzer, date=date)
    # Cleaned reviews are already unique by ID, so no deduplication is needed.
    review_ids = reviews.select("review_id")
    return enrich_incrementally(
        reviews, store, tables.SCORED_REVIEWS, ["review_id"], score, review_ids
    )


def score_bronze_reviews(
    raw: DataFrame, store: Store, analyzer: Analyzer, date: dt.date | None = None
) -> DataFrame:
    """Score reviews like `score_new_reviews`, but directly from bronze without building silver.

    Rows with a `snapshot_date` are scanned once for new, valid reviews. An ID that has only ever
    had invalid text is never stored, so its delivery would otherwise be reread on every run.
    """

    def clean_and_score(new_reviews: DataFrame) -> DataFrame:
        return _score_reviews(
            silver_reviews(repartition_stream_if_needed(new_reviews, raw)),
            analyzer,
            date,
        )

    keyed = raw.withColumn("review_id", col("id"))
    arrivals = review_arrivals(raw) if "snapshot_date" in raw.columns else None
    return enrich_incrementally(
        keyed, store, tables.SCORED_REVIEWS, ["review_id"], clean_and_score, arrivals
    )


def sentiment_counts(scored_reviews: DataFrame) -> DataFrame:
    """Count scored reviews per listing, in total and by sentiment label."""
    return count_by_label(
        scored_reviews, ["listing_id"], "sentiment_label", LABEL_COUNTS, TOTAL_COUNT
    )


def match_registry(
    listings: DataFrame, registry: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `registration_number` where the registry has a listing's licence, else null.

    With `within`, those columns must agree too. No listing is lost or repeated.
    """
    registry_keys = registry.select(*extra_keys, "registration_number").distinct()
    lookup = registry_keys.withColumn("str_license", col("registration_number"))
    joined = skew_join(
        listings, lookup, [*extra_keys, "str_license"], "left", "listing_id"
    )
    return joined.select(*listings.columns, "registration_number")


def with_license_status(
    listings: DataFrame, registry: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Add `license_status`, which reflects a string match and is not a legal determination."""
    status = license_status(col("registration_number"))
    joined = match_registry(listings, registry, extra_keys)
    return joined.withColumn("license_status", status).drop("registration_number")


def with_revenue(listings: DataFrame) -> DataFrame:
    """Add `my_est_annual_revenue` to silver listings."""
    revenue = estimate_annual_revenue(col("availability_365"), col("price_per_night"))
    return listings.withColumn("my_est_annual_revenue", revenue)


def join_review_counts(listings: DataFrame, counts: DataFrame) -> DataFrame:
    """Join the published `sentiment_counts` columns, using 0 for listings without reviews."""
    published_counts = select_and_rename(
        counts, {"listing_id": "listing_id", **PUBLISHED_COUNTS}
    )
    joined = listings.join(published_counts, "listing_id", "left")
    return zero_fill(joined, list(PUBLISHED_COUNTS.values()))


def gold_listings(
    listings: DataFrame, registry: DataFrame, scored_reviews: DataFrame
) -> DataFrame:
    """Enrich listings with licence status, estimated revenue and review counts."""
    enriched = join_review_counts(
        with_revenue(listings), sentiment_counts(scored_reviews)
    )
    return with_license_status(enriched, registry).select(*REPORT_COLUMNS)


def publish_listings(
    listings: DataFrame, registry: DataFrame, scored_reviews: DataFrame, store: Store
) -> DataFrame:
    """Overwrite the gold listings table."""
    return replace_table(
        gold_listings(listings, registry, scored_reviews), store, tables.GOLD_LISTINGS
    )
