"""Names of the stored tables."""

BRONZE_LISTINGS = "bronze/listings"
BRONZE_REVIEWS = "bronze/reviews"
BRONZE_REGISTRATIONS = "bronze/registrations"
REVIEW_ARRIVALS = "bronze/review_arrivals"

SILVER_LISTINGS = "silver/listings"
SILVER_REVIEWS = "silver/reviews"
SILVER_REGISTRATIONS = "silver/registrations"
SILVER_CALENDAR = "silver/calendar"
MERGED_LISTINGS = "silver/merged_listings"
LISTING_HISTORY = "silver/listing_history"

SCORED_REVIEWS = "gold/review_sentiment"
PRETRAINED_SCORES = "gold/pretrained_sentiment"
GOLD_LISTINGS = "gold/listings"
GUEST_SKETCHES = "gold/guest_sketches"
NEGATIVE_REVIEW_ALERTS = "gold/negative_review_alerts"

LANGUAGE_MODEL = "models/review_language"
SENTIMENT_MODEL = "models/review_sentiment"

REJECTED_RECORDS = "quarantine/records"
MALFORMED_LISTINGS = "quarantine/listings"
MALFORMED_REVIEWS = "quarantine/reviews"

CATALOG_NAMES = "catalog/names"

# Date-partitioned tables. Read them with `read_date_partitions`.
INTAKE_PREVIEWS = "intake/previews"
INTAKE_SCHEMAS = "intake/schemas"
INTAKE_REJECTS = "intake/rejects"
INTAKE_LISTINGS = "intake/listings"
INTAKE_REVIEWS = "intake/reviews"
INTAKE_REGISTRATIONS = "intake/registrations"

# Streaming jobs manage the layout of these tables. Read them through `stayledger.streaming`.
BRONZE_REVIEW_HISTORY = "bronze/review_history"
LIVE_LISTINGS = "live/listings"
LIVE_REVIEWS = "live/reviews"
LIVE_SENTIMENT_COUNTS = "live/sentiment_counts"
LIVE_WEEKLY_VOLUME = "live/weekly_volume"
LIVE_NEGATIVE_MONTHS = "live/negative_months"
LIVE_REFRESH_DATE = "live/refresh_date"

# Tables written by a full refresh, in dependency order, mapped to the names exposed to BI users.
PUBLIC_NAMES = {
    BRONZE_LISTINGS: "raw.listings_raw",
    BRONZE_REVIEWS: "raw.reviews_raw",
    BRONZE_REGISTRATIONS: "raw.str_reg_raw",
    SILVER_LISTINGS: "silver.listings_silver",
    SILVER_REVIEWS: "silver.reviews_silver",
    SILVER_REGISTRATIONS: "silver.str_reg_silver",
    SCORED_REVIEWS: "gold.reviews_sentiment",
    GOLD_LISTINGS: "gold.listings_gold",
}
REFRESHED_TABLES = tuple(PUBLIC_NAMES)

# The ID column summed to compute each table's control total.
ID_COLUMNS = {
    BRONZE_LISTINGS: "id",
    BRONZE_REVIEWS: "id",
    BRONZE_REGISTRATIONS: "_id",
    SILVER_LISTINGS: "listing_id",
    SILVER_REVIEWS: "review_id",
    SILVER_REGISTRATIONS: "_id",
    SCORED_REVIEWS: "review_id",
    GOLD_LISTINGS: "listing_id",
}
