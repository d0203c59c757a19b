"""Individual silver build steps, for debugging why a row was changed or dropped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from stayledger.functions import licenses, parsing, text
from stayledger.operators import columns, filters
from stayledger.plans import silver
from stayledger.plans.silver import REVIEW_TEXT
from stayledger.queries.dataset import Dataset


def _select_before_and_after(
    raw: DataFrame, column: str, transform: Callable[[Column], Column], name: str
) -> DataFrame:
    return raw.select("id", column, transform(col(column)).alias(name))


def _transform_comments(
    transform: Callable[[Column], Column], data: Dataset
) -> DataFrame:
    return data.table("reviews_raw").select(
        "id", transform(col("comments")).alias(REVIEW_TEXT)
    )


def _cleaned_comments(data: Dataset) -> DataFrame:
    return silver.with_clean_text(data.table("reviews_raw")).select("id", REVIEW_TEXT)


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the bronze reviews without guest names, renaming `id` to `review_id`."""
    column_mapping = {
        name: name for name in ("listing_id", "id", "date", "reviewer_id", "comments")
    }
    raw = Dataset(spark, data_dir).table("reviews_raw")
    return columns.select_and_rename(raw, column_mapping | {"id": "review_id"})


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed date of each review."""
    raw = Dataset(spark, data_dir).table("reviews_raw")
    return _select_before_and_after(raw, "date", parsing.parse_date, "review_date")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed price of each bronze listing row."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return _select_before_and_after(
        raw, "price", parsing.parse_money, "price_per_night"
    )


def normalize_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw licence and normalised registry join key of each bronze listing row."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return _select_before_and_after(
        raw, "license", licenses.normalize_key, "str_license"
    )


def classify_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence and licence type of each bronze listing row."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return _select_before_and_after(
        raw, "license", licenses.classify_license, "license_type"
    )


def require_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the bronze listings to rows that have a price."""
    return filters.require_value(
        Dataset(spark, data_dir).table("listings_raw"), "price"
    )


def strip_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip markup tags from each comment."""
    return _transform_comments(text.strip_tags, Dataset(spark, data_dir))


def strip_non_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-ASCII characters from each comment."""
    return _transform_comments(text.strip_non_ascii, Dataset(spark, data_dir))


def collapse_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove extra spaces from each comment."""
    return _transform_comments(text.collapse_spaces, Dataset(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three text cleaning steps to each comment."""
    return _transform_comments(text.clean_text, Dataset(spark, data_dir))


def drop_null_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop bronze reviews with a null comment."""
    return filters.drop_null_text(
        Dataset(spark, data_dir).table("reviews_raw"), "comments"
    )


def drop_placeholder_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned comments that are placeholder text."""
    return filters.drop_placeholder_text(
        _cleaned_comments(Dataset(spark, data_dir)), REVIEW_TEXT
    )


def require_alphanumeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the cleaned comments to those containing a letter or digit."""
    return filters.require_alphanumeric(
        _cleaned_comments(Dataset(spark, data_dir)), REVIEW_TEXT
    )


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings to the latest scrape, keeping the `last_scraped` string sort key."""
    raw = Dataset(spark, data_dir).table("listings_raw")
    return silver.deduplicate_listings(silver.listing_versions(raw))


def latest_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reviews to the latest version of each."""
    raw = Dataset(spark, data_dir).table("reviews_raw")
    return silver.deduplicate_reviews(silver.review_versions(raw))


def latest_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the registry to the latest record per registration number."""
    raw = Dataset(spark, data_dir).table("str_reg_raw")
    return silver.deduplicate_registrations(silver.registration_versions(raw))
