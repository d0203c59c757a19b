"""Silver layer: cleaned tables with one row per listing, review and registration.

Rows are filtered before deduplication, so an older valid version is kept when a newer one is
invalid. Rows whose price or date cannot be parsed are written to a quarantine table.
"""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnull,
    lit,
    negative,
    translate,
    unix_date,
    when,
)

from stayledger.functions.licenses import classify_license, normalize_key
from stayledger.functions.parsing import (
    is_unreadable_date,
    is_unreadable_price,
    parse_date,
    parse_money,
)
from stayledger.functions.text import CLEANING_STEPS, KEPT, passes_text_precheck
from stayledger.operators.columns import compute_once, select_and_rename
from stayledger.operators.filters import (
    drop_null_text,
    drop_placeholder_text,
    require_alphanumeric,
    require_value,
)
from stayledger.operators.incremental import filter_delivered_since
from stayledger.operators.ranking import keep_latest, latest_first_order
from stayledger.plans import tables
from stayledger.schemas import LISTINGS_SCHEMA, REGISTRY_SCHEMA
from stayledger.session import run_concurrently
from stayledger.sources.store import Store, read_table, replace_table

_LISTING_COLUMN_RENAMES = {
    "id": "listing_id",
    "last_scraped": "scraped_date",
    "neighbourhood_cleansed": "neighbourhood",
    "price": "price_per_night",
    "license": "str_license",
}
LISTING_COLUMNS = [
    *(_LISTING_COLUMN_RENAMES.get(n, n) for n in LISTINGS_SCHEMA.names),
    "license_type",
]

REVIEW_TEXT = "processed_comments"


class MalformedRowsError(ValueError):
    """Raised when a build in strict mode finds a price or date that cannot be parsed."""


def is_malformed_listing() -> Column:
    """Return whether a bronze listing has an unparseable price or scrape date."""
    return is_unreadable_price(col("price")) | is_unreadable_date(col("last_scraped"))


def listing_versions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all well-formed listing versions that have a price.

    The output has the silver columns, followed by `last_scraped` and the `keep` columns.
    """
    derived_columns = {
        "listing_id": col("id"),
        "scraped_date": parse_date(col("last_scraped")),
        "neighbourhood": col("neighbourhood_cleansed"),
        "price_per_night": parse_money(col("price")),
        "str_license": normalize_key(col("license")),
        "license_type": classify_license(col("license")),
    }
    valid_df = require_value(raw, "price").filter(~is_malformed_listing())
    return valid_df.withColumns(derived_columns).select(
        *LISTING_COLUMNS, "last_scraped", *keep
    )


def listing_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating listings. `last_scraped` sorts as a raw string."""
    return latest_first_order("last_scraped", LISTING_COLUMNS)


def ascending_listing_dedup_order() -> list[Column]:
    """Return `listing_dedup_order` expressed as ascending sort keys.

    Taking `min` over a struct of these keys selects the top-ranked version.
    """
    # Invert the string sort order. Parseable dates contain only the translated characters, and the
    # trailing "z" makes a longer string sort before its prefix.
    inverted_date = concat(
        translate("last_scraped", "9876543210-", "abcdefghijk"), lit("z")
    )
    return [
        inverted_date,
        *(fn(name) for name in LISTING_COLUMNS for fn in (isnull, col)),
    ]


def deduplicate_listings(
    versions: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest version of each listing, optionally within each `partition_by` group."""
    return keep_latest(versions, [*partition_by, "listing_id"], listing_dedup_order())


def silver_listings(raw: DataFrame) -> DataFrame:
    """Return one row per priced listing, with price and date parsed and licence classified."""
    return deduplicate_listings(listing_versions(raw)).drop("last_scraped")


def with_clean_text(raw: DataFrame) -> DataFrame:
    """Add `processed_comments` to bronze reviews."""
    cleaned_df = raw.withColumn(REVIEW_TEXT, col("comments"))
    for step in CLEANING_STEPS:
        cleaned_df = cleaned_df.withColumn(REVIEW_TEXT, step(col(REVIEW_TEXT)))
    return compute_once(cleaned_df, REVIEW_TEXT, col(REVIEW_TEXT))


def _clean_and_filter_text(raw: DataFrame, single_line: bool) -> DataFrame:
    cleaned_df = with_clean_text(drop_null_text(raw, "comments"))
    filtered_df = drop_placeholder_text(cleaned_df, REVIEW_TEXT)
    return require_alphanumeric(filtered_df, REVIEW_TEXT, single_line)


def review_versions(
    raw: DataFrame, keep: Sequence[str] = (), single_line: bool = False
) -> DataFrame:
    """Return all review versions that pass the date and text filters.

    The output has the silver columns, followed by the `keep` columns.
    """
    parseable_df = raw.filter(~is_unreadable_date(col("date")))
    return _clean_and_filter_text(parseable_df, single_line).select(
        "listing_id",
        col("id").alias("review_id"),
        col("date").try_cast("date").alias("review_date"),
        "reviewer_id",
        REVIEW_TEXT,
        *keep,
    )


def review_arrivals(raw: DataFrame) -> DataFrame:
    """Return the earliest `snapshot_date` for each `review_id` in `review_versions`.

    Comments guaranteed to pass the text filters are replaced with a short sentinel, so only the
    remaining comments incur the full cleaning cost.
    """
    comment = coalesce("comments", lit(""))
    prechecked_df = raw.withColumn(
        "comments", when(passes_text_precheck(comment), KEPT).otherwise(comment)
    )
    versions = review_versions(prechecked_df, keep=["snapshot_date"])
    return versions.groupBy("review_id").agg(
        F.min("snapshot_date").alias("snapshot_date")
    )


def review_dedup_order() -> list[Column]:
    """Return the sort order for deduplicating reviews.

    Null dates sort first, then the latest date. Ties are broken by the remaining columns,
    ascending with nulls last. All sort keys are ascending, so `min` over a struct of them also
    selects the top-ranked version.
    """
    return [
        negative(unix_date("review_date")),
        isnull("listing_id"),
        col("listing_id"),
        isnull("reviewer_id"),
        col("reviewer_id"),
        col(REVIEW_TEXT),
    ]


def deduplicate_reviews(versions: DataFrame) -> DataFrame:
    """Keep the top-ranked version of each review according to `review_dedup_order`."""
    return keep_latest(versions, ["review_id"], review_dedup_order())


def silver_reviews(raw: DataFrame, single_line: bool = False) -> DataFrame:
    """Return one row per review, with cleaned text and without the reviewer's name.

    If `single_line` is set, also drop versions whose text contains a line feed.
    """
    return deduplicate_reviews(review_versions(raw, single_line=single_line))


def registration_versions(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return all registry entries with normalised registration numbers.

    The output has the silver columns, followed by the `keep` columns.
    """
    key_column = "operator_registration_number"
    column_mapping = {name: name for name in [*REGISTRY_SCHEMA.names, *keep]}
    normalised_df = raw.withColumn(key_column, normalize_key(col(key_column)))
    return select_and_rename(
        normalised_df, column_mapping | {key_column: "registration_number"}
    )


def deduplicate_registrations(versions: DataFrame) -> DataFrame:
    """Keep the latest entry for each registration number."""
    return keep_latest(
        versions, ["registration_number"], latest_first_order("_id", versions.columns)
    )


def silver_registrations(raw: DataFrame) -> DataFrame:
    """Return one row per normalised registration number."""
    return deduplicate_registrations(registration_versions(raw))


def _validate_and_write(
    clean: DataFrame,
    malformed_df: DataFrame,
    store: Store,
    table: str,
    quarantine_table: str,
    strict: bool,
) -> DataFrame:
    write_silver = partial(replace_table, clean, store, table)
    write_quarantine = partial(replace_table, malformed_df, store, quarantine_table)
    if not strict:
        return run_concurrently(store.spark, [write_silver, write_quarantine])[0]
    if malformed_count := write_quarantine().count():
        raise MalformedRowsError(
            f"{table} is unchanged: see the {malformed_count} rows in {quarantine_table}"
        )
    return write_silver()


def build_listings(raw: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Overwrite the silver listings table and quarantine malformed rows.

    If `strict` is set, malformed rows fail the job before the silver table is written.
    """
    malformed_df = require_value(raw, "price").filter(is_malformed_listing())
    target_tables = tables.SILVER_LISTINGS, tables.MALFORMED_LISTINGS
    return _validate_and_write(
        silver_listings(raw), malformed_df, store, *target_tables, strict
    )


def _find_malformed_reviews(raw: DataFrame, single_line: bool) -> DataFrame:
    invalid_date_df = raw.filter(is_unreadable_date(col("date")))
    return _clean_and_filter_text(invalid_date_df, single_line).drop(REVIEW_TEXT)


def build_reviews(
    raw: DataFrame,
    store: Store,
    strict: bool = False,
    single_line: bool = False,
    since: dt.date | None = None,
) -> DataFrame:
    """Overwrite the silver reviews table and quarantine malformed rows.

    If `strict` is set, malformed rows fail the job before the silver table is written.

    Passing `since` runs an incremental build. It assumes the existing table was built with the
    same rules from the rows of `raw` delivered before that date. Only the remaining rows are
    cleaned and deduplicated against the existing reviews, giving the same tables as a full build.
    """
    target_tables = tables.SILVER_REVIEWS, tables.MALFORMED_REVIEWS
    if since is None:
        clean = silver_reviews(raw, single_line)
        malformed_df = _find_malformed_reviews(raw, single_line)
    else:
        incremental_df = filter_delivered_since(raw, since)
        versions = review_versions(incremental_df, single_line=single_line)
        existing_df = read_table(store, tables.SILVER_REVIEWS, versions.schema)
        clean = deduplicate_reviews(existing_df.unionByName(versions))
        # An interrupted build may have already quarantined rows from this increment.
        quarantined_df = read_table(store, tables.MALFORMED_REVIEWS, raw.schema)
        prior_malformed_df = quarantined_df.filter(col("snapshot_date") < since)
        malformed_df = prior_malformed_df.unionByName(
            _find_malformed_reviews(incremental_df, single_line)
        )
    return _validate_and_write(clean, malformed_df, store, *target_tables, strict)


def build_registrations(raw: DataFrame, store: Store) -> DataFrame:
    """Overwrite the silver registrations table."""
    return replace_table(silver_registrations(raw), store, tables.SILVER_REGISTRATIONS)
