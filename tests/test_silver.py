"""Tests for deduplication and validation of silver listings, reviews and registrations."""

import random
from decimal import Decimal

import pytest

from stayledger.plans import silver, tables
from stayledger.queries.dataset import Dataset
from stayledger.sources.store import Store, read_table
from tests.support import parse_iso_date, create_input_df, listing, review, rows


def test_listing_deduplication_filters_then_ranks_by_date_string(spark):
    records = [
        listing(1, last_scraped="2025-8-9", price="1"),
        listing(1, last_scraped="2025-11-10", price="2"),
        listing(2, last_scraped="2025-01-01", price="3"),
        listing(2, last_scraped="2025-02-01", price=""),
        listing(2, last_scraped="2025-03-01", price="on request"),
        listing(3, last_scraped=None, price="4"),
        listing(3, last_scraped="2025-01-01", price="5"),
        listing(None, name="b", price="6"),
        listing(None, name=None, price="7"),
        listing(None, name="B", price="8"),
    ]
    deduplicated_df = silver.silver_listings(
        create_input_df(spark, "listings_raw", records)
    )
    assert dict(rows(deduplicated_df, "listing_id", "price_per_night")) == {
        1: 1,
        2: 3,
        3: 4,
        None: 8,
    }


def test_review_deduplication_ranks_by_parsed_date(spark):
    records = [
        review(1, "august", date="2025-8-9"),
        review(1, "november", date="2025-11-10"),
        review(1, "No review", date="2025-12-01"),
        review(2, "dated"),
        review(2, "undated", date=None),
        review(3, "a, no listing", listing_id=None),
        review(3, "b\nlisted"),
    ]
    raw_df = create_input_df(spark, "reviews_raw", records)
    columns = "review_id", "processed_comments"
    expected = {1: "november", 2: "undated", 3: "b\nlisted"}
    assert dict(rows(silver.silver_reviews(raw_df), *columns)) == expected
    single_line_df = silver.silver_reviews(raw_df, single_line=True)
    assert dict(rows(single_line_df, *columns)) == expected | {3: "a, no listing"}


def test_registrations_are_deduplicated_by_normalized_number(spark):
    records = [
        {"_id": 1, "operator_registration_number": "STR-1", "address": "old"},
        {"_id": 2, "operator_registration_number": " str-1 ", "address": "new"},
    ]
    registry_df = silver.silver_registrations(
        create_input_df(spark, "str_reg_raw", records)
    )
    assert rows(registry_df, "registration_number", "address") == [("STR-1", "new")]


@pytest.mark.parametrize(
    "table, clean",
    [
        ("listings_raw", silver.silver_listings),
        ("reviews_raw", silver.silver_reviews),
        ("str_reg_raw", silver.silver_registrations),
    ],
)
def test_output_is_independent_of_row_order_and_duplicates(
    spark, awkward_dir, table, clean
):
    raw_df = Dataset(spark, awkward_dir).table(table)
    assert repr(rows(clean(raw_df.union(raw_df).repartition(5)))) == repr(
        rows(clean(raw_df))
    )


def test_review_arrivals_match_earliest_valid_versions(spark):
    # Synthetic comments, including ones where cleaning creates or removes a placeholder match.
    fragments = [
        "no",
        "No ",
        " ",
        "<br/>",
        "<",
        ">",
        "review",
        "REVIEW",
        "re😀véiew",
        "日",
        "...",
        "\n",
    ]
    rng = random.Random(1)
    comments = [
        None,
        *("".join(rng.choices(fragments, k=rng.randrange(6))) for _ in range(5000)),
    ]
    dates = ["2025-01-01", "soon", None]
    records = [review(n, text, date=dates[n % 3]) for n, text in enumerate(comments)]
    later_records = [
        review(n, snapshot_date=parse_iso_date("2025-03-01"))
        for n in [None, None, *range(200)]
    ]
    raw_df = create_input_df(spark, "reviews_raw", [*records, *later_records])
    versions_df = silver.review_versions(raw_df, keep=["snapshot_date"])
    expected_df = versions_df.groupBy("review_id").agg({"snapshot_date": "min"})
    assert rows(silver.review_arrivals(raw_df)) == rows(expected_df)


def test_malformed_listings_are_quarantined_or_fail_strict_build(spark, store):
    def build(*records, strict):
        return silver.build_listings(
            create_input_df(spark, "listings_raw", list(records)), store, strict
        )

    malformed_records = listing(2, price="€9"), listing(3, last_scraped="soon")
    build(
        listing(1),
        *malformed_records,
        listing(4, price=None, last_scraped="soon"),
        strict=False
    )
    assert rows(read_table(store, tables.MALFORMED_LISTINGS), "id") == [(2,), (3,)]
    with pytest.raises(silver.MalformedRowsError, match="2 rows"):
        build(listing(5), *malformed_records, strict=True)
    stored_df = read_table(store, tables.SILVER_LISTINGS)
    assert rows(stored_df, "listing_id", "price_per_night") == [(1, Decimal(100))]
    assert rows(build(listing(5), strict=True), "listing_id") == [(5,)]


def test_filtered_out_reviews_are_not_flagged_as_malformed(spark, store):
    def build(*records):
        return silver.build_reviews(
            create_input_df(spark, "reviews_raw", list(records)), store, strict=True
        )

    build(review(1), review(2, "...", date="soon"))
    with pytest.raises(silver.MalformedRowsError):
        build(review(3, date="soon"))
    assert rows(read_table(store, tables.MALFORMED_REVIEWS), "id", "date") == [
        (3, "soon")
    ]
    stored_df = read_table(store, tables.SILVER_REVIEWS)
    assert rows(stored_df, "review_id", "review_date") == [
        (1, parse_iso_date("2025-01-01"))
    ]


@pytest.mark.parametrize("since", ["2025-01-02", "2025-02-01", "2025-03-01"])
def test_incremental_review_build_matches_full_build(spark, store, since):
    old_records = [
        review(1),
        review(2),
        review(3),
        review(4, None),
        review(None),
        review(5, date="soon"),
    ]
    new_records = [
        review(1, "It was bad", date="2025-01-20"),
        review(2, "It was bad", date="2024-01-01"),
        review(3, "No review", date="2025-01-20"),
        review(4, date=None),
        review(None, listing_id=None),
        review(6, date="soon"),
    ]
    new_records = [
        row | {"snapshot_date": parse_iso_date("2025-02-01")} for row in new_records
    ]
    undated_records = [
        review(7, snapshot_date=None),
        review(8, date="soon", snapshot_date=None),
    ]
    raw_df = create_input_df(
        spark, "reviews_raw", (old_records + new_records + undated_records) * 2
    )
    full_build_store = Store.scratch(spark)
    silver.build_reviews(raw_df, full_build_store)
    silver.build_reviews(
        raw_df.filter(raw_df.snapshot_date < parse_iso_date(since)), store
    )
    for _ in range(2):
        silver.build_reviews(raw_df, store, since=parse_iso_date(since))
        for table in (tables.SILVER_REVIEWS, tables.MALFORMED_REVIEWS):
            incremental_df = read_table(store, table)
            expected_df = read_table(full_build_store, table)
            assert incremental_df.dtypes == expected_df.dtypes
            assert rows(incremental_df) == rows(expected_df)
