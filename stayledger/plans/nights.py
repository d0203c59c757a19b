"""Nightly availability and prices per listing, from the calendar feed."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stayledger.functions.parsing import parse_date, parse_money
from stayledger.operators.joins import skew_join
from stayledger.plans import tables
from stayledger.sources.store import Store, replace_table


def silver_calendar(raw: DataFrame) -> DataFrame:
    """Deduplicate by listing and `night`, preferring unavailable records, then the lowest price.

    Records are dropped unless they have a listing ID, a parseable date and an availability flag of
    `t` or `f`. Malformed prices become null.
    """
    records = raw.filter(col("available").isin("t", "f")).select(
        "listing_id",
        parse_date(col("date")).alias("night"),
        (col("available") == "t").alias("free"),
        parse_money(col("price")).alias("asked"),
    )
    grouped = records.dropna(subset=["listing_id", "night"]).groupBy(
        "listing_id", "night"
    )
    return grouped.agg(
        expr("bool_and(free) AS available"),
        expr("IF(bool_and(free), min(asked), min(IF(free, NULL, asked))) AS price"),
    )


def build_calendar(raw: DataFrame, store: Store) -> DataFrame:
    """Overwrite the silver calendar table."""
    return replace_table(silver_calendar(raw), store, tables.SILVER_CALENDAR)


def nightly_occupancy(calendar: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute occupancy, revenue and the average available price per neighbourhood and night.

    Unavailable nights count as booked. IDs missing from `listings` get a null neighbourhood.
    """
    neighbourhoods = listings.select("listing_id", "neighbourhood")
    grouped = skew_join(calendar, neighbourhoods, ["listing_id"], "left").groupBy(
        "neighbourhood", "night"
    )
    open_price_sql = "IF(available, price, NULL)"
    return grouped.agg(
        expr("count(*) AS listings"),
        expr("count_if(NOT available) AS unavailable"),
        expr("count_if(NOT available) / count(*) AS occupancy"),
        expr(
            "zeroifnull(sum(IF(available, NULL, price)))::decimal(38,2) AS est_revenue"
        ),
        expr(
            f"try_divide(double(sum({open_price_sql})), count({open_price_sql})) AS avg_open_price"
        ),
    )
