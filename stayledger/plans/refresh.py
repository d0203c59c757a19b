"""Scheduled entry points that process a dated delivery through to the reporting table.

Stages exchange data only through stored tables, and a failed stage stops all downstream stages.
Every entry point is safe to rerun after a failure.
"""

import datetime as dt
import logging
from collections.abc import Sequence
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, count_if, lit

from stayledger.functions.licenses import is_active
from stayledger.functions.measures import total_revenue
from stayledger.operators.analysis import Analyzer
from stayledger.plans import bronze, gold, publishing, silver, tables
from stayledger.session import run_concurrently, create_small_df
from stayledger.sources.csv_feeds import MissingFeedError
from stayledger.sources.deliveries import Deliveries
from stayledger.sources.landing import land_deliveries, resolve_date
from stayledger.sources.store import Store, read_table, view_name

log = logging.getLogger(__name__)

_RUN_LOG_SCHEMA = """
    snapshot_date date, status string, newly_scored bigint, scored_total bigint, listings bigint,
    active_listings bigint, est_revenue decimal(38,2), total_reviews bigint, pos_reviews bigint,
    neg_reviews bigint"""


class Silver(NamedTuple):
    """The three cleaned silver tables."""

    listings: DataFrame
    reviews: DataFrame
    registrations: DataFrame

    @classmethod
    def read(cls, store: Store) -> "Silver":
        """Read the silver tables from `store`."""
        names = (
            tables.SILVER_LISTINGS,
            tables.SILVER_REVIEWS,
            tables.SILVER_REGISTRATIONS,
        )
        return cls(*(read_table(store, name) for name in names))


def refresh_silver(
    listings: DataFrame,
    reviews: DataFrame,
    registry: DataFrame,
    store: Store,
    strict: bool = False,
) -> Silver:
    """Rebuild the three silver tables from bronze rows."""
    build_tasks = [
        partial(silver.build_listings, listings, store, strict),
        partial(silver.build_reviews, reviews, store, strict),
        partial(silver.build_registrations, registry, store),
    ]
    return Silver(*run_concurrently(store.spark, build_tasks))


def refresh_bronze_silver(
    store: Store, landing_root: str, date: dt.date | None = None, strict: bool = False
) -> Silver:
    """Rebuild the bronze tables, then the silver tables, from the landing folder for `date`.

    If a feed is missing, no tables are modified.
    """
    bronze_tables = bronze.reload_all(store, landing_root, resolve_date(date))
    return refresh_silver(*bronze_tables, store, strict)


def refresh_gold(
    store: Store,
    analyzer: Analyzer,
    silver_tables: Silver | None = None,
    date: dt.date | None = None,
) -> DataFrame:
    """Score new reviews, then overwrite the report. `silver_tables` defaults to the stored tables.

    If the job is interrupted between the two writes, the previous report remains readable. The next
    run finds nothing to score and proceeds to the report.
    """
    silver_tables = silver_tables or Silver.read(store)
    scored_reviews = gold.score_new_reviews(
        silver_tables.reviews, store, analyzer, date
    )
    report = gold.publish_listings(
        silver_tables.listings, silver_tables.registrations, scored_reviews, store
    )
    publishing.publish_table_names(store)
    return report


def refresh_all(
    store: Store,
    landing_root: str,
    analyzer: Analyzer,
    date: dt.date | None = None,
    deliveries: Deliveries | None = None,
    strict: bool = False,
) -> DataFrame:
    """Refresh all eight tables for a run date (today in UTC by default) and return the report.

    If `deliveries` is given, that date's feeds are landed first; otherwise they must already exist.
    """
    date = resolve_date(date)
    log.info("Refreshing %s for %s", store.root, date)
    if deliveries:
        land_deliveries(deliveries, landing_root, [date])
    silver_tables = refresh_bronze_silver(store, landing_root, date, strict)
    return refresh_gold(store, analyzer, silver_tables, date)


def refresh_if_complete(
    store: Store,
    landing_root: str,
    analyzer: Analyzer,
    date: dt.date,
    deliveries: Deliveries | None = None,
) -> bool:
    """Run `refresh_all` and return True, or log a warning and return False if a feed is missing."""
    try:
        refresh_all(store, landing_root, analyzer, date, deliveries)
    except MissingFeedError as error:
        log.warning("Skipping %s: %s", date, error)
        return False
    return True


def control_totals(store: Store) -> DataFrame:
    """Return the row count, distinct ID count and ID sum of each stored bronze and silver table."""

    def compute_totals(table: str) -> DataFrame:
        id_column = tables.ID_COLUMNS[table]
        ids = read_table(store, table, f"{id_column} bigint")
        return ids.agg(
            lit(view_name(table)).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(id_column).alias("distinct_ids"),
            coalesce(F.sum(ids[id_column].cast("decimal(38,0)")), lit(0)).alias(
                "id_sum"
            ),
        )

    table_names = [
        table for table in tables.REFRESHED_TABLES if not table.startswith("gold/")
    ]
    return reduce(DataFrame.union, map(compute_totals, table_names))


def _count_scored_reviews(store: Store) -> int:
    if not store.has(tables.SCORED_REVIEWS):
        return 0
    return read_table(store, tables.SCORED_REVIEWS, "review_id bigint").count()


def _report_totals(store: Store) -> tuple:
    if not store.has(tables.GOLD_LISTINGS):
        return 0, 0, Decimal(0), 0, 0, 0
    review_totals = [
        coalesce(F.sum(name), lit(0)) for name in gold.PUBLISHED_COUNTS.values()
    ]
    report = read_table(store, tables.GOLD_LISTINGS)
    return report.agg(
        count("*"), count_if(is_active()), total_revenue(), *review_totals
    ).first()


def backfill(
    store: Store,
    landing_root: str,
    analyzer: Analyzer,
    dates: Sequence[dt.date],
    deliveries: Deliveries | None = None,
) -> DataFrame:
    """Run `refresh_all` for `dates` chronologically and return a log of totals after each run.

    A date with a missing feed is logged as failed and modifies no tables; other errors propagate.
    """
    run_log = []
    previous_count = _count_scored_reviews(store)
    for date in sorted(dates):
        succeeded = refresh_if_complete(store, landing_root, analyzer, date, deliveries)
        metric_tasks = [
            partial(_count_scored_reviews, store),
            partial(_report_totals, store),
        ]
        scored_count, totals = run_concurrently(store.spark, metric_tasks)
        run_log.append(
            (
                date,
                "done" if succeeded else "failed",
                scored_count - previous_count,
                scored_count,
                *totals,
            )
        )
        previous_count = scored_count
    return create_small_df(store.spark, run_log, _RUN_LOG_SCHEMA)
