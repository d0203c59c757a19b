"""Profile, validate and load the files in a landing folder by snapshot date."""

import datetime as dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    concat_ws,
    count,
    expr,
    isnotnull,
    length,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from stayledger.operators.counting import count_by_key
from stayledger.plans import tables
from stayledger.plans.bronze import find_rejected_records
from stayledger.reports import feeds
from stayledger.schemas import FEEDS, STRING, Feed
from stayledger.session import run_concurrently, create_small_df
from stayledger.sources.landing import list_landed_dates, read_landed
from stayledger.sources.store import Store, replace_date

_INTAKE_TABLES = (
    tables.INTAKE_LISTINGS,
    tables.INTAKE_REVIEWS,
    tables.INTAKE_REGISTRATIONS,
)
_SUMMARY_SCHEMA = """
    snapshot_date date, file_name string, records bigint, inferred_schema string,
    filled_values bigint, date_complete boolean, missing_columns string, loaded bigint,
    text_chars bigint, rejected bigint"""


def _summarize_load(feed: Feed, rows: DataFrame) -> DataFrame:
    string_columns = [field.name for field in feed.schema if field.dataType == STRING]
    return rows.agg(
        lit(feed.file_name).alias("file_name"),
        count("*").alias("loaded"),
        coalesce(F.sum(length(concat_ws("", *string_columns))), lit(0)).alias(
            "text_chars"
        ),
    )


def _summarize_schemas(column_profiles: DataFrame) -> DataFrame:
    schema_field = struct(
        "column_position", expr("column_name || ':' || inferred_type AS pair")
    )
    return column_profiles.groupBy("snapshot_date", "file_name").agg(
        array_join(sort_array(collect_list(schema_field))["pair"], ",").alias(
            "inferred_schema"
        ),
        F.sum("non_null_count").alias("filled_values"),
    )


def _ingest_snapshot(store: Store, landing_root: str, date: dt.date) -> list[tuple]:
    landed = read_landed(store.spark, landing_root, date)
    dfs_by_table = {
        tables.INTAKE_PREVIEWS: feeds.preview_feeds(landed),
        tables.INTAKE_SCHEMAS: feeds.infer_feed_schemas(landed),
        tables.INTAKE_REJECTS: find_rejected_records(landed),
        **{table: landed.rows(feed) for table, feed in zip(_INTAKE_TABLES, FEEDS)},
    }
    write_tasks = [
        partial(replace_date, df, store, table, date)
        for table, df in dfs_by_table.items()
    ]
    _, column_profiles, rejected_df, *loaded_dfs = run_concurrently(
        store.spark, write_tasks
    )

    landed_file_names = {file.file_name for file in landed.manifest}
    metric_dfs = [
        count_by_key(landed.records, ["file_id"], "records").join(
            landed.files, "file_id"
        ),
        feeds.find_missing_columns(landed),
        reduce(DataFrame.union, map(_summarize_load, FEEDS, loaded_dfs)),
        count_by_key(rejected_df, ["file_name"], "rejected"),
    ]
    summary = _summarize_schemas(column_profiles)
    for metric_df in metric_dfs:
        summary = summary.join(metric_df.drop("snapshot_date"), "file_name", "left")
    return summary.select(
        "snapshot_date",
        "file_name",
        zeroifnull("records"),
        "inferred_schema",
        "filled_values",
        lit(all(feed.file_name in landed_file_names for feed in FEEDS)),
        "missing_columns",
        "loaded",
        "text_chars",
        when(isnotnull("loaded"), zeroifnull("rejected")),
    ).collect()


def ingest_snapshots(
    store: Store, landing_root: str, dates: Sequence[dt.date] | None = None
) -> DataFrame:
    """Ingest the snapshots for `dates` (all by default) and return one summary row per file.

    A preview and an inferred schema are stored for every file. Each record in the three feeds is
    either loaded or quarantined with its raw text and rejection reason, even if another feed is
    missing for that date. Re-ingesting a date overwrites everything stored for it.
    """
    dates = list_landed_dates(store.spark, landing_root) if dates is None else dates
    summaries = run_concurrently(
        store.spark, [partial(_ingest_snapshot, store, landing_root, d) for d in dates]
    )
    return create_small_df(
        store.spark, [row for summary in summaries for row in summary], _SUMMARY_SCHEMA
    )
