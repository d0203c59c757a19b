"""Validation and profiling of delivered CSV files before they are loaded."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bit_and,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    forall,
    isnotnull,
    lit,
    lower,
    posexplode,
    size,
    transform,
    when,
)

from stayledger.functions.parsing import (
    STRICT_DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
)
from stayledger.functions.records import field_value_sql, split_record
from stayledger.operators.columns import zero_fill
from stayledger.operators.counting import count_by_key
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.operators.ranking import top_n_per_group
from stayledger.schemas import FEEDS, REGISTRY_FEED, Feed
from stayledger.sources.deliveries import Deliveries

PREVIEW_RECORDS = 5
PREVIEW_RECORDS_BY_FILE = {"calendar.csv.gz": 10, REGISTRY_FEED.file_name: 10}

# Bit flags for the types a value can be cast to, ordered from narrowest to widest.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}


def find_missing_columns(
    deliveries: Deliveries, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """List the schema columns missing from each file's header, or null if it matches no feed."""
    expected_columns = [
        when(col("file_name") == f.file_name, lit(f.schema.names)) for f in feeds
    ]
    missing = array_except(
        coalesce(*expected_columns), transform("header", lambda name: lower(name))
    )
    missing_columns = array_join(missing, ",").alias("missing_columns")
    return deliveries.headers().select("snapshot_date", "file_name", missing_columns)


def snapshot_completeness(
    deliveries: Deliveries, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Report file presence, field count mismatches and missing columns for each date and feed."""
    delivered_files = [file for feed in feeds for file in deliveries.files_of(feed)]
    field_count = size(split_record(col("record_text")))
    records = deliveries.records_of(delivered_files).withColumn("width", field_count)
    counts_by_width = count_by_key(records, ["file_id", "width"], "records")

    expected_names = lit([feed.file_name for feed in feeds])
    files_by_date = deliveries.files.groupBy("snapshot_date").agg(
        collect_set("file_name").alias("names")
    )
    expected_files = files_by_date.select(
        "snapshot_date",
        explode(expected_names).alias("file_name"),
        forall(expected_names, lambda name: array_contains("names", name)).alias(
            "date_complete"
        ),
    )
    file_keys = ["snapshot_date", "file_name"]
    return (
        expected_files.join(deliveries.headers(), file_keys, "left")
        .join(counts_by_width, "file_id", "left")
        .groupBy(*file_keys, isnotnull("file_id").alias("present"), "date_complete")
        .agg(
            expr("coalesce(sum(records), 0) AS records"),
            expr("sum(IF(width < size(header), records, 0)) AS short_records"),
            expr("sum(IF(width > size(header), records, 0)) AS long_records"),
        )
        .join(find_missing_columns(deliveries, feeds), file_keys, "left")
    )


def _header_columns(deliveries: Deliveries) -> DataFrame:
    columns = deliveries.headers().select(
        "*", posexplode("header").alias("pos", "column_name")
    )
    return columns.withColumn("column_position", col("pos") + 1)


def _compatible_type_mask(value: Column) -> Column:
    as_bigint = when(value.rlike(INTEGER_PATTERN), value.try_cast("bigint"))
    as_date = when(value.rlike(STRICT_DATE_PATTERN), value.try_cast("date"))
    return (
        when(value.isNull(), None)
        .when(as_bigint.isNotNull(), _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(value.rlike(DECIMAL_PATTERN), _TYPE_BITS["double"])
        .when(as_date.isNotNull(), _TYPE_BITS["date"])
        .otherwise(0)
    )


def infer_feed_schemas(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type compatible with all values of each column in each delivered file."""
    fields = repartition_if_needed(deliveries.filled_records()).select(
        "file_id", posexplode(split_record(col("record_text")))
    )
    column_stats = (
        fields.withColumn("value", expr(field_value_sql("col")))
        .groupBy("file_id", "pos")
        .agg(
            bit_and(_compatible_type_mask(col("value"))).alias("fitted"),
            count("value").alias("non_null_count"),
        )
    )
    candidate_types = [
        when(expr(f"fitted & {bit} > 0"), name) for name, bit in _TYPE_BITS.items()
    ]
    columns = _header_columns(deliveries).join(column_stats, ["file_id", "pos"], "left")
    return zero_fill(columns, ["non_null_count"]).select(
        "snapshot_date",
        "file_name",
        "column_position",
        "column_name",
        coalesce(*candidate_types, lit("string")).alias("inferred_type"),
        "non_null_count",
    )


def preview_feeds(
    deliveries: Deliveries,
    default_limit: int = PREVIEW_RECORDS,
    limits_by_file: Mapping[str, int] = PREVIEW_RECORDS_BY_FILE,
) -> DataFrame:
    """Return the first records of every delivered file, with one row per field."""
    max_limit = max([default_limit, *limits_by_file.values()])
    first_records = top_n_per_group(
        deliveries.filled_records(),
        ["file_id"],
        ["record_id"],
        max_limit,
        "record_number",
    ).withColumn("fields", split_record(col("record_text")))
    limits = [when(col("file_name") == name, n) for name, n in limits_by_file.items()]
    return (
        first_records.join(_header_columns(deliveries), "file_id")
        .filter(col("record_number") <= coalesce(*limits, lit(default_limit)))
        .select(
            "snapshot_date",
            "file_name",
            "record_number",
            "column_position",
            "column_name",
            expr(field_value_sql("get(fields, pos)")).alias("field_value"),
        )
    )
