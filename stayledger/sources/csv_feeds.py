"""Readers for landed CSV files with LF or CRLF line endings."""

import csv
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructField, StructType

from stayledger.functions.records import field_value_sql, split_record
from stayledger.operators.columns import compute_once
from stayledger.operators.conform import filter_and_cast, nullify_tokens
from stayledger.schemas import STRING, Feed
from stayledger.session import create_small_df
from stayledger.sources.csv_records import read_header_line, read_records
from stayledger.sources.files import is_file
from stayledger.sources.landing import has_landed, landed_path

# Quoted fields may contain commas, newlines and doubled quotes; backslashes and NULs are literal.
# With enforceSchema disabled, a part file with a mismatched header fails the read.
_CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "enforceSchema": False,
    "maxColumns": 250_000,
}


class MissingFeedError(FileNotFoundError):
    """Raised when a feed has not landed for the run date."""


def _read_crlf_csv(
    spark: SparkSession, path: str, header: str, exact_width: bool
) -> DataFrame:
    columns = [name or f"_c{i}" for i, name in enumerate(next(csv.reader([header])))]
    records_df = read_records(spark, path, header)
    split_df = compute_once(records_df, "fields", split_record(col("record_text")))
    valid_df = (
        split_df.filter(size("fields") == len(columns)) if exact_width else split_df
    )
    exprs = [
        field_value_sql(f"get(fields, {i})", null_tokens=())
        for i in range(len(columns))
    ]
    return valid_df.selectExpr(*exprs).toDF(*columns)


def _read_string_fields(spark: SparkSession, path: str, exact_width: bool) -> DataFrame:
    if (header_line := read_header_line(spark, path)).endswith("\r"):
        return _read_crlf_csv(spark, path, header_line.removesuffix("\r"), exact_width)
    mode = "DROPMALFORMED" if exact_width else "PERMISSIVE"
    # Disable column pruning so the parser can check each record's field count.
    reader = spark.read.options(mode=mode, columnPruning=False, **_CSV_OPTIONS)
    raw_df = reader.csv(path)
    # Spark generates names for unnamed columns, which then fail its header validation.
    header = ["" if name == f"_c{i}" else name for i, name in enumerate(raw_df.columns)]
    if all(header):
        return raw_df
    header_schema = StructType([StructField(name, STRING) for name in header])
    return reader.schema(header_schema).csv(path).toDF(*raw_df.columns)


def read_csv_lenient(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, padding short records with nulls and truncating long ones."""
    return _read_string_fields(spark, path, exact_width=False)


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read all fields as strings, dropping records whose field count differs from the header's."""
    return _read_string_fields(spark, path, exact_width=True)


def read_feed(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read files that share a header as string columns, in strict mode if `feed.exact_width`."""
    return (read_csv_strict if feed.exact_width else read_csv_lenient)(spark, path)


def scan_snapshot(
    spark: SparkSession, root: str, feed: Feed, date: dt.date | None = None
) -> DataFrame:
    """Read the snapshot of `feed` for `date` as string columns, without listing other date folders.

    A single file can only be read by one task, so its records are repartitioned across all cores.
    """
    path = f"{root}/{landed_path(feed, date)}"
    if not has_landed(spark, path):
        raise MissingFeedError(f"No complete file has landed at {path}")
    raw_df = read_feed(spark, feed, path)
    parallelism = spark.sparkContext.defaultParallelism
    return raw_df.repartition(parallelism) if is_file(spark, path) else raw_df


def parse_feed_records(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast raw string columns to the feed's schema, dropping records that cannot be loaded."""
    return filter_and_cast(nullify_tokens(raw_df), feed.schema)


def infer_csv_schema(spark: SparkSession, path: str) -> DataFrame:
    """Infer a CSV file's schema and return the `position`, `name` and `type` of each column."""
    overrides = {
        "lineSep": "\r\n" if read_header_line(spark, path).endswith("\r") else "\n"
    }
    df = spark.read.csv(
        path, inferSchema=True, nullValue="NULL", **_CSV_OPTIONS | overrides
    )
    columns = [
        (position, *column) for position, column in enumerate(df.dtypes, start=1)
    ]
    return create_small_df(spark, columns, "position int, name string, type string")
