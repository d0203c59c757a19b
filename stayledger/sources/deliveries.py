"""Delivered CSV files, represented as a table of headers and a table of raw records."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    expr,
    lit,
    lower,
    size,
    split,
    transform,
)

from stayledger.functions.quoting import quoted
from stayledger.functions.records import field_value_sql, split_record
from stayledger.operators.columns import compute_once
from stayledger.operators.conform import filter_and_cast
from stayledger.operators.partitioning import repartition_if_needed
from stayledger.schemas import Feed


class DeliveredFile(NamedTuple):
    """Metadata for one file in a delivery."""

    file_id: int
    snapshot_date: dt.date
    file_name: str
    header_text: str


@dataclass(frozen=True)
class Deliveries:
    """`files` holds `DeliveredFile` rows; `records` has `record_id`, `file_id`, `record_text`."""

    files: DataFrame
    records: DataFrame

    @cached_property
    def manifest(self) -> list[DeliveredFile]:
        """Metadata for all files, oldest first. Safe to collect, as each date has only a few."""
        entries = map(
            DeliveredFile._make, self.files.select(*DeliveredFile._fields).collect()
        )
        return sorted(entries, key=lambda file: (file.snapshot_date, file.file_name))

    def dates(self, having: Sequence[Feed] = ()) -> list[dt.date]:
        """Return the delivery dates that include every feed in `having`, in ascending order."""
        dates = {file.snapshot_date for file in self.manifest}
        for feed in having:
            dates &= {file.snapshot_date for file in self.files_of(feed)}
        return sorted(dates)

    def files_of(
        self, feed: Feed, dates: Sequence[dt.date] | None = None
    ) -> list[DeliveredFile]:
        """Return the files delivered for `feed` on `dates` (all dates by default)."""
        return [
            file
            for file in self.manifest
            if file.file_name == feed.file_name
            and (dates is None or file.snapshot_date in dates)
        ]

    def filled_records(self) -> DataFrame:
        """Return the non-empty records of all files."""
        return self.records.filter(col("record_text") != "")

    def records_of(self, files: Sequence[DeliveredFile]) -> DataFrame:
        """Return the non-empty records of `files`, using literal IDs for predicate pushdown."""
        records_df = self.filled_records().filter(
            col("file_id").isin([f.file_id for f in files])
        )
        # Most splits may contain only other files' records, so require more than one per core.
        return repartition_if_needed(records_df, min_splits_per_core=2)

    def headers(self) -> DataFrame:
        """Return `files` with `header_text` split into the array column `header`."""
        return self.files.withColumn("header", split("header_text", ",")).drop(
            "header_text"
        )

    def fields(self, feed: Feed, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Parse the records of `feed`, mapping fields to its columns by each file's own header.

        Values remain strings. `fits_header` flags whether the field count is valid for the feed.
        """
        header_names = transform("header", lambda name: lower(name))
        schema_names = lit([name.lower() for name in feed.schema.names])
        positions = transform(
            schema_names, lambda name: array_position(header_names, name)
        )
        layouts_df = self.headers().select(
            "file_id",
            "snapshot_date",
            positions.cast("array<int>").alias("places"),
            size("header").alias("width"),
        )
        split_df = compute_once(
            self.records_of(self.files_of(feed, dates)).join(layouts_df, "file_id"),
            "fields",
            split_record(col("record_text")),
        )
        projection_sql = "transform(places, place -> get(fields, place - 1))"
        parsed_values = expr(
            f"transform({projection_sql}, field -> {field_value_sql('field')})"
        )
        exprs = [
            f"bound[{i}] AS {quoted(name)}" for i, name in enumerate(feed.schema.names)
        ]
        width_check_sql = "size(fields) = width" if feed.exact_width else "true"
        return compute_once(split_df, "bound", parsed_values).selectExpr(
            "record_id",
            "snapshot_date",
            "record_text",
            f"{width_check_sql} AS fits_header",
            *exprs,
        )

    def rows(self, feed: Feed, dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Return the rows a bronze load of `feed` would produce per date, without landing files."""
        valid_df = self.fields(feed, dates).filter("fits_header")
        return filter_and_cast(valid_df, feed.schema, keep=["snapshot_date"])
