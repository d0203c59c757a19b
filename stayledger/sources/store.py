"""Parquet tables stored under a root directory and named `<layer>/<table>`.

A plain overwrite clears the directory before writing, so a failed job would leave readers with no
data and a merge could not read the table it replaces. Each table therefore uses blue/green
directories: a replacement overwrites the inactive one, then publishes it by creating an empty
version marker file. Only one writer per table is supported at a time.
"""

import datetime as dt
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stayledger.functions.quoting import literal, quoted
from stayledger.sources import files
from stayledger.sources.scratch import create_scratch_folder

_BLUE_GREEN_SLOTS = ("green", "blue")


class MissingTableError(LookupError):
    """The table has never been published."""


class SchemaMismatchError(ValueError):
    """The schema of the rows to append does not match the stored table."""


@dataclass(frozen=True)
class Store:
    """A Spark session and the root directory of its tables.

    Each table in `views` is exposed in the session catalog as a view with the given name, such as
    `gold.listings_gold`. With a metastore, this gives BI tools a stable name for the latest data.
    """

    spark: SparkSession
    root: str
    views: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def folder(self, table: str) -> str:
        """Return the base directory of `table`."""
        return f"{self.root}/{table}"

    def version(self, table: str) -> int:
        """Return the latest published version of `table` (1-based), or 0 if there is none."""

        def is_unpublished(version: int) -> bool:
            return not files.exists(self.spark, self._marker(table, version))

        # Versions are contiguous, so exponential search avoids listing a stream's many markers.
        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )

    def publish(self, table: str, version: int) -> None:
        """Make a fully written version visible to readers."""
        files.create_marker(self.spark, self._marker(table, version))

    def has(self, table: str) -> bool:
        """Return whether `table` has been published."""
        return self.version(table) > 0

    def location(self, table: str, version: int | None = None) -> str:
        """Return the Parquet directory for a version of `table` (default: latest published)."""
        version = version or self.version(table)
        if not version:
            raise MissingTableError(f"There is no table {table} in {self.root}")
        return f"{self.folder(table)}/{_BLUE_GREEN_SLOTS[version % len(_BLUE_GREEN_SLOTS)]}"

    def _marker(self, table: str, version: int) -> str:
        return f"{self.folder(table)}/_published/{version}"


def read_table(
    store: Store, table: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the published version of `table`, limited to the columns in `schema` if given."""
    reader = store.spark.read.schema(schema) if schema else store.spark.read
    return reader.parquet(store.location(table))


def read_or_empty(store: Store, table: str, schema: StructType) -> DataFrame:
    """Read `table` with `schema`, or return an empty DataFrame if it has never been published.

    An unreadable published table raises an error, so corruption is never mistaken for a first run.
    """
    if version := store.version(table):
        return store.spark.read.schema(schema).parquet(store.location(table, version))
    null_row_df = store.spark.range(1).select(lit(None).cast(schema).alias("row"))
    return null_row_df.select("row.*").limit(0)


def publish_catalog_view(store: Store, table: str, view: str) -> None:
    """Create or replace the catalog `view` (`schema.name`) over the published `table` version."""
    schema, name = view.split(".")
    # A schema needs a location even if it only contains views and stores no files.
    schema_location = literal(store.folder(f"catalog/schemas/{schema}"))
    store.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(schema)} LOCATION {schema_location}"
    )
    select_sql = f"SELECT * FROM parquet.{quoted(store.location(table))}"
    store.spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(schema)}.{quoted(name)} AS {select_sql}"
    )


def _update_view(store: Store, table: str) -> None:
    if table in store.views:
        publish_catalog_view(store, table, store.views[table])


def replace_table(df: DataFrame, store: Store, table: str) -> DataFrame:
    """Atomically overwrite `table` with `df` and return the stored rows.

    Creates the layer and table if they do not exist. `df` may read from the table it replaces.
    """
    version = store.version(table) + 1
    location = store.location(table, version)
    df.write.mode("overwrite").parquet(location)
    store.publish(table, version)
    _update_view(store, table)
    return store.spark.read.schema(df.schema).parquet(location)


def append_table(df: DataFrame, store: Store, table: str) -> DataFrame:
    """Append `df` to `table`, creating it if needed, and return the full table."""
    version = store.version(table)
    if not version:
        return replace_table(df, store, table)
    location = store.location(table, version)
    existing_df = store.spark.read.parquet(location)
    if df.dtypes != existing_df.dtypes:
        raise SchemaMismatchError(
            f"{table} has the columns {existing_df.dtypes}, not {df.dtypes}"
        )
    df.write.mode("append").parquet(location)
    _update_view(store, table)
    return store.spark.read.schema(existing_df.schema).parquet(location)


def replace_date(df: DataFrame, store: Store, table: str, date: dt.date) -> DataFrame:
    """Atomically overwrite one partition of a date-partitioned table using `replace_table`."""
    return replace_table(df, store, f"{table}/dates/{date}")


def read_date_partitions(
    store: Store, table: str, schema: StructType | str
) -> DataFrame:
    """Read all date partitions published by `replace_date`. The result may be empty."""
    partition_names = files.list_names(store.spark, store.folder(f"{table}/dates"))
    published = filter(store.has, (f"{table}/dates/{name}" for name in partition_names))
    return store.spark.read.schema(schema).parquet(*map(store.location, published))


def view_name(table: str) -> str:
    """Return the SQL view name for `table`, e.g. `gold_listings` for `gold/listings`."""
    return table.replace("/", "_")


def register_views(store: Store, tables: Sequence[str]) -> None:
    """Register each existing table in `tables` as a temporary view named by `view_name`."""
    for table in filter(store.has, tables):
        read_table(store, table).createOrReplaceTempView(view_name(table))
