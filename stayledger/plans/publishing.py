"""Publish persistent SQL names for the refreshed tables without a metastore.

The name mapping is itself a table in the store, so later sessions only need the root path.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from stayledger.functions.quoting import quoted
from stayledger.plans import tables
from stayledger.session import create_small_df
from stayledger.sources.store import (
    Store,
    publish_catalog_view,
    read_table,
    replace_table,
)

_CATALOG_SCHEMA = "name string, stored_as string"


def publish_table_names(store: Store) -> None:
    """Write the public name mapping once all underlying tables exist. It is never updated."""
    if not store.has(tables.CATALOG_NAMES) and all(map(store.has, tables.PUBLIC_NAMES)):
        entries = [(name, table) for table, name in tables.PUBLIC_NAMES.items()]
        replace_table(
            create_small_df(store.spark, entries, _CATALOG_SCHEMA).coalesce(1),
            store,
            tables.CATALOG_NAMES,
        )


def register_published_tables(
    spark: SparkSession, root: str, prefix: str = ""
) -> list[str]:
    """Make the tables published in `root` queryable, as in `gold.listings_gold`, and list them.

    `prefix` goes before each layer's name, to keep several stores apart. The names show the tables
    as last completed; connect again to follow later refreshes.
    """
    store = Store(spark, root)
    entries = (
        read_table(store, tables.CATALOG_NAMES, _CATALOG_SCHEMA).collect()
        if store.has(tables.CATALOG_NAMES)
        else []
    )
    for name, table in entries:
        publish_catalog_view(store, table, prefix + name)
    return [name for name, _ in entries]


def get_published_table_totals(
    spark: SparkSession, root: str, prefix: str = ""
) -> list[tuple]:
    """Return each table's layer, name, row count and ID sum, read from `root` in a new session."""
    session = spark.newSession()
    id_columns = {
        name: tables.ID_COLUMNS[table] for table, name in tables.PUBLIC_NAMES.items()
    }

    def compute_totals(name: str) -> DataFrame:
        layer, table = name.split(".")
        id_sum = zeroifnull(F.sum(col(id_columns[name]).cast("decimal(38,0)")))
        df = session.table(f"{quoted(prefix + layer)}.{table}")
        return df.agg(lit(layer), lit(table), count("*"), id_sum)

    names = register_published_tables(session, root, prefix)
    return (
        reduce(DataFrame.union, map(compute_totals, names)).collect() if names else []
    )
