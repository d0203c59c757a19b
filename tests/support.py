"""Test helpers for building small tables and comparing results with DuckDB."""

import datetime as dt
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stayledger.queries.dataset import INPUT_TABLES
from stayledger.queries.sql import load_statement

parse_iso_date = dt.date.fromisoformat


def listing(listing_id: int | None, **fields) -> dict:
    """Build a bronze listing record with valid defaults, overridden by `fields`."""
    defaults = {
        "price": "$100.00",
        "last_scraped": "2025-01-01",
        "snapshot_date": parse_iso_date("2025-01-02"),
    }
    return {"id": listing_id} | defaults | fields


def review(
    review_id: int | None, comments: str | None = "It was great", **fields
) -> dict:
    """Build a bronze review record with valid defaults, overridden by `fields`."""
    defaults = {
        "listing_id": 1,
        "date": "2025-01-01",
        "snapshot_date": parse_iso_date("2025-01-02"),
    }
    return {"id": review_id, "comments": comments} | defaults | fields


def _to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(records, to_arrow_schema(INPUT_TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame from `records` with an input table's schema; omitted fields are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), INPUT_TABLES[table_name]
    )


def write_parquet(path: Path, table_name: str, records: list[dict]) -> None:
    """Write `records` to a single Parquet file with an input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `df` as tuples in a deterministic order, selecting only `columns` if given."""
    return sorted(
        _to_tuples((df.select(*columns) if columns else df).toArrow()), key=_sort_key
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that `df` has exactly the `expected` rows, in any order and within float tolerance."""
    actual = rows(df)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def run_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named SQL query in DuckDB against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_name in INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(load_statement(query_name)).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that `df` has the same columns, types and rows as the named SQL query's result."""
    expected = run_sql(data_dir, query_name)
    assert df.columns == expected.column_names, (df.columns, expected.column_names)
    actual_types = to_arrow_schema(df.schema).types
    assert actual_types == expected.schema.types, (actual_types, expected.schema.types)
    assert_rows(df, _to_tuples(expected))


def get_final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
