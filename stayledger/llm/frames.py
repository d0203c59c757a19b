"""Helpers for running Arrow UDFs on a DataFrame and adding their results as columns."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from stayledger.functions.quoting import quoted

SLICE_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment `lengths` to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _iter_slices(
    columns: Sequence[pa.Array], max_bytes: int
) -> Iterator[Sequence[pa.Array]]:
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > max_bytes:
        yield from _iter_slices([column[:midpoint] for column in columns], max_bytes)
        yield from _iter_slices([column[midpoint:] for column in columns], max_bytes)
    else:
        yield columns


def sliced_udf(
    ddl: str, func_factory: Callable[[], Callable], slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF of type `ddl` whose working memory is independent of Spark's batch size.

    `func_factory` is called once per task. The function it creates receives one Arrow array per
    column, totalling at most `slice_bytes` unless a single row is larger, and returns an array or
    a list.
    """
    spark_type = DataType.fromDDL(ddl)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        func = None
        for batch in batches:
            func = func or func_factory()
            for columns in _iter_slices(
                batch if isinstance(batch, tuple) else [batch], slice_bytes
            ):
                result = func(*columns)
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
        # Python workers are reused across tasks and would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, spark_type)


def map_values(ddl: str, func: Callable, column: Column) -> Column:
    """Apply `func` to each value of `column`, returning a column of type `ddl`."""
    return sliced_udf(ddl, lambda: lambda values: list(map(func, values.to_pylist())))(
        column
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on `name` that does not collide with any in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def flatten_struct(df: DataFrame, struct_column: str) -> DataFrame:
    """Replace `struct_column` with its fields, overwriting existing columns of the same name."""
    replaced_names = {
        name.lower()
        for name in (struct_column, *df.schema[struct_column].dataType.names)
    }
    retained_columns = [
        quoted(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*retained_columns, f"{struct_column}.*")


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as columns, computing it once."""
    temp_column = unique_column_name(df, "result")
    return flatten_struct(df.withColumn(temp_column, struct), temp_column)
