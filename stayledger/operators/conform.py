"""Cast the string fields of a CSV file to a target schema, matching columns by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from stayledger.functions.parsing import parse_field_sql
from stayledger.functions.quoting import literal, quoted
from stayledger.functions.records import NULL_TOKENS
from stayledger.operators.columns import compute_once


def nullify_tokens(df: DataFrame, tokens: Sequence[str] = NULL_TOKENS) -> DataFrame:
    """Replace `tokens` with null in every string column."""
    tokens_sql = ", ".join(map(literal, tokens)) or "NULL"

    def build_nullify_expr(column: str, dtype: str) -> str:
        if dtype != "string":
            return column
        return f"IF({column} IN ({tokens_sql}), NULL, {column}) AS {column}"

    return df.selectExpr(
        *(build_nullify_expr(quoted(name), dtype) for name, dtype in df.dtypes)
    )


def _resolve_source_columns(df: DataFrame, schema: StructType) -> dict[str, str]:
    """Map each `schema` field to SQL for its column in `df`, ignoring case, or null if missing."""
    columns_by_lower_name = {name.lower(): quoted(name) for name in df.columns}
    return {
        name: columns_by_lower_name.get(name.lower(), "string(NULL)")
        for name in schema.names
    }


def _non_string_schema(schema: StructType) -> StructType:
    return StructType([field for field in schema if field.dataType != StringType()])


def _build_cast_exprs(df: DataFrame, schema: StructType) -> list[str]:
    sources = _resolve_source_columns(df, schema)
    return [
        f"{parse_field_sql(sources[f.name], f.dataType)} AS {quoted(f.name)}"
        for f in schema
    ]


def conform_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the string columns of `df` to `schema`, matching by name.

    Column case and order are ignored. Missing columns and unparseable values become null.
    """
    return df.selectExpr(*_build_cast_exprs(df, schema))


def check_types(df: DataFrame, schema: StructType) -> DataFrame:
    """Add a `typed` struct of parsed non-string columns and `bad_column`, the first to fail, if any."""
    cast_schema = _non_string_schema(schema)
    failure_exprs = [
        f"IF({source} IS NOT NULL AND typed.{quoted(name)} IS NULL, {literal(name)}, NULL)"
        for name, source in _resolve_source_columns(df, cast_schema).items()
    ]
    first_failure = F.expr(f"coalesce({', '.join([*failure_exprs, 'string(NULL)'])})")
    typed_df = compute_once(
        df, "typed", F.expr(f"struct({', '.join(_build_cast_exprs(df, cast_schema))})")
    )
    return compute_once(typed_df, "bad_column", first_failure)


def filter_castable_rows(df: DataFrame, schema: StructType) -> DataFrame:
    """Keep rows whose values can all be cast to `schema`, leaving the values as strings."""
    return (
        check_types(df, schema).filter("bad_column IS NULL").drop("typed", "bad_column")
    )


def filter_and_cast(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply `filter_castable_rows` and `conform_by_name` in one parse, appending the `keep` columns."""
    exprs_by_name = _resolve_source_columns(df, schema) | {
        n: f"typed.{quoted(n)}" for n in _non_string_schema(schema).names
    }
    select_exprs = [f"{expr} AS {quoted(name)}" for name, expr in exprs_by_name.items()]
    return (
        check_types(df, schema)
        .filter("bad_column IS NULL")
        .selectExpr(*select_exprs, *keep)
    )
