"""Parse raw CSV records and build the paths of dated landing files."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    convert_timezone,
    lit,
    localtimestamp,
    regexp_extract_all,
    to_date,
)

# Field values that are treated as null.
NULL_TOKENS = ("", "NULL")

# A quoted or unquoted field, then a comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD_PATTERN = r'((?:"[^"]*+")++|[^,]*+),'


def split_record(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Unlike `from_csv`, this exposes the field count."""
    return regexp_extract_all(concat(record, lit(",")), lit(_FIELD_PATTERN), 1)


def field_value_sql(field: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Build SQL that unquotes a field from `split_record` and maps `null_tokens` to null."""
    null_literals = (
        ", ".join(f"""'{token}', '"{token}"'""" for token in null_tokens) or "''"
    )
    return f"""
        CASE WHEN {field} IN ({null_literals}) THEN NULL
             WHEN startswith({field}, '"')
             THEN replace(substring({field}, 2, length({field}) - 2), '""', '"')
             ELSE {field} END"""


def snapshot_key(file_name: Column, date: Column | None = None) -> Column:
    """Build a file's path relative to the landing root. The date defaults to today in UTC."""
    if date is None:
        date = to_date(convert_timezone(None, lit("UTC"), localtimestamp()))
    return concat(date.cast("string"), lit("/"), file_name)
