"""Parse strings into numbers, dates and prices.

Spark's casts accept formats that are invalid in the feeds (`1e3`, ` 7 `, a bare year), so each
value is validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    replace,
    rtrim,
    trim,
    when,
)
from pyspark.sql.types import DataType, DateType, IntegralType, NumericType

PRICE_TYPE = "decimal(10,2)"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
STRICT_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LENIENT_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _cast_if_matches(text: Column, pattern: str, data_type: DataType | str) -> Column:
    return when(text.rlike(pattern), text.try_cast(data_type))


def _raise_if_unparsed(parsed: Column, text: Column, type_name: str) -> Column:
    error = raise_error(concat(lit(f"Unreadable {type_name}: "), text))
    return when(text.isNotNull(), coalesce(parsed, error))


def parse_field_sql(text: str, data_type: DataType) -> str:
    """Build SQL that casts the CSV field `text` to `data_type`, returning null if it is invalid.

    For wide tables, query planning is many times faster from one SQL string than from Columns.
    Integers are cast via decimal, which rounds `1.5` to 2 and keeps 19-digit ids exact.
    """
    if isinstance(data_type, NumericType):
        text = f"IF({text} RLIKE r'{DECIMAL_PATTERN}', {text}, NULL)"
    elif isinstance(data_type, DateType):
        text = f"IF({text} RLIKE r'{STRICT_DATE_PATTERN}', {text}, NULL)"
    if isinstance(data_type, IntegralType):
        text = f"try_cast({text} AS decimal(38,0))"
    return f"try_cast({text} AS {data_type.simpleString()})"


def parse_date(text: Column, strict: bool = False) -> Column:
    """Parse a year-month-day date, padded or not. Invalid input gives null, or raises if `strict`."""
    parsed_date = _cast_if_matches(text, LENIENT_DATE_PATTERN, "date")
    return _raise_if_unparsed(parsed_date, text, "date") if strict else parsed_date


def parse_money(text: Column, strict: bool = False) -> Column:
    """Parse a price like `$1,039.50` as a decimal. Invalid input gives null, or raises if `strict`."""
    amount = trim(replace(replace(text, lit("$")), lit(",")))
    price = _cast_if_matches(amount, DECIMAL_PATTERN, PRICE_TYPE)
    return _raise_if_unparsed(price, text, "price") if strict else price


def has_value(text: Column) -> Column:
    """Check whether `text` is neither null nor empty. Whitespace counts as a value."""
    return text.isNotNull() & (text != "")


def is_unreadable_date(text: Column) -> Column:
    """Check whether a date is non-null but cannot be parsed."""
    return text.isNotNull() & parse_date(text).isNull()


def is_unreadable_price(text: Column) -> Column:
    """Check whether a price is non-empty but cannot be parsed."""
    return has_value(text) & parse_money(text).isNull()


def parse_percent(text: Column) -> Column:
    """Parse a percentage like `93%` as an integer; null for `N/A` and any other format."""
    return when(text.rlike(r"^[0-9]{1,3}%\z"), rtrim(text, lit("%")).try_cast("int"))
