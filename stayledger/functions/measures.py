"""Revenue and statistical measures shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, sqrt, try_divide, when

MONEY_TYPE = "decimal(38,2)"
NIGHTS_PER_YEAR = 365


def estimate_annual_revenue(available_nights: Column, price: Column) -> Column:
    """Estimate annual revenue assuming every unavailable night is booked. Not clamped at zero."""
    return ((NIGHTS_PER_YEAR - available_nights.cast("decimal(20,0)")) * price).cast(
        MONEY_TYPE
    )


def sum_money(amount: Column | str) -> Column:
    """Compute the exact sum of a group's non-null amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TYPE)


def total_revenue() -> Column:
    """Sum the estimated revenue of a group of listings as `est_revenue`."""
    return sum_money("my_est_annual_revenue").alias("est_revenue")


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid decimal rounding. Return null on division by zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(amount: Column | str) -> Column:
    """Compute the unrounded mean of a decimal column over a group."""
    return safe_divide(F.sum(amount), count(amount))


def finite_or_null(value: Column) -> Column:
    """Return `value`, or null if it is infinite or NaN."""
    return when(F.abs(value) < float("inf"), value)


def wilson_lower_bound(successes: Column, trials: Column, z: float = 1.96) -> Column:
    """Compute the lower bound of the Wilson score interval for a proportion (Wilson, 1927)."""
    n = trials.cast("double")
    p = successes / n
    margin = z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)
