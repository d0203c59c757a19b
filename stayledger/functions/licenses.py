"""Normalization, classification and city registry status of host-reported licences."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    regexp_replace,
    trim,
    upper,
    when,
)

# Values of `license_type`. Dashboard filters depend on these.
REGISTERED = "Registered STR"
EXEMPT = "Exempt"
APPROVED = "Gov Approved"
MISSING = "Unlicensed/Missing"
NON_STANDARD = "Other/Non-Standard"

# Values of `license_status`.
ACTIVE = "Active"
INACTIVE = "Inactive"

# Matched against the lowercased, untrimmed licence text. The first match determines the type.
LICENSE_PATTERNS = {
    REGISTERED: r"^str-",
    EXEMPT: r"^exempt\z",
    APPROVED: r"government|approved",
    MISSING: r"^ *\z",
}


def normalize_key(text: Column) -> Column:
    """Trim and uppercase a licence number for use as a join key."""
    return upper(trim(text))


def normalize_license_number(text: Column) -> Column:
    """Keep only the ASCII letters and digits of a licence number, so matching ignores punctuation."""
    return regexp_replace(text, "[^A-Za-z0-9]+", "")


def classify_license(text: Column) -> Column:
    """Classify a host's licence text by type, without verifying that the licence is valid."""
    normalized = lower(coalesce(text, lit("")))
    matches = [
        when(normalized.rlike(pattern), license_type)
        for license_type, pattern in LICENSE_PATTERNS.items()
    ]
    return coalesce(*matches, lit(NON_STANDARD))


def license_status(registry_match: Column) -> Column:
    """Return `Active` if the left join to the registry matched, otherwise `Inactive`."""
    return when(registry_match.isNull(), INACTIVE).otherwise(ACTIVE)


def is_active() -> Column:
    """Check whether a row's `license_status` is active."""
    return col("license_status") == ACTIVE
