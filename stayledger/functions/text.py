"""Clean, filter and tokenize review text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    trim,
    when,
)

# Placeholder the site shows when a guest did not write a review.
PLACEHOLDER_PHRASE = "no review"

NULL_TEXT = "null_text"
PLACEHOLDER = "placeholder"
NO_ALPHANUMERIC = "no_alphanumeric"
KEPT = "kept"

WHITESPACE = " \t\n\x0b\x0c\r"
MIN_SCORABLE_CHARS = 3


def _replace_where(
    condition: Column, text: Column, pattern: str, replacement: str
) -> Column:
    # Most texts need no change, and a byte-level check is much cheaper than a regex pass.
    return when(condition, regexp_replace(text, pattern, replacement)).otherwise(text)


def strip_tags(text: Column) -> Column:
    """Replace each markup tag with a space, so adjacent words are not merged."""
    return _replace_where(text.contains("<"), text, "<[^>]+>", " ")


def strip_non_ascii(text: Column) -> Column:
    """Remove all non-ASCII characters, including emoji and accented letters."""
    return _replace_where(octet_length(text) > length(text), text, r"[^\x00-\x7F]+", "")


def collapse_spaces(text: Column) -> Column:
    """Collapse consecutive spaces and trim both ends. Tabs and line breaks are preserved."""
    return trim(_replace_where(text.contains("  "), text, " {2,}", " "))


CLEANING_STEPS = (strip_tags, strip_non_ascii, collapse_spaces)


def clean_text(text: Column) -> Column:
    """Remove markup, non-ASCII characters and extra spaces from a comment."""
    for step in CLEANING_STEPS:
        text = step(text)
    return text


def is_placeholder(text: Column, phrase: str = PLACEHOLDER_PHRASE) -> Column:
    """Check whether `text` contains `phrase`, ignoring case."""
    return lower(text).contains(phrase.lower())


def has_alphanumeric(text: Column) -> Column:
    """Check whether `text` contains an ASCII letter or digit."""
    return text.rlike("[A-Za-z0-9]")


def is_single_line(text: Column) -> Column:
    """Check whether `text` contains no line feed."""
    return ~text.contains("\n")


def text_filter_reason(cleaned: Column) -> Column:
    """Return the reason a cleaned comment is filtered out, or `kept` if it passes."""
    return (
        when(cleaned.isNull(), NULL_TEXT)
        .when(is_placeholder(cleaned), PLACEHOLDER)
        .when(~has_alphanumeric(cleaned), NO_ALPHANUMERIC)
        .otherwise(KEPT)
    )


def passes_text_precheck(comment: Column) -> Column:
    """Check whether a raw `comment` is guaranteed to be `kept`, without cleaning it. Most pass.

    This is safe because cleaning preserves a leading letter or digit, and can only form a word of
    the placeholder by removing non-ASCII characters between its letters.
    """
    keyword_pattern = r"\P{ASCII}*".join(PLACEHOLDER_PHRASE.split()[-1])
    return has_alphanumeric(comment.substr(1, 1)) & ~comment.rlike(
        f"(?i){keyword_pattern}"
    )


def is_scorable(text: Column, min_chars: int = MIN_SCORABLE_CHARS) -> Column:
    """Check whether `text`, trimmed of whitespace, is long enough to score. False for null."""
    suffix_pattern = rf".{{{min_chars - 2},}}?\S" if min_chars > 1 else ""
    return text.isNotNull() & text.rlike(rf"(?s)\S{suffix_pattern}")


def _strip_apostrophes(text: Column) -> Column:
    return _replace_where(text.contains("'"), text, "'", "")


def _extract_letter_sequences(text: Column, char_class: str = "A-Za-z") -> Column:
    return regexp_extract_all(text, lit(f"[{char_class}]+"), 0)


def extract_cased_words(text: Column) -> Column:
    """Extract sequences of ASCII letters from `text`, preserving case. `didn't` becomes `didnt`."""
    return _extract_letter_sequences(_strip_apostrophes(text))


def words(cleaned: Column) -> Column:
    """Tokenize cleaned text into lowercase words."""
    return _extract_letter_sequences(lower(_strip_apostrophes(cleaned)), "a-z")
