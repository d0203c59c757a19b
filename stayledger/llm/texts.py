"""Text normalization, tokenization and row key helpers shared by the operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    lit,
    split,
    struct,
    translate,
    xxhash64,
)

# A word is a sequence of characters other than ASCII control characters, spaces and punctuation.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_ASCII = bytes(range(0x80))
_CASE_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()


def null_to_empty(text: Column | str) -> Column:
    """Replace null `text` with an empty string."""
    return coalesce(text, lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast `text` to UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def extract_words(text: Column | str) -> Column:
    """Tokenize `text` into an array of words, lowercasing A-Z."""
    normalized = translate(
        null_to_empty(text),
        _ASCII.decode(),
        _ASCII.translate(_CASE_FOLD_TABLE).decode(),
    )
    # Splitting on one literal character bypasses Java's regex engine, where WORD_PATTERN is slow.
    return array_remove(split(normalized, " "), "")


def split_words(text: bytes) -> list[bytes]:
    """Tokenize UTF-8 bytes inside a task, using the same rules as `extract_words`."""
    return text.translate(_CASE_FOLD_TABLE).split()


def row_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    content_hash = xxhash64(null_to_empty(text_column))
    return struct(col(id_column).alias("id"), content_hash.alias("content"))
