"""Detect passages from benchmark questions and answers in a corpus.

All word n-grams of the normalised benchmark are indexed in an Aho-Corasick automaton, which scans
each normalised document once. Documents are never shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, length, lit, pmod, xxhash64

from stayledger.llm.frames import sliced_udf, flatten_struct, unique_column_name
from stayledger.llm.selection import split_by_bloom_filter
from stayledger.llm.texts import WORD_PATTERN, split_words, to_utf8_bytes
from stayledger.sources.scratch import materialize

WINDOW_WORDS = 10
# An automaton uses roughly 500 times the memory of its source text.
AUTOMATON_TEXT_BYTES = 1 << 20

_OVERLAP_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<{id_type}>,
    passages: array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>>"""


def _join_with_padding(words: list[bytes]) -> str:
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _build_automaton(
    items: Iterable[tuple], window_words: int
) -> ahocorasick.Automaton:
    """Build an automaton that maps each n-gram to its id, word count and source item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text)
        size = min(window_words, len(words))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram[_join_with_padding(words[start : start + size])].add(
                item_id
            )
    automaton = ahocorasick.Automaton()
    for ngram_id, (ngram, item_ids) in enumerate(item_ids_by_ngram.items()):
        automaton.add_word(ngram, (ngram_id, ngram.count(" ") - 1, item_ids))
    automaton.make_automaton()
    return automaton


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_overlap(
    automaton: ahocorasick.Automaton, text: bytes, previous: dict | None
) -> tuple:
    """Find the automaton's matches in `text` and merge them with the `previous` scan result."""
    words = split_words(text)
    padded_text, ranges, item_ids_by_ngram = _join_with_padding(words), [], {}
    if previous:
        ranges = [
            (passage["first_word"], passage["end_word"])
            for passage in previous["passages"]
        ]
        item_ids_by_ngram = {None: previous["item_ids"]}
    offset = words_before = 0
    for end, (ngram_id, size, item_ids) in (
        automaton.iter(padded_text) if len(automaton) else ()
    ):
        words_before += padded_text.count(" ", offset, end)
        offset, item_ids_by_ngram[ngram_id] = end, item_ids
        ranges.append((words_before - size, words_before))
    if not ranges:
        return len(words), 0, [], []
    spans = [
        word.span() for word in re.finditer(WORD_PATTERN, text.decode(errors="replace"))
    ]
    passages = [
        (start, end, spans[start][0], spans[end - 1][1])
        for start, end in _merge_ranges(ranges)
    ]
    item_ids = sorted(set().union(*item_ids_by_ngram.values()) - {None})
    return (
        len(words),
        sum(end - start for start, end, _, _ in passages),
        item_ids,
        passages,
    )


def _build_scanner_udf(
    items: DataFrame, window_words: int, ddl: str
) -> Callable[..., Column]:
    rows = [(item_id, bytes(text)) for item_id, text in items.collect()]
    broadcast_items = items.sparkSession.sparkContext.broadcast(rows)

    def create_scanner() -> Callable:
        automaton = _build_automaton(broadcast_items.value, window_words)

        def scan(texts: pa.Array, previous_results: pa.Array) -> list[tuple]:
            pairs = zip(texts.to_pylist(), previous_results.to_pylist())
            return [
                _find_overlap(automaton, text, previous) for text, previous in pairs
            ]

        return scan

    return sliced_udf(ddl, create_scanner)


def extract_benchmark_items(
    benchmark: DataFrame,
    id_column: str = "item_id",
    text_columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Explode each item's text columns, such as question and answer, into (`item_id`, `text`) rows."""
    texts = explode(array(*text_columns)).alias("text")
    return benchmark.select(col(id_column).alias("item_id"), texts)


def _partition_items(items: DataFrame, automaton_bytes: int) -> list[DataFrame]:
    """Hash-partition the distinct items into one or more parts of about `automaton_bytes` of text."""
    items = (
        items.select("item_id", to_utf8_bytes("text").alias("text"))
        .filter("length(text) > 0")
        .distinct()
    )
    num_partitions = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / automaton_bytes
    )
    partition_id = pmod(xxhash64("item_id", "text"), lit(num_partitions))
    return [items.filter(partition_id == i) for i in range(num_partitions)]


def _with_overlap(
    docs: DataFrame,
    items: DataFrame,
    window_words: int,
    automaton_bytes: int,
    text_column: str,
) -> tuple[DataFrame, str]:
    """Add an overlap struct column to `docs` and return the DataFrame and the column's name."""
    ddl = _OVERLAP_SCHEMA.format(
        id_type=items.schema["item_id"].dataType.simpleString()
    )
    *earlier_scanners, last_scanner = (
        _build_scanner_udf(part, window_words, ddl)
        for part in _partition_items(items, automaton_bytes)
    )
    text = to_utf8_bytes(text_column)
    overlap_column = unique_column_name(docs, "overlap")
    scanned_df = docs.withColumn(overlap_column, lit(None).cast(ddl))
    if earlier_scanners:
        scanned_df = _scan_sequentially(
            scanned_df, earlier_scanners, text, overlap_column
        )
    return (
        scanned_df.withColumn(overlap_column, last_scanner(text, overlap_column)),
        overlap_column,
    )


def _scan_sequentially(
    docs: DataFrame, scanners: list[Callable], text: Column, overlap_column: str
) -> DataFrame:
    """Accumulate the results of all `scanners` in `overlap_column`, using one automaton per task.

    Each scanner first records which texts it matches, so only those rows are materialized between
    passes.
    """
    text_hash = xxhash64(text)
    matched_hashes = [
        materialize(
            docs.filter(scan(text, overlap_column)["n_hit"] > 0).select(text_hash)
        )
        for scan in scanners
    ]
    candidates_df, clean_df = split_by_bloom_filter(
        docs, text_hash, reduce(DataFrame.union, matched_hashes)
    )
    for scan in scanners:
        candidates_df = materialize(
            candidates_df.withColumn(overlap_column, scan(text, overlap_column))
        )
    return clean_df.union(candidates_df)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted `item_ids` that match, and the matching `passages`.

    `items` must have `item_id` and `text` columns. An n-gram is `window_words` consecutive words of
    an item, or the whole item if it is shorter. `n_hit` counts the words covered by any n-gram
    match. Matching ignores ASCII case and punctuation. A passage is a run of matched words, given
    as word indices and as code point offsets in the original text, both end-exclusive. Null texts
    have no words. Items with a null id still match but are omitted from `item_ids`.

    The total size of the items is checked before they are broadcast. If it exceeds
    `automaton_bytes`, they are split across several automata that scan the corpus sequentially and
    give the same result. Only candidate rows are materialized between passes, not the whole corpus.
    """
    return flatten_struct(
        *_with_overlap(docs, items, window_words, automaton_bytes, text_column)
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_TEXT_BYTES,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows where `find_contamination` finds no match, including null and empty texts."""
    scanned_df, overlap_column = _with_overlap(
        docs, items, window_words, automaton_bytes, text_column
    )
    return scanned_df.filter(col(overlap_column)["n_hit"] == 0).drop(overlap_column)
