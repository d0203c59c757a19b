"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lower, lpad, struct

from stayledger.llm.frames import map_values, unique_column_name
from stayledger.llm.selection import first_per_group, split_by_bloom_filter
from stayledger.llm.texts import row_key, to_utf8_bytes
from stayledger.llm.vantage import find_hamming_edges
from stayledger.operators.components import connected_components, with_component
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_CHUNK_SHINGLES = 65_535


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash: the bits set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text shorter than a shingle is treated
    as a single shingle, and text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shifted = [islice(words, i, None) for i in range(min(shingle_words, len(words)))]
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while chunk := b"".join(islice(hashes, _CHUNK_SHINGLES)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "big", signed=True
    )


def _group_by_fingerprint(
    docs: DataFrame,
    key: Column,
    text_column: str,
    shingle_words: int,
    max_distance: int,
) -> DataFrame:
    """Return each row's `key`, `fingerprint`, canonical group key (`leader`) and `group_size`."""
    fingerprint_fn = partial(fingerprint, shingle_words=shingle_words)
    simhash = map_values("bigint", fingerprint_fn, to_utf8_bytes(text_column)).alias(
        "fingerprint"
    )
    fingerprinted = materialize(docs.select(key.alias("key"), simhash))

    # Exact duplicates share a fingerprint, so they collapse to a single point in the search.
    sort_key = struct(isnull("key.id").alias("unnamed"), "key")
    points = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("n")
        )
    )
    components = connected_components(
        find_hamming_edges(points, max_distance), "one", "other"
    )
    clustered = with_component(points, "fingerprint", components)
    groups = clustered.groupBy("component").agg(
        F.min("first")["key"].alias("leader"), F.sum("n").alias("group_size")
    )
    members = skew_join(
        clustered.select("fingerprint", "component"), groups, ["component"]
    )
    return skew_join(fingerprinted, members.drop("component"), ["fingerprint"])


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return only each row's id, hex `fingerprint`, `component_id` and `group_size`.

    Fingerprints within Hamming distance `max_distance` share an edge. Each group is a connected
    component, identified by its smallest id, which is null only if all its ids are null. Null and
    blank texts have fingerprint 0, which is matched like any other fingerprint.
    """
    key = struct(col(id_column).alias("id"))
    return _group_by_fingerprint(
        docs, key, text_column, shingle_words, max_distance
    ).select(
        col("key.id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each of `near_duplicate_groups`.

    Ties on id are broken by content hash.
    """
    key = row_key(id_column, text_column)
    grouped = _group_by_fingerprint(docs, key, text_column, shingle_words, max_distance)
    members = materialize(grouped.filter("group_size > 1").select("key", "leader"))
    candidates, unique_docs = split_by_bloom_filter(docs, key, members.select("key"))
    duplicate_key_col = unique_column_name(docs, "follower")
    duplicate_keys = members.filter("key != leader").select(
        col("key").alias(duplicate_key_col)
    )
    canonical_docs = candidates.join(
        duplicate_keys, key == col(duplicate_key_col), "left_anti"
    )
    return unique_docs.union(first_per_group(canonical_docs, key))
