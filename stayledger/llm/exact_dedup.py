"""Exact deduplication by fingerprint exchange (Sanders, Schlag and Mueller, 2013).

Each partition sorts short hashes of its texts and sends them, Golomb-coded, to the tasks that own
them. The owner replies to each message with one bit per hash, set if another message also contains
it. Only the flagged rows are duplicate candidates, so only their texts are shuffled and compared.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    equal_null,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from stayledger.llm import golomb
from stayledger.llm.selection import first_per_group, split_by_bloom_filter
from stayledger.llm.texts import null_to_empty
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

FALSE_POSITIVE_RATE = 0.001

_HASHES_PER_SENDER = 1_000_000
_HASHES_PER_BUCKET = 2_000_000


def _build_hash_messages(rows: pa.Table, owners: int) -> pa.RecordBatch:
    """Build one message per `owner`, with its distinct hashes in `code` and each hash's row `ids`."""
    hashes, owner_ids = np.divmod(rows["hash"].to_numpy(), owners)
    order = np.lexsort([hashes, owner_ids])
    run_offsets = np.flatnonzero(
        np.diff(rows["hash"].to_numpy()[order], prepend=-1, append=-1)
    )
    hashes, owner_ids = (
        hashes[order[run_offsets[:-1]]],
        owner_ids[order[run_offsets[:-1]]],
    )
    owner_offsets = np.flatnonzero(np.diff(owner_ids, prepend=-1, append=-1))
    encoded_hashes = [
        golomb.encode(values) for values in np.split(hashes, owner_offsets[1:-1])
    ]
    ids = pa.ListArray.from_arrays(run_offsets, rows["id"].take(order).combine_chunks())
    return pa.record_batch(
        {
            "owner": owner_ids[owner_offsets[:-1]],
            "code": encoded_hashes,
            "ids": pa.ListArray.from_arrays(owner_offsets, ids),
        }
    )


def _emit_hash_messages(
    owners: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _HASHES_PER_SENDER:
            yield _build_hash_messages(pa.Table.from_batches(buffer), owners)
            buffer = []
    if buffer:
        yield _build_hash_messages(pa.Table.from_batches(buffer), owners)


def _find_shared_hashes(inbox: pa.Table) -> pa.Table:
    """Return a `bitmap` per `message` flagging the hashes that also occur in another message."""
    hashes = [golomb.decode(encoded) for encoded in inbox["code"].to_pylist()]
    _, inverse, counts = np.unique(
        np.concatenate(hashes), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(counts[inverse] > 1, np.cumsum(list(map(len, hashes)))[:-1])
    bitmaps = [
        np.packbits(mask, bitorder="little").view(np.int8) for mask in shared_masks
    ]
    return pa.table({"message": inbox["message"], "bitmap": bitmaps})


def find_duplicate_candidate_ids(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the `id` of every duplicated row, plus about `false_positive_rate` of the unique rows.

    Partitions deduplicate their hashes before sending, so a heavily duplicated text causes no skew.
    """
    row_count = max(docs.count(), 1)
    owners = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        row_count // _HASHES_PER_BUCKET,
    )
    hash_range = min(math.ceil(row_count / false_positive_rate), 2**62)
    hashed_df = docs.select(
        col(id_column).alias("id"),
        pmod(xxhash64(null_to_empty(text_column)), lit(hash_range)).alias("hash"),
    )
    ids_type = ArrayType(ArrayType(hashed_df.schema["id"].dataType))
    message_schema = StructType.fromDDL("owner bigint, code binary").add(
        "ids", ids_type
    )
    encoded_df = hashed_df.mapInArrow(
        partial(_emit_hash_messages, owners), message_schema
    )
    # Materialize the messages, since a bitmap is only valid for the exact message it was built from.
    messages_df = materialize(
        encoded_df.withColumn("message", monotonically_increasing_id())
    )

    messages_by_owner = messages_df.drop("ids").groupBy("owner")
    bitmaps_df = messages_by_owner.applyInArrow(
        _find_shared_hashes, "message bigint, bitmap array<tinyint>"
    )
    candidate_ids_expr = (
        "filter(ids, (run, n) -> size(run) > 1 OR getbit(bitmap[n DIV 8], n % 8) = 1)"
    )
    joined_df = messages_df.select("message", "ids").join(bitmaps_df, "message")
    return materialize(
        joined_df.selectExpr(f"explode(flatten({candidate_ids_expr})) AS id")
    )


def exact_duplicate_groups(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and text, its group's `keep_id` and `group_size`, and a `kept` flag.

    Texts are compared byte for byte, with null treated as empty. `keep_id` is the group's largest
    id, and every row with that id is kept; it is null only if all ids in the group are null. No
    other columns are returned. A higher `false_positive_rate` gives shorter hashes but more texts
    to compare, and does not affect the result.
    """
    texts_df = docs.select(
        col(id_column).alias("id"), null_to_empty(text_column).alias("text")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        texts_df,
        col("id"),
        find_duplicate_candidate_ids(texts_df, false_positive_rate, "id"),
    )
    candidates_df = materialize(candidates_df)
    groups_df = candidates_df.groupBy("text").agg(
        F.max("id").alias("keep_id"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns({"keep_id": col("id"), "group_size": lit(1)})
    return singletons_df.unionByName(
        skew_join(candidates_df, groups_df, ["text"])
    ).select(
        col("id").alias(id_column),
        col("text").alias(text_column),
        "keep_id",
        "group_size",
        equal_null("id", "keep_id").alias("kept"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the row with the largest id in each of the `exact_duplicate_groups`.

    Ties on id are broken by a hash of the row contents.
    """
    candidate_ids = find_duplicate_candidate_ids(
        docs, false_positive_rate, id_column, text_column
    )
    candidates_df, unique_df = split_by_bloom_filter(
        docs, col(id_column), candidate_ids
    )
    return unique_df.union(
        first_per_group(candidates_df, null_to_empty(text_column), desc(id_column))
    )
