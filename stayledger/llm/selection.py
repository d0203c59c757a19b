"""Row selection helpers that minimize how much document text is shuffled."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    explode,
    floor,
    getbit,
    isnull,
    lit,
    pmod,
    substring,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from stayledger.functions.quoting import quoted
from stayledger.llm.frames import unique_column_name
from stayledger.operators.ranking import top_n_per_group

MAX_BLOOM_FILTER_BYTES = 64 << 20

_BYTES_PER_KEY = 2
_HASHES_PER_KEY = 4
# Size of the bitmap returned by Spark's `bitmap_construct_agg`.
_BLOCK_BITS = 32_768


def row_hash(df: DataFrame) -> Column:
    """Hash all atomic-typed columns, for use as a deterministic tiebreaker."""
    columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return xxhash64(*columns, *map(isnull, columns))


def _bloom_bit_positions(key: Column) -> list[Column]:
    return [
        pmod(xxhash64(key, lit(i)), lit(_BLOCK_BITS)) for i in range(_HASHES_PER_KEY)
    ]


def _is_bit_set(bitmap_col: str, bit: Column) -> Column:
    byte = conv(F.hex(substring(bitmap_col, floor(bit / 8) + 1, 1)), 16, 10).cast("int")
    return getbit(byte, bit % 8) == 1


def split_by_bloom_filter(
    docs: DataFrame,
    key: Column,
    keys_df: DataFrame,
    max_bytes: int = MAX_BLOOM_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into rows whose `key` may be in the single-column `keys_df`, and the rest.

    Joining against a large key set would shuffle all the text, so this broadcasts a blocked Bloom
    filter of at most about `max_bytes` instead. The first DataFrame has every matching row
    (null-safe) plus false positives, at a rate below 1% for up to `max_bytes / 2` keys.
    """
    filter_bytes = min(max(keys_df.count(), 1) * _BYTES_PER_KEY, max_bytes)
    num_blocks = lit(math.ceil(8 * filter_bytes / _BLOCK_BITS))
    block_col = unique_column_name(docs, "block")
    bitmap_col = unique_column_name(docs, "bitmap")

    def get_block_index(value: Column) -> Column:
        return pmod(xxhash64(value), num_blocks)

    bit = explode(array(*_bloom_bit_positions(keys_df[0]))).alias("bit")
    key_bits = keys_df.select(get_block_index(keys_df[0]).alias(block_col), bit)
    bitmaps = broadcast(
        key_bits.groupBy(block_col).agg(bitmap_construct_agg("bit").alias(bitmap_col))
    )
    join_condition = [
        get_block_index(key) == col(block_col),
        *(_is_bit_set(bitmap_col, pos) for pos in _bloom_bit_positions(key)),
    ]
    return docs.join(bitmaps, join_condition, "left_semi"), docs.join(
        bitmaps, join_condition, "left_anti"
    )


def first_per_group(docs: DataFrame, group_key: Column, *order_by: Column) -> DataFrame:
    """Return the first row per group by `order_by`. Each task shuffles only its local top rows."""
    rank_col = unique_column_name(docs, "rank")
    return top_n_per_group(
        docs, [group_key], [*order_by, row_hash(docs)], 1, rank_col
    ).drop(rank_col)
