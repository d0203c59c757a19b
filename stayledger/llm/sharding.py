"""Stratified sharding: every contiguous range of rows has the same source mix as the corpus.

Each source is shuffled by a seeded hash, and its rows are spaced evenly from 0 to 1. Sorting all
rows by that fraction interleaves the sources proportionally, and the result is split into equal
shards. Both ranks are computed within small buckets and then offset by cumulative bucket counts,
so no single task has to sort an entire source or the whole corpus.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    isnotnull,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from stayledger.llm.frames import flatten_struct, unique_column_name
from stayledger.llm.selection import row_hash
from stayledger.sources.scratch import materialize

_BUCKETS_PER_PARTITION = 16


def _uniform_hash(seed: int, column: Column | str) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), column), 11) / 2**53


def _with_shuffle_keys(
    docs: DataFrame, seed: int, id_column: str, source_column: str
) -> DataFrame:
    """Return each `row` as a struct with its `source`, seeded `fraction` in [0, 1) and `tiebreak`.

    Rows with a null id are hashed by content to avoid skewing them into one bucket. They are
    scanned separately so that column pruning still applies when counting the other rows.
    """

    def add_keys(df: DataFrame, hash_key: Column | str) -> DataFrame:
        return df.select(
            struct("*").alias("row"),
            struct(source_column).alias("source"),
            _uniform_hash(seed, hash_key).alias("fraction"),
            row_hash(df).alias("tiebreak"),
        )

    has_id = isnotnull(id_column)
    return add_keys(docs.filter(has_id), id_column).union(
        add_keys(docs.filter(~has_id), row_hash(docs))
    )


def _bucket_offsets(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Count the rows `before` each `bucket` within its group, and the group's `total`."""
    window = Window.partitionBy(*group_cols)
    offset = F.sum("count").over(window.orderBy("bucket")) - col("count")
    counts = df.groupBy(*group_cols, "bucket").count()
    offsets = counts.withColumns(
        {"before": offset, "total": F.sum("count").over(window)}
    )
    return materialize(offsets.drop("count"))


def _with_group_rank(
    df: DataFrame, offsets: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Add each row's zero-based `rank` by `fraction` within its group, and the group's `total`."""
    keys = [*group_cols, "bucket"]
    bucket_rank = row_number().over(
        Window.partitionBy(*keys).orderBy("fraction", "tiebreak")
    )
    ranked = df.withColumn("place", bucket_rank).join(offsets, keys)
    return ranked.withColumn("rank", expr("before + place - 1")).drop("before", "place")


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `shard` and its position in that shard, `slot`, both consecutive from 0.

    Shard sizes differ by at most one row, and each source's count in a shard is within a few rows
    of its proportional share. The result is deterministic for a `seed` regardless of partitioning.
    Null is treated as a separate source. Rows with duplicate or null ids each get a slot, ordered
    by content hash. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = floor(col("fraction") * num_partitions * _BUCKETS_PER_PARTITION)
    bucketed = _with_shuffle_keys(docs, seed, id_column, source_column).withColumn(
        "bucket", bucket
    )
    source_offsets = _bucket_offsets(bucketed, ["source"])

    def space_evenly(df: DataFrame) -> DataFrame:
        # Use a per-source offset; otherwise all single-row sources would collide at the midpoint.
        fraction = (col("rank") + _uniform_hash(seed, "source")) / col("total")
        ranked = _with_group_rank(df, source_offsets, ["source"]).withColumn(
            "fraction", fraction
        )
        return ranked.withColumn("bucket", bucket).drop("rank", "total")

    # Tie order does not affect counts, so a constant tiebreak lets Spark read only id and source.
    corpus_offsets = _bucket_offsets(
        space_evenly(bucketed.withColumn("tiebreak", lit(0))), []
    )
    shard_sql = f"rank * {num_shards} DIV total"
    slot_sql = f"rank - ({shard_sql} * total + {num_shards - 1}) DIV {num_shards}"
    assignment = expr(f"named_struct('shard', int({shard_sql}), 'slot', {slot_sql})")
    interleaved = _with_group_rank(space_evenly(bucketed), corpus_offsets, [])
    struct_col = unique_column_name(docs, "place")
    return flatten_struct(
        interleaved.select("row.*", assignment.alias(struct_col)), struct_col
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Multiple tasks can write to one shard. Reading its files in name order gives rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
