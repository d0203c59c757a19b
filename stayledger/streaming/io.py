"""A streaming file source and an idempotent micro-batch sink."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import desc, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stayledger.operators.joins import null_safe_semi_join
from stayledger.operators.ranking import keep_latest
from stayledger.sources.store import MissingTableError, Store

# Caps the micro-batch size, which limits the work lost when a query is interrupted.
MAX_BATCH_BYTES = 64 * 2**30

# By default a stream skips any file that is a week older than the newest one it has seen.
NO_AGE_LIMIT = "36500d"


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int | None = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream rows from a Parquet file, or from all existing and future files in a directory."""
    parent, name = path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("maxFileAge", NO_AGE_LIMIT)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    # A literal source path must be a directory, but a glob pattern can also match a single file.
    return reader.parquet(f"{parent}/{{{name}}}")


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    store: Store,
    table: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `write_batch` per micro-batch, checkpointing alongside `table` to keep both in sync."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{store.folder(table)}/_checkpoint")
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where each batch adds only its changes.

    Changes are upserted, or combined with the existing row if per-column `aggregates` are given.
    They are stored in LSM-style runs of 1, 2, 4, ... batches, and equal-sized runs are compacted.
    Over n batches, a row is rewritten at most log n times and a read opens at most log n runs.
    """

    store: Store
    table: str
    keys: Sequence[str]
    aggregates: Mapping[str, Callable[[str], Column]] | None = None

    def merge(self, changes_df: DataFrame) -> DataFrame:
        """Reduce `changes_df` to one row per key by keeping the latest or applying `aggregates`."""
        if self.aggregates is None:
            return keep_latest(changes_df, self.keys, [desc("_batch")]).drop("_batch")
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.aggregates.items()
        ]
        return changes_df.groupBy(*self.keys).agg(*agg_exprs)

    def read(self) -> DataFrame:
        """Read the table as of its last committed batch."""
        num_batches = self.store.version(self.table)
        if not num_batches:
            raise MissingTableError(
                f"No batch has reached {self.table} in {self.store.root}"
            )
        runs_df = self._runs(num_batches)
        return (
            runs_df.drop("_batch")
            if num_batches.bit_count() == 1
            else self.merge(runs_df)
        )

    def rows_after(self, num_batches: int, keys_df: DataFrame) -> DataFrame:
        """Look up `keys_df` as of `num_batches`, which must be the committed count or one less."""
        return self.merge(
            null_safe_semi_join(self._runs(num_batches), keys_df, self.keys)
        )

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a batch of changes (at most one per key), unless it was already committed."""
        if batch_id < self.store.version(self.table):
            # Spark saves streaming state as rows are evaluated, so a replay must evaluate them too.
            changes_df.write.format("noop").mode("append").save()
            return
        batch_col = lit(batch_id).cast("bigint")
        level = (batch_id ^ batch_id + 1).bit_length() - 1
        if level:
            lower_runs_df = self._runs(2**level - 1)
            changes_df = self.merge(
                changes_df.withColumn("_batch", batch_col).unionByName(lower_runs_df)
            )
        changes_df.withColumn("_batch", batch_col).write.mode("overwrite").parquet(
            self._folder(level)
        )
        self.store.publish(self.table, batch_id + 1)

    def _folder(self, level: int) -> str:
        return f"{self.store.folder(self.table)}/run-{2**level}"

    def _runs(self, num_batches: int) -> DataFrame:
        levels = [
            level
            for level in range(num_batches.bit_length())
            if num_batches >> level & 1
        ]
        return self.store.spark.read.parquet(*map(self._folder, levels))
