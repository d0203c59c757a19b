"""Repartition inputs that have too few splits to use all cores."""

from pyspark.sql import DataFrame

# Spark's minimum split size is 4 MB, so each task still gets enough data to justify its overhead.
_MAX_TASKS_PER_SPLIT = 4


def repartition_if_needed(df: DataFrame, min_splits_per_core: int = 1) -> DataFrame:
    """Repartition a file scan evenly if it would leave cores idle. Large scans are not shuffled."""
    return repartition_stream_if_needed(df, df, min_splits_per_core)


def repartition_stream_if_needed(
    df: DataFrame, batch_df: DataFrame, min_splits_per_core: int = 1
) -> DataFrame:
    """Like `repartition_if_needed` for a stream, sized from `batch_df`, a scan of the same files."""
    num_splits = batch_df.rdd.getNumPartitions()
    num_cores = batch_df.sparkSession.sparkContext.defaultParallelism
    if num_splits == 0 or num_splits >= num_cores * min_splits_per_core:
        return df
    return df.repartition(min(num_cores, num_splits * _MAX_TASKS_PER_SPLIT))
