"""Fold assignment and stratified sampling of labelled training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, map_from_arrays, pmod, xxhash64

from stayledger.operators.ranking import top_n_per_group

MAX_LABELS = 1000

_HASH_RANGE = 1 << 48


def assign_fold(id_column: str, num_folds: int) -> Column:
    """Assign each row a fold from the CRC-32 of its id as a string, or null if the id is null."""
    return crc32(col(id_column).cast("string")) % num_folds


def label_counts(labelled_df: DataFrame) -> dict:
    """Count the rows per non-null `label`, raising if there are more than `MAX_LABELS` labels."""
    counts = (
        labelled_df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .take(MAX_LABELS + 1)
    )
    if len(counts) > MAX_LABELS:
        raise ValueError(
            f"A classifier can learn at most {MAX_LABELS} different labels"
        )
    return dict(counts)


def sample_per_label(
    labelled_df: DataFrame, counts: dict, rows_per_label: int
) -> DataFrame:
    """Sample up to `rows_per_label` rows for each `label` in `counts`, by the hash of their `id`.

    Each label is pre-filtered to about twice that many rows to avoid shuffling a large label in full.
    """
    if not counts:
        return labelled_df.limit(0)
    thresholds = [
        min(_HASH_RANGE * 2 * rows_per_label // count + 1, _HASH_RANGE)
        for count in counts.values()
    ]
    threshold = map_from_arrays(lit(list(counts)), lit(thresholds))[col("label")]
    id_hash = pmod(xxhash64("id"), lit(_HASH_RANGE))
    order_by = [id_hash, *labelled_df.columns]
    return top_n_per_group(
        labelled_df.filter(id_hash < threshold),
        ["label"],
        order_by,
        rows_per_label,
        "rank",
    ).drop("rank")
