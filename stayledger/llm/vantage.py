"""Exact Hamming-distance neighbor search over 64-bit fingerprints using vantage-point trees.

Each node splits fingerprints by distance to a vantage point. By the triangle inequality, the
distances of two neighbors differ by at most the search radius. If the branches overlap by that
radius, every edge is contained in one branch, so the branches can be searched independently.

Over all 64 bits, distances concentrate so tightly around 32 that an overlap of 4 replicates 40% of
the fingerprints at every level and prunes almost nothing. The bits are therefore partitioned across
a few trees, each with a radius of 0 or 1, such that every edge is within the radius of some tree.

The top levels of each tree route fingerprints to shards, and each task builds its shard's subtree.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations_with_replacement, count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from stayledger.operators.components import compute_star_edges
from stayledger.operators.joins import skew_join
from stayledger.sources.scratch import materialize

MAX_SHARD_POINTS = 500_000
SAMPLE_POINTS = 200_000

_BITS = 64
_LEAF_POINTS = 256
_TILE_POINTS = 1024
_VANTAGE_TRIES = 4
_MIN_SAMPLED_PER_SHARD = 16
_MAX_REMAINING_PAIR_RATIO = 0.9
_MAX_BUFFERED_EDGES = 1_000_000


class HammingBound(NamedTuple):
    """A tree's search bound: neighbors differ in at most `radius` of the bits in `mask`."""

    mask: np.uint64
    radius: int

    def distances(self, points: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask)


class VantageSplit(NamedTuple):
    """A split at distance `median`. The inner branch overlaps the outer by the bound's radius."""

    bound: HammingBound
    vantage: np.uint64
    median: int

    def branches(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distances = self.bound.distances(points, self.vantage)
        return (
            points[distances <= self.median + self.bound.radius],
            points[distances > self.median],
        )


def tree_bounds(max_distance: int) -> list[list[HammingBound]]:
    """Return two bounds per tree: one on its subset of the bits and one on all bits.

    Two fingerprints that exceed every tree's subset radius differ in more than `max_distance` bits.
    """
    radii = [1] * (max_distance // 2) + [max_distance % 2]
    full_bound = HammingBound(np.uint64(2**_BITS - 1), max_distance)
    masks = [
        sum(1 << bit for bit in range(i, _BITS, len(radii))) for i in range(len(radii))
    ]
    return [
        [HammingBound(np.uint64(mask), radius), full_bound]
        for mask, radius in zip(masks, radii)
    ]


def _choose_split(
    points: np.ndarray, bounds: Sequence[HammingBound]
) -> VantageSplit | None:
    """Try a few vantage points and return a split that prunes at least 10% of pairs, or None."""
    for bound in bounds:
        for vantage in points[len(points) // 7 :: len(points) // _VANTAGE_TRIES + 1]:
            distances = bound.distances(points, vantage)
            cum_counts = np.cumsum(
                np.bincount(distances, minlength=_BITS + 1 + bound.radius)
            )
            pair_counts = (
                cum_counts[bound.radius :] ** 2
                + (len(points) - cum_counts[: _BITS + 1]) ** 2
            )
            if pair_counts.min() <= _MAX_REMAINING_PAIR_RATIO * len(points) ** 2:
                return VantageSplit(bound, vantage, int(pair_counts.argmin()))
    return None


def _build_tree(
    sample: np.ndarray,
    bounds: Sequence[HammingBound],
    leaf_size: float,
    shard_ids: Iterator[int],
):
    """Build a routing tree, where a leaf is a shard id and an inner node is (split, subtrees)."""
    split = len(sample) > leaf_size and _choose_split(sample, bounds)
    if not split:
        return next(shard_ids)
    return split, [
        _build_tree(branch, bounds, leaf_size, shard_ids)
        for branch in split.branches(sample)
    ]


def _partition_points(tree, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    if isinstance(tree, int):
        yield tree, points
    elif len(points):
        split, subtrees = tree
        for subtree, branch in zip(subtrees, split.branches(points)):
            yield from _partition_points(subtree, branch)


def _route_to_shards(
    trees: list, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree_idx, tree in enumerate(trees):
            shard_ids, shard_points = zip(
                *_partition_points(tree, _fingerprints_to_numpy(batch))
            )
            routed = np.concatenate(shard_points).view(np.int64)
            columns = np.full(len(routed), tree_idx), np.repeat(
                shard_ids, list(map(len, shard_points))
            )
            yield pa.record_batch([*columns, routed], ["tree", "shard", "fingerprint"])


def _fingerprints_to_numpy(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return table["fingerprint"].to_numpy().view(np.uint64)


def _flood_fill(points: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the connected component of a central point, and the remaining points.

    Visited points are removed from the search, so dense clusters are processed quickly.
    """
    sample = points[:: len(points) // _BITS + 1]
    center_idx = sum(
        np.bitwise_count(points ^ point).astype(np.int32) for point in sample
    ).argmin()
    frontier = points[[center_idx]]
    unvisited = np.delete(points, center_idx)
    while len(frontier) and len(unvisited):
        probes, frontier = np.split(frontier, [_TILE_POINTS**2 // len(unvisited) + 1])
        is_neighbor = (np.bitwise_count(probes[:, None] ^ unvisited) <= radius).any(
            axis=0
        )
        frontier = np.concatenate([frontier, unvisited[is_neighbor]])
        unvisited = unvisited[~is_neighbor]
    return np.setdiff1d(points, unvisited, assume_unique=True), unvisited


def _find_edges(
    points: np.ndarray, bounds: Sequence[HammingBound]
) -> Iterator[np.ndarray]:
    """Yield (2, n) edge arrays that directly or transitively connect all pairs within `bounds`."""
    if split := len(points) > _LEAF_POINTS and _choose_split(points, bounds):
        for branch in split.branches(points):
            yield from _find_edges(branch, bounds)
        return
    if len(points) > _TILE_POINTS:
        cluster, points = _flood_fill(points, bounds[-1].radius)
        yield np.stack([cluster, np.full_like(cluster, cluster[0])])
    tiles = [
        points[start : start + _TILE_POINTS]
        for start in range(0, len(points), _TILE_POINTS)
    ]
    for left, right in combinations_with_replacement(tiles, 2):
        matches = np.flatnonzero(
            np.bitwise_count(left[:, None] ^ right) <= bounds[-1].radius
        )
        if len(matches) > len(left) * (left is right):
            yield np.stack([left[matches // len(right)], right[matches % len(right)]])


def _find_shard_edges(bounds: list[list[HammingBound]], shard: pa.Table) -> pa.Table:
    """Find a shard's edges, periodically compacting them to star graphs (one edge per member)."""
    edge_buffer = [np.empty((2, 0), np.uint64)]
    num_added = 0
    for edges in _find_edges(
        np.sort(_fingerprints_to_numpy(shard)), bounds[shard["tree"][0].as_py()]
    ):
        edge_buffer.append(edges)
        num_added += edges.shape[1]
        if num_added >= _MAX_BUFFERED_EDGES:
            edge_buffer = [np.stack(compute_star_edges(*np.hstack(edge_buffer)))]
            num_added = 0
    src, dst = compute_star_edges(*np.hstack(edge_buffer).view(np.int64))
    return pa.table({"one": src, "other": dst})


def _split_oversized_shards(routed: DataFrame, max_points: int) -> DataFrame:
    """Add a `blocks` key so oversized shards the tree could not split are searched by block pair."""
    block_counts = routed.groupBy("shard").agg(
        ceil(F.count("*") / max_points).alias("n_blocks")
    )
    joined = skew_join(
        routed, materialize(block_counts.filter("n_blocks > 2")), ["shard"], "left"
    )
    block = pmod(xxhash64("fingerprint"), "n_blocks")
    other_blocks = array_remove(sequence(lit(0), col("n_blocks") - 1), block)
    pair_keys = transform(
        other_blocks, lambda other: least(block, other) * 2**32 + greatest(block, other)
    )
    return joined.select(
        "tree", "shard", explode_outer(pair_keys).alias("blocks"), "fingerprint"
    )


def find_hamming_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_shard_points: int = MAX_SHARD_POINTS,
    sample_points: int = SAMPLE_POINTS,
) -> DataFrame:
    """Return edges (`one`, `other`) that transitively connect fingerprints within `max_distance`.

    The `fingerprint` column must hold distinct bigints and is scanned several times. Routing trees
    are built from up to `sample_points` rows, and a task holds at most about twice
    `max_shard_points`. Both settings only affect how the work is partitioned, never the result.
    """
    total = max(fingerprints.count(), 1)
    sample_df = fingerprints.sample(min(sample_points / total, 1.0), seed=0).limit(
        sample_points
    )
    sample = np.sort(_fingerprints_to_numpy(sample_df.toArrow()))
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    shard_fraction = min(max_shard_points / total, 1 / parallelism)
    leaf_size = max(shard_fraction * len(sample), _MIN_SAMPLED_PER_SHARD)

    bounds = tree_bounds(max_distance)
    shard_ids = count()
    trees = [
        _build_tree(sample, bound_pair, leaf_size, shard_ids) for bound_pair in bounds
    ]
    routed = fingerprints.select("fingerprint").mapInArrow(
        partial(_route_to_shards, trees),
        "tree bigint, shard bigint, fingerprint bigint",
    )
    groups = _split_oversized_shards(routed, max_shard_points).groupBy(
        "shard", "blocks"
    )
    return groups.applyInArrow(
        lambda shard: _find_shard_edges(bounds, shard), "one bigint, other bigint"
    )
