"""Market segments: k-means on price, size, availability and number of reviews."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    get,
    lit,
    max_by,
    sqrt,
)

from stayledger.sources.scratch import materialize

_FEATURES = {
    "price": "ln(price_per_night)",
    "size": "double(accommodates)",
    "availability": "double(availability_365)",
    "reviews": "log1p(number_of_reviews)",
}

Point = Sequence[float]


def _standardise_features(points: DataFrame) -> DataFrame:
    """Convert each feature to a z-score, or to 0 if it is constant."""
    feature_stats = points.agg(
        *(
            F.expr(f"struct(avg({c}), stddev_pop({c}), min({c}) < max({c}))")
            for c in _FEATURES
        )
    ).first()
    return points.withColumns(
        {
            feature: (col(feature) - mean) / stddev if has_variance else lit(0.0)
            for feature, (mean, stddev, has_variance) in zip(_FEATURES, feature_stats)
        }
    )


def _squared_distances(centroids: Sequence[Point]) -> Column:
    def squared_distance_to(centroid: Point) -> Column:
        diffs = [
            f"({feature} - {float(coord)!r}D)"
            for feature, coord in zip(_FEATURES, centroid)
        ]
        return F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs))

    return array(*map(squared_distance_to, centroids)).cast("array<double>")


def _assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the squared distance as `error`."""
    return (
        points.withColumn("errors", _squared_distances(centroids))
        .withColumn("error", array_min("errors"))
        .withColumn("cluster", F.expr("int(array_position(errors, error)) - 1"))
    )


def _fit_kmeans(points: DataFrame, k: int, seed: int) -> tuple[list[Point], list[Row]]:
    """Fit k-means and return the centroids with each cluster's size (`members`) and `mean`."""
    feature_array = array(*_FEATURES)
    vectors = points.select(array_to_vector(feature_array).alias("features"))
    centroids = KMeans(k=k, seed=seed, tol=0.02).fit(vectors).clusterCenters()
    while True:
        clusters = sorted(
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(
                count("*").alias("members"),
                array(*map(avg, _FEATURES)).alias("mean"),
                F.max("error").alias("worst_error"),
            )
            .collect()
        )
        centroids = [centroids[row.cluster] for row in clusters]
        if len(centroids) == k or not any(row.worst_error for row in clusters):
            return centroids, clusters
        # k-means can leave a cluster empty; reseed it with the point farthest from its centroid.
        centroids.append(
            _assign_clusters(points, centroids)
            .agg(max_by(feature_array, "error"))
            .first()[0]
        )


def listing_segments(listings: DataFrame, k: int = 6, seed: int = 0) -> DataFrame:
    """Return each listing's `segment` (1 is the largest) and its distance from the segment mean."""
    features = materialize(
        listings.filter("price_per_night > 0 AND number_of_reviews >= 0")
        .dropna(subset=["accommodates", "availability_365"])
        .selectExpr(
            "listing_id",
            *(f"{expr} AS {feature}" for feature, expr in _FEATURES.items()),
        )
    )
    points = _standardise_features(features)
    centroids, clusters = (
        ([], []) if features.isEmpty() else _fit_kmeans(points, k, seed)
    )
    by_size = sorted(clusters, key=lambda row: -row.members)

    def lookup_by_cluster(values: list, data_type: str) -> Column:
        return get(lit(values).cast(f"array<{data_type}>"), "cluster")

    squared_distance = get(
        _squared_distances([row.mean for row in clusters]), "cluster"
    )
    return _assign_clusters(points, centroids).select(
        "listing_id",
        lookup_by_cluster([by_size.index(row) + 1 for row in clusters], "int").alias(
            "segment"
        ),
        lookup_by_cluster([row.members for row in clusters], "bigint").alias(
            "segment_size"
        ),
        sqrt(squared_distance).alias("centre_distance"),
    )
