"""Cluster rows into a fixed number of segments with k-means."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.sources.workspace import staged

Centroid = Sequence[float]


def segment_rows(
    df: DataFrame, features: Sequence[Column], segments: int, seed: int = 0
) -> DataFrame:
    """Add a 1-based ``segment`` column, numbered by each cluster's mean of the last feature.

    Features are scaled to mean 0 and variance 1 first. Identical points share a segment, and no
    segment is empty if there are enough distinct points. ``df`` is evaluated several times.
    """
    if df.isEmpty():
        return df.withColumn("segment", F.lit(None).cast("int"))
    scaled_df = df.withColumn("_point", _standardize_features(df, features))
    with staged(
        scaled_df.groupBy("_point").agg(F.count("*").alias("weight"))
    ) as points:
        centroids = _rank_centroids(
            points, _fit_centroids(points, segments, seed), segments
        )
    return scaled_df.withColumn(
        "segment", _nearest_centroid(centroids)["index"] + 1
    ).drop("_point")


def _standardize_features(df: DataFrame, features: Sequence[Column]) -> Column:
    feature_stats = (
        F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features
    )
    scaled = (
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*feature_stats).first()
        )
    )
    return F.array(*scaled)


def _fit_centroids(points: DataFrame, segments: int, seed: int) -> list[Centroid]:
    sample_points = [row["_point"] for row in points.take(segments + 1)]
    if len(sample_points) <= segments:
        return sample_points
    kmeans = KMeans(k=segments, weightCol="weight", maxIter=300, seed=seed)
    model = kmeans.fit(points.withColumn("features", array_to_vector("_point")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _rank_centroids(
    points: DataFrame, centroids: list[Centroid], segments: int
) -> list[Centroid]:
    """Sort the centroids by their cluster's mean of the last feature.

    K-means may leave a cluster empty. Its centroid is then replaced with the point that is
    farthest from its own centroid.
    """
    last_feature = F.element_at("_point", -1)
    while True:
        assigned_df = points.select("*", _nearest_centroid(centroids).alias("nearest"))
        cluster_stats = assigned_df.groupBy("nearest.index").agg(
            (F.sum(last_feature * F.col("weight")) / F.sum("weight")).alias("level"),
            F.max(F.struct("nearest.distance", "_point")).alias("farthest"),
        )
        clusters = sorted(
            cluster_stats.collect(),
            key=lambda cluster: (cluster["level"], cluster["index"]),
        )
        centroids = [centroids[cluster["index"]] for cluster in clusters]
        distance, outlier = max(cluster["farthest"] for cluster in clusters)
        if len(centroids) == segments or distance == 0:
            return centroids
        centroids.append(outlier)


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``index``.

    Ties are broken by centroid coordinates, so assignments don't depend on centroid order.
    """
    point = F.col("_point")
    candidates = (
        F.struct(
            sum(
                (point[axis] - value) ** 2 for axis, value in enumerate(centroid)
            ).alias("distance"),
            F.lit(sorted(centroids).index(centroid)).alias("precedence"),
            F.lit(index).alias("index"),
        )
        for index, centroid in enumerate(centroids)
    )
    return F.array_min(F.array(*candidates))
