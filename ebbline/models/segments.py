"""RFM (recency, frequency, monetary value) customer segmentation using k-means."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.config import SEED
from ebbline.errors import NotEnoughDataError
from ebbline.functions.sql import double_literal
from ebbline.models.preparation import FEATURE_VECTOR, PopulationScaler
from ebbline.models.training_set import repartition_for_training
from ebbline.plans.materialize import materialize
from ebbline.schemas import FEATURE_KEYS, LABEL

SEGMENT_FEATURES = ("recency_days", "invoices_buy", "total_value_obs")

_MAX_ITERATIONS = 300


def customer_segments(
    features: DataFrame, num_segments: int = 5, seed: int = SEED
) -> DataFrame:
    """Assign each row of the feature table a ``segment``, numbered from 1 by ascending mean monetary value.

    The three features are scaled to equal variance first. The label is passed through but not used for
    clustering. Fewer than ``num_segments`` segments are returned only if there are fewer distinct points.
    """
    rfm_df = materialize(features.select(*FEATURE_KEYS, *SEGMENT_FEATURES, LABEL))
    row_count = rfm_df.count()
    num_clusters = (
        rfm_df.select(*SEGMENT_FEATURES).distinct().limit(num_segments).count()
    )
    if num_clusters <= 1:
        return rfm_df.withColumn("segment", F.lit(1))
    points = repartition_for_training(
        PopulationScaler(SEGMENT_FEATURES).fit(rfm_df).transform(rfm_df), row_count
    )

    model = KMeans(
        k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
    ).fit(points)
    centroids = [
        centroid.tolist()
        for centroid, size in zip(model.clusterCenters(), model.summary.clusterSizes)
        if size
    ]
    clustered = (
        model.transform(points)
        if len(centroids) == num_clusters
        else _reseed_empty_clusters(points, centroids, num_clusters)
    )
    clusters_by_value = sorted(
        clustered.groupBy("cluster").agg(F.avg("total_value_obs")).collect(),
        key=lambda row: row[::-1],
    )
    segment = F.array_position(
        F.lit([row.cluster for row in clusters_by_value]), F.col("cluster")
    ).cast("int")
    return clustered.select(*rfm_df.columns, segment.alias("segment"))


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[list[float]], num_clusters: int
) -> DataFrame:
    """Reseed the clusters that k-means left empty, which happens when nearly all points coincide.

    The point farthest from its nearest centroid seeds a new cluster, then centroids are updated until convergence.
    """
    points = points.withColumn("point", vector_to_array(FEATURE_VECTOR))
    centroid_expr = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(SEGMENT_FEATURES)))
    )
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < num_clusters:
            distance, farthest_point = (
                _assign_clusters(points, centroids)
                .agg(F.max(F.struct("distance", "point")))
                .first()[0]
            )
            if not distance:
                raise NotEnoughDataError(
                    f"The points are too close together to form {num_clusters} segments"
                )
            centroids.append(farthest_point)
        clustered = _assign_clusters(points, centroids)
        new_centroids = [
            centroid
            for _, centroid in sorted(
                clustered.groupBy("cluster").agg(centroid_expr).collect()
            )
        ]
        if len(new_centroids) == num_clusters and np.allclose(
            new_centroids, centroids, atol=1e-4
        ):
            return clustered
        centroids = new_centroids
    raise NotEnoughDataError(
        f"{num_clusters} segments did not settle in {_MAX_ITERATIONS} iterations"
    )


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the nearest centroid's index as ``cluster``, and the squared ``distance`` to it."""
    distance_structs = []
    for cluster_id, centroid in enumerate(centroids):
        squared_diffs = [
            f"pow(point[{axis}] - {double_literal(value)}, 2)"
            for axis, value in enumerate(centroid)
        ]
        distance_structs.append(
            f"struct({' + '.join(squared_diffs)} AS distance, {cluster_id} AS cluster)"
        )
    return points.selectExpr(
        "*", f"inline(array(array_min(array({', '.join(distance_structs)}))))"
    )
