"""Typical daily demand shapes, found by k-means clustering of all plausible days."""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattbook.operators.profiles import DAY_HOURS, day_curves
from wattbook.sources.scratch import materialize

# A daily max-to-min demand ratio above this threshold indicates a meter error.
MAX_SWING = 3

# Clustering has converged when at most this fraction of days is closer to another cluster's mean.
CONVERGENCE_TOLERANCE = 0.005
MAX_ITERATIONS = 500


def day_shapes(local_demand: DataFrame) -> DataFrame:
    """Return each complete, plausible local day as 24 values normalized by their mean to remove scale.

    Using a single division ensures that days that are multiples of each other get exactly the same shape.
    """
    min_mwh = F.array_min("curve")
    max_mwh = F.array_max("curve")
    shape = [F.expr(f"curve[{hour}] * {len(DAY_HOURS)}D / total") for hour in DAY_HOURS]
    return (
        day_curves(local_demand, "demand_mwh")
        .filter((min_mwh > 0) & (max_mwh <= min_mwh.cast("decimal(19,0)") * MAX_SWING))
        .withColumn(
            "total", F.aggregate("curve", F.lit(0.0), lambda acc, mwh: acc + mwh)
        )
        .select("region", "local_day", F.array(shape).alias("shape"))
    )


def cluster_days(
    local_demand: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each day's `cluster_id` and Euclidean `distance` to the cluster mean. Earlier peaks get lower ids.

    No cluster is empty, and there are fewer than `num_clusters` only if there are fewer distinct shapes. Spark's
    k-means provides the initial centroids. It can stop early or return too few, so each missing centroid is seeded
    with the farthest shape and iteration continues until convergence.
    """
    shapes = materialize(day_shapes(local_demand), "day-shapes").withColumn(
        "features", array_to_vector(F.col("shape"))
    )
    k = shapes.select(F.xxhash64("shape")).distinct().limit(num_clusters).count()
    if k < 2:
        return shapes.select(
            "region",
            "local_day",
            F.lit(0).alias("cluster_id"),
            F.lit(0.0).alias("distance"),
        )

    centroids = (
        KMeans(k=k, seed=seed, maxIter=100, tol=1e-5).fit(shapes).clusterCenters()
    )
    for _ in range(MAX_ITERATIONS):
        centroids = sorted(
            centroids, key=lambda centroid: (centroid.argmax(), centroid.max())
        )
        nearest = (
            F.array_position("to_centres", F.array_min("to_centres")).cast("int") - 1
        )
        assigned = shapes.withColumn("to_centres", _distances(centroids)).withColumn(
            "cluster_id", nearest
        )
        mean_rows = (
            assigned.groupBy("cluster_id")
            .agg(Summarizer.mean(F.col("features")))
            .collect()
        )
        means = {cluster: mean.toArray() for cluster, mean in mean_rows}
        scored = assigned.withColumn(
            "to_means", _distances([means.get(*pair) for pair in enumerate(centroids)])
        )
        scored = scored.withColumn("distance", F.get("to_means", "cluster_id"))
        is_misassigned = (F.array_min("to_means") < F.col("distance")).cast("int")
        misassigned_rate, farthest = scored.agg(
            F.avg(is_misassigned), F.max(F.struct("distance", "shape"))["shape"]
        ).first()
        if len(means) == k and misassigned_rate <= CONVERGENCE_TOLERANCE:
            return scored.select("region", "local_day", "cluster_id", "distance")
        centroids = [*means.values(), np.array(farthest)][:k]
    raise RuntimeError(
        f"the day shapes did not settle into {k} clusters in {MAX_ITERATIONS} steps"
    )


def _distances(points: Sequence[np.ndarray]) -> Column:
    def distance_to(point: np.ndarray) -> Column:
        diffs = F.zip_with("shape", F.lit(point), lambda x, y: x - y)
        return F.sqrt(
            F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)
        )

    return F.array(*map(distance_to, points))
