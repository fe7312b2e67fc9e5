"""Cluster queues by hourly call arrival profile to find those that can share shifts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtally.functions.arithmetic import total, totals
from ringtally.sources.folders import materialize

HOURS = range(24)

PROFILES_PER_TASK = 100_000


def build_hourly_profiles(intervals: DataFrame, min_calls: int) -> DataFrame:
    """Return total ``calls`` and hourly shares (``profile``) per queue with at least ``min_calls``."""
    shares = [
        total(F.when(F.col("hour") == h, F.col("entered"))) / F.sum("entered")
        for h in HOURS
    ]
    return (
        intervals.dropna(subset=["vq_name", "interval_start"])
        .filter(F.col("entered") > 0)
        .groupBy("vq_name", F.hour("interval_start").alias("hour"))
        .agg(*totals("entered"))
        .groupBy("vq_name")
        .agg(F.sum("entered").alias("calls"), F.array(*shares).alias("profile"))
        .filter(F.col("calls") >= min_calls)
    )


def queue_shape_clusters(
    intervals: DataFrame, clusters: int = 4, min_calls: int = 100, seed: int = 0
) -> DataFrame:
    """Return each queue's k-means ``cluster`` and its profile's ``distance`` from the centroid.

    No cluster is empty, and fewer are returned only if there are too few distinct profiles.
    Clusters are numbered in order of their smallest queue name.
    """
    queues = materialize(build_hourly_profiles(intervals, min_calls))
    num_profiles = queues.select("profile").distinct().count()
    num_clusters = min(clusters, num_profiles)
    if num_clusters > 1:
        points = queues.withColumn("features", array_to_vector(F.col("profile")))
        # K-means initialization depends on row order, so the seed alone does not make it deterministic.
        repartitioned = points.repartition(
            1 + num_profiles // PROFILES_PER_TASK, "vq_name"
        )
        estimator = KMeans(
            predictionCol="group", k=num_clusters, seed=seed, maxIter=100, tol=1e-9
        )
        model = estimator.fit(repartitioned.sortWithinPartitions("vq_name"))
        assignments = model.transform(points).drop("features")
    else:
        assignments = queues.withColumn("group", F.lit(0))
    return assign_cluster_ids(assignments, num_clusters)


def assign_cluster_ids(assignments: DataFrame, wanted: int) -> DataFrame:
    """Split clusters until there are ``wanted``, then assign IDs and compute centroid distances.

    K-means can leave a cluster empty. The profile farthest from its centroid then seeds a new one.
    """
    centroid = F.array(*[F.avg(F.col("profile")[hour]) for hour in HOURS])
    centroids = assignments.groupBy("group").agg(
        F.min("vq_name").alias("first_queue"), centroid.alias("mean")
    )
    squared_diffs = F.zip_with("profile", "mean", lambda x, y: (x - y) ** 2)
    with_distance = assignments.join(centroids, "group").withColumn(
        "distance",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)),
    )

    sorted_groups = [
        group for _, group in sorted(centroids.select("first_queue", "group").collect())
    ]
    if len(sorted_groups) < wanted:
        outlier = (
            with_distance.agg(F.max(F.struct("distance", "profile"))).first()[0].profile
        )
        new_group = F.when(F.col("profile") == F.lit(outlier), max(sorted_groups) + 1)
        return assign_cluster_ids(
            assignments.withColumn("group", F.coalesce(new_group, "group")), wanted
        )

    cluster_id = (
        F.array_position(F.lit(sorted_groups).cast("array<int>"), F.col("group")) - 1
    )
    return with_distance.select(
        "vq_name", "calls", cluster_id.cast("int").alias("cluster"), "distance"
    )
