"""Driver segmentation: k-means clustering on standardised behaviour features."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fleetrisk.ml.examples import materialize_deterministically
from fleetrisk.ml.sampling import SEED
from fleetrisk.operators import features
from fleetrisk.scratch import materialize
from fleetrisk.sources.literals import create_local_dataframe

SEGMENTS = 5
PROFILE_FEATURES = (
    "speed_mean",
    "speed_std",
    "severity_per_alarm",
    "mean_duration",
    "night_share",
)

# Initialisation samples points by distance and can miss points that are close together, so retry with more steps.
_KMEANS_INIT_STEPS = (2, 8, 32)
# A standard deviation below this fraction of the feature's absolute mean is treated as floating-point noise.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Each driver's ``segment`` and ``distance`` to its centroid, and each segment's size and feature means."""

    members: DataFrame
    profiles: DataFrame


def behaviour_profiles(alarms: DataFrame) -> DataFrame:
    """Compute the unscaled clustering features for each driver."""
    drivers = alarms.groupBy("driver").agg(
        features.total_alarms_aggregate(),
        features.severity_aggregate(),
        *features.speed_aggregates(),
        *features.fatigue_aggregates(),
    )
    severity_per_alarm = F.col("severity_score") / F.col("total_alarms")
    return drivers.withColumn("severity_per_alarm", severity_per_alarm).select(
        "driver", *PROFILE_FEATURES
    )


def segment_drivers(profiles: DataFrame, num_segments: int = SEGMENTS) -> Segmentation:
    """Cluster drivers into segments, numbered from 0 by descending size with ties broken by smallest driver id."""
    profiles = materialize(profiles)
    count, point = _count_and_standardize(profiles)
    clustered, clusters = _cluster(
        materialize_deterministically(profiles.withColumn("point", point), count),
        num_segments,
    )
    rows = [
        (segment_id, row.drivers, *row.means, row.cluster, row.centre)
        for segment_id, row in enumerate(clusters)
    ]
    means_ddl = ", ".join(f"{name} double" for name in PROFILE_FEATURES)
    schema = (
        f"segment int, drivers bigint, {means_ddl}, cluster int, centre array<double>"
    )
    segments = create_local_dataframe(profiles.sparkSession, rows, schema)
    squared_distance = sum(
        (F.col("point")[dim] - F.col("centre")[dim]) ** 2
        for dim in range(len(PROFILE_FEATURES))
    )
    members = clustered.join(
        F.broadcast(segments.select("cluster", "segment", "centre")), "cluster"
    )
    return Segmentation(
        members.select("driver", "segment", F.sqrt(squared_distance).alias("distance")),
        segments.drop("cluster", "centre"),
    )


def _count_and_standardize(profiles: DataFrame) -> tuple[int, Column]:
    moments = (F.array(F.avg(name), F.stddev_samp(name)) for name in PROFILE_FEATURES)
    count, *feature_stats = profiles.agg(F.count("*"), *moments).first()
    z_scores = [
        (
            F.round((F.col(name) - mean) / stddev, 12)
            if stddev and stddev > _EPSILON * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(PROFILE_FEATURES, feature_stats)
    ]
    return count, F.array(*z_scores)


def _cluster(points: DataFrame, num_segments: int) -> tuple[DataFrame, list[Row]]:
    """Return the points with their assigned ``cluster``, and the cluster summaries in segment order."""
    num_clusters = points.select("point").distinct().limit(num_segments).count()
    if num_clusters < 2:
        clustered = points.withColumn("cluster", F.lit(0))
        return clustered, _summarize_clusters(clustered, num_segments)
    points = points.withColumn("features", array_to_vector(F.col("point")))
    for init_steps in _KMEANS_INIT_STEPS:
        k_means = KMeans(
            predictionCol="cluster", k=num_clusters, maxIter=300, tol=1e-3, seed=SEED
        )
        clustered = k_means.setInitSteps(init_steps).fit(points).transform(points)
        clusters = _summarize_clusters(clustered, num_segments)
        if len(clusters) == num_clusters:
            return clustered, clusters
    raise ArithmeticError(f"k-means keeps leaving one of {num_clusters} segments empty")


def _summarize_clusters(clustered: DataFrame, num_segments: int) -> list[Row]:
    clusters = clustered.groupBy("cluster").agg(
        F.count("*").alias("drivers"),
        F.min("driver").alias("least_driver"),
        F.array(*map(F.avg, PROFILE_FEATURES)).alias("means"),
        F.array(
            *(F.avg(F.col("point")[dim]) for dim in range(len(PROFILE_FEATURES)))
        ).alias("centre"),
    )
    return clusters.orderBy(F.desc("drivers"), "least_driver").take(num_segments)
