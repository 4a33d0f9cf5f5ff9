"""Cluster facilities into peer groups by care mix for like-for-like spending comparisons."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, broadcast, col, count, count_if, lit, sqrt

from carestrata.plans.silver.claims import claims_current
from carestrata.session import side_by_side
from carestrata.workspace import cached, materialize_with_metric

CARE_TYPES = (
    "Inpatient",
    "Outpatient",
    "Physician",
    "Nursing Care",
    "Home Care",
    "Hospice",
    "Equipment",
)

_KMEANS_RUNS = 4
_PROFILES_PER_TASK = 100_000


def care_profiles(claims: DataFrame) -> DataFrame:
    """Count each facility's claims of known care types, with each type's share in the ``profile`` array."""
    claim_type = col("claim_type")
    claim_count = count("*")
    shares = array(
        *(count_if(claim_type == care_type) / claim_count for care_type in CARE_TYPES)
    )
    known_type_claims = claims.filter(claim_type.isin(*CARE_TYPES))
    return known_type_claims.groupBy("facility_id").agg(
        claim_count.alias("claim_count"), shares.alias("profile")
    )


def _with_features(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("features", array_to_vector(col("profile")))


def _fit_best_kmeans(
    profiles: DataFrame, facility_count: int, groups: int, seed: int
) -> KMeansModel:
    """Fit k-means with several seeds and return the model with the fewest empty clusters, then the lowest cost.

    A single run often converges to a poor local optimum. K-means samples its initial centroids by row position,
    so the distinct profiles are partitioned and sorted by value. This makes the result independent of input row
    order and Spark cluster size.
    """
    partitions = math.ceil(facility_count / _PROFILES_PER_TASK)
    distinct = (
        profiles.groupBy("profile")
        .count()
        .repartition(partitions, "profile")
        .sortWithinPartitions("profile")
    )
    make_kmeans = partial(
        KMeans,
        weightCol="count",
        predictionCol="peer_group",
        k=groups,
        initSteps=4,
        tol=1e-3,
    )
    with cached(_with_features(distinct)) as points:
        fit_jobs = [
            partial(make_kmeans(seed=seed + offset).fit, points)
            for offset in range(_KMEANS_RUNS)
        ]
        models = side_by_side(profiles.sparkSession, fit_jobs)
        return min(
            models,
            key=lambda run: (
                run.summary.clusterSizes.count(0),
                round(run.summary.trainingCost, 6),
            ),
        )


def assign_peer_groups(claims: DataFrame, groups: int, seed: int) -> DataFrame:
    """Assign each facility to a peer group and compute its profile's Euclidean distance to the group centroid."""
    profiles, facility_count = materialize_with_metric(
        care_profiles(claims), "profiles", count("*")
    )
    if facility_count > 1 and groups > 1:
        clustered = _fit_best_kmeans(profiles, facility_count, groups, seed).transform(
            _with_features(profiles)
        )
    else:
        clustered = profiles.withColumn("peer_group", lit(0))

    shares = [col("profile")[index] for index in range(len(CARE_TYPES))]
    centroids = clustered.groupBy("peer_group").agg(
        array(*map(avg, shares)).alias("centre")
    )
    distance = sqrt(
        sum((share - col("centre")[index]) ** 2 for index, share in enumerate(shares))
    )
    # Safe to broadcast: there is only one centroid per group.
    with_centroids = clustered.join(broadcast(centroids), "peer_group")
    return with_centroids.select(
        "facility_id", "claim_count", "peer_group", distance.alias("distance")
    )


def facility_peer_groups(
    spark: SparkSession, data_dir: str, groups: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster facilities into peer groups (five by default) by their mix of claim types."""
    return assign_peer_groups(claims_current(spark, data_dir), groups, seed)
