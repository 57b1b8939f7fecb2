"""Audience segmentation by content preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.labels import CONTENT_TYPES
from viewtally.functions.measures import hours
from viewtally.schemas import ACCOUNT, WITH_ADS
from viewtally.sources import materialize, read_table

_LABELS = [content_type.lower() for content_type in CONTENT_TYPES]


def viewer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster accounts with k-means on their share of viewing time per content type.

    ``distance`` is the Euclidean distance from an account's shares to its segment's centroid.
    """
    profiles = materialize(
        _build_viewing_profiles(read_table(spark, data_dir, "fact_history"))
    )
    clustered = _with_segments(profiles, segments, seed)
    shares = [F.col("profile")[i] for i in range(len(_LABELS))]
    centroids = clustered.groupBy("segment").agg(
        F.array(*map(F.avg, shares)).alias("centre")
    )
    distance = F.sqrt(
        sum((share - F.col("centre")[i]) ** 2 for i, share in enumerate(shares))
    )
    # Safe to broadcast: there is one centroid per segment, regardless of the number of accounts.
    return clustered.join(F.broadcast(centroids), "segment").select(
        ACCOUNT, "hours", "segment", distance.alias("distance")
    )


def _build_viewing_profiles(facts: DataFrame) -> DataFrame:
    label = F.lower("content_types")
    seconds = F.col(WITH_ADS)
    totals = [
        F.sum(F.when(F.col("label") == name, seconds).otherwise(0)) for name in _LABELS
    ]
    return (
        facts.filter(F.col(ACCOUNT).isNotNull() & (seconds > 0) & label.isin(_LABELS))
        .withColumn("label", label)
        .groupBy(ACCOUNT)
        .agg(
            hours(),
            F.array(*[total / F.sum(seconds) for total in totals]).alias("profile"),
        )
    )


def _with_segments(profiles: DataFrame, num_segments: int, seed: int) -> DataFrame:
    if profiles.isEmpty():
        # limit(0) lets the optimizer see that the input is empty and skip the join.
        return profiles.limit(0).withColumn("segment", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.col("profile")))
    # The block solver fails when there are fewer distinct profiles than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=50, tol=1e-3, solver="row")
    return (
        k_means.fit(features)
        .transform(features)
        .withColumnRenamed("prediction", "segment")
    )
