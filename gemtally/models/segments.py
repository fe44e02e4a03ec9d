"""Segment buyers by purchase frequency, spend and ad impressions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_if,
    expr,
    lit,
    log1p,
    when,
)

from gemtally.functions.columns import record
from gemtally.functions.numbers import finite_sum, floor_div
from gemtally.operators.sequences import Sequences, position
from gemtally.sources.activity import kind_counts, read_activity
from gemtally.storage import materialize

FEATURE_COLUMNS = ("purchases", "spend", "ads")
# Clustering stops once an iteration reassigns at most this fraction of users.
CONVERGENCE_THRESHOLD = 0.02

Point = list[float]


def segment_buyers(buyers: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a ``segment`` column by running k-means on the log-transformed ``FEATURE_COLUMNS``.

    Centroids are initialized from equal-sized spend buckets, which ``pyspark.ml``'s KMeans doesn't support.
    This makes the result reproducible on any cluster, with inertia no higher than that of the initial buckets.
    Each iteration runs one aggregation over ``buyers``, so materialize it first.
    """
    num_users = buyers.count()
    ranked_by_spend = (
        Sequences.of(buyers, [], ["spend", "user_id"]).scan(place=position()).rows
    )
    initial_clusters = ranked_by_spend.groupBy(
        _ntile_bucket(num_users, num_segments).alias("segment")
    ).agg(_centroid().alias("mean"))
    centroids = [cluster.mean for cluster in sorted(initial_clusters.collect())]
    previous_centroids = None
    while centroids:
        is_reassigned = (
            lit(True)
            if previous_centroids is None
            else _nearest_centroid(centroids) != _nearest_centroid(previous_centroids)
        )
        farthest_point = F.max(
            record(
                distance=array_min(_squared_distances(centroids)),
                point=array(*_log_features()),
            )
        )
        clusters = sorted(
            buyers.groupBy(_nearest_centroid(centroids).alias("segment"))
            .agg(
                _centroid().alias("mean"),
                count_if(is_reassigned).alias("moved"),
                farthest_point.alias("farthest"),
            )
            .collect()
        )
        new_centroids = [cluster.mean for cluster in clusters]
        outlier = max(cluster.farthest for cluster in clusters)
        if len(clusters) < num_segments and outlier.distance > 1e-18:
            centroids = [*new_centroids, outlier.point]
            previous_centroids = None
        elif (
            sum(cluster.moved for cluster in clusters)
            <= CONVERGENCE_THRESHOLD * num_users
        ):
            return buyers.withColumn("segment", _nearest_centroid(previous_centroids))
        else:
            centroids, previous_centroids = new_centroids, centroids
    return buyers.withColumn("segment", lit(0))


def _ntile_bucket(num_users: int, num_buckets: int) -> Column:
    """Return the zero-based NTILE bucket for the rank in ``place``. Any remainder goes to the first buckets."""
    bucket_size, remainder = divmod(num_users, num_buckets)
    index = col("place") - 1
    in_larger_bucket = index < remainder * (bucket_size + 1)
    return when(in_larger_bucket, floor_div(index, bucket_size + 1)).otherwise(
        floor_div(index - remainder, max(bucket_size, 1))
    )


def _log_features() -> list[Column]:
    return [log1p(feature) for feature in FEATURE_COLUMNS]


def _centroid() -> Column:
    return array(*map(avg, _log_features()))


def _squared_distances(centroids: list[Point]) -> Column:
    """Return the squared Euclidean distance from a user's feature vector to each centroid."""

    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(log1p({feature}) - {coordinate!r}D, 2)"
            for feature, coordinate in zip(FEATURE_COLUMNS, centroid)
        )

    return expr(f"array({', '.join(map(build_distance_sql, centroids))})")


def _nearest_centroid(centroids: list[Point]) -> Column:
    distances = _squared_distances(centroids)
    return (array_position(distances, array_min(distances)) - 1).cast("int")


def spender_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's purchase count, spend and ad count, and assign them to one of five segments.

    Use the segments to target offers, for example at heavy spenders or at users who see many ads but rarely buy.
    Spend includes positive prices only.
    """
    buyers = (
        read_activity(spark, data_dir)
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            *kind_counts(),
            finite_sum(when(col("price") > 0, col("price"))).alias("spend"),
        )
        .filter(col("purchases") > 0)
    )
    return segment_buyers(
        materialize(buyers.select("user_id", *FEATURE_COLUMNS), "buyers")
    )
