"""User segmentation by clustering on impression, click and conversion activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    log1p,
    struct,
)

from adtally.models.features import coalesce_small_partitions
from adtally.operators.facts import filter_known_users
from adtally.session import materialize, materialize_with_metrics

ACTIVITY_COLUMNS = ("impressions", "clicks", "conversions", "active_days", "campaigns")

Point = list[float]


def aggregate_user_activity(facts: DataFrame) -> DataFrame:
    """Count events, active days and distinct campaigns for each known user."""
    flags = {
        "impressions": "is_impression",
        "clicks": "is_click",
        "conversions": "is_conversion",
    }
    daily_groups = filter_known_users(facts).groupBy(
        "user_id", "event_date", "campaign_id"
    )
    return (
        daily_groups.agg(*(F.sum(flag).alias(name) for name, flag in flags.items()))
        .groupBy("user_id")
        .agg(
            *(F.sum(name).alias(name) for name in flags),
            count_distinct("event_date").alias("active_days"),
            count_distinct("campaign_id").alias("campaigns"),
        )
    )


def segment_users(facts: DataFrame, num_segments: int = 6, seed: int = 1) -> DataFrame:
    """Return each user's activity and segment, using k-means on log-scaled counts. Segment 0 is the least active.

    Most users share the same small counts with many others, so clustering runs on the distinct
    points, weighted by user count.
    """
    users = materialize(aggregate_user_activity(facts))
    points, totals = materialize_with_metrics(
        users.groupBy(*ACTIVITY_COLUMNS)
        .count()
        .withColumn("point", array(*map(log1p, ACTIVITY_COLUMNS))),
        points=count("*"),
    )
    if totals["points"] < 2:
        return users.withColumn("segment", lit(0))
    # Spark's default initialization (k-means||) can produce fewer than k centroids, which makes the fit fail.
    estimator = KMeans(
        weightCol="count",
        k=min(num_segments, totals["points"]),
        initMode="random",
        seed=seed,
        tol=1e-2,
    )
    model = estimator.fit(
        coalesce_small_partitions(points, totals["points"]).withColumn(
            "features", array_to_vector(col("point"))
        )
    )
    centroids = _reseed_empty_clusters(
        points, [centroid.tolist() for centroid in model.clusterCenters()], num_segments
    )
    return _assign_segments(users, sorted(centroids, key=sum)).drop("distance")


def _reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Replace the clusters that k-means left empty by repeatedly adding the farthest point as a centroid."""
    while True:
        nonempty_segments, (max_distance, farthest_point) = (
            _assign_segments(points, centroids)
            .agg(collect_set("segment"), F.max(struct("distance", "point")))
            .first()
        )
        centroids = [centroids[segment] for segment in sorted(nonempty_segments)]
        if len(centroids) == num_segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _assign_segments(activity: DataFrame, centroids: list[Point]) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the squared ``distance`` to it."""
    distances = [
        expr(
            " + ".join(
                f"pow(log1p({name}) - {value!r}D, 2)"
                for name, value in zip(ACTIVITY_COLUMNS, centroid, strict=True)
            )
        )
        for centroid in centroids
    ]
    min_distance = array_min("distances")
    return (
        activity.withColumn("distances", array(*distances))
        .withColumns(
            {
                "segment": (array_position("distances", min_distance) - 1).cast("int"),
                "distance": min_distance,
            }
        )
        .drop("distances")
    )
