"""Committed offsets and lag of consumer groups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, struct, when

from adtally.operators.skew import Lookup

_OFFSET_KEY = ("consumer_group", "topic", "partition_id")


def filter_commits(commits: DataFrame, group: str, topic: str) -> DataFrame:
    """Return the offset commits for the given consumer group and topic."""
    return commits.filter((col("consumer_group") == group) & (col("topic") == topic))


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per group and partition, by commit time rather than offset so rewinds take effect."""
    latest = F.max(struct("committed_at", "next_offset")).alias("latest")
    return commits.groupBy(*_OFFSET_KEY).agg(latest).select(*_OFFSET_KEY, "latest.*")


def compute_consumer_lag(
    records: DataFrame,
    commits: DataFrame,
    topic: str | None = None,
    group: str | None = None,
) -> DataFrame:
    """Count unread records per consumer group and partition, for ``topic`` or for all topics the group consumes.

    Lag is a record count because offsets have gaps. A partition without a commit is entirely unread.
    If ``group`` is given, only that group is reported, even if it has no commits yet.
    """
    if topic:
        records, commits = (
            df.filter(col("topic") == topic) for df in (records, commits)
        )
    partitions = records.select("topic", "partition_id").distinct()
    if group:
        group_partitions = partitions.withColumn("consumer_group", lit(group))
    else:
        group_partitions = (
            commits.select("consumer_group", "topic")
            .distinct()
            .join(partitions, "topic")
        )
    committed_offsets = group_partitions.join(
        get_latest_commits(commits).drop("committed_at"), list(_OFFSET_KEY), "left"
    )
    record_offsets = records.select(
        "topic", "partition_id", "record_offset", "appended_at"
    )
    is_unread = isnull("next_offset") | (col("record_offset") >= col("next_offset"))
    return (
        Lookup(committed_offsets, ["topic", "partition_id"])
        .join(record_offsets)
        .groupBy(*_OFFSET_KEY, "next_offset")
        .agg(
            count_if(is_unread).alias("backlog"),
            F.min(when(is_unread, col("appended_at"))).alias("oldest_waiting_at"),
        )
    )
