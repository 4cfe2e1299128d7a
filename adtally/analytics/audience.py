"""Exact reach, frequency and overlap.

Distinct user counts use two-stage aggregation, by user and then by campaign, to limit skew. Large
campaigns are distributed across tasks by user, and high-volume users are pre-aggregated before the shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, when

from adtally.functions.numbers import ratio
from adtally.operators.facts import filter_known_users
from adtally.operators.pairs import count_shared_groups
from adtally.operators.skew import Lookup
from adtally.session import materialize


def compute_reach_frequency(facts: DataFrame) -> DataFrame:
    """Compute unique reach and impression frequency for each campaign."""
    per_user = (
        facts.filter("event_type = 'impression'")
        .groupBy("campaign_id", "user_id")
        .count()
    )
    frequency = when(col("user_id") != "", col("count")).otherwise(0)
    reach = count_if(frequency > 0)
    return per_user.groupBy("campaign_id").agg(
        F.sum("count").alias("impressions"),
        F.sum(col("count") - frequency).alias("anonymous_impressions"),
        reach.alias("reach"),
        count_if(frequency >= 3).alias("reach_3plus"),
        F.max(frequency).alias("max_frequency"),
        ratio(F.sum(frequency), reach).alias("mean_frequency"),
    )


def compute_frequency_response(facts: DataFrame) -> DataFrame:
    """Compute the shares of users who clicked and who converted, by campaign and impression frequency."""
    per_user = (
        filter_known_users(facts)
        .groupBy("campaign_id", "user_id")
        .agg(
            F.sum("is_impression").alias("frequency"),
            F.max("is_click").alias("clicked"),
            F.max("is_conversion").alias("converted"),
        )
    )
    return (
        per_user.groupBy("campaign_id", "frequency")
        .agg(
            count("*").alias("user_count"),
            F.sum("clicked").alias("clickers"),
            F.sum("converted").alias("converters"),
        )
        .withColumn("click_share", ratio("clickers", "user_count"))
        .withColumn("convert_share", ratio("converters", "user_count"))
    )


def compute_reach_curve(facts: DataFrame) -> DataFrame:
    """Compute daily reach, new users and cumulative reach for each campaign."""
    user_days = (
        filter_known_users(facts, "impression")
        .select("campaign_id", "user_id", "event_date")
        .distinct()
    )
    # Both windows have at most one row per day in each partition.
    first_seen_date = F.min("event_date").over(
        Window.partitionBy("campaign_id", "user_id")
    )
    cumulative_window = Window.partitionBy("campaign_id").orderBy("event_date")
    return (
        user_days.withColumn("is_new", col("event_date") == first_seen_date)
        .groupBy("campaign_id", "event_date")
        .agg(count("*").alias("daily_reach"), count_if("is_new").alias("new_users"))
        .withColumn("reach_to_date", F.sum("new_users").over(cumulative_window))
    )


def compute_campaign_overlap(facts: DataFrame) -> DataFrame:
    """Compute audience overlap for each pair of an advertiser's campaigns with at least one shared user."""
    audiences = materialize(
        filter_known_users(facts, "impression")
        .filter("advertiser_id != ''")
        .select("advertiser_id", "campaign_id", "user_id")
        .distinct()
    )
    reach_lookup = Lookup(
        audiences.groupBy("advertiser_id", "campaign_id").count(),
        ["advertiser_id", "campaign_id"],
    )
    pairs = count_shared_groups(
        audiences, "user_id", "campaign_id", scope=["advertiser_id"]
    )
    pairs = reach_lookup.join(
        reach_lookup.join(pairs, campaign_id="a", count="reach_a"),
        campaign_id="b",
        count="reach_b",
    )
    return pairs.select(
        "advertiser_id",
        col("a").alias("campaign_a"),
        col("b").alias("campaign_b"),
        "reach_a",
        "reach_b",
        col("shared").alias("shared_users"),
        expr("shared / (reach_a + reach_b - shared)").alias("jaccard"),
    )
