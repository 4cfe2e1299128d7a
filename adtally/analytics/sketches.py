"""Bounded-memory reach and heavy hitter estimation using Spark's mergeable sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    spark_partition_id,
    unix_date,
)
from pyspark.sql.types import BinaryType

from adtally.operators.facts import filter_known_users
from adtally.operators.rollup import DAILY_KEY
from adtally.schemas import DATE, LONG, TEXT, struct
from adtally.sources.table import Table

# HyperLogLog with 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

AUDIENCE_SCHEMA = struct(
    campaign_id=TEXT,
    event_date=DATE,
    impressions=LONG,
    audience=BinaryType(),
    reach_estimate=LONG,
)

HEAVY_HITTER_COLUMNS = ("user_id", "publisher_domain", "creative_id")
# Partial sketches are first merged into this many buckets, so no single task has to merge them all.
_MERGE_BUCKETS = 512


def get_audience_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of :func:`daily_audiences`."""
    return Table(spark, path, AUDIENCE_SCHEMA, sort_by=["campaign_id"])


def daily_audiences(facts: DataFrame) -> DataFrame:
    """Count known users' impressions and build an HLL sketch of their ids per campaign and day."""
    return _build_audience_sketches(facts, *DAILY_KEY)


def merge_audiences(audiences: DataFrame, keys: Sequence[str] = DAILY_KEY) -> DataFrame:
    """Merge HLL sketches by key, so a user present in multiple sketches is counted once."""
    merged_sketch = hll_union_agg("audience").alias("audience")
    return _with_reach_estimate(
        audiences.groupBy(*keys).agg(
            F.sum("impressions").alias("impressions"), merged_sketch
        )
    )


def estimate_rolling_reach(audiences: DataFrame, days: int = 7) -> DataFrame:
    """Compute impressions and estimated reach over a trailing window, using only the daily sketches."""
    trailing_window = (
        Window.partitionBy("campaign_id")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return audiences.select(
        "campaign_id",
        "event_date",
        F.sum("impressions").over(trailing_window).alias(f"impressions_{days}d"),
        hll_sketch_estimate(hll_union_agg("audience").over(trailing_window)).alias(
            f"reach_{days}d"
        ),
    )


def estimate_reach_by_scope(facts: DataFrame) -> DataFrame:
    """Estimate reach per campaign, per advertiser and overall in a single pass over the facts."""
    scopes_expr = "stack(3, 'campaign', campaign_id, 'advertiser', advertiser_id, 'all', '') AS (scope, scope_id)"
    partial_sketches = _build_audience_sketches(
        facts, "campaign_id", "advertiser_id"
    ).selectExpr(scopes_expr, "impressions", "audience")
    return merge_audiences(partial_sketches, ["scope", "scope_id"]).drop("audience")


def find_heavy_hitters(
    facts: DataFrame,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
    min_share: float = 0.002,
) -> DataFrame:
    """Find all values that occur in at least ``min_share`` of a column's non-empty rows.

    Values below half that share are never returned. One frequent-items sketch per column is built in a
    single pass. With 20 / min_share counters, the frequency error is under a fifth of ``min_share``,
    so filtering at three quarters of ``min_share`` satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    num_counters = math.ceil(20 / min_share)
    partial_sketches = (
        facts.withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .unpivot("lane", list(columns), "column_name", "item")
        .filter("item != ''")
        .groupBy("column_name", "lane")
        .agg(
            expr(f"approx_top_k_accumulate(item, {num_counters})").alias("sketch"),
            count("*").alias("rows"),
        )
    )
    top_items = expr(f"approx_top_k_estimate(sketch, {top_k})")
    return (
        partial_sketches.groupBy("column_name")
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
        .select(
            "column_name",
            inline(top_items).alias("item", "rows_estimate"),
            "total_rows",
        )
        .filter(col("rows_estimate") >= 0.75 * min_share * col("total_rows"))
    )


def _build_audience_sketches(facts: DataFrame, *keys: str) -> DataFrame:
    user_sketch = hll_sketch_agg("user_id", HLL_PRECISION).alias("audience")
    return _with_reach_estimate(
        filter_known_users(facts, "impression")
        .groupBy(*keys)
        .agg(count("*").alias("impressions"), user_sketch)
    )


def _with_reach_estimate(audiences: DataFrame) -> DataFrame:
    return audiences.withColumn("reach_estimate", hll_sketch_estimate("audience"))
