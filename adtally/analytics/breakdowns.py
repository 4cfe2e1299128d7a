"""Delivery and spend, broken down by the fact table's dimensions."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count_if,
    date_sub,
    desc,
    grouping_id,
    least,
    lit,
    sqrt,
    when,
)

from adtally.functions.numbers import money_sum, ratio
from adtally.functions.times import utc_date, utc_hour
from adtally.operators.ordering import top_per_group
from adtally.operators.rollup import (
    cast_amounts_to_double,
    rollup_sums,
    aggregate_facts,
    with_kpis,
)
from adtally.operators.skew import Lookup, with_group_totals
from adtally.schemas import MEASURES
from adtally.session import materialize

CUBE_DIMENSIONS = ("placement_type", "device_type", "geo_country")
HIERARCHY = ("advertiser_id", "campaign_id", "line_item_id", "creative_id")


def build_kpi_cube(
    facts: DataFrame, dimensions: tuple[str, ...] = CUBE_DIMENSIONS
) -> DataFrame:
    """Compute campaign KPIs for every subset of the dimensions; a null dimension marks a subtotal over its values."""
    # Pre-aggregate at the finest grain so that fact rows are not duplicated for each grouping set.
    base_totals = aggregate_facts(facts, "campaign_id", *dimensions)
    grouping_sets = [
        ["campaign_id", *subset]
        for size in range(len(dimensions) + 1)
        for subset in combinations(dimensions, size)
    ]
    return with_kpis(
        base_totals.groupingSets(grouping_sets, "campaign_id", *dimensions).agg(
            *rollup_sums()
        )
    )


def build_drilldown(facts: DataFrame) -> DataFrame:
    """Aggregate every hierarchy level from grand total to creative, with each node's share of its parent's spend."""
    depth = lit(len(HIERARCHY)) - bit_count(grouping_id())
    nodes = materialize(
        aggregate_facts(facts, *HIERARCHY)
        .rollup(*HIERARCHY)
        .agg(depth.alias("depth"), *rollup_sums())
    )
    levels = array(*HIERARCHY)
    parents = nodes.filter(col("depth") < len(HIERARCHY)).select(
        F.slice(levels, 1, col("depth")).alias("parent"),
        col("spend_usd").alias("parent_spend"),
    )
    has_parent = col("depth") > 0
    children = nodes.withColumn(
        "parent", when(has_parent, F.slice(levels, 1, col("depth") - 1))
    )
    share = when(has_parent, ratio("spend_usd", "parent_spend")).alias(
        "parent_spend_share"
    )
    return cast_amounts_to_double(
        Lookup(parents, ["parent"])
        .join(children, "left")
        .select("depth", *HIERARCHY, *MEASURES, share)
    )


def compute_daypart_kpis(facts: DataFrame) -> DataFrame:
    """Compute campaign KPIs by UTC weekday (1 is Monday) and hour."""
    weekday = (F.weekday(utc_date("event_time")) + 1).alias("utc_weekday")
    return with_kpis(
        aggregate_facts(
            facts, "campaign_id", weekday, utc_hour("event_time").alias("utc_hour")
        )
    )


def get_top_publishers(facts: DataFrame, size: int = 10) -> DataFrame:
    """Return each campaign's top publishers by spend, with their share of total campaign spend.

    Empty publisher domains are excluded from the ranking but count toward the total.
    """
    publisher_totals = materialize(
        aggregate_facts(facts, "campaign_id", "publisher_domain").drop(
            "wins", "conversions"
        )
    )
    campaign_totals = publisher_totals.groupBy("campaign_id").agg(
        F.sum("spend_usd").alias("campaign_spend")
    )
    order_by = [desc("spend_usd"), "publisher_domain"]
    top_publishers = top_per_group(
        publisher_totals.filter("publisher_domain != ''"),
        ["campaign_id"],
        order_by,
        size,
        "spend_rank",
    )
    return cast_amounts_to_double(
        top_publishers.join(campaign_totals, "campaign_id")
    ).select(
        "campaign_id",
        "spend_rank",
        "publisher_domain",
        "impressions",
        "clicks",
        "spend_usd",
        ratio("spend_usd", "campaign_spend").alias("spend_share"),
    )


def compute_creative_significance(facts: DataFrame) -> DataFrame:
    """Run a two-proportion z-test of each creative's click-through rate against the rest of its campaign."""
    creatives = (
        aggregate_facts(facts.filter("creative_id != ''"), "campaign_id", "creative_id")
        .filter("impressions > 0")
        .select(
            "campaign_id",
            "creative_id",
            "impressions",
            least("clicks", "impressions").alias("clicks"),
        )
    )
    with_campaign_totals = with_group_totals(
        creatives, ["campaign_id"], shown=F.sum("impressions"), clicked=F.sum("clicks")
    )
    impressions = col("impressions")
    clicks = col("clicks")
    rest_impressions = col("shown") - impressions
    rest_clicks = col("clicked") - clicks
    pooled_ctr = col("clicked") / col("shown")
    standard_error = sqrt(
        pooled_ctr * (1 - pooled_ctr) * (1 / impressions + 1 / rest_impressions)
    )
    is_testable = (rest_impressions > 0) & (pooled_ctr > 0) & (pooled_ctr < 1)
    return with_campaign_totals.select(
        *creatives.columns,
        rest_impressions.alias("rest_impressions"),
        rest_clicks.alias("rest_clicks"),
        when(
            is_testable,
            (clicks / impressions - rest_clicks / rest_impressions) / standard_error,
        ).alias("z_score"),
    )


def compute_roas(facts: DataFrame) -> DataFrame:
    """Compute return on ad spend (ROAS) by campaign and week, with weeks starting on Monday."""
    week_start = date_sub("event_date", F.weekday("event_date")).alias("week_start")
    value_usd = when(col("is_conversion") == 1, col("conversion_value_usd")).otherwise(
        0.0
    )
    weekly_totals = facts.groupBy("campaign_id", week_start).agg(
        F.sum("is_conversion").alias("conversions"),
        F.sum(value_usd).alias("value_usd"),
        money_sum("revenue_usd").alias("spend_usd"),
    )
    return cast_amounts_to_double(weekly_totals).withColumns(
        {
            "roas": ratio("value_usd", "spend_usd"),
            "value_per_conversion": ratio("value_usd", "conversions"),
        }
    )


def compute_video_completion(facts: DataFrame) -> DataFrame:
    """Compute starts, completions and cost per completed view for each creative with video events."""
    creatives = facts.groupBy("campaign_id", "creative_id").agg(
        F.sum("is_impression").alias("impressions"),
        count_if(col("event_type") == "video_start").alias("starts"),
        count_if(col("event_type") == "video_complete").alias("completes"),
        money_sum("revenue_usd").alias("spend_usd"),
    )
    return cast_amounts_to_double(
        creatives.filter("starts + completes > 0")
    ).withColumns(
        {
            "completion_rate": ratio("completes", "starts"),
            "cost_per_complete": ratio("spend_usd", "completes"),
        }
    )
