"""Invalid traffic detection: unmatched events, click bursts and click rings."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    split,
    when,
)

from adtally.functions.numbers import money_sum
from adtally.functions.times import to_micros
from adtally.operators.components import connected_components
from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.rollup import cast_amounts_to_double
from adtally.operators.skew import with_group_totals
from adtally.operators.timeline import (
    SWEEP_ORDER,
    VIEWER_KEY,
    event_time_micros,
    to_window_boundaries,
)
from adtally.session import materialize

# Maximum delay from a win to its impression, and from an impression to its click.
RENDER_WINDOW = timedelta(seconds=60)
CLICK_WINDOW = timedelta(hours=1)


def flag_unmatched_events(facts: DataFrame) -> DataFrame:
    """Flag known users' wins and clicks as ``unmatched`` when they have no matching impression.

    Each event is matched to the latest impression for the same user, campaign and publisher as of the
    end of its window. ``gap`` is the time from that impression to the window end, in microseconds.
    """
    is_win = col("is_win") == 1
    timeline = filter_known_users(facts, "impression", "win", "click").withColumns(
        {
            "at": event_time_micros() + col("is_win") * to_micros(RENDER_WINDOW),
            "phase": 1 - col("is_impression"),
        }
    )
    impression_time = when(col("is_impression") == 1, col("at"))
    with_last_impression = with_running_aggregates(
        timeline,
        [*VIEWER_KEY, "publisher_domain"],
        SWEEP_ORDER,
        shown_at=(F.max, impression_time),
    )
    max_gap = when(is_win, to_micros(RENDER_WINDOW)).otherwise(to_micros(CLICK_WINDOW))
    gap = col("at") - col("shown_at")
    return with_last_impression.withColumns(
        {"gap": gap, "unmatched": gap.isNull() | (gap > max_gap)}
    )


def compute_delivery_discrepancies(facts: DataFrame) -> DataFrame:
    """Summarize paid wins with no subsequent impression and clicks with no preceding impression, by publisher."""
    is_unmatched_win, is_unmatched_click = (
        col("unmatched") & (col(flag) == 1) for flag in ("is_win", "is_click")
    )
    return cast_amounts_to_double(
        flag_unmatched_events(facts)
        .filter("is_impression = 0")
        .withColumn("unshown_revenue", when(is_unmatched_win, col("revenue_usd")))
        .groupBy("publisher_domain")
        .agg(
            F.sum("is_win").alias("wins"),
            count_if(is_unmatched_win).alias("unshown_wins"),
            money_sum("unshown_revenue").alias("unshown_spend_usd"),
            F.sum("is_click").alias("clicks"),
            count_if(is_unmatched_click).alias("orphan_clicks"),
        )
    )


def detect_click_bursts(
    facts: DataFrame, min_clicks: int = 5, window: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find users with at least ``min_clicks`` clicks within a sliding ``window``."""
    clicks = filter_known_users(facts, "click").select(
        "user_id", "event_time", "publisher_domain"
    )
    # For clicks with equal timestamps, only the last has the full count. That suffices for max_burst and first_burst_at.
    rolling_counts = with_running_aggregates(
        to_window_boundaries(clicks, after=window),
        ["user_id"],
        SWEEP_ORDER,
        burst=(F.sum, col("sign")),
    )
    return (
        rolling_counts.filter("sign > 0")
        .groupBy("user_id")
        .agg(
            F.max("burst").alias("max_burst"),
            F.min(when(col("burst") >= min_clicks, col("event_time"))).alias(
                "first_burst_at"
            ),
            count("*").alias("clicks"),
            count_distinct(nullif("publisher_domain", lit(""))).alias("publishers"),
        )
        .filter(col("max_burst") >= min_clicks)
    )


def detect_click_rings(facts: DataFrame, min_clicks: int = 3) -> DataFrame:
    """Find click rings: connected components of user-publisher edges with at least ``min_clicks`` clicks.

    Each ring is identified by its smallest user ID.
    """
    user_node = concat(lit("user:"), "user_id")
    publisher_node = concat(lit("publisher:"), "publisher_domain")
    edges = materialize(
        filter_known_users(facts, "click")
        .filter("publisher_domain != ''")
        .groupBy(user_node.alias("a"), publisher_node.alias("b"))
        .agg(count("*").alias("clicks"))
        .filter(col("clicks") >= min_clicks)
    )
    user_clicks = edges.groupBy(col("a").alias("node")).agg(
        F.sum("clicks").alias("clicks")
    )
    node_parts = split("node", ":", 2)
    nodes = (
        connected_components(edges.select("a", "b"))
        .join(user_clicks, "node", "left")
        .select(
            "component",
            node_parts[0].alias("node_kind"),
            node_parts[1].alias("node_id"),
            "clicks",
        )
    )
    is_user = col("node_kind") == "user"
    return with_group_totals(
        nodes,
        ["component"],
        ring_id=F.min(when(is_user, col("node_id"))),
        ring_users=count_if(is_user),
        ring_publishers=count_if(~is_user),
        ring_clicks=F.sum("clicks"),
    ).drop("component", "clicks")
