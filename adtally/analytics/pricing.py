"""Auction clearing price statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, percentile_approx, when

from adtally.functions.numbers import ratio
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.skew import HotKeys, Lookup
from adtally.session import materialize

GUIDE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def filter_priced_wins(facts: DataFrame) -> DataFrame:
    """Return win events with a non-null, positive clearing price."""
    return facts.filter("event_type = 'win' AND clearing_price_cpm > 0")


def compute_auction_price_stats(facts: DataFrame) -> DataFrame:
    """Compute exact price percentiles and price-to-bid metrics per publisher and placement.

    Wins are pre-aggregated by distinct price and percentiles are derived from the cumulative count.
    This avoids buffering all of a publisher's prices in one task, as Spark's ``percentile`` would.
    """
    group_keys = ["publisher_domain", "placement_type"]
    price = col("clearing_price_cpm")
    bid = col("bid_price_cpm")
    wins = col("wins")
    price_levels = materialize(
        filter_priced_wins(facts)
        .groupBy(*group_keys, price)
        .agg(
            count("*").alias("wins"),
            count_if(bid > 0).alias("with_bid"),
            F.sum(when(bid > 0, bid)).alias("bids"),
            count_if((bid > 0) & (price > bid)).alias("above_bid"),
        )
    )
    hot_keys = HotKeys.find(price_levels, group_keys)
    ranked = with_running_aggregates(
        price_levels,
        group_keys,
        ["clearing_price_cpm"],
        hot=hot_keys,
        position=(F.sum, wins),
    )
    group_sizes = Lookup(
        price_levels.groupBy(*group_keys).agg(F.sum(wins).alias("priced_wins")),
        group_keys,
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("position") * 100 >= col("priced_wins") * percent, price))

    return (
        group_sizes.join(ranked, hot=hot_keys)
        .groupBy(*group_keys, "priced_wins")
        .agg(
            (F.sum(price * wins) / F.sum(wins)).alias("mean_cpm"),
            percentile(50).alias("median_cpm"),
            percentile(90).alias("p90_cpm"),
            ratio(F.sum(price * col("with_bid")), F.sum("bids")).alias("paid_to_bid"),
            F.sum("above_bid").alias("above_bid"),
        )
    )


def build_price_guide(facts: DataFrame) -> DataFrame:
    """Compute approximate price quantiles per placement, device and country in bounded memory."""
    group_keys = ["placement_type", "device_type", "geo_country"]
    quantiles = percentile_approx(
        "clearing_price_cpm", list(GUIDE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_priced_wins(facts)
        .groupBy(*group_keys)
        .agg(count("*").alias("priced_wins"), quantiles.alias("quantiles"))
        .select(
            *group_keys,
            "priced_wins",
            *(
                get("quantiles", i).alias(name)
                for i, name in enumerate(GUIDE_QUANTILES)
            ),
        )
    )
