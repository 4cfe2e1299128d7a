"""Estimate each publisher's effect on click-through rate, controlling for campaign mix.

The expected clicks of a (campaign, publisher) cell are its impressions times the overall rate, a
campaign factor and a publisher factor. The two sets of factors are fitted by alternating updates
and remain DataFrames throughout.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, exp, lit, log

from adtally.operators.fixed_point import solve_fixed_point
from adtally.operators.skew import HotKeys, Lookup
from adtally.session import materialize, materialize_with_metrics

# Pseudo-count added to both observed and expected clicks to shrink each factor toward 1.
PRIOR_CLICKS = 10
TOLERANCE = 1e-9

_CAMPAIGN = "campaign_id"
_PUBLISHER = "publisher_domain"


def estimate_publisher_lift(
    facts: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return impressions, clicks and ``lift`` (the fitted factor) for each known publisher."""
    cells, metrics = materialize_with_metrics(
        facts.filter("publisher_domain != '' AND event_type IN ('impression', 'click')")
        .groupBy(_CAMPAIGN, _PUBLISHER)
        .agg(
            F.sum("is_impression").alias("impressions"),
            F.sum("is_click").alias("clicks"),
        )
        .filter("impressions > 0"),
        rate=coalesce(F.sum("clicks") / F.sum("impressions"), lit(0.0)),
    )
    hot_keys = {key: HotKeys.find(cells, [key]) for key in (_CAMPAIGN, _PUBLISHER)}
    # Shares sum to 1 within each campaign, so aggregating the cells also yields the sum of the campaign factors.
    campaigns = Lookup(
        cells.groupBy(_CAMPAIGN).agg((1 / count("*")).alias("share")),
        [_CAMPAIGN],
        size=count("*"),
    )
    cells = materialize(campaigns.join(cells, hot=hot_keys[_CAMPAIGN]))
    metric_exprs = {
        "size": count("*"),
        "total": F.sum("factor"),
        "campaign_total": F.sum("given"),
    }

    def solve_factors(key: str, fixed_factors: Lookup) -> DataFrame:
        expected_clicks = metrics["rate"] * F.sum(col("impressions") * col("factor"))
        return (
            fixed_factors.join(cells, hot=hot_keys[fixed_factors.keys[0]])
            .groupBy(key)
            .agg(
                F.sum("impressions").alias("impressions"),
                F.sum("clicks").alias("clicks"),
                F.sum(col("share") * col("factor")).alias("given"),
                (
                    (F.sum("clicks") + PRIOR_CLICKS) / (expected_clicks + PRIOR_CLICKS)
                ).alias("factor"),
            )
        )

    def solve_publisher_factors(log_factors: DataFrame) -> DataFrame:
        return solve_factors(
            _PUBLISHER,
            campaigns.revalued(
                log_factors.select(_CAMPAIGN, exp("value").alias("factor"))
            ),
        )

    def update_campaign_factors(log_factors: DataFrame) -> DataFrame:
        publishers = Lookup(
            solve_publisher_factors(log_factors).select(_PUBLISHER, "factor", "given"),
            [_PUBLISHER],
            **metric_exprs
        )
        scale = _compute_balancing_scale(
            campaigns.measures["size"], publishers.measures
        )
        rescaled = publishers.revalued(
            publishers.table.select(_PUBLISHER, (col("factor") / scale).alias("factor"))
        )
        return solve_factors(_CAMPAIGN, rescaled).select(
            _CAMPAIGN, log("factor").alias("value")
        )

    log_factors = campaigns.table.select(_CAMPAIGN, lit(0.0).alias("value"))
    if metrics["rate"]:
        log_factors = solve_fixed_point(
            log_factors, _CAMPAIGN, update_campaign_factors, tolerance
        )
    return (
        solve_publisher_factors(log_factors)
        .drop("given")
        .withColumnRenamed("factor", "lift")
    )


def _compute_balancing_scale(
    num_campaigns: int, publisher_metrics: dict[str, float]
) -> float:
    """Return the scale that best fits the prior when it multiplies campaign factors and divides publisher factors.

    This rescaling leaves expected clicks unchanged, so alternating updates alone would converge to it very slowly.
    """
    count_diff = num_campaigns - publisher_metrics["size"]
    sqrt_discriminant = math.sqrt(
        count_diff**2
        + 4 * publisher_metrics["campaign_total"] * publisher_metrics["total"]
    )
    return (count_diff + sqrt_discriminant) / (2 * publisher_metrics["campaign_total"])
