"""Daily spend forecasts per campaign."""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    median,
    pmod,
    sqrt,
    when,
)

from adtally.operators.rollup import collapse, cast_amounts_to_double
from adtally.session import materialize

HALF_LIFE_DAYS = 5
_MIN_WEEKDAY_FACTOR = 1e-3
# Cap daily spend at this multiple of the week's median, so spikes do not distort the weekday factors.
_SPIKE_FACTOR = 3


def forecast_spend(rollup: DataFrame, start_date: date, days: int = 7) -> DataFrame:
    """Forecast ``days`` days from ``start_date`` for each campaign with prior history, alongside the actual spend.

    The forecast is the campaign's level times a weekday factor shared by all campaigns. The level is an exponentially
    weighted median of all prior days, so it is robust to spikes but adapts when a campaign starts or stops.
    Window partitions hold one row per day with spend.
    """
    offset = datediff("event_date", lit(start_date)).alias("offset")
    daily_spend = materialize(
        cast_amounts_to_double(collapse(rollup)).select(
            "campaign_id", offset, "spend_usd"
        )
    )
    campaign_window = Window.partitionBy("campaign_id")
    history = daily_spend.filter("offset < 0").withColumns(
        {
            "spend": greatest("spend_usd", lit(0.0)),
            "age": -F.min("offset").over(campaign_window),
        }
    )
    factors = _compute_weekday_factors(history)
    factor = get(lit(factors), pmod("offset", 7))
    decay = 0.5 ** (1 / HALF_LIFE_DAYS)

    # Missing days have level 0. They are included through the total weight, a geometric series per weekday.
    total_weight = sum(
        factors[-lag]
        * decay**lag
        * (1 - F.pow(decay**7, floor((col("age") - lag) / 7) + 1))
        / (1 - decay**7)
        for lag in range(1, 8)
    )
    cumulative_weight = F.sum(F.pow(decay, -col("offset")) * factor).over(
        campaign_window.orderBy(desc("level"))
    )
    levels = (
        history.withColumn("level", col("spend") / factor)
        .withColumn(
            "level",
            when(2 * cumulative_weight > total_weight, col("level")).otherwise(0.0),
        )
        .groupBy("campaign_id")
        .agg(F.max("level").alias("level"))
    )
    return (
        levels.withColumn("offset", explode(lit(list(range(days)))))
        .join(daily_spend, ["campaign_id", "offset"], "left")
        .select(
            "campaign_id",
            date_add(lit(start_date), "offset").alias("event_date"),
            coalesce("spend_usd", lit(0.0)).alias("actual_usd"),
            (col("level") * factor).alias("forecast_usd"),
        )
    )


def _compute_weekday_factors(history: DataFrame) -> list[float]:
    """Compute each weekday's spend relative to the daily average, starting from the first forecast day's weekday.

    Only complete weeks are used. Each campaign-week is weighted by the square root of its spend, so the largest
    campaigns do not dominate.
    """
    week_window = Window.partitionBy("campaign_id", floor(col("offset") / 7))
    spend_by_weekday = (
        history.filter(col("offset") >= -7 * floor(col("age") / 7))
        .filter("spend > 0")
        .withColumn(
            "spend", least("spend", _SPIKE_FACTOR * median("spend").over(week_window))
        )
        .withColumn("spend", col("spend") / sqrt(F.sum("spend").over(week_window)))
        .groupBy(pmod("offset", 7))
        .sum("spend")
    )
    totals = dict(spend_by_weekday.collect())
    if not totals:
        return [1.0] * 7
    return [
        max(
            7 * totals.get(weekday, 0) / math.fsum(totals.values()), _MIN_WEEKDAY_FACTOR
        )
        for weekday in range(7)
    ]
