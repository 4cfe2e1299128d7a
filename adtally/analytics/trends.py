"""Daily time series analytics for campaigns.

Window functions here run over one row per campaign and day, so partition size is bounded by the
number of days regardless of a campaign's traffic.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lead,
    lit,
    sequence,
    stddev_samp,
    try_divide,
    when,
)

from adtally.functions.numbers import ratio
from adtally.operators.rollup import collapse, cast_amounts_to_double
from adtally.schemas import MEASURES


def build_daily_series(rollup: DataFrame) -> DataFrame:
    """Return one row per campaign and day from its first date to its last, zero-filling missing days."""
    next_date = lead("event_date").over(_campaign_date_window())
    days_until_next = coalesce(datediff(next_date, "event_date"), lit(1))
    return (
        collapse(rollup)
        .withColumn("days", days_until_next)
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .select(
            "campaign_id",
            date_add("event_date", "offset").alias("event_date"),
            *(
                when(col("offset") == 0, col(name)).otherwise(0).alias(name)
                for name in MEASURES
            ),
        )
    )


def compute_rolling_kpis(rollup: DataFrame) -> DataFrame:
    """Compute daily and cumulative spend, trailing seven-day KPIs and week-over-week spend change per campaign."""
    trailing_week = _campaign_date_window().rowsBetween(-6, 0)
    previous_week = _campaign_date_window().rowsBetween(-13, -7)
    impressions, clicks, conversions, spend = (
        F.sum(name).over(trailing_week)
        for name in ("impressions", "clicks", "conversions", "spend_usd")
    )
    series = build_daily_series(rollup).select(
        "campaign_id",
        "event_date",
        "spend_usd",
        F.sum("spend_usd")
        .over(_campaign_date_window().rowsBetween(Window.unboundedPreceding, 0))
        .alias("spend_to_date"),
        impressions.alias("impressions_7d"),
        clicks.alias("clicks_7d"),
        spend.alias("spend_7d"),
        ratio(clicks, impressions).alias("ctr_7d"),
        ratio(spend, conversions).alias("cpa_7d"),
        (spend - coalesce(F.sum("spend_usd").over(previous_week), lit(0))).alias(
            "spend_change_7d"
        ),
    )
    return cast_amounts_to_double(series)


def detect_spend_anomalies(
    rollup: DataFrame, baseline_days: int = 28, threshold: float = 3.0
) -> DataFrame:
    """Return days whose spend is more than ``threshold`` standard deviations from the preceding days' mean."""
    baseline_window = _campaign_date_window().rowsBetween(-baseline_days, -1)
    spend_with_baseline = build_daily_series(rollup).select(
        "campaign_id",
        "event_date",
        col("spend_usd").cast("double").alias("spend"),
        (F.sum("spend_usd").over(baseline_window).cast("double") / baseline_days).alias(
            "baseline_mean"
        ),
        stddev_samp("spend_usd").over(baseline_window).alias("baseline_sd"),
        count("*").over(baseline_window).alias("history"),
    )
    z_score = try_divide(col("spend") - col("baseline_mean"), "baseline_sd")
    return (
        spend_with_baseline.withColumn("z_score", z_score)
        .filter((col("history") == baseline_days) & (F.abs("z_score") > threshold))
        .withColumnRenamed("spend", "spend_usd")
        .drop("history")
    )


def _campaign_date_window() -> WindowSpec:
    return Window.partitionBy("campaign_id").orderBy("event_date")
