"""Budget pacing: spend rates and projected exhaustion dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    date_add,
    datediff,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from adtally.operators.rollup import collapse, filter_by_campaign_and_date
from adtally.operators.skew import Lookup
from adtally.schemas import MONEY


def compute_budget_pacing(
    budgets: DataFrame, rollup: DataFrame, as_of: date
) -> DataFrame:
    """Compute each budget's status on ``as_of``, spend to date, projected spend and exhaustion date (``runs_out_on``).

    A budget is "invalid" if its dates are reversed or its amount is not positive, "upcoming" before its flight,
    "exhausted" once the flight's cumulative spend has reached it at the end of any day, and otherwise "ended" or
    "running". Overlapping budgets are each evaluated against the campaign's full spend.
    """
    as_of_date = lit(as_of)
    start = col("start_date")
    end = col("end_date")
    is_valid = ((start <= end) & (col("budget_usd") > 0)).eqNullSafe(True)
    budget = col("budget_usd").try_cast(MONEY)
    daily_spend = collapse(filter_by_campaign_and_date(rollup, date_to=as_of)).select(
        "campaign_id", "event_date", "spend_usd"
    )
    # Each window partition has one row per day of a single flight.
    cumulative_spend = F.sum("spend_usd").over(
        Window.partitionBy("budget_id").orderBy("event_date")
    )
    flights = (
        Lookup(daily_spend, ["campaign_id"])
        .join(budgets.filter(is_valid))
        .filter(col("event_date").between(start, end))
        .withColumn("exhausted_on", when(cumulative_spend >= budget, col("event_date")))
        .groupBy("budget_id")
        .agg(
            F.sum("spend_usd").cast(MONEY).alias("spend"),
            F.min("exhausted_on").alias("exhausted_on"),
        )
    )

    spend = when(is_valid, coalesce("spend", lit(0).cast(MONEY)))
    elapsed_days = when(
        is_valid & (start <= as_of_date), datediff(least(end, as_of_date), start) + 1
    )
    status = (
        when(~is_valid, "invalid")
        .when(elapsed_days.isNull(), "upcoming")
        .when(isnotnull("exhausted_on"), "exhausted")
        .when(end <= as_of_date, "ended")
        .otherwise("running")
    )
    projected_spend = spend.cast("double") * (datediff(end, start) + 1) / elapsed_days
    # Days left = remaining budget / average daily spend, computed with integer ceiling division.
    scaled_remaining = (_to_micro_units(budget) - _to_micro_units(spend)) * elapsed_days
    spend_micros = _to_micro_units(spend)
    exhausts_in_flight = (
        (status == "running")
        & (spend_micros > 0)
        & (scaled_remaining <= spend_micros * datediff(end, as_of_date))
    )
    days_left = call_function(
        "div", scaled_remaining + spend_micros - 1, spend_micros
    ).cast("int")
    return budgets.join(flights, "budget_id", "left").select(
        "budget_id",
        "campaign_id",
        "budget_usd",
        status.alias("status"),
        spend.cast("double").alias("spend_to_date"),
        projected_spend.alias("projected_spend"),
        try_divide(projected_spend, "budget_usd").alias("pace"),
        coalesce(
            "exhausted_on", when(exhausts_in_flight, date_add(as_of_date, days_left))
        ).alias("runs_out_on"),
    )


def _to_micro_units(amount: Column) -> Column:
    return (amount * 1_000_000).cast("decimal(28,0)")
