"""Rollup totals and KPIs. Only sums are stored, so rollups stay additive; ratios are computed last."""

from datetime import date
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from adtally.functions.numbers import money_sum, ratio, ratio_or_null, round_half_even
from adtally.operators.ordering import with_row_numbers
from adtally.schemas import COUNTS, FLAG_BY_COUNT, MEASURES, MONEY

DAILY_KEY = ("event_date", "campaign_id")
KPI_PLACES = 4

# Each KPI's numerator and denominator. There is no bid event, so win rate is relative to impressions.
KPIS = {
    "ctr": ("clicks", "impressions"),
    "cvr": ("conversions", "clicks"),
    "cpc_usd": ("spend_usd", "clicks"),
    "cpa_usd": ("spend_usd", "conversions"),
    "win_rate": ("wins", "impressions"),
}


def filter_by_campaign_and_date(
    df: DataFrame,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Filter facts or rollup rows by campaign (None or '' means all) and optional, inclusive date bounds."""
    if campaign:
        df = df.filter(col("campaign_id") == campaign)
    if date_from:
        df = df.filter(col("event_date") >= date_from)
    if date_to:
        df = df.filter(col("event_date") <= date_to)
    return df


def fact_sums() -> list[Column]:
    """Return aggregate expressions that compute the four event counts and exact spend from facts."""
    counts = [
        F.sum(flag_col).alias(count_col)
        for count_col, flag_col in FLAG_BY_COUNT.items()
    ]
    return [*counts, money_sum("revenue_usd").alias("spend_usd")]


def rollup_sums() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated counts and exact spend."""
    counts = [F.sum(count_col).alias(count_col) for count_col in COUNTS]
    return [*counts, F.sum("spend_usd").cast(MONEY).alias("spend_usd")]


def aggregate_facts(facts: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate facts into counts and exact spend per key."""
    return facts.groupBy(*keys).agg(*fact_sums())


def total_rollup(rollup: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate partial totals into counts and exact spend per key."""
    return rollup.groupBy(*keys).agg(*rollup_sums())


def daily_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate facts into one row per day and campaign."""
    return aggregate_facts(facts, *DAILY_KEY)


def collapse(rollup: DataFrame) -> DataFrame:
    """Sum the rollup rows that share a day and campaign."""
    return total_rollup(rollup, *DAILY_KEY)


def has_nonzero_totals() -> Column:
    """Return whether any of a row's counts or its spend is nonzero."""
    return reduce(or_, (col(name) != 0 for name in MEASURES))


def difference(after_df: DataFrame, before_df: DataFrame) -> DataFrame:
    """Return the delta rows to add to ``before_df`` to get ``after_df``. Unchanged keys are omitted."""
    negated_df = before_df.withColumns(
        {name: -col(name) for name in MEASURES}
    ).withColumn("known", lit(True))
    return (
        after_df.unionByName(negated_df, allowMissingColumns=True)
        .groupBy(*DAILY_KEY)
        .agg(*rollup_sums(), F.max("known").alias("known"))
        .filter(has_nonzero_totals() | isnull("known"))
        .drop("known")
    )


def cast_amounts_to_double(totals_df: DataFrame) -> DataFrame:
    """Cast decimal amounts to double for presentation."""
    decimal_cols = [
        name for name, dtype in totals_df.dtypes if dtype.startswith("decimal")
    ]
    return totals_df.withColumns(
        {name: col(name).cast("double") for name in decimal_cols}
    )


def with_kpis(totals_df: DataFrame) -> DataFrame:
    """Add the five KPIs from unrounded totals, then round the KPIs and spend. A zero denominator gives 0."""
    ratios = {name: ratio(*operands) for name, operands in KPIS.items()}
    rounded = {name: _round_kpi(name) for name in ("spend_usd", *KPIS)}
    return cast_amounts_to_double(totals_df).withColumns(ratios).withColumns(rounded)


def with_nullable_kpis(totals_df: DataFrame) -> DataFrame:
    """Build the analyst version of the campaign report, with unrounded spend and null KPIs for zero denominators."""
    ratios = {
        name.removesuffix("_usd"): ratio_or_null(*operands)
        for name, operands in KPIS.items()
        if name != "win_rate"
    }
    return (
        cast_amounts_to_double(totals_df)
        .withColumns(ratios)
        .withColumns({name: _round_kpi(name) for name in ratios})
        .select(
            "campaign_id",
            "impressions",
            "clicks",
            col("spend_usd").alias("spend"),
            *ratios
        )
    )


def build_campaign_report(totals_df: DataFrame) -> DataFrame:
    """Add KPIs to per-campaign totals, sort by campaign and number the rows from 1 in ``sort_position``."""
    return with_row_numbers(
        with_kpis(totals_df), ["campaign_id"], "sort_position", start=1
    )


def report_from_facts(
    facts: DataFrame,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Build the campaign report from the facts that match the filters."""
    return build_campaign_report(
        aggregate_facts(
            filter_by_campaign_and_date(facts, campaign, date_from, date_to),
            "campaign_id",
        )
    )


def report_from_rollup(
    rollup: DataFrame,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Build the campaign report from the rollup rows that match the filters, whether compacted or not."""
    return build_campaign_report(
        total_rollup(
            filter_by_campaign_and_date(rollup, campaign, date_from, date_to),
            "campaign_id",
        )
    )


@cache
def _round_kpi(column: str) -> Column:
    return round_half_even(col(column), KPI_PLACES)
