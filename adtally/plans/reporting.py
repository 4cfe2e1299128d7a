"""Campaign reports: KPIs, breakdowns, trends and pricing."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from adtally.analytics import breakdowns, pacing, pricing, report_requests, trends
from adtally.operators import rollup
from adtally.sources.dataset import Dataset


def campaign_summary(
    spark: SparkSession,
    data_dir: str,
    campaign: str | None = None,
    date_from: date | None = None,
    date_to: date | None = None,
) -> DataFrame:
    """Compute counts, spend, CTR, CVR, CPC, CPA and win rate per campaign from the fact table."""
    return rollup.report_from_facts(
        Dataset(spark, data_dir).facts(), campaign, date_from, date_to
    )


def campaign_summary_from_daily(
    spark: SparkSession,
    data_dir: str,
    campaign: str | None = "",
    date_from: date | None = date(2026, 1, 1),
    date_to: date | None = date(2026, 2, 15),
) -> DataFrame:
    """Build the campaign report for a date range from the uncompacted rollup."""
    return rollup.report_from_rollup(
        Dataset(spark, data_dir).rollup(), campaign, date_from, date_to
    )


def campaign_kpi_nullable(
    spark: SparkSession,
    data_dir: str,
    date_from: date = date(2026, 2, 1),
    date_to: date = date(2026, 2, 28),
) -> DataFrame:
    """Build the campaign report from the rollup, returning null for ratios with a zero denominator."""
    filtered_df = rollup.filter_by_campaign_and_date(
        Dataset(spark, data_dir).rollup(), None, date_from, date_to
    )
    return rollup.with_nullable_kpis(rollup.total_rollup(filtered_df, "campaign_id"))


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign report for each row in the report requests table."""
    dataset = Dataset(spark, data_dir)
    return report_requests.build_requested_reports(
        dataset.report_requests(), dataset.rollup()
    )


def event_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the fact table."""
    return Dataset(spark, data_dir).facts().agg(count("*").alias("row_count"))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's KPIs by placement, device and country, with all subtotals."""
    return breakdowns.build_kpi_cube(Dataset(spark, data_dir).facts())


def advertiser_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down delivery and spend from advertiser to creative, with each row's share of its parent's spend."""
    return breakdowns.build_drilldown(Dataset(spark, data_dir).facts())


def daypart_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's KPIs by UTC weekday and hour."""
    return breakdowns.compute_daypart_kpis(Dataset(spark, data_dir).facts())


def top_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's top ten publishers by spend."""
    return breakdowns.get_top_publishers(Dataset(spark, data_dir).facts())


def creative_ctr_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each creative's CTR differs significantly from the rest of its campaign."""
    return breakdowns.compute_creative_significance(Dataset(spark, data_dir).facts())


def return_on_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute return on ad spend (ROAS) per campaign and week."""
    return breakdowns.compute_roas(Dataset(spark, data_dir).facts())


def video_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute video starts, completions and cost per completed view for each creative."""
    return breakdowns.compute_video_completion(Dataset(spark, data_dir).facts())


def rolling_campaign_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled daily series per campaign, with cumulative spend and trailing seven-day KPIs."""
    return trends.compute_rolling_kpis(Dataset(spark, data_dir).rollup())


def spend_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a campaign's spend is an outlier relative to its previous four weeks."""
    return trends.detect_spend_anomalies(Dataset(spark, data_dir).rollup())


def budget_pacing(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 3, 3)
) -> DataFrame:
    """Compare each budget with its campaign's spend to date, including pacing and exhaustion date."""
    dataset = Dataset(spark, data_dir)
    return pacing.compute_budget_pacing(
        dataset.campaign_budgets(), dataset.rollup(), as_of
    )


def auction_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price percentiles and overcharges per publisher and placement."""
    return pricing.compute_auction_price_stats(Dataset(spark, data_dir).facts())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quantiles per placement, device and country."""
    return pricing.build_price_guide(Dataset(spark, data_dir).facts())
