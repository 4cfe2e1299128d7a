"""Queries that train models on the dataset and return their predictions."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from adtally.models import (
    forecast,
    invalid_traffic,
    lift,
    lookalikes,
    prices,
    response,
    segments,
)
from adtally.sources.dataset import Dataset

FIRST_SCORED_DAY = date(2026, 3, 25)
FIRST_FORECAST_DAY = date(2026, 2, 22)


def click_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on data before ``first_day`` and predict click-through rates from that day onward."""
    return response.predict_clicks(Dataset(spark, data_dir).facts(), first_day)


def conversion_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on clicks before ``first_day`` and predict each subsequent click's probability of converting within a day."""
    scoring_start = datetime.combine(first_day, datetime.min.time(), UTC)
    return response.predict_conversions(Dataset(spark, data_dir).facts(), scoring_start)


def clearing_price_model(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on wins before ``first_day`` and predict the clearing price of each subsequent win."""
    return prices.predict_prices(Dataset(spark, data_dir).facts(), first_day)


def spend_forecast(
    spark: SparkSession, data_dir: str, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Forecast each campaign's daily spend for the week starting on ``first_day``, using the preceding days."""
    return forecast.forecast_spend(Dataset(spark, data_dir).rollup(), first_day)


def publisher_click_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each publisher's effect on click-through rate, controlling for campaign mix."""
    return lift.estimate_publisher_lift(Dataset(spark, data_dir).facts())


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into six segments by impression, click and conversion activity."""
    return segments.segment_users(Dataset(spark, data_dir).facts())


def lookalike_audiences(
    spark: SparkSession, data_dir: str, size: int = 100
) -> DataFrame:
    """For each campaign, find the ``size`` unreached users most similar to those who clicked or converted."""
    return lookalikes.find_lookalikes(Dataset(spark, data_dir).facts(), size)


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user and publisher by the likelihood that their traffic is automated or fraudulent."""
    return invalid_traffic.score_traffic(Dataset(spark, data_dir).facts())
