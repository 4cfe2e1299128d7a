"""Audience reach, user journey and conversion attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import attribution, audience, journeys, markov, sketches
from adtally.sources.dataset import Dataset
from adtally.sources.location import create_scratch_dir


def reach_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact reach and frequency per campaign."""
    return audience.compute_reach_frequency(Dataset(spark, data_dir).facts())


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how clicks and conversions vary with a user's impression frequency for a campaign."""
    return audience.compute_frequency_response(Dataset(spark, data_dir).facts())


def cumulative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, new and cumulative users per campaign."""
    return audience.compute_reach_curve(Dataset(spark, data_dir).facts())


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the audience overlap between campaigns of the same advertiser."""
    return audience.compute_campaign_overlap(Dataset(spark, data_dir).facts())


def approx_campaign_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reach per campaign, per advertiser and overall."""
    return sketches.estimate_reach_by_scope(Dataset(spark, data_dir).facts())


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an audience sketch per campaign and day, and estimate seven-day reach from the sketches."""
    sketch_table = sketches.get_audience_table(spark, create_scratch_dir(spark))
    sketch_table.append(sketches.daily_audiences(Dataset(spark, data_dir).facts()))
    return sketches.estimate_rolling_reach(sketch_table.read())


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, starting a new session after more than 30 minutes of inactivity."""
    return journeys.sessions(Dataset(spark, data_dir).facts())


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who progress from impression to click to conversion, per campaign."""
    return journeys.funnel(Dataset(spark, data_dir).facts())


def conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's ten most common ad format sequences before a first conversion."""
    return journeys.get_top_paths(Dataset(spark, data_dir).facts())


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each conversion to the last preceding click, falling back to the last impression."""
    return attribution.attribute_last_touch(Dataset(spark, data_dir).facts())


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split conversions and their value evenly across preceding touchpoints, and aggregate by publisher."""
    return attribution.attribute_linear(Dataset(spark, data_dir).facts())


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute removal effects: the conversion probability each campaign would lose without each ad format."""
    return markov.compute_removal_effects(Dataset(spark, data_dir).facts())
