"""Click-through and conversion rate prediction."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, least, when

from adtally.functions.times import to_micros
from adtally.models.rates import RateModel
from adtally.operators.facts import filter_known_users
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.timeline import VIEWER_KEY, event_time_micros
from adtally.session import materialize

# Features available at impression or click time.
CONTEXT_COLUMNS = ("campaign_id", "publisher_domain", "placement_type", "device_type")

CONVERSION_WINDOW = timedelta(hours=24)
EFFECT_SD = 0.5


def predict_clicks(facts: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on events before ``cutoff_date`` and predict click-through rates for the contexts seen on or after it."""
    is_training = col("event_date") < cutoff_date
    training_counts = _aggregate_by_context(facts.filter(is_training)).toDF(
        *CONTEXT_COLUMNS, "trials", "successes"
    )
    return RateModel.fit(training_counts, CONTEXT_COLUMNS, EFFECT_SD).score(
        _aggregate_by_context(facts.filter(~is_training)), "predicted_ctr"
    )


def label_clicks(facts: DataFrame, window: timedelta = CONVERSION_WINDOW) -> DataFrame:
    """Return known users' clicks with a ``converted`` label, true if a conversion followed within ``window``."""
    # In reverse chronological order, the running minimum of conversion times is the time of the next conversion.
    timeline = filter_known_users(facts, "click", "conversion").select(
        "event_id",
        "user_id",
        *CONTEXT_COLUMNS,
        "event_time",
        "is_click",
        (-event_time_micros()).alias("age")
    )
    is_click = col("is_click") == 1
    with_next_conversion = with_running_aggregates(
        timeline,
        VIEWER_KEY,
        ["age", "is_click"],
        next_conversion=(F.min, when(~is_click, event_time_micros())),
    )
    converted = (
        col("next_conversion") - event_time_micros() <= to_micros(window)
    ).eqNullSafe(True)
    return (
        with_next_conversion.filter(is_click)
        .withColumn("converted", converted)
        .drop("is_click", "age", "next_conversion")
    )


def predict_conversions(
    facts: DataFrame, start: datetime, window: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """Predict the conversion probability of each click at or after ``start``.

    Training data ends one window before ``start`` to avoid label leakage: every label is known by then.
    """
    clicks = materialize(label_clicks(facts, window))
    training_counts = (
        clicks.filter(col("event_time") < start - window)
        .groupBy(*CONTEXT_COLUMNS)
        .agg(count("*").alias("trials"), count_if("converted").alias("successes"))
    )
    scoring_clicks = clicks.filter(col("event_time") >= start)
    scored = RateModel.fit(training_counts, CONTEXT_COLUMNS, EFFECT_SD).score(
        scoring_clicks, "probability"
    )
    return scored.select(
        "event_id", "user_id", "campaign_id", "event_time", "converted", "probability"
    )


def _aggregate_by_context(facts: DataFrame) -> DataFrame:
    impressions = F.sum("is_impression")
    return (
        facts.filter(col("event_type").isin("impression", "click"))
        .groupBy(*CONTEXT_COLUMNS)
        .agg(
            impressions.alias("impressions"),
            least(F.sum("is_click"), impressions).alias("clicks"),
        )
        .filter("impressions > 0")
    )
