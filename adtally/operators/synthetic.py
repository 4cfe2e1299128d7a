"""Synthetic events for load tests."""

from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    get,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from adtally.functions.times import utc_text
from adtally.operators.ordering import with_row_numbers
from adtally.operators.skew import Lookup
from adtally.schemas import TYPED_EVENTS

# Traffic profile: percentage of events by type, win price range in cents, and maximum event age.
TYPE_PERCENT = {"impression": 45, "win": 25, "click": 20, "conversion": 10}
PRICE_CENTS = (150, 600)
MAX_AGE_MINUTES = 1440

# Values for the remaining fields, sampled uniformly.
CHOICES = {
    "creative_id": ["cr_1", "cr_2", "cr_3"],
    "geo_country": ["USA", "CAN", "GBR"],
    "device_type": ["mobile", "desktop", "ctv"],
    "advertiser_id": ["adv_1"],
}


def generate_events(
    num_events: int, campaigns_df: DataFrame, until: datetime, seed: int = 0
) -> DataFrame:
    """Generate ``num_events`` events in the 24 hours before ``until``, distributed uniformly over ``campaign_id``.

    Values are sampled by hashing the seed and event number, so the output is identical on any cluster.
    """
    indexed_df = with_row_numbers(
        campaigns_df.select("campaign_id").distinct(), ["campaign_id"], "campaign_no"
    )
    campaign_lookup = Lookup(indexed_df, ["campaign_no"], campaigns=count("*"))
    if num_events and not campaign_lookup.measures["campaigns"]:
        raise ValueError("there are no campaigns to generate events for")

    def sample_int(field: str, low: int, high: int) -> Column:
        return pmod(xxhash64(lit(f"{seed}:{field}"), "event_no"), high - low + 1) + low

    percentile = sample_int("event_type", 0, 99)
    cumulative_percents = zip(
        TYPE_PERCENT, accumulate(TYPE_PERCENT.values()), strict=True
    )
    event_type = coalesce(
        *(
            when(percentile < bound, type_name)
            for type_name, bound in cumulative_percents
        )
    )
    age_micros = sample_int("event_time", 0, MAX_AGE_MINUTES) * 60_000_000
    fields = {
        "event_time": timestamp_micros(unix_micros(lit(until)) - age_micros),
        "clearing_price_cpm": when(
            event_type == "win", sample_int("price", *PRICE_CENTS) / 100
        ),
        **{
            name: get(lit(values), sample_int(name, 0, len(values) - 1).cast("int"))
            for name, values in CHOICES.items()
        },
    }
    events_df = campaigns_df.sparkSession.range(num_events).toDF("event_no")
    events_df = events_df.withColumn(
        "campaign_no",
        sample_int("campaign_id", 0, campaign_lookup.measures["campaigns"] - 1),
    )
    return (
        campaign_lookup.join(events_df)
        .select("event_no", event_type.alias("event_type"), "campaign_id")
        .withColumns(fields)
    )


def as_typed_events(generated_df: DataFrame) -> DataFrame:
    """Convert generated events to the typed event schema for publishing, with ``received_at`` set to the event time."""
    return generated_df.withColumns(
        {
            "event_id": format_string("evt_%016x", xxhash64("event_no", "event_time")),
            "time_text": utc_text("event_time"),
            "received_at": col("event_time"),
        }
    ).to(TYPED_EVENTS)
