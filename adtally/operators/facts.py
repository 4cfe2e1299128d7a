"""Validate typed events and flatten them into fact rows."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, when

from adtally.functions.numbers import is_finite, round_half_even
from adtally.functions.times import parse_instant, utc_date, written_date
from adtally.operators.projection import block_filter_pushdown
from adtally.schemas import (
    AMOUNTS,
    EVENT_TYPES,
    FACTS,
    FLAG_BY_TYPE,
    OPTIONAL_TEXT_FIELDS,
)

# At or above this price, a win's spend would overflow 12 integer digits and 6 decimal places.
PRICE_LIMIT_CPM = 1e15


def with_event_time(events: DataFrame) -> DataFrame:
    """Parse ``time_text`` into ``event_time`` and ``event_date`` (the date as sent, without UTC conversion).

    A missing timestamp defaults to ``received_at``. Both columns are null if the timestamp cannot be parsed.
    """
    event_time, event_date = _time_columns()
    return events.withColumn("event_time", event_time).withColumn(
        "event_date", event_date
    )


def is_known_type(event_type: Column) -> Column:
    """Return whether the type exactly matches one of ``EVENT_TYPES``; never null."""
    return event_type.isin(*EVENT_TYPES).eqNullSafe(True)


def has_campaign() -> Column:
    """Return whether ``campaign_id`` is non-empty; never null. Whitespace counts as non-empty."""
    return coalesce("campaign_id", lit("")) != ""


def validate_events(events: DataFrame) -> DataFrame:
    """Add ``event_time``, ``event_date`` and the rejection ``reason``, which is null for valid events."""
    return block_filter_pushdown(
        with_event_time(events).withColumn("reason", _reject_reason())
    )


def filter_accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(isnull("reason"))


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.filter(isnotnull("reason"))


def to_facts(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert accepted events to fact rows, appending the columns in ``keep``."""
    return (
        filter_accepted(validated)
        .withColumns(_derived_columns())
        .select(*FACTS.names, *keep)
    )


def flatten(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Validate typed events and convert the valid ones to fact rows. Supports batch and streaming DataFrames."""
    return to_facts(validate_events(events), keep)


def filter_known_users(facts: DataFrame, *event_types: str) -> DataFrame:
    """Return the facts with a non-empty ``user_id``, optionally restricted to ``event_types``."""
    known = facts.filter(col("user_id") != "")
    return known.filter(col("event_type").isin(*event_types)) if event_types else known


@cache
def _time_columns() -> tuple[Column, Column]:
    time_text = col("time_text")
    return (
        when(time_text.isNull(), col("received_at")).otherwise(
            parse_instant(time_text)
        ),
        when(time_text.isNull(), utc_date("received_at")).when(
            isnotnull("event_time"), written_date(time_text)
        ),
    )


@cache
def _reject_reason() -> Column:
    event_type = col("event_type")
    has_non_finite_amount = reduce(or_, (~is_finite(col(amount)) for amount in AMOUNTS))
    price_overflows = (event_type == "win") & (
        F.abs("clearing_price_cpm") >= PRICE_LIMIT_CPM
    )
    return (
        when(~is_known_type(event_type), "unknown_event_type")
        .when(~has_campaign(), "missing_campaign")
        .when(isnull("event_time"), "bad_timestamp")
        .when(has_non_finite_amount | price_overflows, "bad_number")
    )


@cache
def _derived_columns() -> dict[str, Column]:
    event_type = col("event_type")
    price = col("clearing_price_cpm")
    is_priced_win = (event_type == "win") & price.isNotNull()
    return {
        **{
            name: coalesce(name, lit(""))
            for name in ("event_id", *OPTIONAL_TEXT_FIELDS)
        },
        **{name: coalesce(name, lit(0.0)) for name in AMOUNTS},
        **{
            flag: (event_type == name).cast("int")
            for name, flag in FLAG_BY_TYPE.items()
        },
        "revenue_usd": when(
            is_priced_win, round_half_even(price / 1000.0, 6)
        ).otherwise(0.0),
    }
