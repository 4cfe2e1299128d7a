"""Parse and validate gateway requests. Each is a JSON array of events, accepted or rejected atomically.

A request is validated within its own row before its events are exploded, so these transformations
need no shuffle and support both batch and streaming DataFrames.
"""

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    forall,
    get,
    isnull,
    lit,
    posexplode,
    sha2,
    substring,
    to_json,
    when,
    zip_with,
)

from adtally.functions.json_values import (
    to_finite_number,
    is_string,
    parse_number,
    object_type,
    with_strict_json,
)
from adtally.functions.times import (
    canonical_text,
    epoch_instant,
    parse_instant,
    utc_text,
)
from adtally.operators.facts import is_known_type
from adtally.operators.projection import block_filter_pushdown
from adtally.schemas import AMOUNTS, INGEST_REQUESTS, OPTIONAL_TEXT_FIELDS, WIRE_FIELDS

# Client-supplied event IDs are ignored because the gateway assigns a new ID to every event.
_CLIENT_FIELDS = tuple(name for name in WIRE_FIELDS if name != "event_id")


def explode_requests(requests: DataFrame) -> DataFrame:
    """Explode each JSON array body into one row per unvalidated element, as compact JSON with sorted keys."""
    return (
        with_strict_json(requests, "request_body", "elements", "array<variant>")
        .select("request_id", posexplode("elements").alias("pos", "element"))
        .withColumn("element", to_json("element"))
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's parsed ``elements`` with string fields, their rejection ``reasons`` and an ``accepted`` flag.

    Both arrays are null if the body is not a JSON array. The result is the input to the functions below.
    """
    validated = (
        with_strict_json(
            requests, "request_body", "_values", f"array<{object_type(_CLIENT_FIELDS)}>"
        )
        .withColumn(
            "elements",
            col("_values").try_cast(f"array<{object_type(_CLIENT_FIELDS, 'string')}>"),
        )
        .withColumn("reasons", _reject_reasons())
        .withColumn(
            "accepted",
            forall("reasons", lambda reason: reason.isNull()).eqNullSafe(True),
        )
    )
    return block_filter_pushdown(validated.drop("_values"))


def explode_validation_results(validated: DataFrame) -> DataFrame:
    """Return one row per element with its rejection reason, if any. A malformed body has position -1."""
    is_malformed = isnull("reasons")
    reasons = when(is_malformed, array(lit("malformed_json"))).otherwise(col("reasons"))
    return validated.select(
        "*", is_malformed.alias("malformed"), posexplode(reasons).alias("pos", "reason")
    ).select(
        "request_id",
        when(col("malformed"), -1).otherwise(col("pos")).alias("pos"),
        "reason",
        col("accepted").alias("request_accepted"),
    )


def receipts(validated: DataFrame, topic: str) -> DataFrame:
    """Return a receipt per request with its acceptance status, event counts and destination topic."""
    is_accepted = col("accepted")
    submitted_count = array_size("reasons").cast("long")
    return validated.select(
        "request_id",
        "accepted",
        submitted_count.alias("submitted"),
        when(is_accepted, submitted_count).otherwise(0).alias("produced"),
        when(is_accepted, topic).alias("topic"),
        "received_at",
    )


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the rejected requests with their bodies and the position and reason of their first validation error."""
    first_reason = get(array_compact("reasons"), 0)
    return validated.filter(~col("accepted")).select(
        *INGEST_REQUESTS.names,
        coalesce(array_position("reasons", first_reason) - 1, lit(-1))
        .cast("int")
        .alias("pos"),
        coalesce(first_reason, lit("malformed_json")).alias("reason"),
    )


def extract_accepted_events(validated: DataFrame) -> DataFrame:
    """Extract typed events from accepted requests, each with an event ID, timestamp, request ID and position.

    The event ID is a hash of the request ID and position, so replaying a request produces the same IDs.
    """
    elements = validated.filter("accepted").select(
        "request_id", "received_at", posexplode("elements").alias("pos", "event")
    )
    raw_timestamp = col("event.timestamp")
    # An accepted event's timestamp is an ISO-8601 string, an epoch number or null.
    instant = when(raw_timestamp.isNull(), col("received_at")).when(
        ~raw_timestamp.like("____-__-__%"), _parse_epoch(raw_timestamp)
    )
    return (
        elements.withColumn("_instant", instant)
        .withColumns(_enriched_fields())
        .drop("event", "_instant")
    )


@cache
def _reject_reasons() -> Column:
    return zip_with("elements", "_values", _element_reject_reason)


def _element_reject_reason(text: Column, value: Column) -> Column:
    invalid_amounts = (
        text[name].isNotNull() & to_finite_number(text[name], value[name]).isNull()
        for name in AMOUNTS
    )
    invalid_text_fields = (
        value[name].isNotNull() & ~is_string(value[name])
        for name in OPTIONAL_TEXT_FIELDS
    )
    raw_timestamp = text["timestamp"]
    instant = when(
        is_string(value["timestamp"]), parse_instant(raw_timestamp)
    ).otherwise(_parse_epoch(raw_timestamp))
    return (
        when(value.isNull(), "not_object")
        .when(~is_known_type(text["event_type"]), "unknown_event_type")
        .when(~is_string(value["campaign_id"]), "missing_campaign")
        .when(raw_timestamp.isNotNull() & instant.isNull(), "bad_timestamp")
        .when(reduce(or_, invalid_amounts), "bad_number")
        .when(reduce(or_, invalid_text_fields), "bad_text")
    )


@cache
def _enriched_fields() -> dict[str, Column]:
    event = col("event")
    digest = sha2(concat_ws(":", "request_id", col("pos").cast("string")), 256)
    return {
        "event_id": concat(lit("evt_"), substring(digest, 1, 16)),
        "time_text": when(
            isnull("_instant"), canonical_text(event["timestamp"])
        ).otherwise(utc_text("_instant")),
        **{name: event[name] for name in ("event_type", "campaign_id")},
        **{name: coalesce(event[name], lit("")) for name in OPTIONAL_TEXT_FIELDS},
        **{name: parse_number(event[name]) for name in AMOUNTS},
    }


def _parse_epoch(text: Column) -> Column:
    return epoch_instant(text.try_cast("decimal(27,10)"))
