"""Explicit schemas for ad events at each stage, from request to rollup. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(28, 6)
TEXT = StringType()
TIMESTAMP = TimestampType()

DEFAULT_TOPIC = "ad-events"

# Event types that producers are allowed to send.
EVENT_TYPES = (
    "impression",
    "click",
    "win",
    "conversion",
    "video_start",
    "video_complete",
)

# Map event types, and their rollup count columns, to the 0/1 flag columns in the fact table.
FLAG_BY_TYPE = {
    event_type: f"is_{event_type}"
    for event_type in ("impression", "click", "win", "conversion")
}
FLAG_BY_COUNT = {f"{event_type}s": flag for event_type, flag in FLAG_BY_TYPE.items()}
COUNTS = tuple(FLAG_BY_COUNT)
MEASURES = (*COUNTS, "spend_usd")

# Fields of the JSON event payload.
OPTIONAL_TEXT_FIELDS = (
    "line_item_id",
    "creative_id",
    "advertiser_id",
    "publisher_domain",
    "placement_type",
    "device_type",
    "geo_country",
    "user_id",
)
AMOUNTS = ("bid_price_cpm", "clearing_price_cpm", "conversion_value_usd")
WIRE_FIELDS = (
    "event_id",
    "event_type",
    "timestamp",
    "campaign_id",
    *OPTIONAL_TEXT_FIELDS,
    *AMOUNTS,
)

# Reasons for rejecting a topic record, in validation order.
REJECT_REASONS = (
    "malformed_json",
    "unknown_event_type",
    "missing_campaign",
    "bad_timestamp",
    "bad_number",
)


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


INGEST_REQUESTS = struct(request_id=TEXT, received_at=TIMESTAMP, request_body=TEXT)

RECEIPTS = struct(
    request_id=TEXT, accepted=BOOLEAN, submitted=LONG, produced=LONG, topic=TEXT
)

TOPIC_RECORDS = struct(
    topic=TEXT,
    partition_id=LONG,
    record_offset=LONG,
    appended_at=TIMESTAMP,
    record_key=TEXT,
    payload=TEXT,
)

# Record headers that identify a payload's originating request.
RECORD_HEADERS = struct(request_id=TEXT, pos=INT)

CONSUMER_COMMITS = struct(
    consumer_group=TEXT,
    topic=TEXT,
    partition_id=LONG,
    next_offset=LONG,
    committed_at=TIMESTAMP,
)

# The timestamp stays a string until flattening because its original UTC offset determines the event date.
TYPED_EVENTS = struct(
    event_id=TEXT,
    event_type=TEXT,
    time_text=TEXT,
    campaign_id=TEXT,
    line_item_id=TEXT,
    creative_id=TEXT,
    advertiser_id=TEXT,
    bid_price_cpm=DOUBLE,
    clearing_price_cpm=DOUBLE,
    publisher_domain=TEXT,
    placement_type=TEXT,
    device_type=TEXT,
    geo_country=TEXT,
    user_id=TEXT,
    conversion_value_usd=DOUBLE,
    received_at=TIMESTAMP,
)

FACTS = struct(
    event_id=TEXT,
    event_type=TEXT,
    event_time=TIMESTAMP,
    event_date=DATE,
    campaign_id=TEXT,
    **dict.fromkeys(OPTIONAL_TEXT_FIELDS, TEXT),
    bid_price_cpm=DOUBLE,
    clearing_price_cpm=DOUBLE,
    revenue_usd=DOUBLE,
    conversion_value_usd=DOUBLE,
    **dict.fromkeys(FLAG_BY_TYPE.values(), INT),
)

TOTALS = struct(**dict.fromkeys(COUNTS, LONG), spend_usd=MONEY)

ROLLUP = struct(struct(event_date=DATE, campaign_id=TEXT), TOTALS)

# Rollup interchange schema for external systems, with spend as a double.
DAILY_DELTAS = struct(
    event_date=DATE, campaign_id=TEXT, **dict.fromkeys(COUNTS, LONG), spend_usd=DOUBLE
)

REPORT_REQUESTS = struct(
    report_id=LONG,
    requested_at=TIMESTAMP,
    campaign_id=TEXT,
    date_from=DATE,
    date_to=DATE,
)

ERASURE_REQUESTS = struct(erasure_id=LONG, user_id=TEXT, requested_at=TIMESTAMP)

CAMPAIGN_BUDGETS = struct(
    budget_id=LONG, campaign_id=TEXT, start_date=DATE, end_date=DATE, budget_usd=DOUBLE
)
