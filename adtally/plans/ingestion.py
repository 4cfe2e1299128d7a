"""Ingestion queries: publish requests to a topic and load the topic into the fact table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from adtally.functions.times import parse_instant
from adtally.jobs import end_to_end, gateway, landing, redrive
from adtally.operators import facts, intake, synthetic, wire
from adtally.operators.repairs import REPAIRS
from adtally.plans.scratch import new_topic, new_warehouse
from adtally.schemas import DEFAULT_TOPIC, TYPED_EVENTS
from adtally.sources.commits import Load
from adtally.sources.dataset import Dataset, ensure_min_parallelism
from adtally.sources.warehouse import Warehouse

SYNTHETIC_UNTIL = datetime(2026, 4, 1, tzinfo=UTC)


def validate_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the events in each request, returning event-level rejection reasons and a request-level result."""
    return intake.explode_validation_results(
        intake.validate_requests(
            ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests())
        )
    )


def ingest_receipt(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Return a receipt per request with its acceptance status and the number of events produced."""
    validated_df = intake.validate_requests(
        ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests())
    )
    return intake.receipts(validated_df, topic).drop("received_at")


def ingest_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gateway on the requests and read back the published records."""
    topic = new_topic(spark)
    gateway.ingest(
        ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests()),
        topic,
        new_warehouse(spark),
    )
    event_time = parse_instant(col("time_text")).alias("event_time")
    return wire.decode(topic.read()).select(
        "request_id",
        "pos",
        "record_key",
        "event_id",
        "event_type",
        event_time,
        "payload",
    )


def publish_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid typed events keyed by campaign, and read them back with their offsets."""
    topic = new_topic(spark)
    gateway.publish_events(
        ensure_min_parallelism(Dataset(spark, data_dir).typed_events()), topic
    )
    return wire.decode(topic.read()).select(
        "partition_id",
        "record_offset",
        "record_key",
        "payload",
        "event_id",
        "event_type",
        "creative_id",
        "clearing_price_cpm",
        col("appended_at").alias("received_at"),
    )


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the payloads of all topics into typed columns, without validating them."""
    decoded_df = wire.decode(
        ensure_min_parallelism(Dataset(spark, data_dir).topic_records())
    )
    fields = [name for name in TYPED_EVENTS.names if name != "received_at"]
    return decoded_df.select(
        "topic", "partition_id", "record_offset", "well_formed", *fields
    )


def land_events(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Load a topic into the fact table, and read the table back."""
    return _load_topic_into_warehouse(spark, data_dir, topic).facts.read()


def drop_invalid(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Load a topic and return the records that were quarantined instead of written to the fact table."""
    quarantine = _load_topic_into_warehouse(spark, data_dir, topic).quarantine
    return quarantine.read().select(
        "partition_id", "record_offset", "payload", "reason"
    )


def redrive_quarantine(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Load a topic, redrive its quarantine twice with all repairs, and read back the quarantine and the facts."""
    warehouse = _load_topic_into_warehouse(spark, data_dir, topic)
    for _ in range(2):
        redrive.redrive(warehouse, list(REPAIRS.values()))
    quarantined_df = warehouse.quarantine.read().select(
        lit("quarantine").alias("stored_in"),
        "partition_id",
        "record_offset",
        "payload",
        "reason",
    )
    return quarantined_df.unionByName(
        warehouse.facts.read().withColumn("stored_in", lit("facts")),
        allowMissingColumns=True,
    )


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each typed event's timestamp, its date as written, and its status: parsed, defaulted or unparseable."""
    status = (
        when(isnull("time_text"), "defaulted")
        .when(isnull("event_time"), "bad_timestamp")
        .otherwise("parsed")
    )
    return facts.with_event_time(Dataset(spark, data_dir).typed_events()).select(
        "event_id", "time_text", status.alias("status"), "event_time", "event_date"
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the valid typed events into fact rows."""
    return facts.flatten(Dataset(spark, data_dir).typed_events())


def requests_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the requests through the topic, fact and rollup stages and return the campaign report."""
    requests_df = ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests())
    return end_to_end.run(
        requests_df, new_topic(spark), new_warehouse(spark), Load("requests")
    ).report


def synth_events(
    spark: SparkSession, data_dir: str, until: datetime = SYNTHETIC_UNTIL, seed: int = 0
) -> DataFrame:
    """Generate as many synthetic events as there are facts, for the same campaigns."""
    facts_df = Dataset(spark, data_dir).facts()
    return synthetic.generate_events(facts_df.count(), facts_df, until, seed)


def _load_topic_into_warehouse(
    spark: SparkSession, data_dir: str, topic: str
) -> Warehouse:
    warehouse = new_warehouse(spark)
    landing.land(
        ensure_min_parallelism(Dataset(spark, data_dir).topic_records(topic)), warehouse
    )
    return warehouse
