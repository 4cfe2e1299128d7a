"""Ingestion gateway: validate requests or typed events and publish the events to a topic."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from adtally.functions.times import utc_date
from adtally.operators import intake
from adtally.operators.facts import filter_accepted, validate_events
from adtally.operators.wire import encode
from adtally.session import cached, run_concurrently
from adtally.sources.commits import Load
from adtally.sources.topic import Topic
from adtally.sources.warehouse import Warehouse


class IngestResult(NamedTuple):
    """Counts for one gateway run. Steps completed by an earlier attempt count as 0."""

    requests: int
    refused: int
    produced: int


def ingest(
    requests: DataFrame, topic: Topic, warehouse: Warehouse, load: Load | None = None
) -> IngestResult:
    """Publish the events of valid requests, store rejected requests, and write a receipt for each request.

    Receipts are committed after publishing, so none is issued for events that did not reach the topic.
    """
    if warehouse.receipts.has(load):
        return IngestResult(0, 0, 0)
    arrival_cols = {"arrival_date": utc_date("received_at")}
    # After validation, the body is only needed for rejected requests.
    rejected_body = when(~col("accepted"), col("request_body"))
    with cached(
        intake.validate_requests(requests).withColumn("request_body", rejected_body)
    ) as validated:
        produced, staged_rejected, staged_receipts = run_concurrently(
            requests.sparkSession,
            lambda: topic.publish(
                encode(intake.extract_accepted_events(validated)),
                ["appended_at", "request_id", "pos"],
                load,
            ),
            lambda: warehouse.rejected_requests.stage(
                intake.get_rejected_requests(validated).withColumns(arrival_cols)
            ),
            lambda: warehouse.receipts.stage(
                intake.receipts(validated, topic.name).withColumns(arrival_cols)
            ),
        )
    rejected_stats = warehouse.rejected_requests.commit(staged_rejected, load)
    receipt_stats = warehouse.receipts.commit(staged_receipts, load)
    return IngestResult(receipt_stats.added, rejected_stats.added, produced)


def publish_events(events: DataFrame, topic: Topic, load: Load | None = None) -> int:
    """Publish the valid typed events in the order they were received. Returns the number published."""
    return topic.publish(
        encode(filter_accepted(validate_events(events))),
        ["appended_at", "event_id"],
        load,
    )
