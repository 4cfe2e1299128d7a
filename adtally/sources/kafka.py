"""Kafka topic source and sink."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, struct

from adtally.schemas import DEFAULT_TOPIC, RECORD_HEADERS
from adtally.session import cached
from adtally.sources.commits import CommitLog, Load
from adtally.sources.location import Location
from adtally.sources.slices import iter_ordered_slices
from adtally.sources.topic import DEFAULT_PARTITIONS, RECORDS

# Kafka's sentinel value for the earliest offset in ``startingOffsets``.
_EARLIEST_OFFSET = -2


@dataclass
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath.

    ``ledger_dir`` stores the publishing progress of each load. ``slice_records`` is the batch size for streaming
    reads and for publishing. Spark's Kafka sink has at-least-once delivery, so retrying a partially sent slice
    can publish duplicates. These share an event ID, which is used to deduplicate them downstream.
    """

    spark: SparkSession
    servers: str
    name: str = DEFAULT_TOPIC
    partitions: int = DEFAULT_PARTITIONS
    ledger_dir: str | None = None
    slice_records: int = 5_000_000

    def publish(
        self, records: DataFrame, sort_cols: Sequence[str], load_id: Load | None = None
    ) -> int:
        """Publish a load's unsent records, ordered by ``sort_cols`` within each key. Return the number published.

        Sorted slices are sent sequentially, and within a slice each key goes through a single producer.
        This preserves per-key ordering and limits each task to one slice of records, even for a skewed campaign.
        """
        if load_id and not self.ledger_dir:
            raise ValueError(
                "publishing a named load to Kafka takes a folder for the ledger of what was sent"
            )
        load_dir = load_id and Location(
            self.spark, f"{self.ledger_dir}/{self.name}/{load_id.folder_name}"
        )
        ledger = load_id and CommitLog(load_dir)
        version, checkpoint = ledger.latest() if ledger else (0, {})
        if checkpoint.get("complete"):
            return 0
        with cached(
            records.select(
                *(
                    name
                    for name in records.columns
                    if name in (*RECORDS.names, *sort_cols)
                )
            )
        ) as df:
            total_count = df.count()
            sent_count = checkpoint.get("sent", 0)
            offsets = range(sent_count, total_count, self.slice_records)
            for slice_no, slice_df in enumerate(
                iter_ordered_slices(df, [*sort_cols, "payload"], offsets), 1
            ):
                self._send(
                    to_kafka_messages(
                        slice_df.repartition("record_key").sortWithinPartitions(
                            *sort_cols
                        )
                    )
                )
                if ledger:
                    state = {
                        "sent": sent_count + slice_no * self.slice_records,
                        "complete": slice_no == len(offsets),
                    }
                    ledger.advance(version + slice_no, state)
        return total_count - sent_count

    def read(self) -> DataFrame:
        return from_kafka_messages(
            self.spark.read.load(format="kafka", **self.read_options())
        )

    def stream(self, start: Mapping[int, int] | None = None) -> DataFrame:
        return from_kafka_messages(
            self.spark.readStream.load(format="kafka", **self.read_options(start))
        )

    def read_options(self, start: Mapping[int, int] | None = None) -> dict[str, str]:
        """Build the Kafka source options. The connector requires starting offsets for all partitions or none."""
        offsets = dict.fromkeys(range(self.partitions), _EARLIEST_OFFSET) | dict(
            start or {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "includeHeaders": "true",
            "startingOffsets": (
                json.dumps({self.name: offsets}) if start else "earliest"
            ),
            "maxOffsetsPerTrigger": str(self.slice_records),
        }

    def _send(self, messages: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }
        messages.write.save(format="kafka", **options)


def to_kafka_messages(records: DataFrame) -> DataFrame:
    """Convert topic records to the Kafka sink schema."""
    headers = [
        struct(
            lit(name).alias("key"),
            col(name).cast("string").cast("binary").alias("value"),
        )
        for name in RECORD_HEADERS.names
        if name in records.columns
    ]
    message_cols = [col("record_key").alias("key"), col("payload").alias("value")]
    return records.select(
        *message_cols, *([array(*headers).alias("headers")] if headers else [])
    )


def from_kafka_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records."""

    def get_header(name: str) -> Column:
        return get(F.filter("headers", lambda entry: entry["key"] == name), 0)[
            "value"
        ].cast("string")

    return messages.select(
        "topic",
        col("partition").cast("long").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("timestamp").alias("appended_at"),
        col("key").cast("string").alias("record_key"),
        col("value").cast("string").alias("payload"),
        *(
            get_header(field.name).try_cast(field.dataType).alias(field.name)
            for field in RECORD_HEADERS
        ),
    )
