"""Tests for file-backed topics and for Kafka topic behavior that needs no broker."""

import json

import pytest
from pyspark.sql.functions import col, format_string, lit, when

from adtally.sources.commits import Load, WriteConflict
from adtally.sources.dataset import Dataset
from adtally.sources.kafka import KafkaTopic, from_kafka_messages, to_kafka_messages
from adtally.sources.topic import RECORDS, FolderTopic, is_at_or_after_offsets
from tests.support import NOON, get_physical_plan, collect_dicts, collect_sorted_tuples


def create_messages_df(spark, *bounds):
    """Create sequentially numbered messages, half of which share one key."""
    return spark.range(*bounds).select(
        when(col("id") % 2 == 0, "hot")
        .otherwise((col("id") % 7).cast("string"))
        .alias("record_key"),
        format_string("%05d", "id").alias("payload"),
        lit(NOON).alias("appended_at"),
    )


def test_partition_and_order_are_preserved_per_key_across_publishes(spark, tmp_path):
    for start, num_partitions in ((0, 3), (300, 5)):
        topic = FolderTopic(spark, str(tmp_path), partitions=num_partitions)
        assert (
            topic.publish(
                create_messages_df(spark, start, start + 300).repartition(4),
                ["payload"],
            )
            == 300
        )
    records_pdf = topic.read().toArrow().to_pandas().sort_values("payload")
    assert (records_pdf.groupby("record_key")["partition_id"].nunique() == 1).all()
    assert (
        records_pdf["record_offset"] == records_pdf.groupby("partition_id").cumcount()
    ).all()
    assert topic.end_offsets() == records_pdf["partition_id"].value_counts().to_dict()


def test_duplicate_or_empty_load_publishes_nothing(spark, topic):
    assert topic.publish(create_messages_df(spark, 0), ["payload"]) == 0
    assert [
        topic.publish(create_messages_df(spark, 3), ["payload"], Load("a"))
        for _ in range(2)
    ] == [3, 0]
    assert topic.read().count() == 3


def test_offsets_partitions_and_load_ids_are_derived_from_records_alone(
    spark, tmp_path
):
    source_topic = FolderTopic(spark, f"{tmp_path}/first", partitions=3)
    source_topic.publish(create_messages_df(spark, 20), ["payload"], Load("a", 1))
    copied_topic = FolderTopic(spark, f"{tmp_path}/copy", partitions=5)
    spark.read.parquet(source_topic.path, recursiveFileLookup=True).write.parquet(
        copied_topic.path, mode="append"
    )
    assert copied_topic.end_offsets() == source_topic.end_offsets()
    assert [
        copied_topic.publish(
            create_messages_df(spark, 20, 50), ["payload"], Load("a", batch_id)
        )
        for batch_id in range(3)
    ] == [0, 0, 30]
    records_pdf = copied_topic.read().toArrow().to_pandas().sort_values("payload")
    assert (records_pdf.groupby("record_key")["partition_id"].nunique() == 1).all()
    assert (
        records_pdf["record_offset"] == records_pdf.groupby("partition_id").cumcount()
    ).all()


def test_publish_from_stale_offsets_raises_write_conflict(spark, topic, monkeypatch):
    topic.publish(create_messages_df(spark, 3), ["payload"])
    monkeypatch.setattr(topic, "_summary", lambda load: [])
    with pytest.raises(WriteConflict):
        topic.publish(create_messages_df(spark, 5), ["payload"])
    assert topic.read().count() == 3


def test_starting_offset_filter_is_pushed_down_to_scan(spark, sample):
    unread_df = (
        Dataset(spark, sample)
        .topic("ad-events")
        .read()
        .where(is_at_or_after_offsets({0: 40, 3: 5_000_000_000}))
    )
    pushed_filters = get_physical_plan(unread_df).partition("PushedFilters")[2]
    assert (
        "And(EqualTo(partition_id,3),GreaterThanOrEqual(record_offset,5000000000))"
        in pushed_filters
    )


def test_kafka_publish_resumes_in_order_without_duplicates_after_failure(
    spark, tmp_path, monkeypatch, fail_once
):
    topic = KafkaTopic(
        spark, "broker.example:9092", ledger_dir=str(tmp_path), slice_records=40
    )
    sent_messages = []
    monkeypatch.setattr(
        topic, "_send", lambda batch_df: sent_messages.extend(collect_dicts(batch_df))
    )
    fail_once(topic, "_send", skip=1)
    records_df = create_messages_df(spark, 100).repartition(4)
    with pytest.raises(OSError):
        topic.publish(records_df, ["payload"], Load("a/b"))
    assert [topic.publish(records_df, ["payload"], Load("a/b")) for _ in range(2)] == [
        60,
        0,
    ]
    assert (
        len({message["value"] for message in sent_messages})
        == len(sent_messages)
        == 100
    )
    assert [
        int(message["value"]) for message in sent_messages if message["key"] == "hot"
    ] == list(range(0, 100, 2))


def test_kafka_starting_offsets_default_to_earliest(spark):
    topic = KafkaTopic(spark, "broker.example:9092", partitions=3, slice_records=500)
    assert topic.read_options()["startingOffsets"] == "earliest"
    options = topic.read_options(start={1: 40})
    assert json.loads(options["startingOffsets"]) == {
        "ad-events": {"0": -2, "1": 40, "2": -2}
    }
    assert options["maxOffsetsPerTrigger"] == "500"


def test_records_round_trip_through_kafka_connector_schema(spark):
    sent_df = to_kafka_messages(
        create_messages_df(spark, 1).withColumns(
            {"request_id": lit("r0"), "pos": lit(4)}
        )
    )
    delivered_df = sent_df.withColumns(
        {
            **{name: col(name).cast("binary") for name in ("key", "value")},
            **{
                "topic": lit("t"),
                "partition": lit(2),
                "offset": lit(9),
                "timestamp": lit(NOON),
            },
        }
    )
    received_df = from_kafka_messages(delivered_df)
    assert list(collect_dicts(received_df)[0]) == RECORDS.names
    assert collect_sorted_tuples(received_df) == [
        ("t", 2, 9, NOON, "hot", "00000", "r0", 4)
    ]
