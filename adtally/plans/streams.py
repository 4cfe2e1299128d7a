"""Streaming jobs replayed from stored tables. Several inject a restart or failure to demonstrate recovery."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    max_by,
    percentile_approx,
    struct,
    unix_micros,
)

from adtally.functions.numbers import money_sum
from adtally.functions.times import parse_instant
from adtally.jobs import rollup_upkeep
from adtally.operators.offsets import filter_commits
from adtally.operators.rollup import DAILY_KEY, collapse, cast_amounts_to_double
from adtally.operators.wire import decode
from adtally.plans.scratch import new_topic, new_warehouse
from adtally.schemas import DEFAULT_TOPIC, FLAG_BY_TYPE, REJECT_REASONS
from adtally.session import run_concurrently
from adtally.sources.dataset import Dataset
from adtally.sources.location import create_scratch_dir
from adtally.sources.warehouse import Warehouse
from adtally.streaming import deduplication, live_tables, workers
from adtally.streaming.evolution import EvolvingLanding
from adtally.streaming.frequency import FrequencyCap
from adtally.streaming.job import StreamJob
from adtally.streaming.matching import ClickMatcher
from adtally.streaming.replay import Replay

TENTH_OF_TOPIC = -1

# Fact columns needed to compute totals, and to track each user's exposure to campaigns over time.
_TOTALS_INPUT_COLUMNS = ("campaign_id", "revenue_usd", *FLAG_BY_TYPE.values())
_FREQUENCY_INPUT_COLUMNS = (
    "event_type",
    "campaign_id",
    "user_id",
    "event_date",
    "event_time",
)


def stream_ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gateway on a request stream across a restart and summarize the topic by record key."""
    replay = Replay(Dataset(spark, data_dir).ingest_requests())
    topic = new_topic(spark)
    replay.through_restart(
        workers.gateway_worker(
            replay.stream, topic, new_warehouse(spark), create_scratch_dir(spark)
        )
    )
    events_df = decode(topic.read()).withColumn(
        "event_time", parse_instant(col("time_text"))
    )
    return events_df.groupBy("record_key").agg(
        count("*").alias("records"),
        count_distinct("event_id").alias("distinct_ids"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def stream_drain(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Consume a topic's entire backlog with the landing worker and return the fact table."""
    replay, warehouse, worker = _build_landing_job(spark, data_dir, topic)
    replay.through(worker)
    return warehouse.facts.read()


def stream_resume(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Crash the worker between write and commit, restart it, and join its fact totals to its rollup."""
    replay, warehouse, worker = _build_landing_job(spark, data_dir, topic)
    replay.through_crash(worker)
    fact_totals_df = (
        warehouse.facts.read()
        .groupBy(*DAILY_KEY)
        .agg(
            count("*").alias("fact_rows"),
            money_sum("revenue_usd").alias("fact_spend_usd"),
        )
    )
    return cast_amounts_to_double(
        fact_totals_df.join(collapse(warehouse.rollup.read()), list(DAILY_KEY), "full")
    )


def stream_continuous(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Send two batches to a running worker, stop it, and aggregate its facts by date and event type."""
    replay, warehouse, worker = _build_landing_job(spark, data_dir, topic, batches=2)
    query = worker.start()
    try:
        for batch_count in (1, None):
            replay.release(batch_count)
            query.processAllAvailable()
    finally:
        worker.stop(query)
    return cast_amounts_to_double(
        warehouse.facts.read()
        .groupBy("event_date", "event_type")
        .agg(
            count("*").alias("fact_rows"),
            count_distinct("campaign_id").alias("campaigns"),
            money_sum("revenue_usd").alias("spend_usd"),
        )
    )


def stream_batch_metrics(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Ingest a topic in micro-batches and aggregate the load metrics by outcome."""
    replay, warehouse, worker = _build_landing_job(spark, data_dir, topic)
    replay.through(worker)
    outcomes = ["written", *REJECT_REASONS]
    totals_df = warehouse.load_metrics.read().agg(
        *(F.sum(name).alias(name) for name in [*outcomes, "records_read"]),
        max_by("table_total", "batch_no").alias("table_total"),
    )
    return (
        totals_df.fillna(0)
        .unpivot(["records_read", "table_total"], outcomes, "outcome", "records")
        .select("outcome", "records", "records_read", "table_total")
    )


def stream_bounded_batches(
    spark: SparkSession,
    data_dir: str,
    topic: str = DEFAULT_TOPIC,
    limit: int | None = TENTH_OF_TOPIC,
) -> DataFrame:
    """Consume a topic ``limit`` records at a time and report which micro-batch processed each record.

    A limit of None or 0 means 500. The default is a tenth of the topic's records, with a minimum of 500.
    """
    source_topic = Dataset(spark, data_dir).topic(topic)
    journal = workers.batch_journal(new_warehouse(spark))
    if limit == TENTH_OF_TOPIC:
        limit = max(
            math.ceil(source_topic.read().count() / 10), workers.DEFAULT_BATCH_LIMIT
        )
    workers.bounded_reader(
        source_topic, journal, create_scratch_dir(spark), limit
    ).drain()
    return journal.read()


def stream_from_commits(
    spark: SparkSession,
    data_dir: str,
    group: str = workers.DEFAULT_GROUP,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Resume from a consumer group's committed offsets and report offset ranges and row counts per partition."""
    dataset = Dataset(spark, data_dir)
    warehouse = new_warehouse(spark)
    source_topic = dataset.topic(topic)
    workers.inherit_commits(dataset.consumer_commits(), warehouse)
    initial_commits_df = filter_commits(warehouse.consumer_commits.read(), group, topic)
    start_offsets_df = initial_commits_df.select(
        "partition_id", col("next_offset").alias("start_offset")
    )
    workers.group_worker(
        source_topic, warehouse, group, max_records=workers.BULK_BATCH_LIMIT
    ).drain()

    progress_df = (
        filter_commits(warehouse.consumer_commits.read(), group, topic)
        .groupBy("partition_id")
        .agg(
            F.sum("records_read").alias("records_read"),
            F.sum("rows_written").alias("rows_written"),
            F.max(struct("committed_at", "next_offset"))["next_offset"].alias(
                "next_offset"
            ),
        )
    )
    partitions_df = source_topic.read().select("partition_id").distinct()
    return (
        partitions_df.join(start_offsets_df, "partition_id", "left")
        .join(progress_df, "partition_id", "left")
        .fillna(0, ["records_read", "rows_written"])
    )


def stream_dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of typed events by ID across a restart and return the fact table."""
    replay = Replay(Dataset(spark, data_dir).typed_events())
    warehouse = new_warehouse(spark)
    fact_table = deduplication.unique_fact_table(warehouse)
    replay.through_restart(
        deduplication.deduplicating_worker(
            replay.stream, fact_table, warehouse, create_scratch_dir(spark)
        )
    )
    return fact_table.read()


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Ingest a topic as producers add fields; report which values were promoted to columns and why others were not."""
    records_df = Dataset(spark, data_dir).topic_records(topic)
    arrival_micros = unix_micros("appended_at")
    tertiles = (
        records_df.agg(percentile_approx(arrival_micros, [1 / 3, 2 / 3])).first()[0]
        or []
    )
    replay = Replay(
        records_df,
        sum(((arrival_micros > tertile).cast("int") for tertile in tertiles), lit(0)),
    )
    landing = EvolvingLanding(spark, create_scratch_dir(spark))
    replay.through_restart(landing.job(replay.stream, create_scratch_dir(spark)))
    return landing.field_report()


def stream_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily rollup from a fact stream across a restart and return its totals."""
    replay = Replay(
        Dataset(spark, data_dir).facts().select("event_date", *_TOTALS_INPUT_COLUMNS)
    )
    rollup_table = new_warehouse(spark).rollup
    replay.through_restart(
        live_tables.daily_totals(rollup_table).job(
            replay.stream, create_scratch_dir(spark)
        )
    )
    return cast_amounts_to_double(collapse(rollup_table.read()))


def stream_compact_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rollup during concurrent appends, after one aborted attempt, and return its totals."""
    replay = Replay(Dataset(spark, data_dir).rollup())
    rollup_table = new_warehouse(spark).rollup
    appender = live_tables.table_appender(
        replay.stream, rollup_table, create_scratch_dir(spark)
    )
    replay.through(appender, 2)
    # Simulate a killed compaction by preparing it without committing.
    rollup_upkeep.prepare_compaction(rollup_table)
    run_concurrently(
        spark,
        lambda: rollup_upkeep.compact(rollup_table),
        lambda: replay.through(appender),
    )
    return cast_amounts_to_double(collapse(rollup_table.read()))


def stream_campaign_report(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Maintain the campaign report from a topic across a restart and return the result."""
    replay = Replay(Dataset(spark, data_dir).topic_records(topic))
    report = live_tables.LiveReport(spark, create_scratch_dir(spark))
    replay.through_restart(report.job(replay.stream, create_scratch_dir(spark)))
    return report.read()


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain campaign totals over one-hour windows sliding every 15 minutes, across a restart."""
    replay = Replay(
        Dataset(spark, data_dir).facts().select("event_time", *_TOTALS_INPUT_COLUMNS)
    )
    window_totals = live_tables.sliding_totals(spark, create_scratch_dir(spark))
    replay.through_restart(window_totals.job(replay.stream, create_scratch_dir(spark)))
    return cast_amounts_to_double(window_totals.read().drop("window_date"))


def stream_approx_daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each campaign's approximate daily reach from a fact stream across a restart."""
    replay = Replay(Dataset(spark, data_dir).facts().select(*_FREQUENCY_INPUT_COLUMNS))
    daily_reach = live_tables.daily_reach(spark, create_scratch_dir(spark))
    replay.through_restart(daily_reach.job(replay.stream, create_scratch_dir(spark)))
    return daily_reach.read().drop("audience")


def stream_frequency_cap(spark: SparkSession, data_dir: str, cap: int = 3) -> DataFrame:
    """Track users with more than ``cap`` impressions per campaign and day, across a restart."""
    replay = Replay(Dataset(spark, data_dir).facts().select(*_FREQUENCY_INPUT_COLUMNS))
    frequency_cap = FrequencyCap(spark, create_scratch_dir(spark), cap)
    replay.through_restart(frequency_cap.job(replay.stream, create_scratch_dir(spark)))
    return frequency_cap.read()


def stream_click_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match conversions in a fact stream to clicks within a one-day lookback window, across a restart."""
    input_columns = (
        *_FREQUENCY_INPUT_COLUMNS,
        "event_id",
        "publisher_domain",
        "conversion_value_usd",
    )
    replay = Replay(Dataset(spark, data_dir).facts().select(*input_columns))
    matcher = ClickMatcher(spark, create_scratch_dir(spark))
    replay.through_restart(matcher.job(replay.stream, create_scratch_dir(spark)))
    return matcher.read()


def _build_landing_job(
    spark: SparkSession, data_dir: str, topic: str, batches: int = 3
) -> tuple[Replay, Warehouse, StreamJob]:
    replay = Replay(Dataset(spark, data_dir).topic_records(topic), batches)
    warehouse = new_warehouse(spark)
    return (
        replay,
        warehouse,
        workers.landing_worker(
            replay.stream, warehouse, warehouse.progress_dir("worker")
        ),
    )
