"""Individual pipeline steps that return inputs alongside outputs, for tracing how a row or metric was derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from adtally.functions.numbers import ratio, round_half_even
from adtally.functions.times import parse_instant, utc_date
from adtally.operators import facts, intake, rollup, wire
from adtally.plans.scratch import new_warehouse
from adtally.schemas import (
    AMOUNTS,
    DEFAULT_TOPIC,
    FLAG_BY_TYPE,
    OPTIONAL_TEXT_FIELDS,
    TOPIC_RECORDS,
)
from adtally.sources.dataset import Dataset, ensure_min_parallelism
from adtally.sources.location import create_scratch_dir
from adtally.sources.table import Table
from adtally.streaming import live_tables, workers


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode request bodies into one row per element, before validation."""
    return intake.explode_requests(
        ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests())
    )


def assign_event_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID that the gateway assigns to each event in an accepted request."""
    return _load_accepted_events(spark, data_dir).select(
        "request_id", "pos", "event_id"
    )


def default_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each accepted event's timestamp, which the gateway defaults to the request time if missing."""
    event_time = parse_instant(col("time_text")).alias("event_time")
    return _load_accepted_events(spark, data_dir).select(
        "request_id", "pos", "received_at", event_time
    )


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each valid typed event to a record key and JSON payload."""
    valid_df = facts.filter_accepted(
        facts.validate_events(Dataset(spark, data_dir).typed_events())
    )
    return wire.encode(valid_df).select("record_key", "payload")


def read_topic(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Consume a topic from its earliest offsets as a new subscriber and return the records."""
    sink_table = Table(spark, create_scratch_dir(spark), TOPIC_RECORDS, "partition_id")
    live_tables.table_appender(
        Dataset(spark, data_dir).topic(topic).stream(),
        sink_table,
        create_scratch_dir(spark),
    ).drain()
    return sink_table.read()


def stream_land_batch(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Run the landing worker once over a whole topic and return its read and write counts."""
    warehouse = new_warehouse(spark)
    workers.landing_worker(
        Dataset(spark, data_dir).topic(topic).stream(),
        warehouse,
        create_scratch_dir(spark),
    ).drain()
    return warehouse.load_metrics.read().select(
        "batch_no", "records_read", "written", "table_total"
    )


def filter_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per event type and flag whether each type passes validation."""
    counts_df = (
        Dataset(spark, data_dir)
        .typed_events()
        .groupBy("event_type")
        .agg(count("*").alias("events"))
    )
    return counts_df.withColumn("passes", facts.is_known_type(col("event_type")))


def require_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per campaign ID and flag whether each ID passes validation."""
    counts_df = (
        Dataset(spark, data_dir)
        .typed_events()
        .groupBy("campaign_id")
        .agg(count("*").alias("events"))
    )
    return counts_df.withColumn("passes", facts.has_campaign())


def derive_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's producer-local date alongside its UTC date, which may differ."""
    flattened_df = facts.flatten(
        Dataset(spark, data_dir).typed_events(), keep=["time_text"]
    )
    return flattened_df.select(
        "event_id", "time_text", "event_date", utc_date("event_time").alias("utc_date")
    )


def default_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's ID and optional string fields, with missing values defaulted to ''."""
    return _load_flattened_events(spark, data_dir).select(
        "event_id", *OPTIONAL_TEXT_FIELDS
    )


def default_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's amounts, with missing values defaulted to 0."""
    return _load_flattened_events(spark, data_dir).select("event_id", *AMOUNTS)


def event_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's type and the flags derived from it."""
    return _load_flattened_events(spark, data_dir).select(
        "event_id", "event_type", *FLAG_BY_TYPE.values()
    )


def book_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's clearing price and booked spend."""
    return _load_flattened_events(spark, data_dir).select(
        "event_id", "event_type", "clearing_price_cpm", "revenue_usd"
    )


def conform_columns(
    spark: SparkSession, data_dir: str, topic: str = DEFAULT_TOPIC
) -> DataFrame:
    """Conform a topic's valid records to the fact table schema as a dry run, without writing them."""
    return facts.to_facts(
        wire.validate_records(
            ensure_min_parallelism(Dataset(spark, data_dir).topic_records(topic))
        )
    )


def filter_campaign(
    spark: SparkSession, data_dir: str, campaign: str | None = "camp_7"
) -> DataFrame:
    """Return the fact rows included in a report for one campaign."""
    return rollup.filter_by_campaign_and_date(
        Dataset(spark, data_dir).facts(), campaign
    )


def filter_date_range(
    spark: SparkSession,
    data_dir: str,
    date_from: date | None = date(2026, 3, 9),
    date_to: date | None = date(2026, 3, 15),
) -> DataFrame:
    """Return the fact rows included in a report for a date range."""
    return rollup.filter_by_campaign_and_date(
        Dataset(spark, data_dir).facts(), None, date_from, date_to
    )


def scan_daily(
    spark: SparkSession,
    data_dir: str,
    campaign: str | None = None,
    date_from: date | None = date(2026, 1, 1),
    date_to: date | None = date(2026, 2, 15),
) -> DataFrame:
    """Return the rollup rows included in a report, with filters pushed down to the scan."""
    return rollup.cast_amounts_to_double(
        rollup.filter_by_campaign_and_date(
            Dataset(spark, data_dir).rollup(), campaign, date_from, date_to
        )
    )


def totals_from_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign's counts and unrounded spend from the fact table."""
    return rollup.cast_amounts_to_double(_load_campaign_totals(spark, data_dir))


def totals_from_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each campaign's counts and unrounded spend from the rollup."""
    return rollup.cast_amounts_to_double(
        rollup.total_rollup(Dataset(spark, data_dir).rollup(), "campaign_id")
    )


def safe_ratio(
    spark: SparkSession,
    data_dir: str,
    numerator: str = "spend_usd",
    denominator: str = "wins",
) -> DataFrame:
    """Divide one campaign total by another as the report does: 0 for a zero denominator, four decimal places."""
    totals_df = rollup.cast_amounts_to_double(
        _load_campaign_totals(spark, data_dir).select(
            "campaign_id", numerator, denominator
        )
    )
    return totals_df.withColumn(
        "ratio", round_half_even(ratio(numerator, denominator), rollup.KPI_PLACES)
    )


def round_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's exact spend alongside the rounded value shown in the report."""
    totals_df = _load_campaign_totals(spark, data_dir).withColumn(
        "exact_spend_usd", col("spend_usd")
    )
    return rollup.with_kpis(totals_df).select(
        "campaign_id", "exact_spend_usd", "spend_usd"
    )


def kpi_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's click-through rate (clicks per impression)."""
    return _compute_kpi(spark, data_dir, "ctr")


def kpi_cvr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's conversion rate (conversions per click)."""
    return _compute_kpi(spark, data_dir, "cvr")


def kpi_cpc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per click."""
    return _compute_kpi(spark, data_dir, "cpc_usd")


def kpi_cpa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's cost per acquisition (spend per conversion)."""
    return _compute_kpi(spark, data_dir, "cpa_usd")


def kpi_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each campaign's win rate (wins per impression)."""
    return _compute_kpi(spark, data_dir, "win_rate")


def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's position in the report, which sorts IDs lexicographically."""
    return rollup.build_campaign_report(_load_campaign_totals(spark, data_dir)).select(
        "campaign_id", "sort_position"
    )


def _load_accepted_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.extract_accepted_events(
        intake.validate_requests(
            ensure_min_parallelism(Dataset(spark, data_dir).ingest_requests())
        )
    )


def _load_flattened_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.flatten(Dataset(spark, data_dir).typed_events())


def _load_campaign_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollup.aggregate_facts(Dataset(spark, data_dir).facts(), "campaign_id")


def _compute_kpi(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return rollup.with_kpis(_load_campaign_totals(spark, data_dir)).select(
        "campaign_id", *rollup.KPIS[name], name
    )
