"""Ingestion health and traffic quality reports."""

from pyspark.sql import DataFrame, SparkSession

from adtally.analytics import fraud, monitoring, similarity, sketches
from adtally.operators import offsets
from adtally.operators.facts import flatten
from adtally.sources.dataset import Dataset, ensure_min_parallelism


def stream_backlog(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Compute each consumer group's lag, in records, for one topic or all topics."""
    dataset = Dataset(spark, data_dir)
    return offsets.compute_consumer_lag(
        dataset.topic_records(), dataset.consumer_commits(), topic
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON keys and value types that producers send each day."""
    return monitoring.profile_schema_drift(
        ensure_min_parallelism(Dataset(spark, data_dir).topic_records())
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event arrival delays and the spend that late events add to past days."""
    return monitoring.summarize_late_arrivals(
        flatten(Dataset(spark, data_dir).typed_events(), keep=["received_at"])
    )


def reconcile_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the rollup and the fact table on the dates present in both."""
    dataset = Dataset(spark, data_dir)
    return monitoring.reconcile(dataset.facts(), dataset.rollup())


def retried_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requests that duplicate an earlier request body, causing their events to be double-counted."""
    return monitoring.find_retried_requests(Dataset(spark, data_dir).ingest_requests())


def duplicate_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much redelivered events inflate each campaign's daily totals."""
    return monitoring.compute_duplicate_overcount(Dataset(spark, data_dir).facts())


def topic_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report topic partition skew and the hottest key in each partition."""
    return monitoring.compute_partition_skew(Dataset(spark, data_dir).topic_records())


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily completeness of each string column in the fact table."""
    return monitoring.profile_columns(Dataset(spark, data_dir).facts())


def delivery_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wins with no subsequent impression and clicks with no prior impression, per publisher."""
    return fraud.compute_delivery_discrepancies(Dataset(spark, data_dir).facts())


def click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users who clicked five or more times within a minute."""
    return fraud.detect_click_bursts(Dataset(spark, data_dir).facts())


def click_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect click rings: connected components of users and publishers linked by repeated clicks."""
    return fraud.detect_click_rings(Dataset(spark, data_dir).facts())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users, publishers and creatives with a disproportionate share of all events."""
    return sketches.find_heavy_hitters(Dataset(spark, data_dir).facts())


def approx_similar_publishers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of publishers with high audience overlap."""
    return similarity.find_similar_publishers(Dataset(spark, data_dir).facts())
