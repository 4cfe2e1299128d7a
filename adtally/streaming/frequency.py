"""Streaming alerts for users who exceed a campaign's daily frequency cap."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, lit
from pyspark.sql.internal import InternalFunction

from adtally.operators.facts import filter_known_users
from adtally.schemas import DATE, LONG, TEXT, TIMESTAMP, struct
from adtally.session import cached
from adtally.sources.commits import Load
from adtally.sources.table import Table
from adtally.streaming.job import StreamJob

_KEY = struct(user_id=TEXT, campaign_id=TEXT, event_date=DATE)
ALERTS = struct(_KEY, impressions=LONG, excess=LONG, exceeded_at=TIMESTAMP)


class FrequencyCap:
    """A table of frequency cap alerts. Each batch appends its new and updated alerts.

    Spark's state store holds each key's count and earliest ``cap + 1`` event times. That is enough to determine when
    the cap was exceeded, even if a late impression changes that time, and it keeps the state per key bounded.
    """

    def __init__(self, spark: SparkSession, path: str, cap: int = 3):
        self.cap = cap
        self.table = Table(spark, f"{path}/cap-{cap}", ALERTS, sort_by=["campaign_id"])

    def job(self, facts: DataFrame, checkpoint_dir: str) -> StreamJob:
        exceeded_at = array_max(_collect_smallest("event_time", self.cap + 1))
        alerts = (
            filter_known_users(facts, "impression")
            .groupBy(*_KEY.names)
            .agg(count("*").alias("impressions"), exceeded_at.alias("exceeded_at"))
            .withColumn("excess", col("impressions") - self.cap)
            .filter("excess > 0")
        )
        return StreamJob(alerts, self._append, checkpoint_dir, {self.table: _latest})

    def read(self) -> DataFrame:
        """Return the latest alert for each user, campaign and day."""
        return _latest(self.table.read())

    def _append(self, alerts: DataFrame, load: Load) -> int:
        with cached(alerts):
            # The state store advances only if every batch is consumed, even one that is already committed.
            return alerts.count() and self.table.append(alerts, load).added


def _latest(alerts: DataFrame) -> DataFrame:
    """Return the latest alert per key. Across batches, counts only increase and ``exceeded_at`` only moves earlier."""
    counts = (F.max(name).alias(name) for name in ("impressions", "excess"))
    return alerts.groupBy(*_KEY.names).agg(
        *counts, F.min("exceeded_at").alias("exceeded_at")
    )


def _collect_smallest(column: str, k: int) -> Column:
    """Collect the ``k`` smallest values in a bounded heap. Spark 4.1 has this aggregate but no public API for it."""
    return InternalFunction._invoke_internal_function_over_columns(
        "collect_top_k", column, lit(k), lit(True)
    )
