"""Ingestion health reports: schema drift, retries, partition skew, late arrivals and reconciliation."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    posexplode_outer,
    sha2,
    struct,
    unhex,
    when,
)

from adtally.functions.json_values import json_type
from adtally.functions.numbers import money_sum
from adtally.functions.times import seconds_between, utc_date
from adtally.operators.ordering import with_running_aggregates
from adtally.operators.projection import block_filter_pushdown
from adtally.operators.rollup import (
    DAILY_KEY,
    collapse,
    daily_rollup,
    difference,
    cast_amounts_to_double,
)
from adtally.operators.skew import Lookup, with_group_totals
from adtally.operators.versions import (
    has_event_id,
    keep_latest_versions,
    find_duplicate_ids,
)
from adtally.operators.wire import with_json_fields
from adtally.schemas import MEASURES, OPTIONAL_TEXT_FIELDS, WIRE_FIELDS
from adtally.session import materialize

PROFILED_COLUMNS = ("event_id", "campaign_id", *OPTIONAL_TEXT_FIELDS)


def profile_schema_drift(records: DataFrame) -> DataFrame:
    """Report each top-level key and JSON type by topic and day, with the share of JSON objects containing it."""
    group_keys = ["topic", "append_date"]
    json_objects = block_filter_pushdown(
        with_json_fields(records, "fields").select(
            "topic", utc_date("appended_at").alias("append_date"), "fields"
        )
    ).filter(isnotnull("fields"))
    # Count each object at its first key to get the daily total without parsing the JSON twice.
    field_counts = (
        json_objects.select(
            *group_keys, posexplode_outer("fields").alias("pos", "field_name", "value")
        )
        .groupBy(*group_keys, "field_name", json_type("value").alias("json_type"))
        .agg(
            count("*").alias("records"),
            count_if(coalesce("pos", lit(0)) == 0).alias("firsts"),
        )
    )
    return (
        with_group_totals(field_counts, group_keys, objects=F.sum("firsts"))
        .filter(isnotnull("field_name"))
        .withColumn("record_share", col("records") / col("objects"))
        .withColumn("is_known", col("field_name").isin(*WIRE_FIELDS))
        .drop("firsts", "objects")
    )


def find_retried_requests(requests: DataFrame) -> DataFrame:
    """Find requests that duplicate an earlier body, with the original request ID, attempt number and delay."""
    order_by = ["received_at", "request_id"]
    # Partition by SHA-256 digest to avoid shuffling request bodies.
    digests = materialize(
        requests.filter(isnotnull("request_body")).select(
            unhex(sha2("request_body", 256)).alias("body"), *order_by
        )
    )
    attempts = with_running_aggregates(
        digests,
        ["body"],
        order_by,
        attempt=(F.sum, lit(1)),
        original=(F.min, struct(*order_by)),
    )
    return attempts.filter("attempt > 1").select(
        "request_id",
        col("original.request_id").alias("original_request_id"),
        "attempt",
        seconds_between("original.received_at", "received_at").alias("delay_seconds"),
    )


def compute_duplicate_overcount(facts: DataFrame) -> DataFrame:
    """Compute how much deduplicating redelivered events would remove from the totals, by day and campaign."""
    duplicates = materialize(
        find_duplicate_ids(facts).join(facts.filter(has_event_id()), "left_semi")
    )
    return cast_amounts_to_double(
        difference(
            daily_rollup(duplicates),
            daily_rollup(keep_latest_versions(duplicates, "event_time")),
        )
    )


def compute_partition_skew(records: DataFrame) -> DataFrame:
    """Report each topic partition's size, share of the topic's records and most frequent key."""
    per_key = records.groupBy("topic", "partition_id", "record_key").agg(
        count("*").alias("key_records"),
        F.sum(coalesce(octet_length("payload"), lit(0))).alias("key_bytes"),
    )
    has_key = isnotnull("record_key")
    top_key = F.min(
        when(has_key, struct((-col("key_records")).alias("rank"), "record_key"))
    )
    return per_key.groupBy("topic", "partition_id").agg(
        F.sum("key_records").alias("records"),
        F.sum("key_bytes").alias("payload_bytes"),
        (
            F.sum("key_records")
            / F.sum(F.sum("key_records")).over(Window.partitionBy("topic"))
        ).alias("topic_share"),
        F.sum(when(has_key, 0).otherwise(col("key_records"))).alias("keyless_records"),
        count("record_key").alias("distinct_keys"),
        top_key["record_key"].alias("top_key"),
        coalesce(-top_key["rank"], lit(0)).alias("top_key_records"),
    )


def summarize_late_arrivals(facts: DataFrame) -> DataFrame:
    """Summarize event counts, spend and delays by arrival date and event date. Requires a ``received_at`` column."""
    delay_seconds = seconds_between("event_time", "received_at")
    arrival_date = utc_date("received_at")
    days_late = datediff(arrival_date, "event_date")
    return cast_amounts_to_double(
        facts.groupBy(
            arrival_date.alias("arrival_date"),
            "event_date",
            days_late.alias("days_late"),
        ).agg(
            count("*").alias("event_rows"),
            money_sum("revenue_usd").alias("spend_usd"),
            count_if(delay_seconds > 3600).alias("over_one_hour"),
            count_if(delay_seconds < 0).alias("from_future"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
    )


def profile_columns(facts: DataFrame) -> DataFrame:
    """Profile each text column by day: empty row count, distinct non-empty values and maximum length."""
    unpivoted = facts.unpivot(
        "event_date", list(PROFILED_COLUMNS), "column_name", "value"
    )
    is_empty = col("value") == ""
    return (
        unpivoted.groupBy("event_date", "column_name", "value")
        .count()
        .groupBy("event_date", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_empty, col("count")).otherwise(0)).alias("empty_rows"),
            count_if(~is_empty).alias("distinct_values"),
            F.max(length("value")).alias("max_length"),
        )
    )


def reconcile(facts: DataFrame, rollup: DataFrame) -> DataFrame:
    """Compute fact totals minus rollup totals by day and campaign, for dates present in both tables."""
    fact_days, rollup_days = (
        df.select("event_date").distinct() for df in (facts, rollup)
    )
    shared_days = Lookup(fact_days.join(rollup_days, "event_date"), ["event_date"])
    fact_totals = daily_rollup(shared_days.join(facts, "left_semi")).alias("facts")
    rollup_totals = collapse(shared_days.join(rollup, "left_semi")).alias("rollup")
    differences = {
        f"{name.removesuffix('_usd')}_diff": expr(
            f"coalesce(facts.{name}, 0) - coalesce(rollup.{name}, 0)"
        )
        for name in MEASURES
    }
    status = (
        when(isnull("rollup.spend_usd"), "facts_only")
        .when(isnull("facts.spend_usd"), "rollup_only")
        .when(reduce(or_, (value != 0 for value in differences.values())), "differs")
        .otherwise("equal")
    )
    return cast_amounts_to_double(
        fact_totals.join(rollup_totals, list(DAILY_KEY), "full").select(
            *DAILY_KEY,
            status.alias("status"),
            *(value.alias(name) for name, value in differences.items()),
        )
    )
