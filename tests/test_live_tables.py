"""Tests for tables maintained by streaming jobs, with an injected crash and replay of the middle micro-batch."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    floor,
    lit,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
)

from adtally.sources.table import Table
from adtally.streaming import deduplication, live_tables
from adtally.streaming.evolution import EvolvingLanding
from adtally.streaming.frequency import FrequencyCap
from adtally.streaming.job import StreamJob
from adtally.streaming.matching import ClickMatcher
from adtally.streaming.replay import Replay
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    collect_column,
    event,
    make_fact_row,
    facts,
    get_physical_plan,
    records,
    collect_dicts,
    settings,
    collect_sorted_tuples,
    typed_events,
)

TODAY = NOON.date()


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def split_into_batches(df, num_batches):
    """Return a Replay that splits the rows evenly into micro-batches, preserving their order."""
    return Replay(
        df.coalesce(1), floor(monotonically_increasing_id() * num_batches / df.count())
    )


def run_with_crash(df, make_job, tmp_path):
    replay = split_into_batches(df, 3)
    replay.through_crash(make_job(replay.stream, str(tmp_path / "progress")))


@pytest.mark.parametrize(
    ("rows", "batches"), [(3, [0, 1, 1, 2]), (2, [0, 1, 1]), (1, [0, 0])]
)
def test_crash_is_injected_even_for_small_inputs(spark, tmp_path, rows, batches):
    batch_ids = []

    def record_batch_id(batch_df, load_id):
        batch_ids.append(load_id.batch_no)
        return 0

    run_with_crash(
        spark.range(rows),
        lambda stream_df, checkpoint_dir: StreamJob(
            stream_df, record_batch_id, checkpoint_dir
        ),
        tmp_path,
    )
    assert batch_ids == batches


def test_batch_written_by_single_task_is_read_in_parallel(spark, tmp_path):
    rows_per_partition = []

    def record_partition_sizes(batch_df, load_id):
        rows_per_partition.extend(
            collect_column(batch_df.groupBy(spark_partition_id()).count(), "count")
        )
        return 0

    num_rows = 40_000
    parallelism = spark.sparkContext.defaultParallelism
    filler = concat(*(sha2(concat_ws("/", "id", lit(salt)), 512) for salt in range(5)))
    replay = Replay(
        spark.range(0, num_rows * parallelism, 1, parallelism)
        .filter(col("id") < num_rows)
        .withColumn("filler", filler),
        1,
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        replay.through(StreamJob(replay.stream, record_partition_sizes, str(tmp_path)))
    assert sum(rows_per_partition) == num_rows
    assert max(rows_per_partition) < num_rows / 2


def test_rollup_aggregates_late_rows_by_event_date(spark, warehouse, tmp_path):
    rollup = live_tables.daily_totals(warehouse.rollup)
    run_with_crash(
        facts(
            spark,
            [
                make_fact_row(),
                make_fact_row(),
                make_fact_row(seconds=-900 * SECONDS_PER_DAY),
            ],
        ),
        rollup.job,
        tmp_path,
    )
    assert collect_sorted_tuples(rollup.read(), "event_date", "impressions") == [
        (TODAY - timedelta(900), 1),
        (TODAY, 2),
    ]


def test_event_falls_in_four_sliding_windows_with_exclusive_end(
    spark, tmp_path, stored_reads
):
    window_totals = live_tables.sliding_totals(spark, str(tmp_path))
    run_with_crash(
        facts(spark, [make_fact_row(), make_fact_row(), make_fact_row(seconds=-1e-6)]),
        window_totals.job,
        tmp_path,
    )
    assert not stored_reads
    window_starts = [
        NOON - timedelta(minutes=minutes) for minutes in (60, 45, 30, 15, 0)
    ]
    assert collect_sorted_tuples(
        window_totals.read(), "window_start", "impressions"
    ) == list(zip(window_starts, [1, 3, 3, 3, 2], strict=True))


def test_reach_deduplicates_users_across_batches(spark, tmp_path, stored_reads):
    reach = live_tables.daily_reach(spark, str(tmp_path))
    run_with_crash(
        facts(spark, [make_fact_row(user_id=user) for user in "aab"]),
        reach.job,
        tmp_path,
    )
    assert not stored_reads
    assert collect_sorted_tuples(reach.read(), "impressions", "reach_estimate") == [
        (3, 2)
    ]


def test_live_report_computes_ratios_across_all_batches(spark, tmp_path):
    report = live_tables.LiveReport(spark, str(tmp_path))
    run_with_crash(
        records(spark, [event(), event("click"), event()]), report.job, tmp_path
    )
    assert collect_sorted_tuples(report.read(), "impressions", "clicks", "ctr") == [
        (2, 1, 0.5)
    ]


def test_late_impression_updates_frequency_cap_breach_time(
    spark, tmp_path, stored_reads
):
    frequency_cap = FrequencyCap(spark, str(tmp_path), cap=3)
    run_with_crash(
        facts(
            spark,
            [make_fact_row(seconds=seconds) for seconds in (50, 40, 30, 20, 10, 10)],
        ),
        frequency_cap.job,
        tmp_path,
    )
    assert not stored_reads
    assert collect_sorted_tuples(frequency_cap.read()) == [
        ("u", "c", TODAY, 6, 3, NOON + timedelta(seconds=30))
    ]


def test_clicks_join_conversions_regardless_of_arrival_order(spark, tmp_path):
    rows = [
        *(
            make_fact_row("conversion", SECONDS_PER_DAY, event_id="first"),
            make_fact_row("click", -1e-6, event_id="too early for first"),
        ),
        *(
            make_fact_row("click", event_id="k"),
            make_fact_row("conversion", event_id="together"),
        ),
        *(
            make_fact_row("conversion", SECONDS_PER_DAY, event_id="last"),
            make_fact_row("conversion", event_id="stranger", user_id="v"),
        ),
    ]
    matcher = ClickMatcher(spark, str(tmp_path))
    run_with_crash(facts(spark, rows), matcher.job, tmp_path)
    assert collect_sorted_tuples(matcher.read(), "click_id", "conversion_id") == [
        *(("k", conversion_id) for conversion_id in ("first", "last", "together")),
        ("too early for first", "together"),
    ]
    history_df = matcher._earlier(
        facts(spark, [make_fact_row(user_id="v")]).withColumn("utc_day", lit(TODAY))
    )
    assert "EqualTo(user_id,v)" in get_physical_plan(history_df)
    assert collect_column(history_df, "event_id") == ["stranger"]


def build_deduplicated_table(spark, warehouse, tmp_path, *versions):
    table = deduplication.unique_fact_table(warehouse)

    def make_job(stream_df, checkpoint_dir):
        return deduplication.deduplicating_worker(
            stream_df, table, warehouse, checkpoint_dir
        )

    run_with_crash(typed_events(spark, versions), make_job, tmp_path)
    return table


def version(event_type, hours, event_id="a", time_text="2026-03-10"):
    return event(
        event_type,
        event_id=event_id,
        received_at=NOON + timedelta(hours=hours),
        time_text=time_text,
    )


def test_deduplication_keeps_latest_received_version_across_batches(
    spark, warehouse, tmp_path
):
    latest_version = version("click", 2, time_text="2020-01-01")
    versions = [
        version("win", 0),
        event(),
        latest_version,
        event(),
        version("win", 1),
        version("bogus", 3),
    ]
    table = build_deduplicated_table(spark, warehouse, tmp_path, *versions)
    assert collect_sorted_tuples(table.read(), "event_id", "event_type") == [
        ("", "impression"),
        ("", "impression"),
        ("a", "click"),
    ]
    assert collect_column(warehouse.rejected_events.read(), "reason") == [
        "unknown_event_type"
    ]


def test_new_ids_and_retries_do_not_scan_stored_facts(
    spark, warehouse, tmp_path, stored_reads
):
    table = build_deduplicated_table(
        spark,
        warehouse,
        tmp_path,
        *(version("win", hours, event_id) for hours, event_id in enumerate("abacbb")),
    )
    assert not stored_reads
    assert collect_sorted_tuples(table.read(), "event_id") == [("a",), ("b",), ("c",)]


def test_schema_evolution_adds_compatible_columns_and_preserves_unmapped_fields(
    spark, tmp_path
):
    extra_fields = [
        {},
        {"user_id": 7},
        {"score": 0.5, "tags": ["x"]},
        {"Bad Name": 1, "order": 2**53 + 1},
    ]
    extra_fields += [
        {"score": "high", "order": 2**64 + 1},
        {"score": 0.1 + 0.2, "paid": True, "unset": None},
    ]
    records_df = records(
        spark,
        [event(event_id=str(i), **fields) for i, fields in enumerate(extra_fields)],
    )
    run_with_crash(records_df, EvolvingLanding(spark, str(tmp_path)).job, tmp_path)

    landing = EvolvingLanding(spark, str(tmp_path))
    stored_rows = collect_dicts(landing.read().orderBy("event_id"))
    assert [row["schema_version"] for row in stored_rows] == [1, 1, 2, 2, 3, 3]
    assert [row["num_score"] for row in stored_rows] == [
        None,
        None,
        0.5,
        None,
        None,
        0.1 + 0.2,
    ]
    assert (stored_rows[3]["int_order"], stored_rows[4]["ext_score"]) == (
        9007199254740993,
        "high",
    )
    unmapped_fields = [
        (key, entry["value"])
        for row in stored_rows
        for key, entry in row["unmapped_fields"]
    ]
    assert unmapped_fields == [
        ("user_id", "7"),
        ("tags", '["x"]'),
        ("Bad Name", "1"),
        ("order", "18446744073709551617"),
    ]
    assert collect_sorted_tuples(landing.field_report()) == [
        ("Bad Name", None, None, None, "unusable_name", 1),
        ("order", "int_order", "integer", 2, None, 1),
        ("order", None, None, None, "inexact_number", 1),
        ("paid", "bool_paid", "boolean", 3, None, 1),
        ("score", "ext_score", "string", 3, None, 1),
        ("score", "num_score", "number", 2, None, 2),
        ("tags", None, None, None, "nested_value", 1),
        ("user_id", None, None, None, "retyped_known_field", 1),
    ]


def test_schema_evolution_retains_payloads_only_for_quarantined_records(
    spark, tmp_path
):
    # The malformed payload is synthetic test data.
    records_df = records(spark, [event(score=1), "{broken"])
    batch_df = (
        EvolvingLanding(spark, str(tmp_path))
        .job(records_df, f"{tmp_path}/progress")
        .stream
    )
    assert collect_sorted_tuples(batch_df, "record_offset", "payload") == [
        (0, None),
        (1, "{broken"),
    ]


@pytest.mark.parametrize(
    ("max_columns", "added"), [(None, ["ext_deal_id", "int_bid"]), (1, ["ext_deal_id"])]
)
def test_evolved_schema_is_independent_of_batch_boundaries(
    spark, tmp_path, max_columns, added
):
    records_df = records(spark, [event(deal_id="rare"), *[event()] * 298, event(bid=1)])
    for num_batches in (1, 2):
        replay, landing = split_into_batches(records_df, num_batches), EvolvingLanding(
            spark, f"{tmp_path}/{num_batches}", max_columns
        )
        replay.through_restart(
            landing.job(replay.stream, f"{tmp_path}/{num_batches}/progress")
        )
        assert [column.name for column in landing.added_columns()] == added
    assert collect_column(
        landing.field_report().dropna(subset="refusal"), "refusal"
    ) == ["table_full"] * (2 - len(added))


@pytest.fixture
def stored_reads(monkeypatch):
    """Record the table directories scanned during the test."""
    scanned_paths, original_scan = [], Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda self, paths, schema: scanned_paths.extend(paths)
        or original_scan(self, paths, schema),
    )
    return scanned_paths
