"""Tests for the fact and rollup table maintenance jobs."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from adtally import schemas
from adtally.jobs import compaction, fact_upkeep, rollup_upkeep
from adtally.operators.rollup import collapse, daily_rollup, difference
from adtally.operators.skew import BROADCAST_BYTES_SETTING
from adtally.plans import upkeep
from adtally.sources.commits import Load
from adtally.sources.table import REWRITE_ROWS_SETTING
from adtally.sources.warehouse import Warehouse
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    assert_same_rows,
    collect_column,
    event,
    make_fact_row,
    facts,
    create_df,
    run_sql,
    settings,
    collect_sorted_tuples,
    typed_events,
)

TODAY = NOON.date()
YESTERDAY = TODAY - timedelta(1)
TOMORROW = TODAY + timedelta(1)
LOAD = Load("first")


@pytest.fixture
def store(spark, warehouse):
    return lambda *rows: fact_upkeep.insert(facts(spark, rows), warehouse)


@pytest.fixture
def unshuffled(warehouse, monkeypatch):
    """Capture the IDs of facts written without a shuffle, i.e. by the same task that read their source file."""
    event_ids = []
    original_write = warehouse.facts._write

    def write_spy(df):
        event_ids.extend(
            collect_column(
                df.filter(input_file_name().contains("/ad_events/")), "event_id"
            )
        )
        return original_write(df)

    monkeypatch.setattr(warehouse.facts, "_write", write_spy)
    return event_ids


def rollup_matches_facts(warehouse):
    return difference(
        daily_rollup(warehouse.facts.read()), warehouse.rollup.read()
    ).isEmpty()


def rerun_after_failure(job, fail_once, table):
    fail_once(table, "commit")
    with pytest.raises(OSError):
        job()
    return job()


def test_deduplicate_keeps_latest_record_and_corrects_rollup(
    warehouse, store, fail_once
):
    store(make_fact_row(event_id="clean"), make_fact_row(), make_fact_row())
    untouched = warehouse.facts.pieces()
    store(
        *(
            make_fact_row("win", seconds, event_id="a", revenue_usd=0.5)
            for seconds in (-SECONDS_PER_DAY, 0, 0)
        )
    )

    assert (
        rerun_after_failure(
            lambda: fact_upkeep.deduplicate(warehouse, LOAD), fail_once, warehouse.facts
        )
        == 2
    )
    assert collect_sorted_tuples(warehouse.facts.read(), "event_id", "event_date") == [
        (key, TODAY) for key in ("", "", "a", "clean")
    ]
    assert rollup_matches_facts(warehouse)
    assert set(untouched) < set(warehouse.facts.pieces())
    assert fact_upkeep.deduplicate(warehouse, Load("second")) == 0


@pytest.mark.parametrize("failing", ["rollup", "facts"])
def test_upsert_moves_event_to_new_date_partition_after_retry(
    spark, warehouse, store, fail_once, failing
):
    store(
        make_fact_row(seconds=-SECONDS_PER_DAY, event_id="moved"),
        make_fact_row(seconds=-SECONDS_PER_DAY, event_id="moved"),
        make_fact_row(seconds=SECONDS_PER_DAY, event_id="k"),
    )
    untouched = warehouse.facts.pieces_between(TOMORROW, TOMORROW)
    superseded = event("win", event_id="moved", received_at=NOON - timedelta(hours=1))
    updates_df = typed_events(
        spark,
        [
            event("click", event_id="moved"),
            superseded,
            event(),
            event("bogus", event_id="k"),
        ],
    )

    def upsert():
        return fact_upkeep.upsert_events(updates_df, warehouse, LOAD)

    assert rerun_after_failure(upsert, fail_once, warehouse.tables()[failing]) == (2, 2)
    assert upsert() == (0, 0)
    assert collect_sorted_tuples(
        warehouse.facts.read(), "event_id", "event_type", "event_date"
    ) == [
        ("", "impression", TODAY),
        ("k", "impression", TOMORROW),
        ("moved", "click", TODAY),
    ]
    assert rollup_matches_facts(warehouse)
    assert set(untouched) < set(warehouse.facts.pieces())
    assert collect_sorted_tuples(
        warehouse.rejected_events.read(), "event_id", "reason"
    ) == [("k", "unknown_event_type")]


def test_upsert_does_not_shuffle_retained_facts(spark, warehouse, store, unshuffled):
    store(
        make_fact_row(event_id="kept"),
        make_fact_row(event_id="kept"),
        make_fact_row(),
        make_fact_row(event_id="corrected"),
    )
    upserted_ids = ["corrected", *(f"new{i}" for i in range(50))]
    updates_df = typed_events(
        spark, [event("click", event_id=key) for key in upserted_ids]
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        fact_upkeep.upsert_events(updates_df, warehouse, LOAD, restate_rollup=False)
    assert sorted(unshuffled) == ["", "kept", "kept"]
    expected = [(key, "impression") for key in unshuffled] + [
        (key, "click") for key in upserted_ids
    ]
    assert collect_sorted_tuples(
        warehouse.facts.read(), "event_id", "event_type"
    ) == sorted(expected)


def test_large_upsert_restates_rollup_without_shuffling_retained_facts(
    spark, warehouse, store, unshuffled
):
    store(
        make_fact_row(seconds=-SECONDS_PER_DAY, event_id="kept"),
        make_fact_row(seconds=-SECONDS_PER_DAY, event_id="moved"),
    )
    updates_df = typed_events(
        spark, [event(event_id=key) for key in ("moved", *map(str, range(50)))]
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        fact_upkeep.upsert_events(updates_df, warehouse, LOAD)
    assert unshuffled == ["kept"]
    assert collect_sorted_tuples(
        collapse(warehouse.rollup.read()), "event_date", "impressions"
    ) == [(YESTERDAY, 1), (TODAY, 51)]


def test_updates_above_broadcast_threshold_leave_most_retained_facts_unshuffled(
    spark, warehouse, store, unshuffled
):
    retained_ids = ["", "", *(f"kept{i // 2}" for i in range(400))]
    updated_ids = list(map(str, range(80)))
    store(
        *(
            make_fact_row(seconds=-SECONDS_PER_DAY, event_id=key)
            for key in retained_ids + updated_ids * 2
        )
    )
    superseded = event("win", event_id="0", received_at=NOON - timedelta(hours=1))
    updates_df = typed_events(
        spark,
        [
            superseded,
            *(event("click", event_id=key) for key in ("", "", "1", *updated_ids)),
        ],
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        fact_upkeep.upsert_events(updates_df, warehouse, LOAD)
    # A filter this small produces false positives, and those facts must also be retained.
    assert 0.75 * len(retained_ids) < len(unshuffled) < len(retained_ids)
    expected = [(key, "impression") for key in retained_ids] + [
        (key, "click") for key in ("", "", *updated_ids)
    ]
    assert collect_sorted_tuples(
        warehouse.facts.read(), "event_id", "event_type"
    ) == sorted(expected)
    totals = collect_sorted_tuples(
        collapse(warehouse.rollup.read()), "event_date", "impressions", "clicks"
    )
    assert totals == [(YESTERDAY, 402, 0), (TODAY, 0, 82)]


def test_large_upsert_limits_retained_facts_per_task(spark, warehouse, store):
    for i in range(3):
        store(
            make_fact_row(seconds=-SECONDS_PER_DAY),
            make_fact_row(seconds=-SECONDS_PER_DAY),
            make_fact_row(seconds=-SECONDS_PER_DAY, event_id=str(i)),
        )
    updates_df = typed_events(spark, [event(event_id=str(i)) for i in range(50)])
    min_partitions_setting = "spark.sql.files.minPartitionNum"
    with settings(
        spark,
        {
            BROADCAST_BYTES_SETTING: "100",
            REWRITE_ROWS_SETTING: "3",
            min_partitions_setting: "1",
        },
    ):
        fact_upkeep.upsert_events(updates_df, warehouse, LOAD)
        assert spark.conf.get(min_partitions_setting) == "1"
    retained_df = warehouse.facts.read_between(YESTERDAY, YESTERDAY)
    assert collect_column(
        retained_df.select(input_file_name().alias("file")).groupBy("file").count(),
        "count",
    ) == [2, 2, 2]
    assert rollup_matches_facts(warehouse)


def test_upsert_removes_emptied_keys_from_rollup(spark, warehouse, store):
    store(make_fact_row(campaign_id="expired"))
    fact_upkeep.expire_partitions(warehouse.facts, TOMORROW)
    store(make_fact_row("video_start", campaign_id="video"))
    store(
        *(
            make_fact_row(event_id=name, campaign_id=name)
            for name in ("emptied", "video", "expired")
        )
    )
    updates_df = typed_events(
        spark, [event(event_id=name) for name in ("emptied", "video", "expired")]
    )
    fact_upkeep.upsert_events(updates_df, warehouse, LOAD)
    totals = collect_sorted_tuples(
        collapse(warehouse.rollup.read()), "campaign_id", "impressions"
    )
    assert totals == [("c", 3), ("expired", 1), ("video", 0)]


def test_erasure_clears_user_id_from_all_files_and_skips_unaffected_partitions(
    spark, warehouse, store, fail_once, tmp_path
):
    store(
        make_fact_row(),
        make_fact_row(),
        make_fact_row(user_id="U"),
        make_fact_row(seconds=SECONDS_PER_DAY, user_id="other"),
    )
    store(make_fact_row("click"))
    compaction.compact_files(warehouse.facts)
    untouched = warehouse.facts.pieces_between(TOMORROW, None)
    requests_df = create_df(
        spark,
        [{"user_id": user_id} for user_id in ("u", "u", "", None)],
        schemas.ERASURE_REQUESTS,
    )

    def erase():
        return fact_upkeep.erase_users(requests_df, warehouse.facts)

    assert (rerun_after_failure(erase, fail_once, warehouse.facts), erase()) == (
        (3, []),
        (0, []),
    )
    files = (tmp_path / "warehouse" / "ad_events").rglob("*.parquet")
    user_ids = [
        user_id
        for file in files
        for user_id in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert sorted(user_ids) == ["", "", "", "U", "other"]
    assert set(untouched) < set(warehouse.facts.pieces())


def test_erasure_reports_files_from_previous_runs_instead_of_deleting_them(
    spark, warehouse, store
):
    store(make_fact_row())
    previous_paths = list(map(warehouse.facts.path_of, warehouse.facts.pieces()))
    requests_df = create_df(spark, [{"user_id": "u"}], schemas.ERASURE_REQUESTS)
    assert fact_upkeep.erase_users(
        requests_df, Warehouse(spark, warehouse.path).facts
    ) == (1, previous_paths)


def test_expiry_drops_partitions_before_cutoff_and_preserves_rollup(
    warehouse, store, tmp_path
):
    store(
        make_fact_row(seconds=-SECONDS_PER_DAY),
        make_fact_row(seconds=-SECONDS_PER_DAY),
        make_fact_row(),
    )
    assert [
        fact_upkeep.expire_partitions(warehouse.facts, TODAY) for _ in range(2)
    ] == [2, 0]
    assert [
        partition_dir.name
        for partition_dir in tmp_path.glob("*/ad_events/data/*/event_date=*")
    ] == [f"event_date={TODAY}"]
    assert collect_sorted_tuples(
        warehouse.rollup.read(), "event_date", "impressions"
    ) == [(YESTERDAY, 2), (TODAY, 1)]


def test_compaction_merges_small_partition_and_splits_large_one_by_campaign_range(
    warehouse, store
):
    for i in range(7):
        store(
            make_fact_row(seconds=SECONDS_PER_DAY),
            *(
                make_fact_row(seconds=i, campaign_id=campaign_id)
                for campaign_id in "abcdef"
            ),
        )
    rows_before = collect_sorted_tuples(warehouse.facts.read())
    assert [
        compaction.compact_files(warehouse.facts, rows_per_file=14).added
        for _ in range(2)
    ] == [49, 0]
    compacted_df = warehouse.facts.read()
    assert collect_sorted_tuples(compacted_df) == rows_before
    assert collect_sorted_tuples(compaction.count_partition_files(warehouse.facts)) == [
        (TODAY, 42, 3),
        (TOMORROW, 7, 1),
    ]
    assert compacted_df.select("campaign_id", input_file_name()).distinct().count() == 7


def test_full_table_compaction_preserves_rows(spark, any_tables):
    partition_stats = upkeep.compact_event_files(spark, any_tables).toArrow()
    reference_sql = """
        SELECT event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_ids,
               sum(revenue_usd::DECIMAL(18, 6))::DOUBLE AS spend_usd, 1::BIGINT AS files_after
        FROM ad_events GROUP BY event_date"""
    assert_same_rows(
        partition_stats.drop_columns("files_before"), run_sql(reference_sql, any_tables)
    )
    assert max(partition_stats["files_before"].to_pylist()) >= 4


def test_failed_rollup_compaction_preserves_totals_and_can_be_retried(
    warehouse, store, fail_once
):
    for _ in range(2):
        store(make_fact_row(), make_fact_row("video_start", campaign_id="video"))
    totals = collect_sorted_tuples(collapse(warehouse.rollup.read()))
    fail_once(warehouse.rollup, "commit")
    with pytest.raises(OSError):
        rollup_upkeep.compact(warehouse.rollup)
    assert collect_sorted_tuples(collapse(warehouse.rollup.read())) == totals
    assert [rollup_upkeep.compact(warehouse.rollup) for _ in range(2)] == [
        (2, 4),
        (0, 0),
    ]
    assert collect_sorted_tuples(warehouse.rollup.read()) == totals


def test_rollup_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, warehouse, store, fail_once
):
    store(make_fact_row(), make_fact_row(seconds=SECONDS_PER_DAY))
    untouched = warehouse.rollup.pieces_between(TOMORROW, None)
    events_df = typed_events(
        spark, [event(), event(time_text=str(YESTERDAY)), event(campaign_id=None)]
    )

    def merge():
        return rollup_upkeep.merge_events(events_df, warehouse, LOAD)

    assert (rerun_after_failure(merge, fail_once, warehouse.rollup), merge()) == (
        (2, 1),
        (0, 0),
    )
    assert collect_sorted_tuples(
        warehouse.rollup.read(), "event_date", "impressions"
    ) == [(YESTERDAY, 1), (TODAY, 2), (TOMORROW, 1)]
    assert set(untouched) < set(warehouse.rollup.pieces())
    assert warehouse.rejected_events.row_count() == 1


def test_rollup_rebuild_overwrites_only_requested_date_range(spark, warehouse, store):
    store(
        make_fact_row(seconds=-SECONDS_PER_DAY),
        make_fact_row(campaign_id="stale"),
        make_fact_row(seconds=SECONDS_PER_DAY),
    )
    source_df = facts(
        spark, [make_fact_row(seconds=-SECONDS_PER_DAY)] * 5 + [make_fact_row()] * 2
    )
    for _ in range(2):
        rollup_upkeep.rebuild(source_df, warehouse.rollup, TODAY, TOMORROW)
        rollup_rows = collect_sorted_tuples(
            warehouse.rollup.read(), "event_date", "campaign_id", "impressions"
        )
        assert rollup_rows == [(YESTERDAY, "c", 1), (TODAY, "c", 2)]
