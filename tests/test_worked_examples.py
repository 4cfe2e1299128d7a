"""Test each analysis on small datasets against hand-calculated expected results."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from adtally import schemas
from adtally.analytics import (
    attribution,
    audience,
    breakdowns,
    fraud,
    journeys,
    monitoring,
    pacing,
    pricing,
    report_requests,
    trends,
)
from adtally.operators.facts import flatten
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    event,
    make_fact_row,
    facts,
    create_df,
    make_record_rows,
    records,
    make_request_rows,
    collect_sorted_tuples,
    typed_events,
)

TODAY, HOUR, TICK = NOON.date(), 3600, 1e-6


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def date_from_offset(offset):
    return TODAY + timedelta(offset)


def make_win_row(spend, seconds=0, **columns):
    return make_fact_row("win", seconds, revenue_usd=spend, **columns)


def make_delta_row(offset, spend, campaign="c", **counts):
    row = {
        "event_date": date_from_offset(offset),
        "campaign_id": campaign,
        "spend_usd": Decimal(str(spend)),
    }
    return dict.fromkeys(schemas.COUNTS, 0) | row | counts


def rollup(spark, rows):
    return create_df(spark, rows, schemas.ROLLUP)


def assert_columns_match(result_df, columns, *expected):
    def approx_if_float(value):
        return (
            pytest.approx(value, rel=1e-12, abs=0)
            if isinstance(value, float)
            else value
        )

    assert collect_sorted_tuples(result_df, *columns.split()) == [
        tuple(map(approx_if_float, row)) for row in expected
    ]


def test_last_touch_attribution_window_boundaries(spark):
    touches = {
        "a": [("click", -168 * HOUR, "p"), ("impression", 0, "p")],
        "b": [("click", -168 * HOUR - TICK, "p"), ("impression", -24 * HOUR, "q")],
        "c": [("impression", -24 * HOUR - TICK, "p"), ("click", TICK, "p")],
        "d": [("click", 0, "q"), ("click", 0, ""), ("click", -1, "")],
        "": [("click", 0, "p")],
    }
    rows = [
        make_fact_row(event_type, seconds, user_id=user, publisher_domain=publisher)
        for user in touches
        for event_type, seconds, publisher in touches[user]
    ]
    rows += [
        make_fact_row("conversion", user_id=user, event_id=user)
        for user in [*touches, "d"]
    ]
    assert_columns_match(
        attribution.attribute_last_touch(facts(spark, rows)),
        "event_id touch_type touch_publisher lag_seconds",
        ("", "none", None, None),
        ("a", "click", "p", 168 * HOUR),
        ("b", "impression", "q", 24 * HOUR),
        ("c", "none", None, None),
        *[("d", "click", "", 0)] * 2,
    )


def test_linear_attribution_splits_credit_across_touches_in_window(spark):
    touches = [
        ("impression", -168 * HOUR - TICK, "early"),
        ("impression", -168 * HOUR, ""),
        *[("click", 0, "p")] * 2,
    ]
    rows = [
        make_fact_row(event_type, seconds, publisher_domain=publisher)
        for event_type, seconds, publisher in [*touches, ("click", 2, "late")]
    ]
    rows += [
        make_fact_row("conversion", conversion_value_usd=9.0),
        make_fact_row("conversion", 1, conversion_value_usd=-1.0),
    ]
    rows += [make_fact_row("conversion", user_id="untouched", conversion_value_usd=5.0)]
    columns = (
        "publisher_domain assisted_conversions credited_conversions credited_value_usd"
    )
    assert_columns_match(
        attribution.attribute_linear(facts(spark, rows)),
        columns,
        ("", 1, 1 / 3, 3.0),
        ("p", 2, 5 / 3, 5.0),
    )


def test_linear_attribution_handles_extreme_values_without_precision_loss(spark):
    values = {"a": 1e20, "b": 1e-30, "c": -1.5e308, "d": 0.0, "e": 0.1}
    rows = [
        make_fact_row(
            event_type,
            index * 10 * SECONDS_PER_DAY,
            publisher_domain=publisher,
            conversion_value_usd=value,
        )
        for index, (publisher, value) in enumerate(values.items())
        for event_type in ("impression", "click", "click", "conversion")
    ]
    assert_columns_match(
        attribution.attribute_linear(facts(spark, rows)),
        "publisher_domain credited_value_usd",
        *values.items(),
    )


def test_reach_and_frequency(spark):
    rows = [make_fact_row(user_id=user) for user in ["a", "a", "a", "A", "A", ""]] + [
        make_fact_row(campaign_id="d", user_id="")
    ]
    rows += [
        make_fact_row("click", user_id="a"),
        make_fact_row("click", user_id="a"),
        make_fact_row("conversion", user_id="b"),
    ]
    columns = "campaign_id impressions anonymous_impressions reach reach_3plus max_frequency mean_frequency"
    assert_columns_match(
        audience.compute_reach_frequency(facts(spark, rows)),
        columns,
        ("c", 6, 1, 2, 1, 3, 2.5),
        ("d", 1, 1, 0, 0, 0, 0),
    )
    assert_columns_match(
        audience.compute_frequency_response(
            facts(spark, [*rows, make_fact_row("win", user_id="w")])
        ),
        "frequency user_count clickers converters click_share convert_share",
        (0, 2, 0, 1, 0, 0.5),
        (2, 1, 0, 0, 0, 0),
        (3, 1, 1, 0, 1, 0),
    )


def test_reach_curve_counts_each_user_as_new_once(spark):
    rows = [
        make_fact_row(seconds=offset * SECONDS_PER_DAY, user_id=user)
        for offset, users in ((0, "aab"), (2, "bc"), (3, "a"))
        for user in users
    ]
    result_df = audience.compute_reach_curve(
        facts(spark, [*rows, make_fact_row(seconds=SECONDS_PER_DAY, user_id="")])
    )
    assert_columns_match(
        result_df,
        "event_date daily_reach new_users reach_to_date",
        (date_from_offset(0), 2, 2, 2),
        (date_from_offset(2), 2, 1, 3),
        (date_from_offset(3), 1, 0, 3),
    )


def test_campaign_overlap_is_scoped_to_advertiser(spark):
    users_by_campaign = {
        ("x", "c10"): "aabc",
        ("x", "c2"): "bcde",
        ("x", "c3"): "z",
        ("y", "c4"): "b",
        ("", "c5"): "b",
        ("", "c6"): "b",
    }
    rows = [
        make_fact_row(advertiser_id=advertiser, campaign_id=campaign, user_id=user)
        for (advertiser, campaign), users in users_by_campaign.items()
        for user in users
    ]
    columns = "advertiser_id campaign_a campaign_b reach_a reach_b shared_users jaccard"
    assert_columns_match(
        audience.compute_campaign_overlap(facts(spark, rows)),
        columns,
        ("x", "c10", "c2", 3, 4, 2, 0.4),
    )


def test_kpi_cube_distinguishes_unknown_values_from_totals(spark):
    cube_df = breakdowns.build_kpi_cube(
        facts(
            spark,
            [make_fact_row(device_type="tv")] * 3
            + [make_fact_row("click"), make_win_row(0.00015)],
        )
    )
    assert cube_df.count() == 12
    by_device_df = cube_df.filter("placement_type IS NULL AND geo_country IS NULL")
    assert_columns_match(
        by_device_df,
        "device_type impressions ctr cpc_usd",
        ("", 0, 0, 0.0001),
        ("tv", 3, 0, 0),
        (None, 3, 0.3333, 0.0001),
    )


def test_drilldown_computes_share_of_parent_spend(spark):
    rows = [
        make_win_row(3.0, advertiser_id="x"),
        make_win_row(1.0, line_item_id="l"),
        make_win_row(-1.0),
    ]
    assert_columns_match(
        breakdowns.build_drilldown(facts(spark, rows)).filter("depth IN (0, 1, 3)"),
        "depth advertiser_id line_item_id wins spend_usd parent_spend_share",
        (0, None, None, 3, 3, None),
        *((1, "", None, 2, 0, 0), (1, "x", None, 1, 3, 1)),
        *((3, "", "", 1, -1, 0), (3, "", "l", 1, 1, 0), (3, "x", "", 1, 3, 1)),
    )


def test_dayparts_use_utc_timestamp_instead_of_event_date(spark):
    rows = [
        make_fact_row(seconds=-36 * HOUR - TICK, event_date=TODAY),
        make_fact_row(seconds=-36 * HOUR),
        make_fact_row("click", -35 * HOUR - TICK),
    ]
    assert_columns_match(
        breakdowns.compute_daypart_kpis(facts(spark, rows)),
        "utc_weekday utc_hour impressions ctr",
        (1, 0, 1, 1),
        (7, 23, 1, 0),
    )


def test_top_publishers_break_ties_by_name_and_exclude_unknown(spark):
    rows = [
        make_win_row(spend, publisher_domain=publisher)
        for publisher, spend in {
            "": 7.0,
            "a": 2.0,
            "B": 2.0,
            "c": -1.0,
            "d": -2.0,
        }.items()
    ]
    result_df = breakdowns.get_top_publishers(
        facts(spark, [*rows, make_fact_row(campaign_id="d", publisher_domain="e")]),
        size=3,
    )
    expected = [
        ("c", 1, "B", 0.25),
        ("c", 2, "a", 0.25),
        ("c", 3, "c", -0.125),
        ("d", 1, "e", 0),
    ]
    assert_columns_match(
        result_df, "campaign_id spend_rank publisher_domain spend_share", *expected
    )


def test_creative_significance_compares_against_rest_of_campaign(spark):
    rows = [
        make_fact_row(creative_id="a"),
        make_fact_row(creative_id="b"),
        make_fact_row("click", creative_id="a"),
    ] * 2
    rows += [
        make_fact_row("click", creative_id="a"),
        make_fact_row("click", creative_id="unshown"),
        make_fact_row(),
        make_fact_row(campaign_id="d", creative_id="c"),
    ]
    result_df = breakdowns.compute_creative_significance(facts(spark, rows))
    assert_columns_match(
        result_df,
        "creative_id clicks rest_impressions z_score",
        ("a", 2, 2, 2.0),
        ("b", 0, 2, -2.0),
        ("c", 0, 0, None),
    )


def test_roas_groups_by_week_starting_monday(spark):
    rows = [
        make_win_row(2.0, -SECONDS_PER_DAY, conversion_value_usd=99.0),
        *(
            make_fact_row("conversion", 5 * SECONDS_PER_DAY, conversion_value_usd=v)
            for v in (7.0, -1.0)
        ),
    ]
    assert_columns_match(
        breakdowns.compute_roas(
            facts(
                spark,
                [
                    *rows,
                    make_fact_row(
                        "conversion", 6 * SECONDS_PER_DAY, conversion_value_usd=4.0
                    ),
                ],
            )
        ),
        "week_start value_usd roas value_per_conversion",
        (date(2026, 3, 9), 6, 3, 3),
        (date(2026, 3, 16), 4, 0, 4),
    )


def test_video_completions_are_counted_without_start_event(spark):
    rows = [
        make_fact_row("video_start"),
        *[make_fact_row("video_complete")] * 2,
        make_win_row(3.0),
        make_fact_row(creative_id="still"),
    ]
    result_df = breakdowns.compute_video_completion(
        facts(spark, [*rows, make_fact_row("video_complete", creative_id="b")])
    )
    assert_columns_match(
        result_df,
        "creative_id starts completes completion_rate cost_per_complete",
        ("", 1, 2, 2, 1.5),
        ("b", 0, 1, 0, 0),
    )


def test_delivery_discrepancy_window_boundaries(spark):
    rows = [
        make_fact_row(),
        make_win_row(1.0, -60),
        make_win_row(2.0, -60 - TICK),
        make_win_row(4.0),
        make_win_row(8.0, TICK),
        make_win_row(16.0, user_id=""),
    ]
    rows += [
        make_fact_row("click", seconds) for seconds in (-TICK, 0, HOUR, HOUR + TICK)
    ] + [make_fact_row("click", publisher_domain="p")] * 2
    columns = (
        "publisher_domain wins unshown_wins unshown_spend_usd clicks orphan_clicks"
    )
    assert_columns_match(
        fraud.compute_delivery_discrepancies(facts(spark, rows)),
        columns,
        ("", 4, 2, 10, 4, 2),
        ("p", 0, 0, 0, 2, 2),
    )


def test_click_burst_requires_five_clicks_within_one_minute_inclusive(spark):
    click_times = {
        "in": [0, 1, 2, 3, 60, 500],
        "out": [0, 1, 2, 3, 60 + TICK],
        "same": [9] * 6,
        "": [0] * 5,
    }
    rows = [
        make_fact_row(
            "click", seconds, user_id=user, publisher_domain="p" * (seconds == 0)
        )
        for user in click_times
        for seconds in click_times[user]
    ]
    columns = "user_id max_burst first_burst_at clicks publishers"
    assert_columns_match(
        fraud.detect_click_bursts(facts(spark, rows)),
        columns,
        ("in", 5, at(60), 6, 1),
        ("same", 6, at(9), 6, 0),
    )


def test_click_rings_are_connected_components_with_at_least_three_clicks_per_edge(
    spark,
):
    clicks_by_edge = {
        ("b", "p"): 3,
        ("a", "p"): 4,
        ("a", "q"): 2,
        ("p", "q"): 3,
        ("", "q"): 3,
        ("a", ""): 3,
    }
    rows = [
        make_fact_row("click", user_id=user, publisher_domain=publisher)
        for (user, publisher), count in clicks_by_edge.items()
        for _ in range(count)
    ]
    assert_columns_match(
        fraud.detect_click_rings(facts(spark, rows)),
        "ring_id node_kind node_id ring_users ring_publishers ring_clicks",
        *(
            ("a", *node, 2, 1, 7)
            for node in (("publisher", "p"), ("user", "a"), ("user", "b"))
        ),
        *(("p", *node, 1, 1, 3) for node in (("publisher", "q"), ("user", "p"))),
    )


def test_session_ends_when_inactivity_exceeds_thirty_minutes(spark):
    rows = [
        make_fact_row(),
        make_fact_row(),
        make_win_row(0.5, 1800, campaign_id="d"),
        make_fact_row("click", 3600 + TICK),
        make_fact_row(user_id=""),
    ]
    assert_columns_match(
        journeys.sessions(facts(spark, rows)),
        "session_start session_end event_rows campaigns impressions spend_usd",
        (at(0), at(1800), 3, 2, 2, 0.5),
        (at(3600 + TICK), at(3600 + TICK), 1, 1, 0, 0),
    )


def test_funnel_requires_ordered_steps_and_allows_equal_timestamps(spark):
    steps = {
        "tied": "i0 k0 v0",
        "slow": "k0 i1 v2 k3 v6 v9",
        "early": "i1 v1 k2",
        "backwards": "k0 i1 v2",
        "blind": "k0 v1",
    }
    event_types = {"i": "impression", "k": "click", "v": "conversion"}
    rows = [
        make_fact_row(event_types[type_code], int(seconds), user_id=user)
        for user in steps
        for type_code, seconds in steps[user].split()
    ]
    result_df = journeys.funnel(
        facts(spark, [*rows, make_fact_row(campaign_id="d"), make_fact_row(user_id="")])
    )
    assert_columns_match(
        result_df,
        "viewers clickers converters mean_seconds_to_convert",
        (1, 0, 0, None),
        (4, 3, 2, 2.5),
    )


def compute_top_paths(spark, user_paths, size):
    rows = [
        make_fact_row("conversion", 5000, user_id=str(user))
        for user in range(len(user_paths))
    ]
    for user, steps in enumerate(user_paths):
        rows += [
            make_fact_row(seconds=seconds, user_id=str(user), placement_type=step)
            for seconds, step in enumerate(steps, 5001 - len(steps))
        ]
        rows.append(
            make_fact_row(
                seconds=5000 + TICK, user_id=str(user), placement_type="too late"
            )
        )
    return journeys.get_top_paths(facts(spark, rows), size)


def test_top_paths_group_by_path_text(spark):
    user_paths = [
        ["a > b"],
        ["a", "a", "b"],
        ["a >", "b"],
        ["a", "> b"],
        ["a", ""],
        [""],
        ["z"],
        [],
    ]
    expected = [(1, "a > > b", 2), (2, "a > b", 2), (3, "", 1), (4, "a > ", 1)]
    assert_columns_match(
        compute_top_paths(spark, user_paths, 4),
        "path_rank path_text converters",
        *expected,
    )


def test_top_paths_break_ties_beyond_long_common_prefix(spark):
    common_prefix = ["x", "y"] * 200
    assert_columns_match(
        compute_top_paths(
            spark, [[*common_prefix, last_step] for last_step in "cab"], 1
        ),
        "path_text",
        (" > ".join([*common_prefix, "a"]),),
    )


def test_schema_drift_lists_top_level_keys_of_valid_json_objects(spark):
    payloads = [
        {"user_id": "1", "x": {"y": 1}},
        {"user_id": 1, "x": None},
        {"user_id": 2},
        {},
        "[]",
        None,
        '{"x": NaN}',
    ]
    assert_columns_match(
        monitoring.profile_schema_drift(records(spark, payloads)),
        "field_name json_type records record_share is_known",
        *(("user_id", "number", 2, 0.5, True), ("user_id", "string", 1, 0.25, True)),
        *(("x", "null", 1, 0.25, False), ("x", "object", 1, 0.25, False)),
    )


def test_retries_reference_earliest_request_with_identical_body(spark):
    rows = make_request_rows(["x", "x", "x", "x ", None, None])
    rows[0]["received_at"] = at(1.5)
    result_df = monitoring.find_retried_requests(
        create_df(spark, rows, schemas.INGEST_REQUESTS)
    )
    assert_columns_match(
        result_df,
        "request_id original_request_id attempt delay_seconds",
        ("r0", "r1", 3, 1.5),
        ("r2", "r1", 2, 0),
    )


def test_overcount_sums_rows_that_deduplication_would_remove(spark):
    rows = [
        make_win_row(1.0, -SECONDS_PER_DAY, event_id="a"),
        *[make_win_row(2.0, event_id="a")] * 2,
        make_fact_row(),
        make_fact_row(),
        make_fact_row(event_id="b"),
    ]
    assert_columns_match(
        monitoring.compute_duplicate_overcount(facts(spark, rows)),
        "event_date impressions wins spend_usd",
        (date_from_offset(-1), 0, 1, 1),
        (TODAY, 0, 1, 2),
    )


def test_partition_skew(spark):
    rows = [
        row | {"record_key": key}
        for row, key in zip(
            make_record_rows(["é", None, "ab"]), ["b", "", None], strict=True
        )
    ]
    assert_columns_match(
        monitoring.compute_partition_skew(
            create_df(
                spark,
                rows + make_record_rows([None], partition=1),
                schemas.TOPIC_RECORDS,
            )
        ),
        "partition_id records payload_bytes topic_share keyless_records distinct_keys top_key top_key_records",
        (0, 3, 4, 0.75, 1, 2, "", 1),
        (1, 1, 0, 0.25, 1, 0, None, 0),
    )


def test_late_arrivals(spark):
    timestamps = [
        None,
        "2026-03-10T11:00:00Z",
        "2026-03-10T10:59:59.5Z",
        "2026-03-11T02:00:01+14:00",
        "never",
    ]
    assert_columns_match(
        monitoring.summarize_late_arrivals(
            flatten(
                typed_events(
                    spark, [event(time_text=timestamp) for timestamp in timestamps]
                ),
                ["received_at"],
            )
        ),
        "days_late event_rows over_one_hour from_future max_delay_seconds",
        (-1, 1, 0, 1, -1),
        (0, 3, 1, 0, 3600.5),
    )


def test_column_profile_counts_whitespace_and_code_points(spark):
    profile_df = monitoring.profile_columns(
        facts(
            spark, [make_fact_row(user_id=user) for user in ("", " ", "😀😀", "😀😀")]
        )
    )
    assert profile_df.count() == 10
    id_profile_df = profile_df.filter("column_name IN ('event_id', 'user_id')")
    assert_columns_match(
        id_profile_df,
        "column_name row_count empty_rows distinct_values max_length",
        ("event_id", 4, 4, 0, 0),
        ("user_id", 4, 1, 2, 2),
    )


def test_reconcile_compares_only_dates_in_both_facts_and_rollup(spark):
    facts_df = facts(
        spark,
        [
            make_win_row(0.1),
            make_win_row(0.2),
            make_fact_row(campaign_id="d"),
            make_fact_row(campaign_id="e"),
            make_fact_row(seconds=SECONDS_PER_DAY),
        ],
    )
    deltas = [
        make_delta_row(0, 0.15, wins=1),
        make_delta_row(0, 0.15, wins=1),
        make_delta_row(0, 1, "d", impressions=3),
        make_delta_row(0, 0, "f"),
        make_delta_row(-1, 1),
    ]
    assert_columns_match(
        monitoring.reconcile(facts_df, rollup(spark, deltas)),
        "campaign_id status impressions_diff spend_diff",
        *(
            ("c", "equal", 0, 0),
            ("d", "differs", -2, -1),
            ("e", "facts_only", 1, 0),
            ("f", "rollup_only", 0, 0),
        ),
    )


def test_each_report_request_uses_its_own_inclusive_date_range(spark):
    deltas = [
        make_delta_row(0, 1),
        make_delta_row(1, 2, clicks=3),
        make_delta_row(1, 2),
        make_delta_row(2, 8),
        make_delta_row(2, 0, "d"),
    ]
    requests = [
        ("c", date_from_offset(1), date_from_offset(1)),
        ("", date_from_offset(2), None),
        (None, None, date_from_offset(0)),
        ("C", None, None),
        ("c", date_from_offset(2), date_from_offset(0)),
    ]
    column_names = ("report_id", "campaign_id", "date_from", "date_to")
    rows = [
        dict(zip(column_names, (report_id, *request), strict=True))
        for report_id, request in enumerate(requests)
    ]
    assert_columns_match(
        report_requests.build_requested_reports(
            create_df(spark, rows, schemas.REPORT_REQUESTS), rollup(spark, deltas)
        ),
        "report_id campaign_id spend_usd cpc_usd",
        *((0, "c", 4, 1.3333), (1, "c", 8, 0), (1, "d", 0, 0), (2, "c", 1, 0)),
    )


def test_rolling_kpis_fill_date_gaps_and_use_seven_day_window(spark):
    result_df = trends.compute_rolling_kpis(
        rollup(
            spark,
            [
                make_delta_row(0, 1, impressions=4, clicks=1, conversions=2),
                make_delta_row(7, 5),
            ],
        )
    )
    assert_columns_match(
        result_df,
        "event_date spend_to_date spend_7d ctr_7d cpa_7d spend_change_7d",
        *((date_from_offset(offset), 1, 1, 0.25, 0.5, 1) for offset in range(7)),
        (date_from_offset(7), 6, 5, 0, 0, 4),
    )


def test_spend_anomaly_requires_four_week_baseline_with_nonzero_variance(spark):
    deltas = [
        make_delta_row(offset, 2, campaign)
        for offset in range(0, 28, 2)
        for campaign in ("spike", "calm")
    ]
    deltas += [
        make_delta_row(28, 5, "spike"),
        make_delta_row(28, 4, "calm"),
        *(make_delta_row(offset, 1 + offset // 28, "flat") for offset in range(29)),
    ]
    stddev = math.sqrt(28 / 27)
    columns = "campaign_id event_date baseline_mean baseline_sd z_score"
    assert_columns_match(
        trends.detect_spend_anomalies(rollup(spark, deltas)),
        columns,
        ("spike", date_from_offset(28), 1.0, stddev, 4 / stddev),
    )


def test_price_percentiles_are_never_interpolated(spark):
    prices = [(1.0, 1.0), (2.0, 1.0), (3.0, 10.0), (10.0, 0.0), (0.0, 5.0), (-1.0, 5.0)]
    rows = [
        make_fact_row("win", clearing_price_cpm=clearing_price, bid_price_cpm=bid_price)
        for clearing_price, bid_price in prices
    ]
    rows += [
        make_fact_row("win", clearing_price_cpm=7.0, publisher_domain="p"),
        make_fact_row(clearing_price_cpm=99.0),
    ]
    columns = (
        "publisher_domain priced_wins mean_cpm median_cpm p90_cpm paid_to_bid above_bid"
    )
    assert_columns_match(
        pricing.compute_auction_price_stats(facts(spark, rows)),
        columns,
        ("", 4, 4, 2, 10, 0.5, 1),
        ("p", 1, 7, 7, 7, 0, 0),
    )


def test_budget_is_exhausted_on_first_day_cumulative_spend_reaches_it(spark):
    deltas = [
        make_delta_row(-3, 50),
        make_delta_row(-2, 0.1),
        make_delta_row(-2, 0.2),
        make_delta_row(-1, -0.1),
        make_delta_row(0, 0.1),
        make_delta_row(1, 50),
    ]
    cases = [
        (("c", -2, 7, 0.3), ("exhausted", 0.3, 1.0, date_from_offset(-2))),
        (("c", -2, 7, 1.0), ("running", 0.3, 1.0, date_from_offset(7))),
        (("c", -2, 7, 1.000001), ("running", 0.3, 1.0, None)),
        (("c", -2, 7, 0.400001), ("running", 0.3, 1.0, date_from_offset(2))),
        (("c", -2, 0, 1.0), ("ended", 0.3, 0.3, None)),
        (("C", 0, 1, 1.0), ("running", 0, 0, None)),
        (("c", 1, 1, 1.0), ("upcoming", 0, None, None)),
        *(
            (flight, ("invalid", None, None, None))
            for flight in (("c", 0, -1, 1.0), ("c", 0, 0, 0.0), ("c", 0, 0, None))
        ),
    ]
    rows = [
        dict(
            zip(
                schemas.CAMPAIGN_BUDGETS.names,
                (
                    budget_id,
                    campaign,
                    date_from_offset(start_offset),
                    date_from_offset(end_offset),
                    amount,
                ),
                strict=True,
            )
        )
        for budget_id, ((campaign, start_offset, end_offset, amount), _) in enumerate(
            cases
        )
    ]
    assert_columns_match(
        pacing.compute_budget_pacing(
            create_df(spark, rows, schemas.CAMPAIGN_BUDGETS),
            rollup(spark, deltas),
            TODAY,
        ),
        "budget_id status spend_to_date projected_spend runs_out_on",
        *((budget_id, *expected) for budget_id, (_, expected) in enumerate(cases)),
    )
