"""Tests for the campaign report, using cases small enough to verify by hand."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from adtally import schemas
from adtally.operators import rollup
from tests.support import (
    SECONDS_PER_DAY,
    NOON,
    collect_column,
    make_fact_row,
    facts,
    create_df,
    collect_dicts,
    collect_sorted_tuples,
)

TODAY = NOON.date()


@pytest.fixture(params=["facts", "rollup"])
def report(request, spark):
    """Return a function that builds the report from fact rows, directly or via their daily rollup."""
    if request.param == "facts":
        return lambda rows, **filters: rollup.report_from_facts(
            facts(spark, rows), **filters
        )
    return lambda rows, **filters: rollup.report_from_rollup(
        rollup.daily_rollup(facts(spark, rows)), **filters
    )


def test_kpis(report):
    rows = [make_fact_row()] * 4 + [
        make_fact_row("click"),
        make_fact_row("conversion"),
        make_fact_row("win", revenue_usd=0.004),
    ]
    assert collect_sorted_tuples(report(rows)) == [
        ("c", 4, 1, 1, 1, 0.004, 0.25, 1.0, 0.004, 0.004, 0.25, 1)
    ]


def test_ratios_are_uncapped_and_zero_for_zero_denominator(report):
    rows = [
        make_fact_row(),
        make_fact_row("win", revenue_usd=1.0),
        make_fact_row("win"),
        make_fact_row("video_start", campaign_id="video"),
    ]
    assert collect_sorted_tuples(report(rows)) == [
        ("c", 1, 0, 2, 0, 1.0, 0, 0, 0, 0, 2.0, 1),
        ("video", *[0] * 10, 2),
    ]


def test_cost_kpis_use_unrounded_spend(report):
    (row,) = collect_dicts(
        report(
            [
                make_fact_row("win", revenue_usd=0.000251),
                make_fact_row("click"),
                make_fact_row("click"),
            ]
        )
    )
    assert (row["spend_usd"], row["cpc_usd"]) == (0.0003, 0.0001)


def test_campaigns_are_sorted_by_code_point(report):
    campaign_ids = ["cmp_2", "cmp_10", "CMP_3", "ｚ", "\U0001f388", " ", "cmp_2 "]
    result = collect_dicts(
        report([make_fact_row(campaign_id=campaign_id) for campaign_id in campaign_ids])
    )
    assert [(row["sort_position"], row["campaign_id"]) for row in result] == list(
        enumerate(sorted(campaign_ids), 1)
    )


@pytest.mark.parametrize(
    ("filters", "impressions"),
    [
        ({"campaign": ""}, [3, 1]),
        ({"campaign": "d"}, [1]),
        ({"date_from": TODAY, "date_to": TODAY}, [1, 1]),
        ({"date_to": TODAY - timedelta(1)}, [1]),
        ({"date_from": date(2099, 1, 1)}, []),
    ],
)
def test_filters(report, filters, impressions):
    rows = [
        make_fact_row(seconds=-SECONDS_PER_DAY),
        make_fact_row(),
        make_fact_row(seconds=SECONDS_PER_DAY),
        make_fact_row(campaign_id="d"),
    ]
    assert collect_column(report(rows, **filters), "impressions") == impressions


def test_ratios_are_rounded_to_four_decimal_places(spark):
    totals = dict(
        zip(schemas.MEASURES, [431, 211, 268, 111, Decimal("0.9818")], strict=True)
    )
    kpis_df = rollup.with_kpis(create_df(spark, [totals], schemas.TOTALS))
    assert collect_sorted_tuples(kpis_df, *rollup.KPIS) == [
        (0.4896, 0.5261, 0.0047, 0.0088, 0.6218)
    ]


def test_nullable_kpis_are_null_for_zero_denominator(spark):
    totals_df = rollup.aggregate_facts(
        facts(spark, [make_fact_row(), make_fact_row("win", revenue_usd=0.000001)]),
        "campaign_id",
    )
    assert collect_sorted_tuples(rollup.with_nullable_kpis(totals_df)) == [
        ("c", 1, 0, 0.000001, 0.0, None, None, None)
    ]


def test_rollup_difference_contains_only_changed_keys(spark):
    unchanged_row = make_fact_row(campaign_id="same")
    before = [unchanged_row, make_fact_row("win", campaign_id="gone", revenue_usd=0.5)]
    after = [unchanged_row, make_fact_row("video_start", campaign_id="new")]
    delta_df = rollup.difference(
        *(rollup.daily_rollup(facts(spark, rows)) for rows in (after, before))
    )
    assert collect_sorted_tuples(delta_df) == [
        (TODAY, "gone", 0, 0, -1, 0, -0.5),
        (TODAY, "new", 0, 0, 0, 0, 0),
    ]
