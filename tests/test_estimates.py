"""Tests for the accuracy of approximate queries against exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import length

from adtally.analytics import sketches
from adtally.analytics.pricing import GUIDE_QUANTILES
from adtally.plans import audiences, quality, reporting, streams
from tests.support import run_sql, collect_sorted_tuples

IMPRESSIONS_SUBQUERY = (
    "(SELECT * FROM ad_events WHERE is_impression = 1 AND user_id <> '')"
)

EXACT_REACH_QUERIES = {
    audiences.approx_campaign_reach: f"""
        SELECT scope, scope_id, count(*), count(DISTINCT user_id)
        FROM {IMPRESSIONS_SUBQUERY}, (VALUES ('campaign', campaign_id), ('advertiser', advertiser_id), ('all', '')) s(scope, scope_id)
        GROUP BY ALL""",
    audiences.approx_rolling_reach: f"""
        SELECT campaign_id, d.event_date, count(*), count(DISTINCT user_id)
        FROM (SELECT DISTINCT campaign_id, event_date FROM {IMPRESSIONS_SUBQUERY}) d JOIN {IMPRESSIONS_SUBQUERY} v USING (campaign_id)
        WHERE d.event_date - v.event_date BETWEEN 0 AND 6 GROUP BY ALL""",
    streams.stream_approx_daily_reach: f"""
        SELECT campaign_id, event_date, count(*), count(DISTINCT user_id) FROM {IMPRESSIONS_SUBQUERY} GROUP BY ALL""",
}


@pytest.fixture(params=["large_sample", "awkward"])
def tables(request):
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    """Map the first ``key_length`` values of each row to its remaining values."""
    return {row[:key_length]: row[key_length:] for row in rows}


def query_exact_results(statement, data_dir, key_length):
    return index_by_key(
        (tuple(row.values()) for row in run_sql(statement, data_dir).to_pylist()),
        key_length,
    )


@pytest.mark.parametrize("query", EXACT_REACH_QUERIES)
def test_reach_is_within_five_percent(spark, tables, query):
    estimates = index_by_key(collect_sorted_tuples(query(spark, tables)), 2)
    exact = query_exact_results(EXACT_REACH_QUERIES[query], tables, 2)
    assert estimates.keys() == exact.keys()
    for key, (impressions, users) in exact.items():
        assert estimates[key] == (impressions, pytest.approx(users, rel=0.05, abs=2))


def test_audience_sketch_size_is_bounded(spark):
    impressions_df = spark.range(500_000).selectExpr(
        "'impression' AS event_type",
        "'c' AS campaign_id",
        "DATE '2026-03-10' AS event_date",
        "string(id) AS user_id",
    )
    sketch_bytes, reach = (
        sketches.daily_audiences(impressions_df)
        .select(length("audience"), "reach_estimate")
        .first()
    )
    assert sketch_bytes < 17_000
    assert reach == pytest.approx(500_000, rel=0.03)


def test_price_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    prices_sql = """
        SELECT placement_type, device_type, geo_country, list_sort(list(clearing_price_cpm))
        FROM ad_events WHERE is_win = 1 AND clearing_price_cpm > 0 GROUP BY ALL"""
    estimates = index_by_key(
        collect_sorted_tuples(reporting.approx_price_quantiles(spark, tables)), 3
    )
    exact = query_exact_results(prices_sql, tables, 3)
    assert estimates.keys() == exact.keys()
    for key, (sorted_prices,) in exact.items():
        wins, *quantile_prices = estimates[key]
        assert (wins, quantile_prices) == (len(sorted_prices), sorted(quantile_prices))
        for quantile, price in zip(
            GUIDE_QUANTILES.values(), quantile_prices, strict=True
        ):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            tolerance = 0.005 * wins + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * wins <= max_rank + tolerance


def test_heavy_hitters_include_frequent_items_and_exclude_rare_items(spark, tables):
    counts_sql = """
        SELECT name, item, count(*) AS n, (sum(n) OVER (PARTITION BY name))::BIGINT
        FROM ad_events UNPIVOT (item FOR name IN (user_id, publisher_domain, creative_id))
        WHERE item <> '' GROUP BY name, item"""
    estimates = index_by_key(
        collect_sorted_tuples(quality.approx_heavy_hitters(spark, tables)), 2
    )
    exact = query_exact_results(counts_sql, tables, 2)
    assert {
        key for key, (count, total) in exact.items() if count >= 0.002 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        count, total = exact[key]
        assert count >= 0.001 * total
        assert estimate == (pytest.approx(count, abs=0.001 * total), total)


def test_similar_publishers_have_perfect_precision_and_high_recall(spark, tables):
    all_pairs_sql = """
        WITH visits AS (
            SELECT *, count(*) OVER (PARTITION BY site) AS size
            FROM (SELECT DISTINCT publisher_domain AS site, user_id FROM ad_events WHERE site <> '' AND user_id <> '')
            QUALIFY size >= 3)
        SELECT a.site AS site_a, b.site AS site_b, count(*) AS shared, shared / (a.size + b.size - shared) AS jaccard
        FROM visits a JOIN visits b USING (user_id) WHERE a.site < b.site
        GROUP BY a.site, b.site, a.size, b.size HAVING jaccard >= 0.3"""
    approx_pairs = index_by_key(
        collect_sorted_tuples(quality.approx_similar_publishers(spark, tables)), 2
    )
    exact_pairs = query_exact_results(all_pairs_sql, tables, 2)
    assert approx_pairs.items() <= exact_pairs.items()
    assert len(approx_pairs) >= 0.95 * len(exact_pairs) > 0
