"""Test that approximate results are within their stated error bounds of the exact values."""

from collections import defaultdict
from datetime import timedelta

import pytest

from shoptrail.analytics import queries
from shoptrail.analytics.sketches import (
    RFM_METRIC_COLUMNS,
    PERCENTILES,
    rfm_cut_points,
    rfm_from_cut_points,
)
from shoptrail.plain_sql import plain_sql
from shoptrail.plans.silver import read_events
from shoptrail.sources.table import publish
from tests.compare import collect_sorted_rows, run_sql
from tests.samples import event, make_events_df


@pytest.fixture(params=["awkward", "sf0.1"])
def data_dir(request, test_data, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(test_data / request.param)


def approx_distinct_users(users: list[str]):
    return pytest.approx(len(set(users)), rel=0.05, abs=2)


def test_active_users_per_period(spark, data_dir):
    events = collect_sorted_rows(
        read_events(spark, data_dir).select("timestamp", "user_id").dropna()
    )
    users_by_period = defaultdict(list)
    for timestamp, user in events:
        day = timestamp.date()
        users_by_period["day", day].append(user)
        users_by_period["week", day - timedelta(days=day.weekday())].append(user)
        users_by_period["month", day.replace(day=1)].append(user)
        users_by_period["all", events[0][0].date()].append(user)
    assert collect_sorted_rows(queries.approx_active_users(spark, data_dir)) == [
        (*period, len(users), approx_distinct_users(users))
        for period, users in sorted(users_by_period.items())
    ]


def test_popular_products(spark, data_dir):
    views_df = read_events(spark, data_dir).filter("event_type = 'product_view'")
    viewers_by_product = defaultdict(list)
    total_views = views_df.count()
    for product, user in collect_sorted_rows(views_df.select("product_id", "user_id")):
        viewers_by_product[product].append(user)
    assert collect_sorted_rows(queries.approx_popular_products(spark, data_dir)) == [
        (product, len(users), approx_distinct_users(users), total_views)
        for product, users in viewers_by_product.items()
        if len(users) >= 0.005 * total_views
    ]


def test_rfm_cut_points_are_within_one_percentile(spark, data_dir):
    buyers = run_sql(plain_sql(queries.rfm_segments), data_dir)
    cut_points = collect_sorted_rows(queries.approx_rfm_cut_points(spark, data_dir))
    assert [row[:2] for row in cut_points] == [
        (m, p) for m in sorted(RFM_METRIC_COLUMNS) for p in PERCENTILES
    ]
    for metric, percentile, buyer_count, cut_point in cut_points:
        values = [
            float(value) for value in buyers[RFM_METRIC_COLUMNS[metric]].to_pylist()
        ]
        assert buyer_count == len(values)
        assert cut_point in values
        assert (
            100 * sum(value < cut_point for value in values)
            <= (percentile + 1) * buyer_count
        )
        assert (
            100 * sum(value <= cut_point for value in values)
            >= (percentile - 1) * buyer_count
        )


def test_approx_rfm_scores_are_close_to_exact_scores(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    exact_rows = collect_sorted_rows(run_sql(plain_sql(queries.rfm_segments), data_dir))
    publish(queries.approx_rfm_cut_points(spark, data_dir), str(tmp_path))
    approx_rows = collect_sorted_rows(
        queries.approx_rfm_segments(spark, data_dir, str(tmp_path))
    )
    assert [row[:4] for row in approx_rows] == [row[:4] for row in exact_rows]
    assert len(set(approx_rows) & set(exact_rows)) >= 0.95 * len(exact_rows)


@pytest.mark.parametrize(
    "query",
    [
        queries.approx_active_users,
        queries.approx_popular_products,
        queries.approx_rfm_cut_points,
        queries.approx_rfm_segments,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert collect_sorted_rows(query(spark, empty_dir)) == []


def test_new_buyers_do_not_change_existing_rfm_scores(spark, tmp_path):
    orders = [
        event(f"u{n:02}", "purchase", product_id="p", amount=str(n))
        for n in range(1, 31)
    ]
    initial_df = make_events_df(spark, orders[:10])
    updated_df = make_events_df(spark, orders)
    cut_points_df = publish(rfm_cut_points(initial_df), str(tmp_path))
    before, after = (
        collect_sorted_rows(rfm_from_cut_points(df, cut_points_df))
        for df in (initial_df, updated_df)
    )
    assert after[:10] == before and before[-1][-1] == after[-1][-1] == "115"
    for malformed_df in (cut_points_df.limit(11), cut_points_df.union(cut_points_df)):
        with pytest.raises(ValueError, match="exactly one row"):
            rfm_from_cut_points(updated_df, malformed_df)
