"""Test physical plan properties that affect performance at scale but not query results."""

import re

import pytest

from shoptrail.analytics import queries as analytics
from shoptrail.analytics.reports import active_users_per_timestamp, daily_active_users
from shoptrail.operators.skew import BROADCAST_SETTING, lookup_join
from shoptrail.plans import queries as plans
from shoptrail.plans.bronze import import_rows
from shoptrail.plans.gold import StarSchema
from shoptrail.quality import queries as quality
from tests.samples import event, make_events_df, make_df


@pytest.fixture
def plan(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def test_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, awkward_dir, plan
):
    plan_text = plan(analytics.purchase_metrics(spark, awkward_dir))
    assert re.search(
        r"PushedFilters: .*IsNotNull\(user_id\).*EqualTo\(event_type,purchase\)",
        plan_text,
    )
    assert "event_time" not in plan_text
    assert "outcome" not in plan_text


@pytest.mark.parametrize("query", [analytics.daily_active_users, quality.late_events])
def test_timestamps_are_parsed_once(spark, awkward_dir, plan, query):
    assert plan(query(spark, awkward_dir)).count("RLIKE(event_time") == 1


@pytest.mark.parametrize(
    "query",
    [
        plans.gold_events,
        analytics.rfm_segments,
        analytics.purchaser_journeys,
        analytics.visits_by_inactivity,
        analytics.viewed_before_purchase,
    ],
)
@pytest.mark.usefixtures("as_if_large")
def test_large_queries_avoid_single_partition_and_cross_joins(
    spark, awkward_dir, plan, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop", plan(query(spark, awkward_dir))
    )


def test_recent_days_filter_is_pushed_down_to_fact_scan(spark, tmp_path, plan):
    days = [*(f"2025-01-{day:02}" for day in range(1, 31, 2)), "2031-01-01"]
    star = StarSchema(spark, str(tmp_path))
    star.write(make_events_df(spark, [event(event_time=day) for day in days]))
    facts = star.tables["events"].read()
    time_dim = star.tables["time"].read()
    for report in (
        daily_active_users(facts),
        active_users_per_timestamp(facts, time_dim),
    ):
        assert re.search(
            r"PushedFilters: .*GreaterThanOrEqual\(timestamp,2025-01-05", plan(report)
        )
        assert report.count() == 14


def test_clustered_read_of_date_partitions_avoids_shuffle(spark, tmp_path, plan):
    layer = import_rows(make_df(spark, [event()]), str(tmp_path))
    assert "Exchange" not in plan(layer.read_clustered())


def test_lookup_table_is_broadcast_only_below_size_threshold(spark, configure, plan):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure(BROADCAST_SETTING, "1000")
    df = spark.range(10_000)
    assert "Broadcast" in plan(lookup_join(df, spark.range(10), ["id"], "inner"))
    assert "Broadcast" not in plan(lookup_join(df, spark.range(1000), ["id"], "inner"))
