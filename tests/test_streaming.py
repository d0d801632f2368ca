"""Test that streams match batch results regardless of micro-batching, input order or restarts."""

import re
import time

import pyarrow.parquet as pq
import pytest

from shoptrail.plans.bronze import import_rows
from shoptrail.plans.gold import StarSchema
from shoptrail.sources.inputs import stream_with_schema
from shoptrail.sources.schemas import BRONZE_SCHEMA, INPUT_SCHEMAS
from shoptrail.streaming import queries
from shoptrail.streaming.alerts import QualityAlerts
from shoptrail.streaming.conversion import CartConversion, LiveFunnel
from shoptrail.streaming.dashboards import (
    DailyActiveUsers,
    EventCounts,
    TrendingProducts,
)
from shoptrail.streaming.layers import MessageIngest, SessionUpserts, SilverFeed
from tests.compare import data_files, collect_sorted_rows
from tests.samples import START, arrow_table, event, make_df

# Maps each job class to its query and the last table written in each micro-batch.
JOBS = {
    MessageIngest: (queries.stream_bronze_ingest, "quarantine"),
    SilverFeed: (queries.stream_silver, "silver"),
    SessionUpserts: (queries.stream_sessions_upsert, "sessions"),
    EventCounts: (queries.stream_event_counts, "counts"),
    DailyActiveUsers: (queries.stream_daily_active, "daily"),
    TrendingProducts: (queries.stream_trending_products, "lists"),
    LiveFunnel: (queries.stream_funnel, "users"),
    CartConversion: (queries.stream_cart_conversion, "carts"),
    QualityAlerts: (queries.stream_quality_alerts, "alerts"),
}


@pytest.fixture
def feed(spark, tmp_path):
    """Return a helper that adds an input file, runs a job until caught up and collects its result."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_and_process(job, *rows, source="bronze_events"):
        filename = f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(arrow_table(rows, INPUT_SCHEMAS[source]), input_dir / filename)
        return collect_sorted_rows(
            job.catch_up(stream_with_schema(spark, str(input_dir), source))
        )

    return write_and_process


def test_malformed_messages_are_quarantined_once(spark, tmp_path, feed):
    job = MessageIngest(spark, str(tmp_path))
    # The truncated payload is synthetic test data.
    valid_message = (1, START, "{}")
    truncated_message = (2, START, '{"UserID": "an')
    feed(job, valid_message, truncated_message, source="tracker_messages")
    ingested_rows = feed(
        job,
        truncated_message,
        valid_message,
        (3, START, "{}"),
        source="tracker_messages",
    )
    assert [row[0] for row in ingested_rows] == [1, 3]
    assert collect_sorted_rows(
        job.quarantine.read().select("message_id", "payload")
    ) == [(2, truncated_message[2])]


def test_future_timestamp_does_not_mark_other_events_late(spark, tmp_path, feed):
    job = DailyActiveUsers(spark, str(tmp_path))
    feed(job, event("ann"), event("fast", event_time="2031-01-01"))
    counts = feed(
        job, event("ann"), event("bob"), event("slow", event_time="2025-01-09 11:59:59")
    )
    assert [(str(day), user_count) for day, user_count in counts] == [
        ("2025-01-10", 2),
        ("2031-01-01", 1),
    ]
    assert collect_sorted_rows(job.late_events.read().select("user_id")) == [("slow",)]


def test_cart_is_abandoned_until_purchase_arrives(spark, tmp_path, feed):
    job = CartConversion(spark, str(tmp_path))
    item = {"product_id": "p", "amount": "1"}
    (cart,) = feed(job, event("ann", "add_to_cart", "2025-01-09 23:40:00", **item))
    assert cart[3:] == (None, True)
    for minute in (40, 5):
        (cart,) = feed(
            job, event("ann", "purchase", f"2025-01-10 00:{minute:02}:00", **item)
        )
        assert (cart[3].minute, cart[4]) == (minute, False)
        assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "carts"))) == [
            cart
        ]


def test_session_upserts_are_visible_to_all_readers(spark, tmp_path, feed):
    job = SessionUpserts(spark, str(tmp_path))
    for users, expected_counts in [(["ann"], [1]), (["ann"], [2]), (["bob"], [2, 1])]:
        rows = feed(job, *map(event, users))
        assert [row[-1] for row in rows] == expected_counts
        assert (
            collect_sorted_rows(spark.read.parquet(str(tmp_path / "sessions"))) == rows
        )
        assert (
            collect_sorted_rows(
                StarSchema(spark, str(tmp_path)).tables["sessions"].read()
            )
            == rows
        )


@pytest.mark.parametrize("job", [SessionUpserts, LiveFunnel, CartConversion])
def test_small_batch_reads_and_rewrites_only_affected_partition(
    spark, tmp_path, feed, job
):
    def make_cart_event(day: int) -> dict:
        timestamp = f"2025-01-{day:02} 10:00:00"
        return event(
            f"user {day}", "add_to_cart", timestamp, loaded=timestamp, product_id="p"
        )

    table_path = tmp_path / JOBS[job][1]
    job = job(spark, str(tmp_path))
    feed(job, *map(make_cart_event, range(1, 20)))
    users_by_file = {
        path: pq.read_table(path)["user_id"].to_pylist()
        for path in data_files(table_path)
    }
    partition_by_file = {path: path.name.split("_")[1] for path in users_by_file}
    (affected_partition,) = (
        partition_by_file[path]
        for path, users in users_by_file.items()
        if "user 7" in users
    )
    unaffected_files = {
        path
        for path, partition in partition_by_file.items()
        if partition != affected_partition
    }
    assert len(unaffected_files) >= len(users_by_file) - 2 > 5
    for path in unaffected_files:
        # Deliberately corrupt the file so that the batch fails if it is read.
        path.write_bytes(b"not Parquet")
    job.result = lambda: spark.range(0)
    feed(job, make_cart_event(7))
    assert data_files(table_path) & users_by_file.keys() == unaffected_files


def test_alert_clears_when_load_no_longer_exceeds_threshold(spark, tmp_path, feed):
    thresholds_df = make_df(
        spark,
        [(1, "user_id", None, 50, "critical")],
        INPUT_SCHEMAS["quality_thresholds"],
    )
    job = QualityAlerts(spark, str(tmp_path), thresholds_df)
    assert [alert[-2:] for alert in feed(job, event(None))] == [(1, 1)]
    assert [alert[-2:] for alert in feed(job, event(None), event())] == [(3, 2)]
    assert feed(job, event()) == []


@pytest.mark.parametrize("job", [DailyActiveUsers, TrendingProducts, CartConversion])
def test_stream_handles_extreme_timestamps(spark, tmp_path, job):
    timestamps = [
        "0001-01-01",
        "0001-01-01T00:00:00+01:00",
        "9999-12-31",
        "9999-12-31T23:59:59-05:00",
    ]
    event_types = ["product_view", "add_to_cart"]
    rows = [
        event("ann", event_type, ts, product_id="p")
        for ts in timestamps
        for event_type in event_types
    ]
    pq.write_table(arrow_table(rows, BRONZE_SCHEMA), tmp_path / "events.parquet")
    stream_df = stream_with_schema(
        spark, str(tmp_path / "events.parquet"), "bronze_events"
    )
    assert job(spark, str(tmp_path / "job")).catch_up(stream_df).count() > 0


def test_running_stream_picks_up_new_files_in_initially_empty_bronze(spark, tmp_path):
    source = str(import_rows(make_df(spark, []), str(tmp_path / "bronze")).root)
    job = SilverFeed(spark, str(tmp_path / "job"))
    streaming_query = job.start(
        stream_with_schema(spark, source, "bronze_events"), interval="100 milliseconds"
    )
    rows = [event("ann"), event("bob", loaded="2025-01-11 00:00:00")]
    try:
        for row in rows:
            import_rows(make_df(spark, [row]), source, row["user_id"])
            time.sleep(0.3)
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()
    assert collect_sorted_rows(job.result()) == collect_sorted_rows(
        make_df(spark, rows)
    )
