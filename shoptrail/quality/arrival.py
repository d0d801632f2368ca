"""Checks for late-arriving, future-dated and out-of-order events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shoptrail.functions.events import (
    SESSION_KEYS,
    filter_session_events,
    filter_valid_timestamps,
)
from shoptrail.functions.times import seconds_between
from shoptrail.operators.ordering import PrecedingAggregate, add_window_measures
from shoptrail.operators.skew import measure_skew

LATE_AFTER_SECONDS = 24 * 60 * 60


def _lag_seconds() -> Column:
    return seconds_between("timestamp", "ingestion_timestamp")


def is_late() -> Column:
    """Return whether an event was ingested more than a day after its event time."""
    return _lag_seconds() > LATE_AFTER_SECONDS


def mistimed_events(events: DataFrame) -> DataFrame:
    """Return events ingested before their event time or more than a day after it."""
    events_with_lag = filter_valid_timestamps(events).select(
        "user_id",
        "session_id",
        "event_type",
        "product_id",
        "timestamp",
        "source_file",
        "ingestion_timestamp",
        _lag_seconds().alias("lag_seconds"),
    )
    problem = when(is_late(), "late").when(_lag_seconds() < 0, "future")
    return events_with_lag.withColumn("problem", problem).dropna(subset="problem")


def out_of_order_sessions(events: DataFrame) -> DataFrame:
    """Return sessions whose events were ingested out of event-time order.

    Events within a load are sorted by event time, so any preceding row with a later timestamp must
    come from an earlier load. A single running maximum therefore finds all out-of-order events.
    """
    events = filter_session_events(events).select(
        *SESSION_KEYS, "ingestion_timestamp", "timestamp"
    )
    with_running_max = add_window_measures(
        filter_valid_timestamps(events),
        measure_skew(events, SESSION_KEYS),
        ["ingestion_timestamp", "timestamp"],
        latest=PrecedingAggregate(F.max, "timestamp"),
    )
    seconds_behind = seconds_between("timestamp", "latest")
    sessions = with_running_max.groupBy(*SESSION_KEYS).agg(
        count("*").alias("event_count"),
        count_if(seconds_behind > 0).alias("out_of_order_events"),
        F.max(seconds_behind).alias("max_behind_seconds"),
    )
    return sessions.filter(col("out_of_order_events") > 0)
