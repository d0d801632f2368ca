"""Query entry points that run the streaming jobs on a data directory.

Each query streams its input table's files into a new directory under spark.checkpoint.dir and
returns the output table once all available data has been processed.
"""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.sources.inputs import read_input, stream_input
from shoptrail.sources.scratch import scratch_folder
from shoptrail.streaming.alerts import QualityAlerts
from shoptrail.streaming.conversion import CartConversion, LiveFunnel
from shoptrail.streaming.dashboards import (
    DailyActiveUsers,
    EventCounts,
    TrendingProducts,
)
from shoptrail.streaming.job import StreamJob
from shoptrail.streaming.layers import MessageIngest, SessionUpserts, SilverFeed


def _run_on_bronze_stream(
    job: type[StreamJob], spark: SparkSession, data_dir: str, *settings
) -> DataFrame:
    stream = stream_input(spark, data_dir, "bronze_events")
    return job(spark, scratch_folder(spark, "stream"), *settings).catch_up(stream)


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after ingesting and deduplicating the app's messages."""
    stream = stream_input(spark, data_dir, "tracker_messages")
    return MessageIngest(spark, scratch_folder(spark, "stream")).catch_up(stream)


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table built by validating the bronze stream."""
    return _run_on_bronze_stream(SilverFeed, spark, data_dir)


def stream_sessions_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sessions dimension built by streaming upserts."""
    return _run_on_bronze_stream(SessionUpserts, spark, data_dir)


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and revenue per day and event type."""
    return _run_on_bronze_stream(EventCounts, spark, data_dir)


def stream_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily active user counts, excluding events that arrived over a day late."""
    return _run_on_bronze_stream(DailyActiveUsers, spark, data_dir)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products per 24-hour window, sliding every six hours."""
    return _run_on_bronze_stream(TrendingProducts, spark, data_dir)


def stream_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the conversion funnel after each ingestion date."""
    return _run_on_bronze_stream(LiveFunnel, spark, data_dir)


def stream_cart_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each add-to-cart event to its purchase, or flag it as not purchased within an hour."""
    return _run_on_bronze_stream(CartConversion, spark, data_dir)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads whose null rates exceed a limit in quality_thresholds."""
    thresholds = read_input(spark, data_dir, "quality_thresholds")
    return _run_on_bronze_stream(QualityAlerts, spark, data_dir, thresholds)
