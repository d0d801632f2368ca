"""Visit metrics from tracker sessions and from inactivity-based sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, some

from shoptrail.functions.events import (
    PURCHASE,
    SESSION_KEYS,
    filter_session_events,
    is_event_type,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import ratio
from shoptrail.functions.times import (
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from shoptrail.operators.quantiles import median, ranked_values


def daily_session_metrics(events: DataFrame) -> DataFrame:
    """Compute session counts, lengths, bounces and conversions by session start date."""
    sessions_df = (
        filter_valid_timestamps(filter_session_events(events))
        .groupBy(*SESSION_KEYS)
        .agg(
            utc_date(F.min("timestamp")).alias("start_date"),
            micros_between(F.min("timestamp"), F.max("timestamp")).alias("duration"),
            count("*").alias("events"),
            some(is_event_type(PURCHASE)).alias("purchased"),
        )
    )
    ranked_durations_df = ranked_values(
        sessions_df,
        ["start_date"],
        "duration",
        count_if(col("events") == 1).alias("single"),
        count_if("purchased").alias("purchasing"),
        F.sum("events").alias("events"),
    )
    return ranked_durations_df.groupBy("start_date").agg(
        F.sum("ties").alias("sessions"),
        F.sum("single").alias("single_event_sessions"),
        F.sum("purchasing").alias("purchasing_sessions"),
        ratio(F.sum("events"), F.sum("ties")).alias("avg_events"),
        (median("duration") / MICROS_PER_SECOND).alias("median_duration_seconds"),
    )


def visits_by_inactivity(events: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """Sessionize each user's events into numbered visits, splitting on gaps over `pause_minutes`.

    Events in the same `pause_minutes` time bucket always share a visit, so they are pre-aggregated
    before the shuffle. With the default timeout, this caps each user at 48 rows per day.
    """
    timeout_micros = pause_minutes * MICROS_PER_MINUTE
    buckets_df = (
        filter_valid_timestamps(events)
        .groupBy("user_id", time_bucket("timestamp", timeout_micros).alias("slot"))
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            count("*").alias("events"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    exceeds_timeout = (
        micros_between(lag("last").over(user_window), "first") > timeout_micros
    )
    return (
        buckets_df.withColumn("resumes", exceeds_timeout)
        .withColumn("visit_no", count_if("resumes").over(user_window) + 1)
        .groupBy("user_id", "visit_no")
        .agg(
            F.min("first").alias("visit_start"),
            F.max("last").alias("visit_end"),
            F.sum("events").alias("event_count"),
            F.sum("purchases").alias("purchases"),
        )
    )
