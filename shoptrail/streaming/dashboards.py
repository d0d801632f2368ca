"""Streaming aggregations for event counts, daily active users and trending products."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    isnull,
    row_number,
    sequence,
    struct,
    timestamp_micros,
    when,
    window,
)

from shoptrail.functions.events import (
    VIEW,
    is_event_type,
    net_revenue,
    filter_valid_timestamps,
)
from shoptrail.functions.times import (
    MICROS_PER_HOUR,
    add_days_clamped,
    event_date,
    time_bucket,
)
from shoptrail.operators.frames import cached
from shoptrail.plans.silver import parse_events, filter_valid_rows
from shoptrail.quality.arrival import is_late
from shoptrail.sources.schemas import (
    DATE,
    EVENTS_SCHEMA,
    INT,
    LONG,
    REVENUE,
    TEXT,
    TIMESTAMP,
    columns,
)
from shoptrail.sources.state import HistoryTable, KeyedTable
from shoptrail.sources.table import Table, distinct_dates
from shoptrail.streaming.job import StreamJob

_WINDOW_SCHEMA = columns(window_start=TIMESTAMP, window_end=TIMESTAMP)
EVENT_COUNTS_SCHEMA = columns(
    _WINDOW_SCHEMA, event_type=TEXT, event_count=LONG, revenue=REVENUE
)
ACTIVE_USERS_SCHEMA = columns(event_date=DATE, user_id=TEXT)
DAILY_USERS_SCHEMA = columns(event_date=DATE, unique_users=LONG)
SLOT_VIEWS_SCHEMA = columns(event_date=DATE, slot=LONG, product_id=TEXT, views=LONG)
TRENDING_SCHEMA = columns(
    _WINDOW_SCHEMA, view_rank=INT, product_id=TEXT, view_count=LONG
)

SLOT_DURATION = 6 * MICROS_PER_HOUR
SLOTS_PER_WINDOW = 4
TOP_N = 10


class EventCounts(StreamJob):
    """Maintain event `counts` and revenue per UTC day and event type, with no lateness limit."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        key_columns = ["window_start", "event_type"]
        self.counts = KeyedTable(
            spark, f"{path}/counts", EVENT_COUNTS_SCHEMA, key_columns
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            filter_valid_timestamps(parse_events(filter_valid_rows(stream)))
            .groupBy(window("timestamp", "1 day"), "event_type")
            .agg(count("*").alias("event_count"), net_revenue().alias("revenue"))
            .withColumns(
                {"window_start": col("window.start"), "window_end": col("window.end")}
            )
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        # The rows are totals, so the upsert is idempotent. A replayed batch must not be skipped:
        # Spark commits the aggregation state only when the batch is consumed.
        self.counts.upsert(batch)

    def result(self) -> DataFrame:
        return self.counts.read()


class DailyActiveUsers(StreamJob):
    """Maintain exact `daily` user counts and route events over a day late to `late_events`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.late_events = Table(spark, f"{path}/late_events", EVENTS_SCHEMA)
        self.active = HistoryTable(spark, f"{path}/active", ACTIVE_USERS_SCHEMA)
        self.daily = KeyedTable(
            spark, f"{path}/daily", DAILY_USERS_SCHEMA, ["event_date"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = filter_valid_timestamps(parse_events(filter_valid_rows(stream)))
        late_event = when(is_late(), struct(*EVENTS_SCHEMA.names)).alias("late")
        return events.select(event_date(), "user_id", late_event)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        with cached(batch):
            self.late_events.append(
                batch.dropna(subset="late").select("late.*"), batch_id
            )
            on_time = batch.filter(isnull("late")).select(*ACTIVE_USERS_SCHEMA.names)
            days = distinct_dates(on_time, "event_date")
            existing = self.active.read_days(days)
            self.active.append(
                on_time.distinct().join(existing, existing.columns, "left_anti"),
                batch_id,
            )
        users_by_date = self.active.read_days(days).groupBy("event_date")
        self.daily.upsert(users_by_date.agg(count("*").alias("unique_users")), batch_id)

    def result(self) -> DataFrame:
        return self.daily.read()


class TrendingProducts(StreamJob):
    """Maintain `lists` of the ten most viewed products per 24-hour window, sliding every six hours.

    Views are stored once, per six-hour slot. Each batch re-ranks only the windows it affects.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.views = HistoryTable(spark, f"{path}/views", SLOT_VIEWS_SCHEMA)
        self.lists = KeyedTable(
            spark, f"{path}/lists", TRENDING_SCHEMA, ["window_start", "view_rank"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = filter_valid_timestamps(
            parse_events(filter_valid_rows(stream)).filter(is_event_type(VIEW))
        )
        return views.select(
            event_date(),
            time_bucket("timestamp", SLOT_DURATION).alias("slot"),
            "product_id",
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        with cached(
            batch.groupBy(*batch.columns).agg(count("*").alias("views"))
        ) as views:
            days = distinct_dates(views, "event_date")
            self.views.append(views, batch_id)
            if days:
                days_to_read = {
                    add_days_clamped(day, offset)
                    for day in days
                    for offset in (-1, 0, 1)
                }
                affected_windows = (
                    _explode_to_windows(views).select("period").distinct()
                )
                stored_views = _explode_to_windows(self.views.read_days(days_to_read))
                # View counts never decrease, so the upsert overwrites every existing rank in a window.
                self.lists.upsert(
                    _rank_top_products(
                        stored_views.join(affected_windows, "period", "left_semi")
                    ),
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.lists.read()


def _explode_to_windows(views: DataFrame) -> DataFrame:
    """Repeat each row for every window containing its slot. `period` is the window's first slot."""
    start_slots = sequence(col("slot") - (SLOTS_PER_WINDOW - 1), "slot")
    return views.withColumn("period", explode(start_slots))


def _rank_top_products(views: DataFrame) -> DataFrame:
    # Spark also applies the rank limit before the shuffle, so no task sorts an entire window.
    rank_window = Window.partitionBy("period").orderBy(desc("view_count"), "product_id")
    return (
        views.groupBy("period", "product_id")
        .agg(F.sum("views").alias("view_count"))
        .withColumn("view_rank", row_number().over(rank_window))
        .filter(col("view_rank") <= TOP_N)
        .withColumn("window_start", _slot_start(0))
        .withColumn("window_end", _slot_start(SLOTS_PER_WINDOW))
    )


def _slot_start(slot_offset: int) -> Column:
    return timestamp_micros((col("period") + slot_offset) * SLOT_DURATION)
