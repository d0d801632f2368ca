"""The seven standard business reports, plus legacy versions of three of them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofweek,
    desc,
    grouping_id,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shoptrail.analytics.funnels import count_users_by_stage
from shoptrail.functions.events import (
    CART,
    MONEY_TOTAL_TYPE,
    PURCHASE,
    VIEW,
    is_order,
    is_event_type,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import rounded_percent, rounded_ratio
from shoptrail.functions.times import MICROS_PER_DAY, day_type, time_bucket, utc_date
from shoptrail.operators.ordering import add_subset_row_numbers
from shoptrail.sources.schemas import FACT_ORDER
from shoptrail.sources.scratch import checkpoint

# Maximum event count per user (inclusive) for each activity segment.
SEGMENT_UPPER_BOUNDS = {
    "Never Active": 0,
    "Low Activity (1-5 events)": 5,
    "Medium Activity (6-20 events)": 20,
}
TOP_SEGMENT = "High Activity (20+ events)"

JOURNEY_COLUMNS = (
    "user_id",
    "event_id",
    "event_type",
    "product_id",
    "amount",
    "timestamp",
)


def _total_spend() -> Column:
    """Sum purchase amounts. Returns null if every event is a purchase with a null amount."""
    return F.sum(when(is_event_type(PURCHASE), col("amount")).otherwise(0))


def top_products(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the most viewed products with their view share and add-to-cart and purchase counts."""
    count_cols = {
        "view_count": VIEW,
        "add_to_cart_count": CART,
        "purchase_count": PURCHASE,
    }
    # The rollup adds a grand total row, which sorts first and is retained by the limit along with
    # the top products. This avoids a second scan or a window over all products.
    top_df = (
        events.filter(is_event_type(*count_cols.values()))
        .groupBy("product_id")
        .agg(
            *[
                count_if(is_event_type(event_type)).alias(name)
                for name, event_type in count_cols.items()
            ]
        )
        .filter(col("view_count") > 0)
        .rollup("product_id")
        .agg(
            grouping_id().alias("is_total"),
            *[F.sum(name).alias(name) for name in count_cols]
        )
        .orderBy(desc("is_total"), desc("view_count"), "product_id")
        .limit(limit + 1)
        .withColumn("all_views", F.max("view_count").over(Window.partitionBy()))
        .filter(col("is_total") == 0)
    )
    view_pct = rounded_percent("view_count", "all_views").alias("pct_of_all_views")
    return top_df.select(
        "product_id", "view_count", view_pct, "add_to_cart_count", "purchase_count"
    )


def top_products_by_views_only(events: DataFrame, limit: int = 10) -> DataFrame:
    """Legacy version of `top_products` that reads only views, so cart and purchase counts are 0."""
    return top_products(events.filter(is_event_type(VIEW)), limit)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Count users who ever viewed, added to cart or purchased, with ratios between the stages."""
    return count_users_by_stage(events)


def _aggregate_activity(events: DataFrame, *keys: Column | str) -> DataFrame:
    activity_df = events.groupBy(*keys).agg(
        count_distinct("user_id").alias("unique_users"),
        count("*").alias("total_events"),
    )
    return activity_df.withColumn(
        "avg_events_per_user", rounded_ratio("total_events", "unique_users")
    )


def _activity_columns(day_of_week: Column) -> list[Column | str]:
    calendar_cols = [
        day_of_week.alias("day_of_week"),
        day_type(day_of_week).alias("day_type"),
    ]
    return [
        "date",
        *calendar_cols,
        "unique_users",
        "total_events",
        "avg_events_per_user",
    ]


def filter_latest_time_buckets(
    events: DataFrame, num_buckets: int, bucket_micros: int
) -> DataFrame:
    """Keep events in the latest `num_buckets` non-empty time buckets of width `bucket_micros`.

    A small timestamp aggregation finds the lower bound, which prunes files before any shuffle.
    """
    buckets_df = (
        filter_valid_timestamps(events)
        .select(time_bucket("timestamp", bucket_micros).alias("slot"))
        .distinct()
    )
    min_bucket = min(
        (bucket for (bucket,) in buckets_df.orderBy(desc("slot")).take(num_buckets)),
        default=0,
    )
    return _filter_since(events, min_bucket * bucket_micros)


def _filter_since(events: DataFrame, start_micros: int) -> DataFrame:
    return filter_valid_timestamps(events).filter(
        col("timestamp") >= timestamp_micros(lit(start_micros))
    )


def daily_active_users(events: DataFrame, limit: int = 14) -> DataFrame:
    """Count distinct users and events for each of the latest `limit` dates with events."""
    daily_df = _aggregate_activity(
        filter_latest_time_buckets(events, limit, MICROS_PER_DAY),
        utc_date("timestamp").alias("date"),
    )
    return (
        daily_df.select(*_activity_columns(dayofweek("date")))
        .orderBy(desc("date"))
        .limit(limit)
    )


def active_users_per_timestamp(
    events: DataFrame, time_dim: DataFrame, limit: int = 14
) -> DataFrame:
    """Legacy version of `daily_active_users` that groups by time dimension row instead of day."""
    latest_times_df = (
        time_dim.select("timestamp", "day_of_week")
        .orderBy(desc("timestamp"))
        .limit(limit)
    )
    latest_times_df = checkpoint(latest_times_df)
    start_micros = latest_times_df.agg(F.min(unix_micros("timestamp"))).first()[0] or 0
    matched_df = _filter_since(events, start_micros).join(
        broadcast(latest_times_df), "timestamp"
    )
    activity_df = _aggregate_activity(
        matched_df, col("timestamp").alias("date"), "day_of_week"
    )
    report_df = activity_df.select(*_activity_columns(col("day_of_week")))
    return report_df.orderBy(desc("date")).limit(limit)


def _build_segment_report(
    events: DataFrame, users: DataFrame | None, share_of: Column
) -> DataFrame:
    activity_df = events.groupBy("user_id").agg(
        count("*").alias("events"),
        count_if(is_event_type(PURCHASE)).alias("purchases"),
        _total_spend().alias("spent"),
    )
    if users is not None:
        is_inactive = isnull("events")
        zero_filled_cols = {
            name: when(is_inactive, 0).otherwise(col(name))
            for name in activity_df.columns[1:]
        }
        activity_df = (
            users.select("user_id")
            .join(activity_df, "user_id", "left")
            .withColumns(zero_filled_cols)
        )
    segment_cases = [
        when(col("events") <= max_events, name)
        for name, max_events in SEGMENT_UPPER_BOUNDS.items()
    ]
    segments_df = activity_df.groupBy(
        coalesce(*segment_cases, lit(TOP_SEGMENT)).alias("user_segment")
    ).agg(
        count("*").alias("user_count"),
        rounded_ratio(F.sum("events"), count("*")).alias("avg_events_per_user"),
        rounded_ratio(F.sum("purchases"), count("*")).alias("avg_purchases"),
        rounded_ratio(F.sum("spent"), count("spent")).alias("avg_spent"),
    )
    # The unpartitioned window only processes one row per segment.
    with_total_df = segments_df.withColumn("whole", share_of.over(Window.partitionBy()))
    user_pct = rounded_percent("user_count", "whole").alias("pct_of_users")
    report_df = with_total_df.select(
        "user_segment", "user_count", user_pct, *segments_df.columns[2:]
    )
    return report_df.orderBy(desc("user_count"), "user_segment")


def user_segments(events: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Segment users by event count and report each segment's user share, purchases and spend.

    If the `users` dimension is given, report on exactly those users, including any without events.
    """
    return _build_segment_report(events, users, share_of=F.sum("user_count"))


def user_segments_per_band(
    events: DataFrame, users: DataFrame | None = None
) -> DataFrame:
    """Legacy version of `user_segments` that uses the segment count as the share's denominator."""
    return _build_segment_report(events, users, share_of=count("*"))


def purchase_metrics(events: DataFrame) -> DataFrame:
    """Compute revenue and repeat purchase metrics. avg_order_value is a mean of per-user means."""
    purchasers_df = (
        events.filter(is_order())
        .groupBy("user_id")
        .agg(count("*").alias("orders"), F.sum("amount").alias("spent"))
    )
    purchaser_count = count("*")
    repeat_purchaser_count = count_if(col("orders") > 1)
    # Cast to a lower precision so the quotient keeps 16 decimal places.
    user_avg_order_value = col("spent").cast("decimal(24,2)") / col("orders")
    return purchasers_df.agg(
        purchaser_count.alias("total_purchasers"),
        repeat_purchaser_count.alias("repeat_purchasers"),
        rounded_percent(repeat_purchaser_count, purchaser_count).alias(
            "repeat_purchase_rate_pct"
        ),
        F.sum("spent").cast(MONEY_TOTAL_TYPE).alias("total_revenue"),
        rounded_ratio(F.sum("spent"), purchaser_count).alias("avg_revenue_per_user"),
        rounded_ratio(F.sum(user_avg_order_value), purchaser_count).alias(
            "avg_order_value"
        ),
        rounded_ratio(F.sum("orders"), purchaser_count).alias("avg_purchases_per_user"),
    )


def _filter_to_first_purchasers(events: DataFrame, limit: int) -> DataFrame:
    """Keep events for the first `limit` purchasers by user_id.

    Every purchaser has at least one event, so this covers the first `limit` journey rows.
    """
    purchasers_df = events.filter(is_event_type(PURCHASE)).select("user_id").distinct()
    first_purchasers_df = purchasers_df.orderBy("user_id").limit(limit)
    return events.join(broadcast(first_purchasers_df), "user_id", "left_semi")


def user_journey(events: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first `limit` events of users with a purchase, ordered by user and time.

    If the event_id column is missing, assign the IDs the events would have in the fact table.
    """
    journeys_df = _filter_to_first_purchasers(events, limit)
    if "event_id" not in events.columns:
        sorted_df = journeys_df.select(*FACT_ORDER).orderBy("user_id", *FACT_ORDER)
        journeys_df = add_subset_row_numbers(events, sorted_df, limit, "event_id")
    return (
        journeys_df.select(*JOURNEY_COLUMNS).orderBy("user_id", "event_id").limit(limit)
    )


def weekday_vs_weekend(events: DataFrame) -> DataFrame:
    """Compare users, events, funnel actions and revenue between weekdays and weekends."""
    day_type_col = day_type(dayofweek(utc_date("timestamp"))).alias("day_type")
    totals_df = (
        filter_valid_timestamps(events)
        .groupBy(day_type_col)
        .agg(
            count_distinct("user_id").alias("total_users"),
            count("*").alias("total_events"),
            count_if(is_event_type(VIEW)).alias("product_views"),
            count_if(is_event_type(CART)).alias("add_to_carts"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            _total_spend().alias("revenue"),
        )
    )
    return totals_df.select(
        "day_type",
        "total_users",
        "total_events",
        rounded_ratio("total_events", "total_users").alias("avg_events_per_user"),
        "product_views",
        "add_to_carts",
        "purchases",
        "revenue",
        rounded_ratio("revenue", "total_users").alias("revenue_per_user"),
    )
