"""Traffic metrics over time. All windows operate on one row per date, per user or shop-wide."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expr,
    inline,
    lead,
    least,
    lit,
    some,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from shoptrail.functions.events import money_sum, net_revenue, filter_valid_timestamps
from shoptrail.functions.ratios import percent
from shoptrail.functions.times import event_date
from shoptrail.operators.skew import measure_skew, apply_per_key

ROLLING_WINDOW_DAYS = (1, 7, 30)

# Expands each row into the four dashboard grains, with their date and event type grouping keys.
GRAINS_STACK_EXPR = """stack(4,
    'day_and_type', event_date, event_type,
    'day', event_date, NULL,
    'type', NULL, event_type,
    'all', NULL, NULL
) AS (grain, event_date, event_type)"""


def _get_distinct_user_days(events: DataFrame) -> DataFrame:
    return filter_valid_timestamps(events).select("user_id", event_date()).distinct()


def dau_growth(events: DataFrame) -> DataFrame:
    """Count daily active, new and returning users, with growth over the previous calendar day."""
    is_first_day = col("event_date") == F.min("event_date").over(
        Window.partitionBy("user_id")
    )
    daily_df = (
        _get_distinct_user_days(events)
        .withColumn("is_first", is_first_day)
        .groupBy("event_date")
        .agg(
            count("*").alias("unique_users"),
            count_if("is_first").alias("new_users"),
            count_if(~col("is_first")).alias("returning_users"),
        )
    )
    previous_day_window = Window.orderBy(unix_date("event_date")).rangeBetween(-1, -1)
    previous_day_users = zeroifnull(F.sum("unique_users").over(previous_day_window))
    growth_pct = percent(
        col("unique_users") - col("previous_day_users"), "previous_day_users"
    )
    return daily_df.withColumn("previous_day_users", previous_day_users).withColumn(
        "growth_pct", growth_pct
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users in trailing 1-, 7- and 30-day windows for each date with events.

    Each active user-day adds +1 on that date and -1 when the window expires or the user is next
    active, whichever is first. A running sum of these deltas avoids exploding users into 30 days.
    """
    next_active_date = lead("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    gap_days = least(
        datediff(next_active_date, "event_date"), lit(max(ROLLING_WINDOW_DAYS))
    )
    gap_counts_df = (
        _get_distinct_user_days(events)
        .withColumn("pause", gap_days)
        .groupBy("event_date", "pause")
        .count()
    )

    def build_delta(
        window_days: int, offset_days: Column, user_delta: Column
    ) -> Column:
        effective_date = date_add("event_date", offset_days)
        return struct(
            lit(window_days).alias("span"),
            effective_date.alias("event_date"),
            user_delta.alias("users"),
        )

    increments = [
        build_delta(days, lit(0), col("count")) for days in ROLLING_WINDOW_DAYS
    ]
    decrements = [
        build_delta(days, least("pause", lit(days)), -col("count"))
        for days in ROLLING_WINDOW_DAYS
    ]
    window_filters = {
        f"users_{days}d": col("span") == days for days in ROLLING_WINDOW_DAYS
    }
    daily_deltas_df = (
        gap_counts_df.select(inline(array(*increments, *decrements)))
        .groupBy("event_date")
        .agg(
            some(col("users") > 0).alias("has_events"),
            *[
                F.sum(when(condition, col("users"))).alias(name)
                for name, condition in window_filters.items()
            ],
        )
    )
    cumulative_window = Window.orderBy("event_date")
    return (
        daily_deltas_df.withColumns(
            {name: F.sum(name).over(cumulative_window) for name in window_filters}
        )
        .filter("has_events")
        .select(
            "event_date",
            *window_filters,
            percent("users_1d", "users_30d").alias("stickiness_pct"),
        )
    )


def dashboard_totals(events: DataFrame) -> DataFrame:
    """Aggregate events, exact users, failures and revenue by day and event type, with subtotals.

    A cube would shuffle every row once per grain. Instead, partition events by user into
    bounded-size tasks, then aggregate all four grains locally.
    """
    projected_df = filter_valid_timestamps(events).select(
        event_date(),
        "event_type",
        "user_id",
        "amount",
        expr("outcome = 'failure' AS failed"),
    )
    return (
        apply_per_key(
            projected_df, measure_skew(events, ["user_id"]), _aggregate_user_totals
        )
        .groupBy("grain", "event_date", "event_type")
        .agg(
            F.sum("events").alias("total_events"),
            count("*").alias("unique_users"),
            F.sum("failures").alias("failures"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _aggregate_user_totals(rows: DataFrame) -> DataFrame:
    """Aggregate events, failures and revenue per user at each dashboard grain."""
    daily_df = rows.groupBy("event_date", "event_type", "user_id").agg(
        count("*").alias("events"),
        count_if("failed").alias("failures"),
        net_revenue().alias("revenue"),
    )
    metric_cols = ("events", "failures", "revenue")
    return (
        daily_df.selectExpr("user_id", GRAINS_STACK_EXPR, *metric_cols)
        .groupBy("user_id", "grain", "event_date", "event_type")
        .agg(*[F.sum(name).alias(name) for name in metric_cols])
    )
