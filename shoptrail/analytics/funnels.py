"""Conversion funnels (view, cart, purchase) and cart abandonment."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofweek,
    isnull,
    lag,
    lit,
    when,
    zeroifnull,
)

from shoptrail.functions.events import (
    CART,
    PRODUCT_ACTIONS,
    PURCHASE,
    SESSION_KEYS,
    VIEW,
    filter_session_events,
    is_event_type,
    timestamp_if_type,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import percent, rounded_percent
from shoptrail.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from shoptrail.operators.frames import create_literal_df, union_all
from shoptrail.operators.quantiles import median, ranked_values
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.sources.scratch import checkpoint

# Maps each funnel stage to its user count column.
STAGE_COLUMNS = {
    VIEW: "users_who_viewed",
    CART: "users_who_carted",
    PURCHASE: "users_who_purchased",
}


def count_users_by_stage(events: DataFrame, *group_cols: str) -> DataFrame:
    """Compute distinct users per stage and conversion rates, ignoring event order."""
    stage_flags = [
        F.max(is_event_type(event_type).cast("int")).alias(name)
        for event_type, name in STAGE_COLUMNS.items()
    ]
    viewed_col, carted_col, purchased_col = STAGE_COLUMNS.values()
    user_flags = events.groupBy(*group_cols, "user_id").agg(*stage_flags)
    stage_counts = user_flags.groupBy(*group_cols).agg(
        *[F.sum(name).alias(name) for name in STAGE_COLUMNS.values()]
    )
    return stage_counts.withColumns(
        {
            "view_to_cart_pct": rounded_percent(carted_col, viewed_col),
            "cart_to_purchase_pct": rounded_percent(purchased_col, carted_col),
            "overall_conversion_pct": rounded_percent(purchased_col, viewed_col),
        }
    )


def conversion_by_weekday(events: DataFrame) -> DataFrame:
    """Compute the funnel for each day of the week, from 1 (Sunday) to 7, across all weeks."""
    events_with_weekday = filter_valid_timestamps(events).withColumn(
        "day_of_week", dayofweek(utc_date("timestamp"))
    )
    return count_users_by_stage(events_with_weekday, "day_of_week")


def ordered_funnel(
    events: DataFrame, steps: tuple[str, ...] = PRODUCT_ACTIONS
) -> DataFrame:
    """Count users who complete `steps` in order and compute the median time between stages.

    A user reaches a stage on their first matching event at or after reaching the previous stage.
    """
    funnel_events = events.filter(is_event_type(*steps)).select(
        "user_id", "event_type", "timestamp"
    )
    user_skew = measure_skew(
        funnel_events.filter(is_event_type(*steps[1:])), ["user_id"]
    )
    stage_users, stage_durations = None, []
    for stage, step in enumerate(steps, start=1):
        candidates = filter_valid_timestamps(funnel_events.filter(is_event_type(step)))
        elapsed_micros = lit(0)
        if stage_users is not None:
            candidates = salted_join(
                candidates, stage_users.select("user_id", "since"), user_skew
            )
            candidates = candidates.filter(col("timestamp") >= col("since"))
            elapsed_micros = micros_between("since", "timestamp")
        first_event_aggs = [
            F.min("timestamp").alias("since"),
            F.min(elapsed_micros).alias("wait"),
        ]
        stage_users = checkpoint(candidates.groupBy("user_id").agg(*first_event_aggs))
        stage_durations.append(stage_users.select(lit(stage).alias("stage"), "wait"))
    stage_metrics = (
        ranked_values(union_all(stage_durations), ["stage"], "wait")
        .groupBy("stage")
        .agg(F.sum("ties").alias("users"), median("wait").alias("wait"))
    )
    stages = [
        {"stage": stage, "event_type": step}
        for stage, step in enumerate(steps, start=1)
    ]
    user_count = zeroifnull("users")
    # The unpartitioned window covers only one row per stage.
    return (
        create_literal_df(events.sparkSession, stages, "stage: int, event_type: string")
        .join(stage_metrics, "stage", "left")
        .select(
            "stage",
            "event_type",
            user_count.alias("users"),
            percent(user_count, lag(user_count).over(Window.orderBy("stage"))).alias(
                "pct_of_previous"
            ),
            when(col("stage") > 1, col("wait") / MICROS_PER_SECOND).alias(
                "median_seconds"
            ),
        )
    )


def cart_abandonment(events: DataFrame) -> DataFrame:
    """Count total, abandoned and recovered carts per product.

    A cart is abandoned if no purchase of the product follows in the same session, and recovered if
    one follows in another session instead.
    """
    session_products = checkpoint(
        filter_valid_timestamps(
            filter_session_events(events).filter(is_event_type(CART, PURCHASE))
        )
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(
            F.min(timestamp_if_type(CART)).alias("carted"),
            F.max(timestamp_if_type(PURCHASE)).alias("bought_here"),
        )
        .drop("session_id")
    )
    join_keys = ["user_id", "product_id"]
    grouped_purchases = session_products.dropna(subset="bought_here").groupBy(
        *join_keys
    )
    last_purchases = grouped_purchases.agg(
        F.max("bought_here").alias("bought_anywhere")
    )
    carts = session_products.dropna(subset="carted")
    is_abandoned = isnull("bought_here") | (col("bought_here") < col("carted"))
    is_recovered = is_abandoned & (col("bought_anywhere") >= col("carted"))
    product_metrics = (
        salted_join(carts, last_purchases, measure_skew(carts, join_keys), "left")
        .groupBy("product_id")
        .agg(
            count("*").alias("carts"),
            count_if(is_abandoned).alias("abandoned_carts"),
            count_if(is_recovered).alias("recovered_carts"),
        )
    )
    return product_metrics.withColumn(
        "abandonment_pct", percent("abandoned_carts", "carts")
    )
