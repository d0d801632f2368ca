"""Customer analytics: RFM segmentation, purchase profiles, lifetime value and churn risk."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    datediff,
    expr,
    first,
    lag,
    lit,
    median,
    when,
)

from shoptrail.functions.events import (
    is_order,
    money_sum,
    net_revenue,
    order_revenue,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import percent, ratio
from shoptrail.functions.times import event_date, utc_date, week_start
from shoptrail.operators.quantiles import ranked_values, value_at
from shoptrail.sources.scratch import checkpoint

SCORE_LEVELS = 5

# Maps each score column to its metric. Recency is negated so that higher is always better.
SCORED_MEASURES = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}


def compute_rfm_metrics(events: DataFrame) -> DataFrame:
    """Compute recency_days, idle_days, frequency and monetary for each user with orders.

    Recency is measured from the user's last order and idle time from their last event of any type.
    Both are relative to the latest event date in the dataset.
    """
    user_metrics = checkpoint(
        filter_valid_timestamps(events)
        .groupBy("user_id")
        .agg(
            utc_date(F.max("timestamp")).alias("last_event"),
            utc_date(F.max(when(is_order(), col("timestamp")))).alias("last_order"),
            count_if(is_order()).alias("frequency"),
            order_revenue().alias("monetary"),
        )
    )
    as_of_date = lit(user_metrics.agg(F.max("last_event")).first()[0])
    return user_metrics.filter(col("frequency") > 0).select(
        "user_id",
        datediff(as_of_date, "last_order").alias("recency_days"),
        datediff(as_of_date, "last_event").alias("idle_days"),
        "frequency",
        "monetary",
    )


def compute_exact_quintiles(rfm_metrics: DataFrame) -> dict[str, list]:
    """Return the four exact quintile cut points of each score's signed metric."""
    metric_cols = [
        expr(metric).alias(score) for score, metric in SCORED_MEASURES.items()
    ]
    quintiles = [
        value_at(
            "value", expr(f"(total * {level} + {SCORE_LEVELS - 1}) div {SCORE_LEVELS}")
        )
        for level in range(1, SCORE_LEVELS)
    ]
    ranked = ranked_values(
        rfm_metrics.unpivot([], metric_cols, "score", "value"), ["score"], "value"
    )
    return dict(ranked.groupBy("score").agg(array(*quintiles)).collect())


def add_rfm_scores(
    rfm_metrics: DataFrame, cut_points: Mapping[str, Sequence]
) -> DataFrame:
    """Add the three RFM score columns and rfm_segment.

    Each score is 1 plus the number of cut points its metric exceeds, or null if none are given.
    """
    scores = {
        score: sum(
            (
                (expr(metric) > cut_point).cast("int")
                for cut_point in cut_points.get(score) or [None]
            ),
            1,
        )
        for score, metric in SCORED_MEASURES.items()
    }
    return rfm_metrics.withColumns(scores).withColumn("rfm_segment", concat(*scores))


def rfm_segments(events: DataFrame) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 (best).

    A score is 1 + floor(5 * the fraction of buyers with a strictly worse value). It increases just
    above each exact quintile, so twelve cut points are enough to score buyers without ranking them.
    """
    rfm_metrics = compute_rfm_metrics(events)
    return add_rfm_scores(rfm_metrics, compute_exact_quintiles(rfm_metrics)).drop(
        "idle_days"
    )


def at_risk_users(events: DataFrame) -> DataFrame:
    """Return buyers in the top two monetary quintiles and the bottom two recency quintiles."""
    rfm_metrics = compute_rfm_metrics(events)
    at_risk = add_rfm_scores(rfm_metrics, compute_exact_quintiles(rfm_metrics)).filter(
        "m_score >= 4 AND r_score <= 2"
    )
    return at_risk.select("user_id", "recency_days", "idle_days", "monetary")


def purchaser_profiles(events: DataFrame) -> DataFrame:
    """Summarize each buyer's orders, spend and median gap between purchase dates."""
    daily_orders = (
        events.filter(is_order())
        .groupBy("user_id", event_date())
        .agg(
            count("*").alias("orders"),
            F.sum("amount").alias("spent"),
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
        )
    )
    # Pre-aggregation limits each user's partition to one row per date, regardless of order volume.
    previous_date = lag("event_date").over(
        Window.partitionBy("user_id").orderBy("event_date")
    )
    order_count = F.sum("orders")
    total_spent = money_sum("spent")
    return (
        daily_orders.withColumn("gap", datediff("event_date", previous_date))
        .groupBy("user_id")
        .agg(
            order_count.alias("purchase_count"),
            total_spent.alias("total_spent"),
            ratio(total_spent, order_count).alias("avg_order_value"),
            (order_count > 1).alias("is_repeat"),
            F.min("first").alias("first_purchase_date"),
            F.max("last").alias("last_purchase_date"),
            median("gap").alias("median_gap_days"),
        )
    )


def cohort_lifetime_value(events: DataFrame) -> DataFrame:
    """Compute weekly retention and cumulative revenue per user for cohorts by first event week."""
    user_weeks = (
        filter_valid_timestamps(events)
        .groupBy("user_id", week_start(utc_date("timestamp")).alias("week"))
        .agg(net_revenue().alias("revenue"))
    )
    # Partitions in both windows contain only one row per week.
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    cumulative_window = Window.partitionBy("cohort_week").orderBy("week_no")
    week_no = (datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    weekly_metrics = cohorts.groupBy("cohort_week", week_no).agg(
        count("*").alias("active_users"), money_sum("revenue").alias("revenue")
    )
    cohort_users = first("active_users").over(cumulative_window)
    return weekly_metrics.select(
        "cohort_week",
        "week_no",
        cohort_users.alias("cohort_users"),
        "active_users",
        percent("active_users", cohort_users).alias("retention_pct"),
        "revenue",
        ratio(F.sum("revenue").over(cumulative_window), cohort_users).alias(
            "value_per_user"
        ),
    )


def aggregate_activity_by_source(events: DataFrame, app_source: str) -> DataFrame:
    """Return each user's web and app event counts, and first and last timestamps across both."""
    is_app_event = col("source_file") == app_source
    return events.groupBy("user_id").agg(
        count_if(~is_app_event).alias("web_events"),
        count_if(is_app_event).alias("app_events"),
        F.min("timestamp").alias("first_seen_date"),
        F.max("timestamp").alias("last_seen_date"),
    )
