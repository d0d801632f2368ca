"""Predict each user's churn and spend over the 30 days starting at a cutoff date.

Both models train on features as of 30 days earlier, so their labels are known by the cutoff.
"""

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    greatest,
    lit,
    log,
    log1p,
    some,
    when,
)

from shoptrail.functions.events import (
    CART,
    is_order,
    is_event_type,
    money_sum,
    order_revenue,
    filter_valid_timestamps,
)
from shoptrail.functions.times import event_date
from shoptrail.sources.scratch import checkpoint

logger = logging.getLogger(__name__)

HORIZON_DAYS = 30

# Exponential time decay keeps activity totals comparable between training and scoring.
HALF_LIFE_DAYS = 20
ACTIVITY_FEATURES = ("active_days", "events", "carts", "orders", "spent")


def user_days(events: DataFrame) -> DataFrame:
    """Aggregate ACTIVITY_FEATURES by user and date."""
    return (
        filter_valid_timestamps(events)
        .groupBy("user_id", event_date())
        .agg(
            lit(1).alias("active_days"),
            count("*").alias("events"),
            count_if(is_event_type(CART)).alias("carts"),
            count_if(is_order()).alias("orders"),
            order_revenue().alias("spent"),
        )
    )


def build_user_features(daily_activity: DataFrame, cutoff: date) -> DataFrame:
    """Build time-decayed ACTIVITY_FEATURES and horizon labels for users seen before `cutoff`."""
    days_ago = col("days_ago")
    before_cutoff = days_ago > 0
    in_horizon = days_ago.between(1 - HORIZON_DAYS, 0)
    decay_weight = when(before_cutoff, F.pow(0.5, days_ago / HALF_LIFE_DAYS))
    return (
        daily_activity.withColumn("days_ago", datediff(lit(cutoff), "event_date"))
        .groupBy("user_id")
        .agg(
            F.min(when(before_cutoff, days_ago)).alias("idle_days"),
            F.max(days_ago).alias("age_days"),
            *[
                F.sum(col(name) * decay_weight).alias(name)
                for name in ACTIVITY_FEATURES
            ],
            money_sum(when(before_cutoff, col("spent"))).alias("past_spend"),
            money_sum(when(in_horizon, col("spent"))).alias("actual_spend"),
            (~some(in_horizon)).alias("churned"),
        )
        .dropna(subset="idle_days")
    )


def _fit_linear_score(
    estimator: LinearRegression | LogisticRegression,
    daily_activity: DataFrame,
    cutoff: date,
    features: list[Column],
    label_col: str,
) -> Column | None:
    """Fit a model on user features from one horizon before `cutoff` and return its linear score.

    Returns None if the training set is empty or the label is constant. The score is a native column
    expression, so scoring runs in generated code and no model is serialized to executors.
    """
    training = checkpoint(
        build_user_features(
            daily_activity, cutoff - timedelta(days=HORIZON_DAYS)
        ).select(
            array_to_vector(array(*features)).alias("features"),
            col(label_col).cast("double").alias("label"),
            (1 / (1 + col("events"))).alias("quietness"),
        )
    )
    row_count, min_label, max_label = training.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label == max_label:
        logger.warning(
            "no model of %s: it does not vary among %d earlier users",
            label_col,
            row_count,
        )
        return None
    model = estimator.fit(training)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def predict_churn(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict each known user's probability of having no events in the horizon.

    Uses logistic regression. If the training set is empty or has only one class, falls back to a
    heuristic that increases with idle days.
    """
    daily_activity = checkpoint(user_days(events))
    features = [log1p(name) for name in ("idle_days", *ACTIVITY_FEATURES)]
    estimator = LogisticRegression(regParam=0.01, tol=1e-4)
    log_odds = _fit_linear_score(estimator, daily_activity, cutoff, features, "churned")
    if log_odds is None:
        log_odds = log(col("idle_days") / HORIZON_DAYS)
    probability = (1 / (1 + exp(-log_odds))).alias("churn_probability")
    return build_user_features(daily_activity, cutoff).select(
        "user_id", "churned", probability
    )


def predict_spend(events: DataFrame, cutoff: date) -> DataFrame:
    """Predict each known user's spend over the horizon using weighted linear regression.

    Highly active users have higher spend variance, so they are downweighted to keep one large
    account from dominating the fit. If the training labels do not vary, falls back to extrapolating
    each user's historical spend rate.
    """
    daily_activity = checkpoint(user_days(events))
    estimator = LinearRegression(regParam=1.0, weightCol="quietness")
    raw_prediction = _fit_linear_score(
        estimator,
        daily_activity,
        cutoff,
        [*map(col, ACTIVITY_FEATURES)],
        "actual_spend",
    )
    if raw_prediction is None:
        raw_prediction = col("past_spend") / greatest(
            col("age_days") / HORIZON_DAYS, lit(1.0)
        )
    prediction = greatest(raw_prediction, lit(0.0)).alias("predicted_spend")
    return build_user_features(daily_activity, cutoff).select(
        "user_id", "past_spend", "actual_spend", prediction
    )
