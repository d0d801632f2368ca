"""Queries that run the models on the bronze_events table in a data directory.

Predictions are made as of 30 days before the last load, so they can be backtested against actual
outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shoptrail.models.clustering import cluster_users
from shoptrail.models.forecasts import HORIZON_DAYS, predict_churn, predict_spend
from shoptrail.models.recommendations import recommend
from shoptrail.plans.silver import read_events
from shoptrail.sources.inputs import last_load_date


def _get_cutoff_date(spark: SparkSession, data_dir: str) -> date:
    return last_load_date(spark, data_dir) - timedelta(days=HORIZON_DAYS)


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted 30-day churn probability and actual churn label."""
    return predict_churn(
        read_events(spark, data_dir), _get_cutoff_date(spark, data_dir)
    )


def lifetime_value_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's predicted 30-day spend alongside their past and actual spend."""
    return predict_spend(
        read_events(spark, data_dir), _get_cutoff_date(spark, data_dir)
    )


def user_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment users into five behavioural clusters."""
    return cluster_users(read_events(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top ten unseen products for each user, ranked by score."""
    return recommend(read_events(spark, data_dir), _get_cutoff_date(spark, data_dir))
