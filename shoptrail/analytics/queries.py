"""Query entry points that run the reports and analyses on a data directory's bronze_events.

Queries that persist a table write it to a new directory in spark.checkpoint.dir and read it back.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.analytics import (
    customers,
    funnels,
    identity,
    journeys,
    products,
    reports,
    sketches,
    traffic,
    visits,
)
from shoptrail.analytics.migration import RfmBaseline
from shoptrail.functions.times import MICROS_PER_HOUR
from shoptrail.plans import gold
from shoptrail.plans.silver import read_events
from shoptrail.sources.scratch import checkpoint, scratch_folder
from shoptrail.sources.table import publish

# When no earlier run is supplied, events ingested before this date serve as the baseline.
EARLIER_RUN_DATE = date(2025, 3, 1)


def _read_earlier_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir).filter(col("ingestion_date") < EARLIER_RUN_DATE)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed products with their add-to-cart and purchase counts."""
    return reports.top_products(read_events(spark, data_dir))


def top_products_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy views-only top ten report, for comparison with historical output."""
    return reports.top_products_by_views_only(read_events(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user counts and conversion rates for the view, cart and purchase stages."""
    return reports.conversion_funnel(read_events(spark, data_dir))


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and event counts for the latest fourteen dates."""
    return reports.daily_active_users(read_events(spark, data_dir))


def active_users_per_timestamp(
    spark: SparkSession, data_dir: str, limit: int = 14
) -> DataFrame:
    """Return the legacy activity report for the latest `limit` timestamps."""
    recent_events = reports.filter_latest_time_buckets(
        read_events(spark, data_dir), limit, MICROS_PER_HOUR
    )
    events = checkpoint(recent_events.select("user_id", "timestamp"))
    return reports.active_users_per_timestamp(events, gold.time(events), limit)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user share, purchases and spend for the low, medium and high activity segments."""
    return reports.user_segments(read_events(spark, data_dir))


def user_segments_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy segment report, whose share uses the segment count as its denominator."""
    return reports.user_segments_per_band(read_events(spark, data_dir))


def purchase_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order value and repeat purchase metrics across all customers."""
    return reports.purchase_metrics(read_events(spark, data_dir))


def user_journey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first twenty events of customers who purchased."""
    return reports.user_journey(read_events(spark, data_dir))


def weekday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare activity and revenue between weekdays and weekends."""
    return reports.weekday_vs_weekend(read_events(spark, data_dir))


def rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, frequency and monetary scores."""
    return customers.rfm_segments(read_events(spark, data_dir))


def at_risk_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return high-value buyers who have not ordered recently."""
    return customers.at_risk_users(read_events(spark, data_dir))


def purchaser_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's order count, spend and purchase cadence."""
    return customers.purchaser_profiles(read_events(spark, data_dir))


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention and revenue per user for weekly cohorts."""
    return customers.cohort_lifetime_value(read_events(spark, data_dir))


def dau_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active users, split into new and returning, with day-over-day growth."""
    return traffic.dau_growth(read_events(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, 7-day and 30-day active user counts."""
    return traffic.rolling_active_users(read_events(spark, data_dir))


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish dashboard totals by day and event type."""
    totals = traffic.dashboard_totals(read_events(spark, data_dir))
    return publish(totals, f"{scratch_folder(spark, 'gold')}/dashboard_totals")


def conversion_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion funnel for each day of the week."""
    return funnels.conversion_by_weekday(read_events(spark, data_dir))


def funnel_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the funnel in which view, cart and purchase must occur in that order."""
    return funnels.ordered_funnel(read_events(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count abandoned and recovered carts per product."""
    return funnels.cart_abandonment(read_events(spark, data_dir))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily session count, duration, bounce and purchase metrics."""
    return visits.daily_session_metrics(read_events(spark, data_dir))


def visits_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events into visits, splitting on inactivity gaps of over thirty minutes."""
    return visits.visits_by_inactivity(read_events(spark, data_dir))


def purchaser_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full numbered event sequence of each customer who purchased."""
    return journeys.purchaser_journeys(read_events(spark, data_dir))


def journey_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event type transitions within sessions."""
    return journeys.journey_paths(read_events(spark, data_dir))


def paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event sequences that end in a session's first purchase."""
    return journeys.paths_to_purchase(read_events(spark, data_dir))


def purchase_chance_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each event type eventually leads to a purchase."""
    return journeys.purchase_chance_by_step(read_events(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all products with their revenue rank and viewer conversion rate."""
    return products.product_revenue(read_events(spark, data_dir))


def cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought in the same session, with confidence and lift."""
    return products.cross_sell(read_events(spark, data_dir))


def viewed_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each purchased product, return the products viewed earlier in the same session."""
    return products.viewed_before_purchase(read_events(spark, data_dir))


def product_discovery_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's PageRank centrality in the browsing graph."""
    return products.discovery_rank(read_events(spark, data_dir))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of user ids linked by shared sessions."""
    return identity.linked_users(read_events(spark, data_dir))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and estimate active users over longer periods from those alone."""
    daily_sketches = sketches.daily_summaries(read_events(spark, data_dir))
    return sketches.active_users_by_period(
        publish(daily_sketches, scratch_folder(spark, "summaries"))
    )


def approx_rfm_cut_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish approximate quintile cut points for recency, frequency and monetary value."""
    cut_points = sketches.rfm_cut_points(read_events(spark, data_dir))
    return publish(cut_points, scratch_folder(spark, "cut-points"))


def approx_rfm_segments(
    spark: SparkSession, data_dir: str, cut_points_path: str | None = None
) -> DataFrame:
    """Score each buyer against the approximate cut points stored by an earlier run."""
    if cut_points_path is None:
        cut_points_path = scratch_folder(spark, "cut-points")
        publish(
            sketches.rfm_cut_points(_read_earlier_events(spark, data_dir)),
            cut_points_path,
        )
    cut_points = spark.read.parquet(cut_points_path)
    return sketches.rfm_from_cut_points(read_events(spark, data_dir), cut_points)


def rfm_migration(
    spark: SparkSession, data_dir: str, baseline_path: str | None = None
) -> DataFrame:
    """Return each buyer's baseline and current segments, using the baseline's exact cut points."""
    baseline = RfmBaseline(
        spark, baseline_path or scratch_folder(spark, "rfm-baseline")
    )
    if baseline_path is None:
        baseline.store(_read_earlier_events(spark, data_dir))
    return baseline.migration(read_events(spark, data_dir))


def approx_popular_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (products with at least 0.5% of all views) in bounded memory."""
    return sketches.popular_products(read_events(spark, data_dir))
