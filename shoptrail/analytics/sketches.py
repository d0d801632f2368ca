"""Approximate analytics using sketches whose size does not grow with the data."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from shoptrail.analytics.customers import compute_rfm_metrics, add_rfm_scores
from shoptrail.functions.events import VIEW, is_event_type, filter_valid_timestamps
from shoptrail.functions.times import event_date, week_start
from shoptrail.sources.scratch import checkpoint

# 2**14 HyperLogLog registers take at most 16 KB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

PERCENTILES = (20, 40, 60, 80)

# Maps each measure in the cut points table to its column in `compute_rfm_metrics`.
RFM_METRIC_COLUMNS = {
    "recency": "recency_days",
    "frequency": "frequency",
    "monetary": "monetary",
}


def _user_sketch() -> Column:
    # Hash the ID first because the HLL sketch ignores empty strings.
    return hll_sketch_agg(xxhash64("user_id"), HLL_LG_CONFIG_K)


def daily_summaries(events: DataFrame) -> DataFrame:
    """Compute the exact event count and a mergeable HLL sketch of users for each date."""
    agg_exprs = [count("*").alias("events"), _user_sketch().alias("users")]
    return filter_valid_timestamps(events).groupBy(event_date()).agg(*agg_exprs)


def active_users_by_period(summaries: DataFrame) -> DataFrame:
    """Estimate daily, weekly, monthly and overall distinct users using only `daily_summaries`."""
    period_starts = {
        "day": col("event_date"),
        "week": week_start("event_date"),
        "month": trunc("event_date", "month"),
        "all": lit(None),
    }
    period_map = map_from_arrays(
        lit(list(period_starts)), array(*period_starts.values())
    )
    return (
        summaries.select("*", explode(period_map).alias("period_kind", "start"))
        .groupBy("period_kind", "start")
        .agg(
            coalesce("start", F.min("event_date")).alias("period_start"),
            F.sum("events").alias("total_events"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .drop("start")
    )


def rfm_cut_points(events: DataFrame) -> DataFrame:
    """Estimate recency, frequency and monetary quintile boundaries within a 0.01% rank error."""
    metric_cols = [
        col(col_name).cast("double").alias(name)
        for name, col_name in RFM_METRIC_COLUMNS.items()
    ]
    quantiles = percentile_approx(
        "value", [percentile / 100 for percentile in PERCENTILES], 10_000
    )
    return (
        compute_rfm_metrics(events)
        .unpivot([], metric_cols, "measure", "value")
        .groupBy("measure")
        .agg(
            count("*").alias("buyers"),
            map_from_arrays(lit(list(PERCENTILES)), quantiles).alias("cuts"),
        )
        .select("measure", "buyers", explode("cuts").alias("percentile", "cut_point"))
        .select("measure", "percentile", "buyers", "cut_point")
    )


def rfm_from_cut_points(events: DataFrame, cut_points: DataFrame) -> DataFrame:
    """Score buyers against stored `rfm_cut_points` so scores stay comparable over time.

    The table needs one row per measure and percentile. If it is empty, the scores are null.
    """
    expected_keys = set(product(RFM_METRIC_COLUMNS, PERCENTILES))
    row_count = cut_points.count()
    cut_point_rows = (
        cut_points.dropna().collect() if row_count == len(expected_keys) else []
    )
    if (
        row_count
        and {(row.measure, row.percentile) for row in cut_point_rows} != expected_keys
    ):
        raise ValueError(
            "cut points need exactly one row for each measure and percentile"
        )
    cut_points_by_score = {
        "r_score": [
            -row.cut_point for row in cut_point_rows if row.measure == "recency"
        ],
        "f_score": [
            row.cut_point for row in cut_point_rows if row.measure == "frequency"
        ],
        "m_score": [
            row.cut_point for row in cut_point_rows if row.measure == "monetary"
        ],
    }
    return add_rfm_scores(compute_rfm_metrics(events), cut_points_by_score).drop(
        "idle_days"
    )


def popular_products(events: DataFrame, one_view_in: int = 200) -> DataFrame:
    """Return products with at least 1/`one_view_in` of all views and their estimated viewer counts.

    A frequent-items sketch selects candidates with an error well below that threshold. A second
    pass counts views and estimates distinct viewers for those candidates only.
    """
    views_df = events.filter(is_event_type(VIEW)).select("product_id", "user_id")
    top_k = math.ceil(1.25 * one_view_in)
    max_items_tracked = 50 * one_view_in
    frequent_items = expr(
        f"approx_top_k(product_id, {top_k}, {max_items_tracked}).item"
    )
    top_k_df = views_df.agg(
        frequent_items.alias("frequent"), count("*").alias("total_views")
    )
    candidates_df = checkpoint(
        top_k_df.select(explode("frequent").alias("product_id"), "total_views")
    )
    return (
        views_df.join(broadcast(candidates_df), "product_id")
        .groupBy("product_id")
        .agg(
            count("*").alias("approx_views"),
            hll_sketch_estimate(_user_sketch()).alias("approx_viewers"),
            F.max("total_views").alias("total_views"),
        )
        .filter(col("approx_views") * one_view_in >= col("total_views"))
    )
