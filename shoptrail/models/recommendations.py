"""Item-to-item recommendations of unseen products, based on in-session product transitions.

The model links products with consecutive interactions in a session, so it has at most two links
per event. A candidate's score is the maximum of interaction count times link strength over the
products in the user's history. Unlinked products rank after those, by popularity. No user is ever
scored against the whole catalogue.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from shoptrail.analytics.products import get_product_transitions
from shoptrail.functions.events import (
    PRODUCT_ACTIONS,
    SESSION_KEYS,
    is_event_type,
    filter_valid_timestamps,
)
from shoptrail.functions.times import utc_date
from shoptrail.operators.frames import union_all
from shoptrail.operators.ordering import (
    PrecedingAggregate,
    GroupAggregate,
    add_row_numbers,
    add_window_measures,
)
from shoptrail.operators.skew import (
    Skew,
    lookup_join,
    measure_skew,
    apply_per_key,
    salted_join,
)
from shoptrail.sources.scratch import checkpoint, scratch_table

# Added to the denominator of link strength to downweight links supported by few users.
SHRINKAGE = 100
FIRST_PASS_LINKS = 10


def learn_links(interactions: DataFrame) -> DataFrame:
    """Build each product's links, ranked by descending strength.

    Returns product_id, candidate, strength, place (rank) and places (the product's link count).
    """
    transitions = get_product_transitions(interactions).filter(
        col("previous") != col("product_id")
    )
    pair_columns = ("previous", "product_id")
    pairs = transitions.groupBy(
        least(*pair_columns).alias("low"), greatest(*pair_columns).alias("high")
    )
    bidirectional_expr = "stack(2, low, high, high, low) AS (product_id, candidate)"
    counts = checkpoint(
        pairs.agg(count_distinct("user_id").alias("users")).selectExpr(
            bidirectional_expr, "users"
        )
    )
    ranked = add_window_measures(
        counts.withColumn("descending", -col("users")),
        measure_skew(counts, ["product_id"]),
        ["descending", "candidate"],
        ahead=PrecedingAggregate(F.sum, lit(1)),
        places=GroupAggregate(F.sum, lit(1)),
        total=GroupAggregate(F.sum, "users"),
    )
    strength = (col("users") / (col("total") + SHRINKAGE)).alias("strength")
    rank = (col("ahead") + 1).alias("place")
    return ranked.select("product_id", "candidate", strength, rank, "places")


def recommend(
    events: DataFrame,
    cutoff: date,
    length: int = 10,
    first_pass_links: int = FIRST_PASS_LINKS,
) -> DataFrame:
    """Return the top `length` unseen products, as of `cutoff`, for each user with prior history.

    The first pass scores each product's strongest links. The second scores weaker links only where
    they could still enter a user's list, so the results match those of the full model.
    """
    interactions = filter_valid_timestamps(
        events.filter(is_event_type(*PRODUCT_ACTIONS))
    ).filter(utc_date("timestamp") < cutoff)
    interactions = scratch_table(
        interactions.select(*SESSION_KEYS, "product_id", "timestamp")
    )
    by_user_product = interactions.groupBy("user_id", "product_id")
    history = checkpoint(by_user_product.agg(count("*").alias("touches")))
    links = checkpoint(learn_links(interactions))
    product_skew = measure_skew(history, ["product_id"])
    user_skew = measure_skew(history, ["user_id"])
    candidate_skew = replace(
        user_skew, row_count=user_skew.row_count * (first_pass_links + 1)
    )

    history_with_links = salted_join(
        history, _pack_top_links(links, first_pass_links), product_skew, "left"
    )
    first_pass = checkpoint(
        apply_per_key(
            history_with_links,
            candidate_skew,
            lambda df: _select_top_unseen(_explode_candidates(df), length),
        )
    )
    thresholds = checkpoint(_compute_score_thresholds(first_pass, history, length))
    history_with_thresholds = salted_join(history, thresholds, user_skew)
    candidates = [
        history.select("user_id", "product_id"),
        first_pass.drop("list_rank"),
        _score_candidates(
            _get_remaining_links(
                history_with_thresholds, links, product_skew, first_pass_links + 1
            )
        ),
        _get_popular_fallback(thresholds.filter(isnull("bar")), history),
    ]
    recommendations = apply_per_key(
        union_all(candidates), candidate_skew, lambda df: _select_top_unseen(df, length)
    )
    return recommendations.select("user_id", "list_rank", "product_id")


def _pack_top_links(links: DataFrame, max_links: int) -> DataFrame:
    """Collect each product's top `max_links` links into one row for the join to user history."""
    top_links = links.filter(col("place") <= max_links).groupBy("product_id")
    return top_links.agg(collect_list(struct("candidate", "strength")).alias("links"))


def _explode_candidates(history_with_links: DataFrame) -> DataFrame:
    """Explode link arrays into scored candidates, plus a null-score row for each seen product."""
    seen_expr = "array(struct(product_id AS candidate, double(NULL) AS strength))"
    candidates_expr = f"inline(coalesce(concat(links, {seen_expr}), {seen_expr}))"
    return _score_candidates(
        history_with_links.selectExpr("user_id", "touches", candidates_expr)
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    score = (col("touches") * col("strength")).alias("score")
    return candidates.select("user_id", col("candidate").alias("product_id"), score)


def _select_top_unseen(candidates: DataFrame, length: int) -> DataFrame:
    """Return each user's top candidates, excluding seen products (marked by a null-score row)."""
    # Spark also applies the rank limit before the shuffle, so no task sorts all of a user's rows.
    rank_window = Window.partitionBy("user_id").orderBy(desc("score"), "product_id")
    return (
        candidates.groupBy("user_id", "product_id")
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
        .drop("is_new")
        .withColumn("list_rank", row_number().over(rank_window))
        .filter(col("list_rank") <= length)
    )


def _compute_score_thresholds(
    first_pass: DataFrame, history: DataFrame, length: int
) -> DataFrame:
    """Compute each user's score threshold (`bar`) and search `depth`.

    `bar` is the minimum score needed to enter the user's list, or null if the list is not full.
    The top `depth` entries of any ranking contain at least `length` products the user has not seen.
    """
    return (
        union_all([first_pass, history])
        .groupBy("user_id")
        .agg(
            when(count("score") == length, F.min("score")).alias("bar"),
            (count("touches") + length).alias("depth"),
        )
    )


def _explode_ranks(start_rank: int, end_rank: Column | str) -> Column:
    return explode(sequence(lit(start_rank), end_rank)).alias("place")


def _get_remaining_links(
    history_with_thresholds: DataFrame,
    links: DataFrame,
    product_skew: Skew,
    start_rank: int,
) -> DataFrame:
    """Return links from `start_rank` onward where the link at that rank meets the threshold."""
    boundary_links = salted_join(
        history_with_thresholds, links.filter(col("place") == start_rank), product_skew
    )
    meets_threshold = col("touches") * col("strength") >= zeroifnull("bar")
    rank = _explode_ranks(start_rank, least("depth", "places"))
    eligible_products = boundary_links.filter(
        meets_threshold & (col("depth") >= start_rank)
    )
    lookup_keys = eligible_products.select("user_id", "product_id", "touches", rank)
    return salted_join(
        lookup_keys, links, replace(product_skew, keys=("product_id", "place"))
    )


def _get_popular_fallback(users: DataFrame, history: DataFrame) -> DataFrame:
    """Return enough popular products to fill each list, scored below all linked candidates."""
    popularity = history.groupBy("product_id").agg((-count("*")).alias("descending"))
    ranking = add_row_numbers(popularity, ["descending", "product_id"], "place").drop(
        "descending"
    )
    lookup_keys = users.select("user_id", _explode_ranks(1, "depth"))
    fallback = lookup_join(lookup_keys, ranking, ["place"], "inner")
    return fallback.select("user_id", "product_id", (-col("place")).alias("score"))
