"""Product analytics: revenue ranking, market basket analysis and product discovery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    nullif,
    when,
)

from shoptrail.functions.events import (
    CART,
    PURCHASE,
    SESSION_KEYS,
    VIEW,
    filter_session_events,
    is_event_type,
    money_sum,
    order_revenue,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import percent, ratio
from shoptrail.operators.ordering import PrecedingAggregate, Lag, add_window_measures
from shoptrail.operators.pagerank import pagerank
from shoptrail.operators.pairs import tiled_join
from shoptrail.operators.skew import measure_skew, single_group_skew, salted_join
from shoptrail.sources.scratch import checkpoint


def product_revenue(events: DataFrame) -> DataFrame:
    """Compute event counts, revenue, revenue rank and viewer conversion rate per product."""
    user_product_metrics = (
        events.filter(isnotnull("product_id"))
        .groupBy("product_id", "user_id")
        .agg(
            count_if(is_event_type(VIEW)).alias("views"),
            count_if(is_event_type(CART)).alias("carts"),
            count_if(is_event_type(PURCHASE)).alias("purchases"),
            order_revenue().alias("revenue"),
        )
    )
    has_viewed = col("views") > 0
    has_purchased = col("purchases") > 0
    product_metrics = checkpoint(
        user_product_metrics.groupBy("product_id").agg(
            F.sum("views").alias("view_count"),
            F.sum("carts").alias("add_to_cart_count"),
            F.sum("purchases").alias("purchase_count"),
            money_sum("revenue").alias("revenue"),
            count_if(has_viewed).alias("viewers"),
            percent(count_if(has_viewed & has_purchased), count_if(has_viewed)).alias(
                "conversion_pct"
            ),
        )
    )
    revenue_counts = (
        product_metrics.groupBy("revenue")
        .count()
        .withColumn("descending", -col("revenue"))
    )
    global_skew = single_group_skew(events.sparkSession)
    ranks = add_window_measures(
        revenue_counts,
        global_skew,
        ["descending"],
        ahead=PrecedingAggregate(F.sum, "count"),
    )
    return salted_join(
        product_metrics, ranks, measure_skew(product_metrics, ["revenue"])
    ).select(
        "product_id",
        "view_count",
        "add_to_cart_count",
        "purchase_count",
        "revenue",
        (col("ahead") + 1).alias("revenue_rank"),
        "viewers",
        "conversion_pct",
    )


def _with_session_count(session_products: DataFrame, count_col: str) -> DataFrame:
    """Add each product's session count to its (session, product) rows.

    Doing this before generating pairs avoids a join against the much larger pairs table.
    """
    counts = session_products.groupBy("product_id").agg(count("*").alias(count_col))
    return checkpoint(
        salted_join(
            session_products, counts, measure_skew(session_products, ["product_id"])
        )
    )


def cross_sell(events: DataFrame) -> DataFrame:
    """Compute lift and confidence (both directions) for product pairs bought in one session."""
    purchases = filter_session_events(events).filter(is_event_type(PURCHASE))
    basket_items = checkpoint(purchases.select(*SESSION_KEYS, "product_id").distinct())
    total_baskets = basket_items.agg(count_distinct(*SESSION_KEYS)).scalar()
    basket_items = _with_session_count(basket_items, "baskets")
    items_a, items_b = (
        basket_items.withColumnsRenamed(
            {"product_id": f"product_{side}", "baskets": f"baskets_{side}"}
        )
        for side in "ab"
    )
    pairs = (
        tiled_join(items_a, items_b, SESSION_KEYS, col("product_a") < col("product_b"))
        .groupBy("product_a", "product_b", "baskets_a", "baskets_b")
        .agg(count("*").alias("baskets_both"))
    )
    count_both, count_a, count_b = (
        col(f"baskets_{suffix}").cast("double") for suffix in ("both", "a", "b")
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_both",
        "baskets_a",
        "baskets_b",
        ratio(count_both, count_a).alias("confidence_a_to_b"),
        ratio(count_both, count_b).alias("confidence_b_to_a"),
        ratio(count_both * total_baskets, count_a * count_b).alias("lift"),
    )


def viewed_before_purchase(events: DataFrame) -> DataFrame:
    """For each purchased product, return the products viewed earlier in the same session."""
    session_events = filter_session_events(events).select(
        *SESSION_KEYS, "event_type", "product_id", "timestamp"
    )
    purchases = checkpoint(
        filter_valid_timestamps(session_events.filter(is_event_type(PURCHASE)))
        .groupBy(*SESSION_KEYS, "product_id")
        .agg(F.max("timestamp").alias("purchased"))
    )
    # Most sessions have no purchase, so filter out their views before checkpointing.
    last_purchases = purchases.groupBy(*SESSION_KEYS).agg(
        F.max("purchased").alias("last")
    )
    views = session_events.filter(is_event_type(VIEW)).drop("event_type")
    first_views = checkpoint(
        salted_join(
            filter_valid_timestamps(views),
            last_purchases,
            measure_skew(views, SESSION_KEYS),
        )
        .filter(col("timestamp") < col("last"))
        .groupBy(*SESSION_KEYS, col("product_id").alias("viewed_product_id"))
        .agg(F.min("timestamp").alias("viewed"))
    )
    purchases = _with_session_count(purchases, "purchase_sessions")
    pairs = (
        tiled_join(
            purchases, first_views, SESSION_KEYS, col("viewed") < col("purchased")
        )
        .groupBy("product_id", "viewed_product_id", "purchase_sessions")
        .agg(count("*").alias("sessions"))
    )
    return pairs.select(
        col("product_id").alias("purchased_product_id"),
        "viewed_product_id",
        "sessions",
        "purchase_sessions",
        percent("sessions", "purchase_sessions").alias("pct_of_purchases"),
    )


def get_product_transitions(events: DataFrame) -> DataFrame:
    """Return timestamped product events with the session's preceding product id as `previous`."""
    order_cols = ["timestamp", "product_id"]
    session_events = filter_session_events(events).select(*SESSION_KEYS, *order_cols)
    return add_window_measures(
        filter_valid_timestamps(session_events),
        measure_skew(session_events, SESSION_KEYS),
        order_cols,
        previous=Lag("product_id"),
    )


def discovery_rank(events: DataFrame) -> DataFrame:
    """Compute product PageRank over transitions between consecutive views within sessions."""
    transitions = get_product_transitions(events.filter(is_event_type(VIEW)))
    source = nullif(col("previous"), col("product_id")).alias("source")
    edges = checkpoint(
        transitions.select(source, col("product_id").alias("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    inbound_weight = F.sum(when(isnotnull("source"), col("weight")).otherwise(0))
    nodes = edges.groupBy(col("target").alias("node")).agg(
        inbound_weight.alias("inbound_moves")
    )
    return pagerank(nodes, edges.dropna()).withColumnRenamed("node", "product_id")
