"""Constants and expressions for typed events: event types, sessions, orders and revenue."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

# Event types used in business logic. Matching is case- and whitespace-sensitive.
PAGE_VIEW = "page_view"
VIEW = "product_view"
CART = "add_to_cart"
PURCHASE = "purchase"
PRODUCT_ACTIONS = (VIEW, CART, PURCHASE)

# Users can share a device, so a session needs a composite key of session ID and user ID.
SESSION_KEYS = ("session_id", "user_id")

MONEY_TOTAL_TYPE = "decimal(28,2)"

# Column metadata marking a `timestamp` as parsed from a string at query time rather than stored.
PARSED_METADATA = {"parsed": True}


def is_event_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_order() -> Column:
    """Return true for purchases with a positive amount."""
    return is_event_type(PURCHASE) & (col("amount") > 0)


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)


def net_revenue() -> Column:
    """Sum all purchase amounts, including refunds (negative amounts)."""
    return money_sum(when(is_event_type(PURCHASE), col("amount")))


def order_revenue() -> Column:
    """Sum the positive purchase amounts."""
    return money_sum(when(is_order(), col("amount")))


def timestamp_if_type(event_type: str) -> Column:
    """Return the timestamp for events of the given type, otherwise null."""
    return when(is_event_type(event_type), col("timestamp"))


def with_pushdown_barrier(column: Column) -> Column:
    """Wrap a column in a single-row generator to block predicate pushdown.

    Catalyst inlines an expression into every filter on its result, which doubles the cost of
    parsing. It does not push filters through a generator.
    """
    return explode(array(column))


def filter_valid_timestamps(events: DataFrame) -> DataFrame:
    """Keep events with a non-null timestamp, preserving filter pushdown for stored timestamps."""
    if events.schema["timestamp"].metadata == PARSED_METADATA:
        events = events.withColumn("timestamp", with_pushdown_barrier(col("timestamp")))
    return events.filter(col("timestamp").isNotNull())


def filter_session_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null session ID."""
    return events.filter(col("session_id").isNotNull())
