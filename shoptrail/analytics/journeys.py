"""Customer journey analysis: event sequences, transitions and paths to purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    isnull,
    lit,
    reverse,
    when,
    zeroifnull,
)

from shoptrail.functions.events import (
    PURCHASE,
    SESSION_KEYS,
    filter_session_events,
    is_event_type,
    filter_valid_timestamps,
)
from shoptrail.functions.ratios import percent, ratio
from shoptrail.functions.times import MICROS_PER_SECOND, micros_between, seconds_between
from shoptrail.operators.markov import compute_absorption_probabilities
from shoptrail.operators.ordering import (
    PrecedingAggregate,
    WindowMeasure,
    GroupAggregate,
    Lag,
    LagArray,
    add_window_measures,
)
from shoptrail.operators.skew import measure_skew
from shoptrail.sources.scratch import checkpoint


def _prior_purchase_count() -> WindowMeasure:
    return PrecedingAggregate(F.sum, is_event_type(PURCHASE).cast("int"))


def purchaser_journeys(events: DataFrame) -> DataFrame:
    """Return all timestamped events of users who purchased, numbered chronologically per user."""
    order_cols = ["timestamp", "event_type", "product_id"]
    steps = add_window_measures(
        filter_valid_timestamps(events.select("user_id", *order_cols)),
        measure_skew(events, ["user_id"]),
        order_cols,
        steps_before=PrecedingAggregate(F.sum, lit(1)),
        previous=Lag("timestamp"),
        purchases_before=_prior_purchase_count(),
        is_purchaser=GroupAggregate(F.max, is_event_type(PURCHASE)),
    )
    return steps.filter("is_purchaser").select(
        "user_id",
        (col("steps_before") + 1).alias("step_no"),
        *order_cols,
        seconds_between("previous", "timestamp").alias("seconds_since_previous"),
        "purchases_before",
    )


def _scan_session_events(events: DataFrame, **measures: WindowMeasure) -> DataFrame:
    """Add window measures over each session's timestamped events, ordered by time, then type."""
    order_cols = ["timestamp", "event_type"]
    session_events = filter_session_events(events).select(*SESSION_KEYS, *order_cols)
    return add_window_measures(
        filter_valid_timestamps(session_events),
        measure_skew(session_events, SESSION_KEYS),
        order_cols,
        **measures,
    )


def _count_transitions(steps: DataFrame) -> DataFrame:
    """Count (from_type, to_type) transitions, using null for session start and end.

    The number of sessions ending on an event type is its inbound count minus its outbound count,
    so exits can be derived without a lead window.
    """
    transitions = checkpoint(
        steps.groupBy("from_type", col("event_type").alias("to_type")).agg(
            count("*").alias("moves")
        )
    )
    signed_counts = transitions.selectExpr(
        "stack(2, to_type, moves, from_type, -moves) AS (from_type, moves)"
    )
    exits = (
        signed_counts.dropna().groupBy("from_type").agg(F.sum("moves").alias("moves"))
    )
    return transitions.unionByName(
        exits.filter(col("moves") > 0), allowMissingColumns=True
    )


def journey_paths(events: DataFrame) -> DataFrame:
    """Count event type transitions within sessions, using null for session start and end."""
    transitions = _count_transitions(
        _scan_session_events(events, from_type=Lag("event_type"))
    )
    # Each window partition contains only one row per event type.
    outbound_total = F.sum("moves").over(Window.partitionBy("from_type"))
    return transitions.withColumn("pct_of_from", percent("moves", outbound_total))


def paths_to_purchase(events: DataFrame, length: int = 4) -> DataFrame:
    """Count sessions by the sequence of up to `length` events preceding their first purchase."""
    steps = _scan_session_events(
        events,
        trail=LagArray("event_type", length),
        purchases_before=_prior_purchase_count(),
        started=PrecedingAggregate(F.min, "timestamp"),
    )
    elapsed_micros = zeroifnull(micros_between("started", "timestamp")).cast(
        "decimal(20,0)"
    )
    paths = checkpoint(
        steps.filter(is_event_type(PURCHASE) & (col("purchases_before") == 0))
        .groupBy(concat_ws(">", reverse("trail"), "event_type").alias("path"))
        .agg(count("*").alias("sessions"), F.sum(elapsed_micros).alias("took"))
    )
    return paths.select(
        "path",
        "sessions",
        percent("sessions", paths.agg(F.sum("sessions")).scalar()).alias(
            "pct_of_sessions"
        ),
        (ratio("took", "sessions") / MICROS_PER_SECOND).alias(
            "avg_seconds_to_purchase"
        ),
    )


def purchase_chance_by_step(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching a purchase before exiting, for each event type.

    Builds a Markov chain from each session's transitions up to its first purchase, then solves for
    the absorption probabilities.
    """
    steps = _scan_session_events(
        events, from_type=Lag("event_type"), purchases_before=_prior_purchase_count()
    )
    transitions = _count_transitions(steps.filter(col("purchases_before") == 0)).toDF(
        "state", "next_state", "moves"
    )
    transitions = checkpoint(transitions.filter(col("state") != PURCHASE))
    exit_count = when(isnull("next_state"), col("moves")).otherwise(0)
    state_totals = transitions.groupBy("state").agg(F.sum("moves"), F.sum(exit_count))
    probabilities = state_totals.join(
        compute_absorption_probabilities(transitions, PURCHASE), "state"
    )
    return probabilities.toDF("event_type", "moves", "exits", "purchase_chance")
