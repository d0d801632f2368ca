"""Identity resolution: link user ids that share browser sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from shoptrail.functions.parsing import is_blank
from shoptrail.operators.components import connected_components
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.sources.scratch import checkpoint

# Placeholders the tracker sends when an id is missing. They are excluded from linking.
ANONYMOUS_USER = "visitor"
UNDEFINED_SESSION = "undefined"


def linked_users(events: DataFrame) -> DataFrame:
    """Return each user's group id (the smallest user id in the group) and group size.

    Users who share a session id are linked transitively. An edge from each user to the session's
    smallest user id yields the same connected components as an edge between every pair.
    """
    has_valid_session = ~is_blank("session_id") & (
        col("session_id") != UNDEFINED_SESSION
    )
    identified_events = events.filter(
        ~is_blank("user_id") & (col("user_id") != ANONYMOUS_USER)
    )
    session_id = when(has_valid_session, col("session_id")).alias("session_id")
    user_sessions = checkpoint(
        identified_events.select("user_id", session_id).distinct()
    )
    valid_sessions = user_sessions.dropna()
    shared_sessions = (
        valid_sessions.groupBy("session_id")
        .agg(F.min("user_id").alias("smallest"), count("*").alias("users"))
        .filter(col("users") > 1)
    )
    edges = salted_join(
        valid_sessions, shared_sessions, measure_skew(valid_sessions, ["session_id"])
    )
    components = connected_components(edges.select("user_id", "smallest"))
    members = checkpoint(
        user_sessions.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("component", "user_id").alias("group_id"))
    )
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    members_with_size = salted_join(
        members, group_sizes, measure_skew(members, ["group_id"])
    )
    return members_with_size.select("user_id", "group_id", "group_size")
