"""Incremental updates of the gold tables from new events, without reprocessing raw history.

Every write takes a batch id and is idempotent per table, so an interrupted batch can be retried
regardless of which tables it had already updated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import every, lit, some, when

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.operators.frames import null_safe_join, run_concurrently, union_all
from shoptrail.plans import gold
from shoptrail.sources.table import Table


@dataclass(frozen=True)
class ActivityDimension:
    """A dimension with a first timestamp, a last timestamp and an event count per key."""

    build: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...]
    first: str
    last: str
    count: str

    def merged(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge updates with the existing rows; merge_action records the outcome for each key."""
        combined_df = union_all(
            [
                existing_df.withColumn("is_new", lit(False)),
                updates_df.withColumn("is_new", lit(True)),
            ]
        )
        action = when(every("is_new"), "inserted").when(some("is_new"), "updated")
        return combined_df.groupBy(*self.key).agg(
            F.min(self.first).alias(self.first),
            F.max(self.last).alias(self.last),
            F.sum(self.count).alias(self.count),
            action.otherwise("kept").alias("merge_action"),
        )

    def merge_into(self, table: Table, events: DataFrame, batch_id: str) -> None:
        """Upsert a batch into the dimension. The data files retain the latest merge_action."""
        if table.needs(batch_id):
            merged_df = self.merged(table.read(), self.build(events))
            table.replace(merged_df.sortWithinPartitions(*self.key), batch_id)


USERS = ActivityDimension(
    gold.users, ("user_id",), "first_seen_date", "last_seen_date", "total_events"
)
SESSIONS = ActivityDimension(
    gold.sessions,
    SESSION_KEYS,
    "session_start_time",
    "session_end_time",
    "session_event_count",
)


def append_new_keys(table: Table, df: DataFrame, batch_id: str) -> None:
    """Append the rows whose key (the first column) is not yet in the lookup dimension."""
    if table.needs(batch_id):
        join_keys = df.columns[:1]
        table.append(
            null_safe_join(df, table.read().select(*join_keys), join_keys, "left_anti"),
            batch_id,
        )


def max_event_id(facts: DataFrame) -> int:
    return facts.agg(F.max("event_id")).first()[0] or 0


def append_facts(table: Table, events: DataFrame, batch_id: str) -> None:
    """Append events with ids starting after the current maximum. Gaps in the ids are not filled."""
    if table.needs(batch_id):
        table.append(gold.facts(events, max_event_id(table.read()) + 1), batch_id)


def update_star(star: gold.StarSchema, events: DataFrame, batch_id: str) -> None:
    """Apply a batch of new events to all six tables, unless the last rebuild included it."""
    if star.was_built_with(batch_id):
        return

    def update_table(name: str) -> None:
        table = star.tables[name]
        if name == "events":
            append_facts(table, events, batch_id)
        elif name == "users":
            USERS.merge_into(table, events, batch_id)
        elif name == "sessions":
            SESSIONS.merge_into(table, events, batch_id)
        else:
            append_new_keys(table, gold.DIMENSIONS[name](events), batch_id)

    run_concurrently(star.spark, update_table, star.tables)
