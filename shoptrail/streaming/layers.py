"""Streaming jobs that populate the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.operators.frames import cached
from shoptrail.plans.bronze import event_layer
from shoptrail.plans.gold import sessions
from shoptrail.plans.silver import parse_events, filter_valid_rows
from shoptrail.sources.messages import decode_messages
from shoptrail.sources.schemas import (
    DATE,
    GOLD_SCHEMAS,
    LONG,
    RAW_SCHEMA,
    TEXT,
    TIMESTAMP,
    columns,
)
from shoptrail.sources.state import (
    KeyedTable,
    first_seen_hour,
    arrival_partition,
    with_batch_hour,
)
from shoptrail.sources.table import DatedTable, distinct_dates
from shoptrail.streaming.job import StreamJob

_MESSAGE_ID_SCHEMA = columns(message_id=LONG)
_ARRIVAL_SCHEMA = columns(ingestion_timestamp=TIMESTAMP, ingestion_date=DATE)
MESSAGE_BRONZE_SCHEMA = columns(_MESSAGE_ID_SCHEMA, RAW_SCHEMA, _ARRIVAL_SCHEMA)
MALFORMED_MESSAGES_SCHEMA = columns(
    _MESSAGE_ID_SCHEMA, columns(payload=TEXT), _ARRIVAL_SCHEMA
)


class MessageIngest(StreamJob):
    """Append deduplicated app messages to `bronze` and route malformed ones to `quarantine`.

    A redelivered message keeps its original ingestion timestamp. However late it arrives,
    deduplication therefore reads only one date partition and needs no unbounded in-memory id set.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.bronze = DatedTable(spark, f"{path}/bronze", MESSAGE_BRONZE_SCHEMA)
        self.quarantine = DatedTable(
            spark, f"{path}/quarantine", MALFORMED_MESSAGES_SCHEMA
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        is_complete = col("complete")
        with cached(decode_messages(batch)) as messages:
            dates = distinct_dates(messages, "ingestion_date")
            for table, condition in (
                (self.bronze, is_complete),
                (self.quarantine, ~is_complete),
            ):
                rows = messages.filter(condition).select(*table.schema.names)
                new_rows = rows.join(table.read_dates(dates), "message_id", "left_anti")
                table.append(table.clustered(new_rows), batch_id)

    def result(self) -> DataFrame:
        return self.bronze.read()


class SilverFeed(StreamJob):
    """Append incoming bronze rows that pass validation to `silver`."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.silver = event_layer(spark, f"{path}/silver")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_rows(stream)

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        self.silver.append(self.silver.clustered(batch), batch_id)

    def result(self) -> DataFrame:
        return self.silver.read()


class SessionUpserts(StreamJob):
    """Upsert into the `sessions` dimension, rewriting only the partitions each batch affects.

    Sessions never expire: Spark's state store holds each session's totals, so arbitrarily late
    events are still merged into their session.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.sessions = KeyedTable(
            spark,
            f"{path}/sessions",
            GOLD_SCHEMAS["sessions"],
            SESSION_KEYS,
            arrival_partition(SESSION_KEYS),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sessions(
            with_batch_hour(parse_events(filter_valid_rows(stream))), first_seen_hour()
        )

    def apply(self, batch: DataFrame, batch_id: str) -> None:
        # Upsert replayed batches too: the rows are totals, and consuming them commits the state.
        self.sessions.upsert(batch)

    def result(self) -> DataFrame:
        return self.sessions.read()
