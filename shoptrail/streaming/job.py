"""Base class for streaming jobs, with checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptrail.sources.scratch import scratch_scope
from shoptrail.sources.table import Table


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under `path`.

    On restart, Spark replays the unfinished batch with the same id. Tables that already committed
    it skip it and the others apply it, so no data is lost or counted twice.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: str) -> None:
        """Update the tables with one micro-batch of the prepared stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at an `interval` such as '1 minute'."""
        for table in vars(self).values():
            if isinstance(table, Table):
                table.recover()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.path}/checkpoint")
            .foreachBatch(self._take)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _take(self, batch: DataFrame, epoch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, f"stream-{epoch_id}")
