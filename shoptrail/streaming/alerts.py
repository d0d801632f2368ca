"""Streaming data quality alerts for incoming loads."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.times import utc_date
from shoptrail.operators.dates import without_dates
from shoptrail.operators.frames import cached
from shoptrail.quality.configured import find_threshold_breaches, null_counts
from shoptrail.sources.schemas import DATE, LONG, RAW_FIELDS, TEXT, TIMESTAMP, columns
from shoptrail.sources.state import HistoryTable
from shoptrail.sources.table import Table, distinct_dates
from shoptrail.streaming.job import StreamJob

LOAD_KEY_SCHEMA = columns(source_file=TEXT, ingestion_timestamp=TIMESTAMP)
NULL_COUNTS_SCHEMA = columns(
    LOAD_KEY_SCHEMA,
    load_date=DATE,
    row_type=TEXT,
    rows=LONG,
    **dict.fromkeys(RAW_FIELDS, LONG),
)
ALERTS_SCHEMA = columns(
    LOAD_KEY_SCHEMA, threshold_id=LONG, severity=TEXT, checked_rows=LONG, null_rows=LONG
)


class QualityAlerts(StreamJob):
    """Maintain an `alerts` table with one row per load and breached null-rate threshold.

    Each load is evaluated on its cumulative counts in `nulls`. If a load spans several batches, its
    alert is updated, or cleared when later rows bring the null rate back within the threshold.
    """

    def __init__(self, spark: SparkSession, path: str, thresholds: DataFrame):
        super().__init__(spark, path)
        self.thresholds = thresholds
        self.nulls = HistoryTable(
            spark, f"{path}/nulls", NULL_COUNTS_SCHEMA, "load_date"
        )
        self.alerts = Table(spark, f"{path}/alerts", ALERTS_SCHEMA)

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        load_date = {"load_date": utc_date("ingestion_timestamp")}
        with cached(
            null_counts(batch_df, LOAD_KEY_SCHEMA.names).withColumns(load_date)
        ) as counts_df:
            affected_dates = distinct_dates(counts_df, "load_date")
            self.nulls.append(counts_df, batch_id)
        breaches_df = find_threshold_breaches(
            self.nulls.read_days(affected_dates), self.thresholds, LOAD_KEY_SCHEMA.names
        )
        existing_df = self.alerts.read().withColumns(load_date)
        unchanged_df = without_dates(existing_df, "load_date", affected_dates)
        self.alerts.replace(
            breaches_df.to(ALERTS_SCHEMA).union(unchanged_df.to(ALERTS_SCHEMA)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
