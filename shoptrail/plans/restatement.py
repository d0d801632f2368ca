"""Daily totals restated for late-arriving events, with an audit trail of every restatement."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, zeroifnull

from shoptrail.functions.events import money_sum, net_revenue, filter_valid_timestamps
from shoptrail.functions.times import event_date
from shoptrail.operators.skew import task_count
from shoptrail.sources.schemas import DATE, LONG, REVENUE, TEXT, columns
from shoptrail.sources.scratch import checkpoint
from shoptrail.sources.state import HistoryTable
from shoptrail.sources.table import DatedTable, Table, distinct_dates

MEASURES = {"events": LONG, "users": LONG, "revenue": REVENUE}
USER_DAYS_SCHEMA = columns(event_date=DATE, user_id=TEXT, events=LONG, revenue=REVENUE)
TOTALS_SCHEMA = columns(event_date=DATE, **MEASURES)
RESTATEMENTS_SCHEMA = columns(
    batch_id=TEXT,
    event_date=DATE,
    **{
        f"{name}_{suffix}": data_type
        for name, data_type in MEASURES.items()
        for suffix in ("before", "after")
    },
)


class DailyTotals:
    """Events, users and revenue per event date, stored in three tables under `path`.

    Distinct user counts are not additive, so `user_days` tracks activity per user and date.
    `totals` is partitioned by date, and `restatements` records what each batch changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.user_days = HistoryTable(spark, f"{path}/user_days", USER_DAYS_SCHEMA)
        self.totals = DatedTable(spark, f"{path}/totals", TOTALS_SCHEMA, "event_date")
        self.restatements = Table(spark, f"{path}/restatements", RESTATEMENTS_SCHEMA)

    def apply(self, events: DataFrame, batch_id: str) -> DataFrame:
        """Restate the dates affected by a batch and return their totals before and after."""
        if self.totals.needs(batch_id):
            user_days = checkpoint(
                filter_valid_timestamps(events)
                .groupBy(event_date(), "user_id")
                .agg(count("*").alias("events"), net_revenue().alias("revenue"))
            )
            affected_dates = distinct_dates(user_days, "event_date")
            self.user_days.append(user_days, batch_id)
            self.restatements.append(self._compared(affected_dates, batch_id), batch_id)
            after_cols = [col(f"{name}_after").alias(name) for name in MEASURES]
            totals_df = self._restated(batch_id).select("event_date", *after_cols)
            repartitioned_df = totals_df.repartition(
                task_count(events.sparkSession), "event_date"
            )
            self.totals.replace_dates(repartitioned_df, affected_dates, batch_id)
        return self._restated(batch_id)

    def _compared(self, dates: list[date], batch_id: str) -> DataFrame:
        after_df = (
            self.user_days.read_days(dates)
            .groupBy("event_date")
            .agg(
                F.sum("events").alias("events_after"),
                count_distinct("user_id").alias("users_after"),
                money_sum("revenue").alias("revenue_after"),
            )
        )
        before_cols = {f"{name}_before": zeroifnull(name) for name in MEASURES}
        comparison_df = after_df.join(
            self.totals.read_dates(dates), "event_date", "left"
        )
        return comparison_df.withColumns({"batch_id": lit(batch_id), **before_cols}).to(
            RESTATEMENTS_SCHEMA
        )

    def _restated(self, batch_id: str) -> DataFrame:
        return (
            self.restatements.read()
            .filter(col("batch_id") == batch_id)
            .drop("batch_id")
        )
