"""The data lake layout and the pipeline that processes new files through every layer."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from shoptrail.plans.bronze import event_layer, import_rows, ingest_files
from shoptrail.plans.gold import rebuild_gold
from shoptrail.plans.reporting import control_totals, publish_reports
from shoptrail.plans.run_log import RunLog, StageResult, quality_history
from shoptrail.plans.silver import rebuild_silver
from shoptrail.quality.validation import rule_counts
from shoptrail.session import bulk_session
from shoptrail.sources.schemas import GOLD_SCHEMAS, RAW_FIELDS


class Lake:
    """The standard directory layout. Each stage returns its row counts and quality metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)
        self.bronze = f"{path}/bronze"
        self.silver = f"{path}/silver"
        self.gold = f"{path}/gold"
        self.reports = f"{path}/reports"

    def run_log(self, run_id: str) -> RunLog:
        return RunLog(self.spark, f"{self.path}/runs/{run_id}")

    def quality_history(self) -> DataFrame:
        return quality_history(self.spark, f"{self.path}/runs")

    def run(
        self,
        landing_path: str,
        run_id: str,
        run_time: datetime | None = None,
        lookback_days: int = 0,
    ) -> RunLog:
        """Ingest new CSV files, rebuild silver and gold, and publish the reports.

        Calling this again with the same `run_id` resumes the run: completed stages are skipped,
        and each stage is safe to retry after a failure at any point.
        """
        log = self.run_log(run_id)
        run_time = log.run_time(run_time)
        log.run(
            "bronze", lambda: self.bronze_stage(landing_path, run_time, lookback_days)
        )
        log.run("silver", self.silver_stage)
        log.run("gold", self.gold_stage)
        log.run("reports", self.reports_stage)
        return log

    def bronze_stage(
        self, landing_path: str, run_time: datetime, lookback_days: int
    ) -> StageResult:
        ingest_files(self.spark, landing_path, self.bronze, run_time, lookback_days)
        return self.measure_bronze()

    def import_stage(self, df: DataFrame, batch_id: str) -> StageResult:
        """Run the bronze stage for rows that were ingested externally."""
        import_rows(df, self.bronze, batch_id)
        return self.measure_bronze()

    def measure_bronze(self) -> StageResult:
        null_counts = [
            count_if(isnull(field)).alias(f"null_{field}") for field in RAW_FIELDS
        ]
        metrics = self._bronze_totals(count("*").alias("row_count"), *null_counts)
        return StageResult({"bronze": metrics["row_count"]}, metrics)

    def _bronze_totals(self, *aggregates: Column) -> dict[str, int]:
        bronze_df = event_layer(bulk_session(self.spark), self.bronze).read()
        return bronze_df.agg(*aggregates).first().asDict()

    def silver_stage(self) -> StageResult:
        counts = rebuild_silver(self.spark, [self.bronze], self.silver)
        # Scanning only the columns the rules need is cheaper than observing metrics on the write.
        return StageResult(
            {"silver": counts.written}, self._bronze_totals(*rule_counts())
        )

    def gold_stage(self) -> StageResult:
        metrics = rebuild_gold(self.spark, self.silver, self.gold)
        return StageResult({name: metrics[name] for name in GOLD_SCHEMAS}, metrics)

    def reports_stage(self) -> StageResult:
        totals = control_totals(publish_reports(self.spark, self.gold, self.reports))
        return StageResult(dict(totals.select("report", "row_count").collect()))
