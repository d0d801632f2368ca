"""The reporting job: build all seven business reports from gold and publish each as a table."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, zeroifnull

from shoptrail.analytics import reports
from shoptrail.operators.frames import run_concurrently, union_all
from shoptrail.plans.gold import StarSchema
from shoptrail.sources.table import publish

logger = logging.getLogger(__name__)


class Report(NamedTuple):
    """A report's builder, the expression summed for its control total, and its gold inputs."""

    build: Callable[..., DataFrame]
    control: str
    tables: tuple[str, ...] = ("events",)


REPORTS = {
    "top_products": Report(reports.top_products, "view_count"),
    "conversion_funnel": Report(reports.conversion_funnel, "users_who_purchased"),
    "daily_active_users": Report(reports.daily_active_users, "total_events"),
    "user_segments": Report(reports.user_segments, "user_count", ("events", "users")),
    "purchase_metrics": Report(reports.purchase_metrics, "total_purchasers"),
    "user_journey": Report(reports.user_journey, "1"),
    "weekday_vs_weekend": Report(reports.weekday_vs_weekend, "total_events"),
}


class ReportsFailedError(RuntimeError):
    """Raised when one or more reports failed. All other reports were published."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)


def publish_reports(
    spark: SparkSession,
    gold_path: str,
    reports_path: str,
    report_specs: Mapping[str, Report] = REPORTS,
) -> dict[str, DataFrame]:
    """Write each report to its directory under `reports_path` and return the published reports.

    A failed report does not block the others; all errors are raised together at the end.
    """
    gold_tables = StarSchema(spark, gold_path).register_views()
    errors = {}

    def publish_report(name: str) -> DataFrame | None:
        try:
            report_df = report_specs[name].build(
                *[gold_tables[table] for table in report_specs[name].tables]
            )
            return publish(report_df, f"{reports_path}/{name}")
        except Exception as error:
            logger.exception("report %s failed", name)
            errors[name] = error
            return None

    published_reports = dict(
        zip(report_specs, run_concurrently(spark, publish_report, report_specs))
    )
    if errors:
        raise ReportsFailedError(errors)
    logger.info("reports: delivered %d to %s", len(published_reports), reports_path)
    return published_reports


def control_totals(published_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each published report's row count and control total for downstream reconciliation."""
    return union_all(
        report_df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(expr(REPORTS[name].control))).alias("control_total"),
        )
        for name, report_df in published_reports.items()
    )
