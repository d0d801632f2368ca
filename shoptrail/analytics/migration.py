"""RFM segment migration, measured against the cut points of a baseline run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType

from shoptrail.analytics.customers import (
    compute_rfm_metrics,
    compute_exact_quintiles,
    add_rfm_scores,
)
from shoptrail.operators.frames import create_literal_df
from shoptrail.sources.schemas import REVENUE, TEXT, columns
from shoptrail.sources.table import Table

CUT_POINTS_SCHEMA = columns(score=TEXT, cuts=ArrayType(REVENUE))
SEGMENTS_SCHEMA = columns(user_id=TEXT, rfm_segment=TEXT)


class RfmBaseline:
    """Snapshot of a run's exact `cut_points` and buyer `segments`, stored under `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self.cut_points = Table(spark, f"{path}/cut_points", CUT_POINTS_SCHEMA)
        self.segments = Table(spark, f"{path}/segments", SEGMENTS_SCHEMA)

    def store(self, events: DataFrame) -> None:
        rfm_metrics = compute_rfm_metrics(events)
        cut_points = compute_exact_quintiles(rfm_metrics)
        rows = [
            {"score": score, "cuts": list(map(str, values))}
            for score, values in cut_points.items()
        ]
        schema_ddl = f"score string, cuts array<{REVENUE.simpleString()}>"
        self.cut_points.replace(
            create_literal_df(events.sparkSession, rows, schema_ddl)
        )
        self.segments.replace(
            add_rfm_scores(rfm_metrics, cut_points).select(*SEGMENTS_SCHEMA.names)
        )

    def migration(self, events: DataFrame) -> DataFrame:
        """Return each current buyer's metrics, baseline segment (null if new) and current segment.

        Uses the stored cut points unchanged. If the baseline had no buyers, both segments are null.
        """
        scored = add_rfm_scores(
            compute_rfm_metrics(events), dict(self.cut_points.read().collect())
        )
        baseline_segments = self.segments.read().withColumnRenamed(
            "rfm_segment", "segment_before"
        )
        return scored.join(baseline_segments, "user_id", "left").select(
            "user_id",
            "recency_days",
            "frequency",
            "monetary",
            "segment_before",
            col("rfm_segment").alias("segment_now"),
        )
