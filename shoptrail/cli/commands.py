"""CLI command handlers. Their docstrings are used as help text at runtime."""

from argparse import Namespace
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptrail.analytics import (
    customers,
    funnels,
    identity,
    journeys,
    products,
    sketches,
    traffic,
    visits,
)
from shoptrail.analytics.migration import RfmBaseline
from shoptrail.catalog import discover_queries
from shoptrail.models.clustering import cluster_users
from shoptrail.models.forecasts import predict_churn, predict_spend
from shoptrail.models.recommendations import recommend
from shoptrail.plans import bronze, gold, incremental, silver
from shoptrail.plans.audit import audit_layers
from shoptrail.plans.costs import cost_report
from shoptrail.plans.gate import QualityGate
from shoptrail.plans.lake import Lake
from shoptrail.plans.reporting import publish_reports
from shoptrail.plans.restatement import DailyTotals
from shoptrail.plans.retraction import retract_loads
from shoptrail.plans.warehouse import export_release
from shoptrail.quality.lineage import fact_origins
from shoptrail.quality.loads import malformed_lines
from shoptrail.quality.validation import rejected_rows
from shoptrail.sources.inputs import read_with_schema, stream_with_schema
from shoptrail.sources.landing import read_landing_lines
from shoptrail.sources.table import publish
from shoptrail.streaming.alerts import QualityAlerts
from shoptrail.streaming.conversion import CartConversion, LiveFunnel
from shoptrail.streaming.dashboards import (
    DailyActiveUsers,
    EventCounts,
    TrendingProducts,
)
from shoptrail.streaming.layers import MessageIngest, SessionUpserts, SilverFeed

STREAMS = {
    "messages": MessageIngest,
    "silver": SilverFeed,
    "sessions": SessionUpserts,
    "event-counts": EventCounts,
    "daily-active": DailyActiveUsers,
    "trending": TrendingProducts,
    "funnel": LiveFunnel,
    "carts": CartConversion,
    "alerts": QualityAlerts,
}

ANALYSES = {
    "rfm": customers.rfm_segments,
    "at-risk": customers.at_risk_users,
    "purchasers": customers.purchaser_profiles,
    "cohorts": customers.cohort_lifetime_value,
    "growth": traffic.dau_growth,
    "rolling-users": traffic.rolling_active_users,
    "dashboard": traffic.dashboard_totals,
    "ordered-funnel": funnels.ordered_funnel,
    "weekday-funnel": funnels.conversion_by_weekday,
    "abandonment": funnels.cart_abandonment,
    "sessions": visits.daily_session_metrics,
    "visits": visits.visits_by_inactivity,
    "journeys": journeys.purchaser_journeys,
    "next-actions": journeys.journey_paths,
    "purchase-paths": journeys.paths_to_purchase,
    "purchase-chances": journeys.purchase_chance_by_step,
    "product-revenue": products.product_revenue,
    "cross-sell": products.cross_sell,
    "viewed-before": products.viewed_before_purchase,
    "discovery-rank": products.discovery_rank,
    "popular-products": sketches.popular_products,
    "daily-summaries": sketches.daily_summaries,
    "rfm-cut-points": sketches.rfm_cut_points,
    "linked-users": identity.linked_users,
    "clusters": cluster_users,
}

PREDICTIONS = {
    "churn": predict_churn,
    "spend": predict_spend,
    "recommendations": recommend,
}


def _show(df: DataFrame, output_path: str | None = None) -> None:
    """Print the first rows, after writing the full result to `output_path` if given."""
    (publish(df, output_path) if output_path else df).show(truncate=False)


def _show_tables(tables: Mapping[str, DataFrame]) -> None:
    for name, df in tables.items():
        print(name)
        _show(df)


def _read_events_for_date(spark: SparkSession, args: Namespace) -> DataFrame:
    silver_layer = bronze.event_layer(spark, args.silver)
    if args.date not in silver_layer.dates():
        raise ValueError(f"{args.silver} has no ingestion date {args.date}")
    return silver.parse_events(silver_layer.read_dates([args.date]))


def _read_fact_events(spark: SparkSession, args: Namespace) -> DataFrame:
    return gold.StarSchema(spark, args.gold).tables["events"].read()


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Take new CSV files through every layer. Repeat a run id to resume that run."""
    run_log = Lake(spark, args.lake).run(
        args.landing, args.run_id, args.run_time, args.lookback_days
    )
    _show(run_log.tables().orderBy("started_at", "table_name"))


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Append CSV files to bronze."""
    bronze.ingest_files(
        spark, args.landing, args.bronze, args.run_time, args.lookback_days
    )


def ingest_messages(spark: SparkSession, args: Namespace) -> None:
    """Append a batch of the app's JSON messages to bronze."""
    messages_df = read_with_schema(spark, args.messages, "tracker_messages")
    bronze.ingest_messages(messages_df, args.bronze, args.batch_id)


def import_bronze(spark: SparkSession, args: Namespace) -> None:
    """Copy Parquet rows that were ingested elsewhere into bronze."""
    bronze.import_rows(spark.read.parquet(args.source), args.bronze, args.batch_id)


def dedup_bronze(spark: SparkSession, args: Namespace) -> None:
    """Keep one load per file and ingestion date."""
    bronze.keep_latest_loads(spark, args.bronze)


def archive_bronze(spark: SparkSession, args: Namespace) -> None:
    """Move old ingestion dates to an archive folder."""
    bronze.archive_old_dates(spark, args.bronze, args.archive, args.live_days)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of each date in a bronze or silver folder."""
    compacted_dates = bronze.event_layer(spark, args.layer).compact()
    print(f"compacted {len(compacted_dates)} dates")


def quarantine_lines(spark: SparkSession, args: Namespace) -> None:
    """Store the CSV lines that do not have seven fields."""
    _show(malformed_lines(read_landing_lines(spark, args.landing)), args.quarantine)


def quarantine_rows(spark: SparkSession, args: Namespace) -> None:
    """Store the bronze rows that fail validation, with their reasons."""
    _show(rejected_rows(bronze.event_layer(spark, args.bronze).read()), args.quarantine)


def rebuild_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver from one or more bronze folders."""
    silver.rebuild_silver(spark, args.bronze, args.silver)


def gate_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild silver by configured rules and thresholds, and quarantine the rest."""
    quality_gate = QualityGate(spark, args.silver, args.quarantine)
    rules_df = read_with_schema(spark, args.rules, "validation_rules")
    quality_gate.run(
        args.bronze,
        rules_df,
        read_with_schema(spark, args.thresholds, "quality_thresholds"),
    )
    _show(quality_gate.read().groupBy("status").count())


def update_silver(spark: SparkSession, args: Namespace) -> None:
    """Append the finished bronze dates that silver lacks."""
    silver.update_silver(spark, args.bronze, args.silver, args.before)


def extract_silver(spark: SparkSession, args: Namespace) -> None:
    """Copy a range of ingestion dates out of silver."""
    _show(silver.extract_dates(spark, args.silver, args.first, args.last), args.output)


def rebuild_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild and verify the star schema from silver."""
    gold.rebuild_gold(spark, args.silver, args.gold)
    _show(gold.StarSchema(spark, args.gold).sizes())


def update_gold(spark: SparkSession, args: Namespace) -> None:
    """Merge one ingestion date of silver into gold, unless gold already covers it."""
    star_schema = gold.StarSchema(spark, args.gold)
    incremental.update_star(
        star_schema, _read_events_for_date(spark, args), args.date.isoformat()
    )
    _show(star_schema.sizes())


def retract(spark: SparkSession, args: Namespace) -> None:
    """Withdraw from silver and gold the loads that a Parquet table lists."""
    _show(retract_loads(spark.read.parquet(args.loads), args.silver, args.gold))


def trace(spark: SparkSession, args: Namespace) -> None:
    """Find the load and the raw text behind each stored fact."""
    silver_df = bronze.event_layer(spark, args.silver).read()
    _show(fact_origins(_read_fact_events(spark, args), silver_df), args.output)


def restate_totals(spark: SparkSession, args: Namespace) -> None:
    """Add one ingestion date of silver to the daily totals, and show the days that change."""
    daily_totals = DailyTotals(spark, args.totals)
    _show(daily_totals.apply(_read_events_for_date(spark, args), args.date.isoformat()))


def reports(spark: SparkSession, args: Namespace) -> None:
    """Deliver and print the seven business reports."""
    _show_tables(publish_reports(spark, args.gold, args.reports))


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL over events, users, sessions, products, event_types and time_dim."""
    gold.StarSchema(spark, args.gold).register_views()
    _show(spark.sql(args.statement), args.output)


def analyse(spark: SparkSession, args: Namespace) -> None:
    """Run one of the deeper analyses on the stored facts."""
    _show(ANALYSES[args.name](_read_fact_events(spark, args)), args.output)


def store_rfm_baseline(spark: SparkSession, args: Namespace) -> None:
    """Store today's exact RFM cut points and segments, for later runs to compare with."""
    RfmBaseline(spark, args.baseline).store(_read_fact_events(spark, args))


def rfm_migration(spark: SparkSession, args: Namespace) -> None:
    """Show each buyer's RFM segment in a stored baseline and now."""
    _show(
        RfmBaseline(spark, args.baseline).migration(_read_fact_events(spark, args)),
        args.output,
    )


def score_rfm(spark: SparkSession, args: Namespace) -> None:
    """Score buyers against the output of an earlier 'analyse rfm-cut-points'."""
    cut_points_df = spark.read.parquet(args.cut_points)
    _show(
        sketches.rfm_from_cut_points(_read_fact_events(spark, args), cut_points_df),
        args.output,
    )


def estimate_users(spark: SparkSession, args: Namespace) -> None:
    """Estimate users per period from the output of 'analyse daily-summaries' alone."""
    _show(
        sketches.active_users_by_period(spark.read.parquet(args.summaries)), args.output
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the stored facts before a cutoff date, and score every user."""
    _show(
        PREDICTIONS[args.name](_read_fact_events(spark, args), args.cutoff), args.output
    )


def audit(spark: SparkSession, args: Namespace) -> None:
    """Store and print the quality metrics of bronze and gold."""

    def read_optional_table(path: str | None, table_name: str) -> DataFrame | None:
        return read_with_schema(spark, path, table_name) if path else None

    audit_results = audit_layers(
        bronze.event_layer(spark, args.bronze).read(),
        gold.StarSchema(spark, args.gold),
        args.audits,
        rules=read_optional_table(args.rules, "validation_rules"),
        thresholds=read_optional_table(args.thresholds, "quality_thresholds"),
        receipts=read_optional_table(args.receipts, "upload_receipts"),
    )
    _show_tables(audit_results)


def export(spark: SparkSession, args: Namespace) -> None:
    """Publish gold as a release for a warehouse to load."""
    _show(
        export_release(
            gold.StarSchema(spark, args.gold), args.release, args.copy_statement
        )
    )


def costs(spark: SparkSession, args: Namespace) -> None:
    """Report a lake's bytes, files and build time per layer and ingestion date."""
    _show(cost_report(Lake(spark, args.lake), args.run_id), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream job until it has caught up, or on and on at an interval."""
    job_class, job_args = STREAMS[args.name], []
    if job_class is QualityAlerts:
        if not args.thresholds:
            raise ValueError("the alerts stream needs --thresholds")
        job_args.append(read_with_schema(spark, args.thresholds, "quality_thresholds"))
    table_name = "tracker_messages" if job_class is MessageIngest else "bronze_events"
    source_df = stream_with_schema(spark, args.source, table_name, args.files_per_batch)
    job_class(spark, args.folder, *job_args).start(
        source_df, args.interval
    ).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run any query by name over a data folder."""
    _show(discover_queries()[args.name](spark, args.data_dir), args.output)
