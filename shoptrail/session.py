"""Spark session configuration for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every micro-batch runs the same plans, and they exceed the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

WRITE_DEFAULTS = {
    # Unlike the default INT96, this type has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task writes to this many date partitions at once before falling back to sort and spill.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}

DEFAULTS = {
    # Results do not depend on the session time zone, but timestamp parsing is fastest in UTC.
    "spark.sql.session.timeZone": "UTC",
    **WRITE_DEFAULTS,
}

# Spark's defaults are tuned for clusters. In local mode they leave cores idle on small inputs and
# launch a partition discovery job for directories that are faster to list directly.
SINGLE_MACHINE_DEFAULTS = {
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
}

# Spark packs the largest files into the first task, making it a straggler with one task per core.
SCANS_PER_CORE = 4


def is_single_machine(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def bulk_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned for full-layer jobs. Existing settings take precedence.

    The original session is not modified, since other jobs may be using it to plan writes.
    """
    min_partitions = SCANS_PER_CORE * spark.sparkContext.defaultParallelism
    settings = {
        **WRITE_DEFAULTS,
        "spark.sql.files.minPartitionNum": str(min_partitions),
        **spark.conf.getAll,
    }
    new_session = spark.newSession()
    for name, value in settings.items() - new_session.conf.getAll.items():
        new_session.conf.set(name, value)
    return new_session


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` and spark-submit options override the defaults."""
    options = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    defaults = dict(DEFAULTS)
    if is_single_machine(spark):
        defaults.update(SINGLE_MACHINE_DEFAULTS)
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for name in defaults.keys() - spark.conf.getAll.keys():
        spark.conf.set(name, defaults[name])
    return spark
