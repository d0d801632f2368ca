"""Readers for input tables, by path or from a data directory containing `<name>.parquet`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.sources.locations import Location
from shoptrail.sources.schemas import INPUT_SCHEMAS

FILES_PER_BATCH = 1000


def input_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory at `path` with the schema of the input table `name`."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_with_schema(spark, input_path(data_dir, name), name)


def read_prior_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the facts from previous runs, using the gold fact table's column names."""
    return read_input(spark, data_dir, "prior_facts").withColumnRenamed(
        "event_time", "timestamp"
    )


def read_prior_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the dimensions from previous runs, keyed by gold table name."""
    names = ("users", "sessions", "products")
    return {name: read_input(spark, data_dir, f"prior_{name}") for name in names}


def last_load_date(spark: SparkSession, data_dir: str) -> date:
    """Return the latest ingestion date in bronze_events, or today if there is none."""
    bronze = read_input(spark, data_dir, "bronze_events")
    return bronze.agg(F.max("ingestion_date")).first()[0] or date.today()


def stream_with_schema(
    spark: SparkSession, path: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files at `path` as they arrive, with the schema of the table `name`."""
    location = Location(spark, path)
    if location.exists() and not location.is_folder():
        # The file source requires a directory or glob, so convert a single file path to a glob.
        path = f"{path.removesuffix(location.name)}{{{location.name}}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # By default the source ignores files over a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(path)


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_with_schema(spark, input_path(data_dir, name), name)
