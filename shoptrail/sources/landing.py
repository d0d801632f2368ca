"""Readers for the web collectors' CSV files: a header line, then seven string fields per event.

Input is either CSV files or a Parquet table with one row per line (source_file, line_no, line_text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from shoptrail.functions.parsing import is_blank
from shoptrail.operators.ordering import PrecedingAggregate, add_window_measures
from shoptrail.operators.skew import measure_skew
from shoptrail.sources.inputs import read_with_schema
from shoptrail.sources.schemas import RAW_SCHEMA

# Quotes inside a quoted field are escaped by doubling; a backslash is a literal character.
CSV_OPTIONS = {"mode": "PERMISSIVE", "escape": '"'}

QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"'


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _file_name() -> Column:
    """Return each row's decoded source file name. Spark reports it percent-encoded."""
    encoded_name = col("_metadata.file_name")
    decoded_name = url_decode(replace(encoded_name, lit("+"), lit("%2B")))
    return (
        when(encoded_name.contains("%"), decoded_name)
        .otherwise(encoded_name)
        .alias("source_file")
    )


def event_lines(lines_df: DataFrame) -> DataFrame:
    """Filter out header lines and blank lines."""
    return lines_df.filter((col("line_no") != 1) & ~is_blank("line_text"))


def field_count(line_col: str) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quoted fields."""
    without_quoted_fields = regexp_replace(line_col, QUOTED_FIELD, "")
    return regexp_count(without_quoted_fields, lit(",")) + 1


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read each event line as seven raw string fields plus its source_file.

    Empty and missing fields are null, and extra fields are dropped.
    """
    if _is_line_table(path):
        lines_df = event_lines(read_with_schema(spark, path, "landing_lines"))
        fields = from_csv("line_text", RAW_SCHEMA.simpleString(), CSV_OPTIONS)
        return lines_df.withColumn("fields", fields).select("fields.*", "source_file")
    raw_df = spark.read.schema(RAW_SCHEMA).options(header=True, **CSV_OPTIONS).csv(path)
    return raw_df.select("*", _file_name())


def read_landing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line with its source file and line number. Large files are split across tasks."""
    if _is_line_table(path):
        return read_with_schema(spark, path, "landing_lines")
    lines_df = spark.read.text(path).select(
        col("_metadata.file_path").alias("file_path"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        _file_name(),
        col("value").alias("line_text"),
    )
    file_skew = measure_skew(lines_df, ["file_path"])
    numbered_df = add_window_measures(
        lines_df,
        file_skew,
        ["block", "position"],
        earlier=PrecedingAggregate(F.sum, lit(1)),
    )
    return numbered_df.select(
        "source_file", (col("earlier") + 1).alias("line_no"), "line_text"
    )
