"""Intermediate results, materialized to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoptrail.session import is_single_machine
from shoptrail.sources.locations import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_tables: ContextVar[list[Location] | None] = ContextVar(
    "scratch tables", default=None
)


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    Only a single-machine session may leave it unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_single_machine(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="shoptrail-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize `df` once for reuse by multiple consumers or by the next iteration."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def scratch_table(df: DataFrame) -> DataFrame:
    """Like `checkpoint`, but as Parquet, for input-sized results that benefit from column pruning."""
    spark = df.sparkSession
    path = scratch_folder(spark, "rows")
    df.write.parquet(path)
    if (tracked_tables := _scoped_scratch_tables.get()) is not None:
        tracked_tables.append(Location(spark, path))
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables that this thread wrote inside the block."""
    tracked_tables = []
    token = _scoped_scratch_tables.set(tracked_tables)
    try:
        yield
    finally:
        _scoped_scratch_tables.reset(token)
        for table in tracked_tables:
            table.remove()
