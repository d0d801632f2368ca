"""Hot key detection and skew-aware joins.

Spark's adaptive skew handling does not apply when one side of a join was just aggregated on the
join key, which is the usual case here, so hot keys are salted explicitly.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    try_element_at,
    xxhash64,
)

from shoptrail.sources.scratch import checkpoint

# Session settings and their defaults: the row count a key must exceed to be considered hot, and
# the maximum size in bytes of a table that `lookup_join` will broadcast.
HOT_ROWS_SETTING = "spark.shoptrail.hotKeyMinRows"
HOT_ROWS = 25_000
BROADCAST_SETTING = "spark.shoptrail.broadcastMaxBytes"
BROADCAST_BYTES = 64 << 20

# Target average number of rows per task in `apply_per_key`, regardless of the total row count.
TASK_ROWS_SETTING = "spark.shoptrail.rowsPerTask"
TASK_ROWS = 500_000

BUCKETS_PER_TASK = 16


@dataclass(frozen=True)
class Skew:
    """The distribution of rows over the values of a set of key columns.

    `ways` is the number of tasks that a row's key needs, or None if there are no hot keys.
    `slices` is the number of tasks for all hot keys combined, and `row_count` is the total number
    of rows, if known. These only control partitioning and never affect results.
    """

    keys: tuple[str, ...]
    ways: Column | None = None
    slices: int | None = None
    row_count: int = 0


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(partitions, spark.sparkContext.defaultParallelism, 2)


def measure_skew(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> Skew:
    """Detect hot keys, which hold more than one task's share of `rows`, in a single pass.

    Rows are counted per hash bucket of the key, so the shuffle and result sizes depend on the
    number of tasks and not on the data. The pass is skipped if `row_count` is known to be small.
    """
    spark = rows.sparkSession
    min_hot_rows = int(spark.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
    if row_count is not None and row_count <= min_hot_rows:
        return Skew(tuple(keys), row_count=row_count)
    num_tasks = task_count(spark)
    bucket = pmod(xxhash64(*keys), lit(num_tasks * BUCKETS_PER_TASK))
    sizes = dict(rows.groupBy(bucket).count().collect())
    row_count = sum(sizes.values())
    threshold = max(row_count / num_tasks, min_hot_rows)
    hot_buckets = {
        bucket_id: math.ceil(2 * size / threshold)
        for bucket_id, size in sizes.items()
        if size > threshold
    }
    if not hot_buckets:
        return Skew(tuple(keys), row_count=row_count)
    entries = ", ".join(
        f"{bucket_id}L, {splits}" for bucket_id, splits in hot_buckets.items()
    )
    splits = coalesce(try_element_at(expr(f"map({entries})"), bucket), lit(1))
    return Skew(
        tuple(keys), splits, min(sum(hot_buckets.values()), num_tasks), row_count
    )


def single_group_skew(spark: SparkSession) -> Skew:
    """Return a `Skew` that treats all rows as a single group split across all tasks."""
    return Skew((), lit(task_count(spark)))


def apply_per_key(
    rows: DataFrame,
    skew: Skew,
    job: Callable[[DataFrame], DataFrame],
    hot_key_job: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply a job that processes each value of `skew.keys` independently, with bounded task sizes.

    Non-skewed keys are shuffled once, with the partition count derived from the row count, so any
    grouping or window in `job` that includes the keys needs no further shuffle. Hot keys are not
    repartitioned: their rows go to `hot_key_job` (default: `job`), which must distribute or reduce
    them itself.
    """
    spark = rows.sparkSession
    min_tasks = math.ceil(
        skew.row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    num_tasks = max(min_tasks, spark.sparkContext.defaultParallelism, 2)
    if skew.ways is None:
        return job(rows.repartition(num_tasks, *skew.keys))
    regular_df = job(rows.filter(skew.ways == 1).repartition(num_tasks, *skew.keys))
    return regular_df.unionByName((hot_key_job or job)(rows.filter(skew.ways > 1)))


def salted_join(
    rows: DataFrame, table: DataFrame, skew: Skew, how: str = "inner"
) -> DataFrame:
    """Join `rows` to a table of any size that has few rows per key; not for right or full joins.

    The rows of a hot key are salted across several tasks, and that key's `table` rows are
    replicated to each. The salt includes the input partition ID so that identical rows are also
    distributed, and it is deterministic across task retries.
    """
    if skew.ways is None:
        return rows.join(table, list(skew.keys), how)
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), skew.ways)
    all_salts = explode(sequence(lit(0), skew.ways - 1))
    replicated = _align_key_types(rows, table, skew.keys).withColumn("_salt", all_salts)
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*skew.keys, "_salt"], how)
        .drop("_salt")
    )


def _align_key_types(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Cast the table's join keys to their types in `rows`, since a value's hash depends on its type.

    Rows whose key cannot be cast losslessly can never match, and are dropped.
    """
    target_types = dict(rows.dtypes)
    source_types = dict(table.dtypes)
    for key in keys:
        if source_types[key] != target_types[key]:
            cast_key = col(key).try_cast(target_types[key])
            table = table.filter(cast_key == col(key)).withColumn(key, cast_key)
    return table


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table's size, measured as JSON bytes, is within the broadcast limit."""
    max_bytes = int(
        table.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES))
    )
    return (
        table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    ) <= max_bytes


def lookup_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join `rows` to a typically small table, by broadcast if it fits or else by a salted join."""
    table = checkpoint(table)
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    return salted_join(rows, table, measure_skew(rows, keys), how)
