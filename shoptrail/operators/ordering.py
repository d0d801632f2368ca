"""Row numbers and window measures that never sort a whole table or a hot key in one task.

Rows are range-partitioned into consecutive slices. Each slice is processed independently and then
adjusted using a summary of the preceding slices.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    greatest,
    lag,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    rand,
    reverse,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from shoptrail.operators.frames import null_safe_join
from shoptrail.operators.skew import (
    TASK_ROWS,
    TASK_ROWS_SETTING,
    Skew,
    measure_skew,
    task_count,
)
from shoptrail.sources.scratch import scratch_table

PARTITION_COLUMN = "_slice"

# monotonically_increasing_id stores a row's position within its partition in the lower 33 bits.
POSITION_MASK = (1 << 33) - 1

# Range boundaries are estimated from a sample of the larger of these two sizes.
SAMPLE_ROWS, SAMPLE_ROWS_PER_SLICE = 10_000, 50


def _range_partition(
    rows: DataFrame, order_by: Sequence[str], num_slices: int | None = None
) -> DataFrame:
    """Range-partition rows and add their slice ID. By default Spark picks the slice count by size.

    The input partition ID breaks ties, so identical rows can be split across slices. Every job
    resamples the boundaries, so callers must pin or materialise the result before reading it twice.
    """
    tagged = rows.withColumn("_origin", spark_partition_id())
    cols = [*order_by, "_origin"]
    partitioned = (
        tagged.repartitionByRange(num_slices, *cols)
        if num_slices
        else tagged.repartitionByRange(*cols)
    )
    return partitioned.drop("_origin").withColumn(
        PARTITION_COLUMN, spark_partition_id()
    )


def _range_partition_by_count(
    rows: DataFrame, order_by: Sequence[str], row_count: int
) -> DataFrame:
    """Like `_range_partition`, but derive the slice count from `row_count` to bound the task size.

    Spark's range partitioning evaluates every row in full just to sample a few. Here the sample is
    drawn first, so expensive columns, such as parsed timestamps, are evaluated only for its rows.
    """
    spark = rows.sparkSession
    cores = spark.sparkContext.defaultParallelism
    waves = math.ceil(
        row_count / cores / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS)))
    )
    num_slices = max(
        waves * cores if waves > 1 else min(cores, row_count // SAMPLE_ROWS), 2
    )
    fraction = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_SLICE * num_slices) / max(row_count, 1)
    sort_key = struct(*order_by, spark_partition_id().alias("_origin")).alias("_key")
    sample = rows.filter(rand(0) < fraction).select(sort_key)
    bound_expr = f"get(keys, int(bigint(n) * size(keys) div {num_slices}))"
    bounds = sample.agg(sort_array(collect_list("_key")).alias("keys")).selectExpr(
        f"transform(sequence(1, {num_slices - 1}), n -> {bound_expr})"
    )
    tagged = rows.select(
        "*", sort_key, bounds.scalar().alias("_cuts"), lit(0).alias(PARTITION_COLUMN)
    )
    # Binary search for the number of boundaries at or before each row.
    for step in (1 << bit for bit in reversed(range((num_slices - 1).bit_length()))):
        reaches_bound = f"get(_cuts, {PARTITION_COLUMN} + {step - 1}) <= _key"
        tagged = tagged.withColumn(
            PARTITION_COLUMN,
            expr(f"{PARTITION_COLUMN} + if({reaches_bound}, {step}, 0)"),
        )
    return tagged.drop("_key", "_cuts").repartitionById(num_slices, PARTITION_COLUMN)


def _pin_shuffle(shuffled: DataFrame) -> DataFrame:
    """Rebuild a DataFrame from its RDD, so all jobs reuse one shuffle without writing a copy.

    The RDD keeps its range boundaries even when lost shuffle files are recomputed.
    """
    spark, jdf = shuffled.sparkSession, shuffled._jdf
    rdd = jdf.queryExecution().toRdd()
    schema = jdf.schema()
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(rdd, schema, False), spark
    )


def add_row_numbers(
    rows: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    start: int = 1,
    row_count: int | None = None,
) -> DataFrame:
    """Add a global row number as `output_col`, from `start` in ascending order, nulls first.

    Passing `row_count` bounds the number of rows each task sorts. It does not affect the result.
    """
    position = monotonically_increasing_id().bitwiseAND(POSITION_MASK)
    partitioned = (
        _range_partition_by_count(rows, order_by, row_count)
        if row_count
        else _range_partition(rows, order_by)
    )
    pinned = _pin_shuffle(partitioned)
    sizes = dict(pinned.groupBy(PARTITION_COLUMN).count().collect())
    offsets = accumulate(
        (sizes.get(n, 0) for n in range(max(sizes, default=0))), initial=start
    )
    offset = expr(f"array({', '.join(f'{number}L' for number in offsets)})")[
        col(PARTITION_COLUMN)
    ]
    return (
        pinned.sortWithinPartitions(*order_by)
        .withColumn(output_col, offset + position)
        .drop(PARTITION_COLUMN)
    )


def add_subset_row_numbers(
    rows: DataFrame, subset: DataFrame, limit: int, output_col: str
) -> DataFrame:
    """Return the first `limit` rows of `subset` with their global row numbers in `rows`.

    Rows are ordered by all columns of `subset`. Instead of sorting, a single pass counts the rows
    preceding each selected row. Duplicates get the lowest row numbers among the rows they tie with.
    """
    sort_key = struct(*subset.columns)
    selected = (
        subset.limit(limit)
        .agg(sort_array(collect_list(sort_key)))
        .scalar()
        .alias("picked")
    )
    counts = [expr(f"count_if(this_row < get(picked, {n}))") for n in range(limit)]
    duplicates_before = "size(filter(slice(picked, 1, n), other -> other = this_row))"
    return (
        rows.select(sort_key.alias("this_row"), selected)
        .agg(array(*counts).alias("rows_before"))
        .select("rows_before", selected)
        .selectExpr("*", "posexplode(picked) AS (n, this_row)")
        .select(
            "this_row.*",
            expr(f"rows_before[n] + {duplicates_before} + 1").alias(output_col),
        )
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


class WindowMeasure(ABC):
    """A value that `add_window_measures` computes for each row from the rows of its group."""

    @abstractmethod
    def within(self, rows: WindowSpec) -> Column:
        """Return the partial result computed over the row's own slice."""

    @abstractmethod
    def summary(self, partial: Column) -> Column:
        """Return the slice summary that other slices need, evaluated on the slice's last row."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return the value carried into a slice from its group's slice summaries."""

    def combined(self, partial: Column, carry: Column) -> Column:
        """Return the final value. `carry` is null if there is nothing to carry over."""
        return coalesce(partial, carry)


@dataclass(frozen=True)
class PrecedingAggregate(WindowMeasure):
    """F.sum, F.min or F.max of a value over the group's preceding rows. An empty sum is 0."""

    aggregate: Callable[[Column], Column]
    value: Column | str

    def within(self, rows):
        result = self.aggregate(self.value).over(_preceding_frame(rows))
        return zeroifnull(result) if self.aggregate is F.sum else result

    def summary(self, partial):
        return self.combined(partial, self.value)

    def carried(self, summary, slice_window):
        return self.aggregate(summary).over(_preceding_frame(slice_window))

    def combined(self, partial, carry):
        if self.aggregate is F.sum:
            return partial + zeroifnull(carry)
        return {F.min: least, F.max: greatest}[self.aggregate](partial, carry)


@dataclass(frozen=True)
class GroupAggregate(WindowMeasure):
    """F.sum, F.min or F.max of a value over the whole group."""

    aggregate: Callable[[Column], Column]
    value: Column | str

    def within(self, rows):
        return self.aggregate(self.value).over(_unbounded_frame(rows))

    def summary(self, partial):
        return partial

    def carried(self, summary, slice_window):
        return self.aggregate(summary).over(_unbounded_frame(slice_window))

    def combined(self, partial, carry):
        return coalesce(carry, partial)


@dataclass(frozen=True)
class Lag(WindowMeasure):
    """The previous row's value of a non-null column; null for the group's first row."""

    column: str

    def within(self, rows):
        return lag(self.column).over(rows)

    def summary(self, partial):
        return col(self.column)

    def carried(self, summary, slice_window):
        return lag(summary).over(slice_window)


@dataclass(frozen=True)
class LagArray(WindowMeasure):
    """Like `Lag`, but an array of the previous `length` values, nearest first, null-padded."""

    column: str
    length: int

    def within(self, rows):
        return array(
            *[lag(self.column, n).over(rows) for n in range(1, self.length + 1)]
        )

    def summary(self, partial):
        return array_compact(array_prepend(partial, col(self.column)))

    def carried(self, summary, slice_window):
        preceding = collect_list(summary).over(
            slice_window.rowsBetween(-self.length, -1)
        )
        return flatten(reverse(preceding))

    def combined(self, partial, carry):
        lag_values = concat(array_compact(partial), carry)
        return when(carry.isNull(), partial).otherwise(
            array(*[get(lag_values, n) for n in range(self.length)])
        )


def add_window_measures(
    rows: DataFrame, skew: Skew, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add one column per measure, partitioned by `skew.keys` and sorted ascending by `order_by`.

    Non-skewed keys use a regular window. Only the rows of hot keys are split into slices.
    """
    if skew.ways is None:
        return _apply_window_measures(rows, skew.keys, order_by, measures)
    if not skew.keys:
        return _apply_sliced_window_measures(rows, skew, order_by, measures)
    regular_df = _apply_window_measures(
        rows.filter(skew.ways == 1), skew.keys, order_by, measures
    )
    hot_df = _apply_sliced_window_measures(
        rows.filter(skew.ways > 1), skew, order_by, measures
    )
    return regular_df.unionByName(hot_df)


def number_duplicates(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add `copy_no`, a zero-based index among rows with equal `keys`, ascending by `order_by`."""
    return add_window_measures(
        rows,
        measure_skew(rows, keys),
        order_by,
        copy_no=PrecedingAggregate(F.sum, lit(1)),
    )


def _apply_window_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return rows.withColumns(
        {name: measure.within(window) for name, measure in measures.items()}
    )


def _apply_sliced_window_measures(
    rows: DataFrame,
    skew: Skew,
    order_by: Sequence[str],
    measures: dict[str, WindowMeasure],
) -> DataFrame:
    slice_keys = [*skew.keys, PARTITION_COLUMN]
    num_tasks = task_count(rows.sparkSession)
    stored = scratch_table(_range_partition(rows, [*skew.keys, *order_by], skew.slices))
    partials = _apply_window_measures(
        stored.repartitionById(num_tasks, PARTITION_COLUMN),
        slice_keys,
        order_by,
        measures,
    )
    is_last = (
        lead(PARTITION_COLUMN)
        .over(Window.partitionBy(*slice_keys).orderBy(*order_by))
        .isNull()
    )
    last_rows = partials.withColumn("_is_last", is_last).filter("_is_last")
    slice_window = Window.partitionBy(*skew.keys).orderBy(PARTITION_COLUMN)
    carries = last_rows.select(
        *slice_keys,
        count("*").over(_unbounded_frame(slice_window)).alias("_slices"),
        *[
            m.carried(m.summary(col(n)), slice_window).alias(f"_{n}")
            for n, m in measures.items()
        ],
    )
    # Only a slice's first and last groups can span slices, so at most two rows per slice remain.
    spanning = broadcast(carries.filter(col("_slices") > 1))
    return null_safe_join(partials, spanning, slice_keys, "left").select(
        *rows.columns,
        *[m.combined(col(n), col(f"_{n}")).alias(n) for n, m in measures.items()],
    )
