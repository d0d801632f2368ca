"""Star schema integrity checks for fact IDs, foreign keys and session aggregates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from shoptrail.functions.events import SESSION_KEYS
from shoptrail.functions.rules import is_valid
from shoptrail.functions.times import MICROS_PER_SECOND
from shoptrail.operators.frames import union_all
from shoptrail.sources.scratch import checkpoint

# The fact table's foreign key columns for each dimension.
DIMENSION_KEYS = {
    "users": ("user_id",),
    "sessions": SESSION_KEYS,
    "products": ("product_id",),
    "event_types": ("event_type",),
    "time": ("timestamp",),
}

# A null in these columns means the fact references no dimension row. Other nulls are key values.
OPTIONAL_KEYS = {"users": "user_id", "sessions": "user_id", "products": "product_id"}


class StarIntegrityError(RuntimeError):
    """Raised when a star schema has invalid fact IDs or unresolved foreign keys."""


def _count_rows_per_key(facts: DataFrame, name: str, dimension: DataFrame) -> DataFrame:
    """Count the fact rows and dimension rows for each key."""
    key_columns = DIMENSION_KEYS[name]
    if name in OPTIONAL_KEYS:
        facts = facts.filter(isnotnull(OPTIONAL_KEYS[name]))
    keys = facts.select(*key_columns, lit(True).alias("is_fact")).union(
        dimension.select(*key_columns, lit(False))
    )
    return keys.groupBy(*key_columns).agg(
        lit(name).alias("dimension"),
        count_if("is_fact").alias("fact_rows"),
        count_if(~col("is_fact")).alias("dimension_rows"),
    )


def cardinality(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and the distinct, referenced, unused and missing keys of each dimension."""
    in_facts = col("fact_rows") > 0
    in_dimension = col("dimension_rows") > 0
    count_aggs = [
        zeroifnull(F.sum("dimension_rows")).alias("row_count"),
        count_if(in_dimension).alias("distinct_keys"),
        count_if(in_facts).alias("fact_keys"),
        count_if(~in_facts).alias("unused_keys"),
        count_if(~in_dimension).alias("missing_keys"),
    ]
    return union_all(
        _count_rows_per_key(facts, name, df).agg(
            lit(name).alias("dimension"), *count_aggs
        )
        for name, df in dimensions.items()
    )


def missing_keys(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each foreign key missing from its dimension, with its fact row count."""
    key_columns = dict.fromkeys(
        column for name in dimensions for column in DIMENSION_KEYS[name]
    )
    key_counts = union_all(
        _count_rows_per_key(facts, name, df) for name, df in dimensions.items()
    )
    return key_counts.filter(col("dimension_rows") == 0).select(
        "dimension", *key_columns, "fact_rows"
    )


def _build_id_bitmaps(ids: DataFrame, *aggregates: Column) -> DataFrame:
    """Group event IDs into blocks of 64, with one bit per ID in the `present` bitmap."""
    bit_mask = expr("shiftleft(1L, int(event_id & 63))")
    return ids.groupBy(shiftright("event_id", 6).alias("block")).agg(
        bit_or(bit_mask).alias("present"),
        F.min("event_id").alias("first_id"),
        F.max("event_id").alias("last_id"),
        *aggregates,
    )


def fact_integrity(facts: DataFrame) -> DataFrame:
    """Return a one-row summary of duplicate, conflicting and missing IDs and invalid rows.

    Gaps are counted without sorting. A run of consecutive IDs starts wherever the previous ID is
    absent. A block's bitmap shows this for all but its first ID, which needs a carry bit from the
    previous block.
    """
    occurrences = col("count")
    id_stats = (
        facts.groupBy(*facts.columns)
        .count()
        .groupBy("event_id")
        .agg(
            F.sum(occurrences).alias("row_count"),
            lit(1).alias("distinct_ids"),
            (F.sum(occurrences) > 1).cast("int").alias("repeated_ids"),
            (count("*") > 1).cast("int").alias("conflicting_ids"),
            F.sum(when(~is_valid(), occurrences)).alias("invalid_rows"),
            F.sum(when(isnull("timestamp"), occurrences)).alias("untimed_rows"),
        )
    )
    sum_aggs = [zeroifnull(F.sum(name)).alias(name) for name in id_stats.columns[1:]]
    blocks = checkpoint(_build_id_bitmaps(id_stats, *sum_aggs))
    high_bit_blocks = blocks.filter(col("present") < 0)
    carry_bits = high_bit_blocks.select(
        (col("block") + 1).alias("block"), lit(1).alias("carried")
    )
    run_starts = expr(
        "bit_count(present & ~(shiftleft(present, 1) | coalesce(carried, 0)))"
    )
    id_span = F.max("last_id") - F.min("first_id") + 1
    totals = blocks.join(carry_bits, "block", "left").agg(
        *sum_aggs,
        zeroifnull(id_span - F.sum("distinct_ids")).alias("missing_ids"),
        zeroifnull(F.sum(run_starts) - 1).alias("gap_count"),
    )
    return totals.select(
        "row_count",
        "distinct_ids",
        "repeated_ids",
        "conflicting_ids",
        "missing_ids",
        "gap_count",
        "invalid_rows",
        "untimed_rows",
        expr("repeated_ids + missing_ids + invalid_rows = 0").alias("passed"),
    )


def session_differences(facts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return sessions whose stored event count, start or end time does not match the facts."""
    session_facts = facts.filter(isnotnull("user_id")).select(
        *SESSION_KEYS, "timestamp", lit(1).alias("is_fact")
    )
    comparison = (
        union_all([session_facts, sessions])
        .groupBy(*SESSION_KEYS)
        .agg(
            F.max("session_event_count").alias("stored_count"),
            F.sum("is_fact").alias("fact_count"),
            F.max("session_start_time").alias("stored_start"),
            F.min("timestamp").alias("fact_start"),
            F.max("session_end_time").alias("stored_end"),
            F.max("timestamp").alias("fact_end"),
        )
    )
    is_match = expr(
        "stored_count = fact_count AND stored_start <=> fact_start AND stored_end <=> fact_end"
    )
    problem = (
        when(isnull("stored_count"), "not_stored")
        .when(isnull("fact_count"), "no_facts")
        .when(~is_match, "differs")
    )
    metric_columns = comparison.columns[len(SESSION_KEYS) :]
    return comparison.select(
        *SESSION_KEYS, problem.alias("problem"), *metric_columns
    ).dropna(subset="problem")


def _key_hash(name: str) -> str:
    """Return SQL that hashes a dimension key, with null flags because xxhash64 skips nulls."""
    hash_args = ", ".join(
        f"`{column}` IS NULL, `{column}`" for column in DIMENSION_KEYS[name]
    )
    is_absent = f"{OPTIONAL_KEYS[name]} IS NULL" if name in OPTIONAL_KEYS else "false"
    return f"if({is_absent}, NULL, xxhash64({hash_args}))"


def _key_bitmap_position(name: str) -> tuple[str, str]:
    """Return SQL expressions for a dimension key's bitmap block and bit mask.

    A timestamp block covers 64 seconds at the same sub-second offset and is keyed by its first
    timestamp. No block starts one second after the Unix epoch, so that is the sentinel for null.
    """
    if name != "time":
        return _key_hash(name), "1L"
    micros = "unix_micros(`timestamp`)"
    second_offset = (
        f"(pmod({micros}, {64 * MICROS_PER_SECOND}) div {MICROS_PER_SECOND})"
    )
    block = f"coalesce({micros} - {second_offset} * {MICROS_PER_SECOND}, {MICROS_PER_SECOND})"
    return block, f"shiftleft(1L, int(coalesce({second_offset}, 0)))"


def verify_star(
    tables: Mapping[str, DataFrame], gapless: bool = True
) -> dict[str, int]:
    """Raise StarIntegrityError unless fact IDs run from 1 to n and every foreign key resolves.

    If `gapless` is False, IDs only need to be unique. Returns each table's row count, plus
    repeated_ids, missing_ids and orphan_facts. Each table is scanned once into one compact shuffle:
    IDs and timestamps are packed into 64-bit bitmaps, and other keys are reduced to 64-bit hashes.
    """
    table_names = ["events", *(name for name in tables if name != "events")]
    bitmap_positions = {
        i: _key_bitmap_position(name) for i, name in enumerate(table_names) if i
    }
    stack_rows = [
        "0, shiftright(event_id, 6), shiftleft(1L, int(event_id & 63)), 0L, 1L"
    ]
    stack_rows += [
        f"{i}, {block}, {bit_mask}, 0L, 0L"
        for i, (block, bit_mask) in bitmap_positions.items()
    ]
    fact_keys = tables["events"].selectExpr(
        f"stack({len(table_names)}, {', '.join(stack_rows)}) AS (n, key, ids, held, rows)"
    )
    dimension_keys = [
        tables[table_names[i]]
        .selectExpr(str(i), block, "0L", bit_mask, "1L")
        .toDF(*fact_keys.columns)
        for i, (block, bit_mask) in bitmap_positions.items()
    ]
    id_at_offset = "if(n > 0 OR ids = 0, NULL, key * 64 + {})".format
    totals = (
        union_all([fact_keys, *dimension_keys])
        .groupBy("n", "key")
        .agg(
            *[bit_or(column).alias(column) for column in ("ids", "held")],
            F.sum("rows").alias("rows"),
        )
        .groupBy("n")
        .agg(
            F.sum("rows").alias("rows"),
            expr("sum(if(n = 0 OR key IS NULL, 0, bit_count(ids & ~held))) AS lacking"),
            expr("zeroifnull(sum(bit_count(ids))) AS ids"),
            expr(f"min({id_at_offset('instr(reverse(bin(ids)), 1) - 1')}) AS first"),
            expr(f"max({id_at_offset('length(bin(ids)) - 1')}) AS last"),
        )
    )
    stats = {table_names[row.n]: row for row in totals.collect()}
    row_count, _, id_count, min_id, max_id = (
        stats["events"][1:] if "events" in stats else (0, 0, 0, 1, 0)
    )
    errors = [
        f"{name} lacks {row.lacking} keys" for name, row in stats.items() if row.lacking
    ]
    if id_count != row_count or (gapless and (min_id, max_id) != (1, row_count)):
        errors.append("fact ids do not run from 1 to n")
    if errors:
        raise StarIntegrityError("; ".join(sorted(errors)))
    return {
        **{name: stats[name].rows if name in stats else 0 for name in tables},
        "repeated_ids": row_count - id_count,
        "missing_ids": max_id - min_id + 1 - id_count,
        "orphan_facts": sum(row.lacking for row in stats.values()),
    }
