"""Mix sources to target weights using quality-weighted sampling.

A source first contributes complete epochs. The rest of its budget is a weighted sample without
replacement (Efraimidis and Spirakis, 2006): each document gets an exponential key divided by its
quality, and documents are selected in key order until their cumulative size reaches the budget.

Only keys and sizes are shuffled. They yield one cutoff key per source, which each document's key
is compared with, so no text is shuffled and no source has to fit in a single task.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    map_from_arrays,
    nanvl,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.arrays import to_utf8_bytes
from shoptrail.llm.documents import key_columns, text_or_empty
from shoptrail.llm.joins import join_stored
from shoptrail.llm.words import NOT_ALPHANUMERIC, WHITESPACE
from shoptrail.operators.ordering import add_row_numbers
from shoptrail.operators.skew import task_count
from shoptrail.sources.scratch import scratch_table

SourceWeights = Callable[[DataFrame], DataFrame]

MIN_QUALITY = 0.01
UNIFORM_BITS = 52


def cycled_weights(cycle: Sequence[float]) -> SourceWeights:
    """Assign weights round-robin to the sources, sorted in code-point order with null last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        flagged = sources.withColumn("is_null", col("source").isNull())
        numbered = add_row_numbers(flagged, ["is_null", "source"], "turn", start=0)
        return numbered.withColumn("weight", lit(list(cycle))[col("turn") % len(cycle)])

    return assign_weights


def named_weights(weights: dict[str, float], default: float = 0.0) -> SourceWeights:
    """Assign weights by source name, using `default` for unlisted sources."""
    names = lit(list(weights))
    values = lit([float(value) for value in weights.values()])
    weight = try_element_at(map_from_arrays(names, values), col("source"))
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(default)))


def plan_mix(
    docs: DataFrame,
    weights: SourceWeights,
    total_share: float,
    max_epochs: int,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of `docs` appears in the mix. Requires a `source` column.

    A document's size is its word count. The total budget, `total_share` times the corpus size, is
    split across sources by weight. Each is capped at `max_epochs` times its own size, and the
    excess is redistributed by weight. A source's sampled word count is within half a document of
    its target. `quality` is the sampling weight; it defaults to the squared fraction of a text's
    non-whitespace bytes that are alphanumeric.

    Returns one row per input row: document (the row as a struct), size, source_size, target and
    repeats. Null texts have size 0, and null counts as its own source. Sources with no words or
    zero weight are not sampled. Null or tiny qualities count as 0.01. Rows with equal keys,
    including duplicates, are sampled together. The result is deterministic for the same rows and
    seed, regardless of partitioning.
    """
    keyed_docs = _add_sampling_keys(docs, quality, seed)
    key_sizes = scratch_table(
        keyed_docs.groupBy("group", "draw").agg(F.sum("size").alias("size"))
    )
    sources = key_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
    weighted_sources = weights(
        scratch_table(sources.withColumn("source", col("group.source")))
    )
    budgets = scratch_table(_budgets(weighted_sources, total_share, max_epochs))
    source_plans = scratch_table(
        budgets.join(_compute_sampling_cutoffs(key_sizes, budgets), "group", "left")
    )
    is_sampled = coalesce(col("draw") <= col("cutoff"), lit(False))
    repeats = (col("epochs") + is_sampled.cast("long")).alias("repeats")
    planned_docs = join_stored(keyed_docs, source_plans, ["group"], "inner")
    return planned_docs.select("document", "size", "source_size", "target", repeats)


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Return the original document rows, each repeated `repeats` times."""
    copies = explode(array_repeat(lit(0), col("repeats").cast("int")))
    return plan.select("document", copies).select("document.*")


def _add_sampling_keys(docs: DataFrame, quality: Column | None, seed: int) -> DataFrame:
    """Add each row's size and sampling key. `group` wraps the source as a null-safe join key."""
    metrics = arrow_udf(_compute_size_and_quality, "size long, quality double")(
        text_or_empty()
    )
    source = col("source").cast("string").alias("source")
    random_bits = shiftrightunsigned(
        xxhash64(lit(seed), *key_columns()), 64 - UNIFORM_BITS
    )
    uniform = (random_bits + 0.5) / float(1 << UNIFORM_BITS)
    weight = metrics["quality"] if quality is None else quality.cast("double")
    clamped = least(greatest(nanvl(weight, lit(0.0)), lit(MIN_QUALITY)), lit(1e100))
    return docs.select(
        struct("*").alias("document"),
        struct(source).alias("group"),
        metrics["size"].alias("size"),
        (-log(uniform) / clamped).alias("draw"),
    )


def _compute_size_and_quality(texts: pa.Array) -> pa.Array:
    # Classify each byte: " " for whitespace, "." for other non-alphanumerics, "a" for the rest.
    byte_classes = bytes(
        ord(" " if code in WHITESPACE else "." if code in NOT_ALPHANUMERIC else "a")
        for code in range(256)
    )
    sizes, qualities = [], []
    for text in to_utf8_bytes(texts):
        codes = np.frombuffer(b" " + text.translate(byte_classes), np.uint8)
        non_space = codes != ord(" ")
        sizes.append(np.count_nonzero(non_space[1:] > non_space[:-1]))
        alnum_count = np.count_nonzero(codes == ord("a"))
        qualities.append((alnum_count / max(np.count_nonzero(non_space), 1)) ** 2)
    columns = [pa.array(sizes, pa.int64()), pa.array(qualities, pa.float64())]
    return pa.StructArray.from_arrays(columns, ["size", "quality"])


def _budgets(sources: DataFrame, total_share: float, max_epochs: int) -> DataFrame:
    """Allocate word budgets by water-filling, redistributing the excess of capped sources."""
    size = col("source_size")
    weight = col("weight").cast("double")
    cap = size * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight >= cap
        unallocated = F.sum(size) * total_share - F.sum(
            when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(unallocated, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= words_per_weight:
            break
        words_per_weight = next_level
    target = least(weight * words_per_weight, cap)
    epochs = zeroifnull(floor(try_divide(target, size)))
    return sources.select(
        "group",
        "source_size",
        target.alias("target"),
        epochs.alias("epochs"),
        (target - epochs * size).alias("remainder"),
    )


def _compute_sampling_cutoffs(key_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find each source's largest key whose document is at least half within the remaining budget.

    Keys are bucketed into ranges of their logarithm, whose density is below 1/e for any qualities,
    so each range is a small part of its source. Prefix sums over the ranges locate the one where
    the budget runs out, and only that range is sorted.
    """
    ranges_per_unit = 4 * task_count(key_sizes.sparkSession)
    bucketed = key_sizes.withColumn("range", floor(log("draw") * ranges_per_unit))
    range_totals = bucketed.groupBy("group", "range").agg(
        F.sum("size").alias("range_size"), F.max("draw").alias("last_draw")
    )
    range_window = Window.partitionBy("group").orderBy("range")
    preceding_size = F.sum("range_size").over(range_window) - col("range_size")
    cutoff_ranges = (
        range_totals.join(budgets, "group")
        .select(
            "group",
            "range",
            "range_size",
            (col("remainder") - preceding_size).alias("room"),
            lag("last_draw").over(range_window).alias("earlier_draw"),
        )
        .filter("room > 0 AND room <= range_size")
    )
    key_window = Window.partitionBy("group", "range").orderBy("draw")
    within_budget = F.sum("size").over(key_window) - col("size") / 2 <= col("room")
    cutoff = when(within_budget, col("draw")).otherwise(col("earlier_draw"))
    candidates = bucketed.join(cutoff_ranges, ["group", "range"]).select(
        "group", cutoff.alias("cutoff")
    )
    return candidates.groupBy("group").agg(F.max("cutoff").alias("cutoff"))
