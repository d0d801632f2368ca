"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints differ in at most k bits, one of k // 2 + 1 segments differs in at most one bit.
Each distinct segment value is indexed under its one-wildcard variants, and an equi-join finds the
values one bit apart. The fingerprints of two such values, or of one shared value, form a cell of
candidate pairs, which are then verified. See Zhang et al., "HmSearch" (2013).

An oversized cell is never expanded into pairs. It is searched recursively on its remaining bits.

Spark estimates the size of exploded rows from their source file, and would broadcast them through
the driver. Every join on segments or variants therefore has an explicit join hint.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import to_utf8_bytes, slice_text_batches
from shoptrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    select_one_row_per_key,
    drop_documents_by_key,
)
from shoptrail.llm.groups import propagate_min_labels
from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import measure_skew, salted_join, task_count
from shoptrail.sources.scratch import scratch_table

SEED = 42
FINGERPRINT_BITS = 64
SHINGLES_PER_CHUNK = 1 << 15
MAX_PAIRS_PER_CELL = 1 << 14
BROADCAST_CELLS = 1 << 16


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    cell_pairs: int = MAX_PAIRS_PER_CELL,
) -> DataFrame:
    """Cluster documents into connected components of fingerprints at most `max_bits` bits apart.

    Returns one row per input row: doc_id, fingerprint (64 bits as a long) and component_id, the
    smallest id in its cluster. Null and blank texts have fingerprint zero and are clustered
    normally. Duplicate rows share a cluster. Rows with null ids are clustered but ignored when
    choosing component_id, which is null only if every id in the cluster is null.
    """
    members = _assign_clusters(docs, shingle_words, max_bits, cell_pairs)
    return members.select(
        "doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2
) -> DataFrame:
    """Keep exactly one row of each group of `simhash_groups`: one with the smallest id."""
    members = scratch_table(
        _assign_clusters(docs, shingle_words, max_bits, MAX_PAIRS_PER_CELL)
    )
    is_first = struct(*DOC_KEY) == struct(*[f"first.{name}" for name in DOC_KEY])
    keys = members.groupBy(*DOC_KEY, is_first.alias("is_first")).count()
    is_duplicate = col("count") > 1
    unique_docs = drop_documents_by_key(
        docs, keys.filter(~col("is_first") | is_duplicate)
    )
    return unique_docs.union(
        select_one_row_per_key(docs, keys.filter(col("is_first") & is_duplicate))
    )


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute a text's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Repeated shingles count each time. Only A-Z are lowercased. A text with fewer than
    `shingle_words` words is a single shingle.
    """
    words = text.lower().split()
    length = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(length)))
    )
    digests = map(xxhash.xxh64_digest, shingles, repeat(SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    while chunk := b"".join(islice(digests, SHINGLES_PER_CHUNK)):
        bits = np.unpackbits(np.frombuffer(chunk, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - length + 1), signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_bits: int, cell_pairs: int = MAX_PAIRS_PER_CELL
) -> DataFrame:
    """Return all `fingerprint` pairs (a, b), with a < b, within Hamming distance `max_bits`."""
    if not 0 <= max_bits < FINGERPRINT_BITS:
        raise ValueError(f"max_bits must be from 0 to {FINGERPRINT_BITS - 1}")
    num_segments = max_bits // 2 + 1
    remaining_bits = FINGERPRINT_BITS
    pair_dfs = []
    pending = fingerprints.selectExpr(
        "0L AS scope", "fingerprint", "fingerprint AS bits"
    )
    while True:
        length = remaining_bits // num_segments
        remaining_bits -= length
        segments = _explode_segments(pending, num_segments, length)
        cells = scratch_table(_build_candidate_cells(segments, length))
        # With fewer bits left than segments, a cell can hold only a few distinct fingerprints.
        is_oversized = (col("pairs") > cell_pairs) & lit(remaining_bits >= num_segments)
        num_cells, num_oversized = cells.agg(
            F.count("*"), count_if(is_oversized)
        ).first()
        small_cells = _with_join_hint(
            cells.filter(~is_oversized), num_cells - num_oversized
        )
        pair_dfs.append(_verify_candidate_pairs(small_cells, segments, max_bits))
        if not num_oversized:
            return union_all(pair_dfs).distinct()
        pending = scratch_table(
            _scope_fingerprints_by_cell(
                cells.filter(is_oversized), num_oversized, segments
            )
        )


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_bits: int, cell_pairs: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and cluster representative (`first`: key and id)."""

    def add_fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            hashes = [
                compute_simhash(text, shingle_words)
                for text in to_utf8_bytes(batch["text"])
            ]
            yield batch.drop_columns("text").append_column(
                "node", pa.array(hashes, pa.int64())
            )

    schema = f"{DOC_KEY_FIELDS}, doc_id long, node long"
    hashed_docs = scratch_table(
        select_keyed_texts(docs).mapInArrow(add_fingerprints, schema)
    )
    nodes = scratch_table(
        hashed_docs.groupBy("node").agg(
            F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        )
    )
    edges = find_near_duplicate_pairs(
        nodes.select(col("node").alias("fingerprint")), max_bits, cell_pairs
    )
    labels = scratch_table(propagate_min_labels(nodes, scratch_table(edges)))
    members = salted_join(
        hashed_docs, labels.hint("merge"), measure_skew(hashed_docs, ["node"])
    )
    return members.withColumnRenamed("node", "fingerprint")


def _explode_segments(
    fingerprints: DataFrame, num_segments: int, length: int
) -> DataFrame:
    """Return one row per fingerprint and segment, with its value and the other bits compacted."""

    def low_mask_sql(count: int) -> str:
        return f"{(1 << count) - 1 if count < FINGERPRINT_BITS else -1}L"

    def segment_sql(index: int) -> str:
        start, end = index * length, (index + 1) * length
        high_bits = (
            f"shiftleft(shiftrightunsigned(bits, {end}), {start})"
            if end < FINGERPRINT_BITS
            else "0L"
        )
        return (
            f"struct(xxhash64(scope, {index}) AS scope, fingerprint, "
            f"shiftrightunsigned(bits, {start}) & {low_mask_sql(length)} AS value, "
            f"{high_bits} | (bits & {low_mask_sql(start)}) AS bits)"
        )

    return fingerprints.selectExpr(
        f"inline(array({', '.join(map(segment_sql, range(num_segments)))}))"
    )


def _build_candidate_cells(segments: DataFrame, length: int) -> DataFrame:
    """Return (scope, low, high, pairs) for segment values that are shared or one bit apart.

    Variants are built from distinct values, so no variant has more than two rows.
    """
    repartitioned = segments.repartition(
        task_count(segments.sparkSession), "scope", "value"
    )
    value_counts = scratch_table(repartitioned.groupBy("scope", "value").count())
    wildcards = value_counts.selectExpr(
        "*", f"explode(sequence(0, {length - 1})) AS wildcard"
    )
    variants = wildcards.selectExpr("*", "value & ~shiftleft(1L, wildcard) AS variant")
    is_bit_clear = col("value") == col("variant")
    lows = variants.filter(is_bit_clear).withColumnRenamed("count", "lows")
    highs = variants.filter(~is_bit_clear).withColumnRenamed("count", "highs")
    neighbours = lows.join(
        highs.hint("merge"), ["variant", "wildcard", "scope"]
    ).selectExpr(
        "scope",
        "variant AS low",
        "variant | shiftleft(1L, wildcard) AS high",
        "double(lows) * highs AS pairs",
    )
    shared = value_counts.filter("count > 1").selectExpr(
        "scope", "value", "value", "pow(count, 2)"
    )
    return neighbours.union(shared)


def _with_join_hint(cells: DataFrame, count: int) -> DataFrame:
    """Hint a broadcast join if the cell count is small, or a sort-merge join otherwise."""
    return cells.hint("broadcast" if count <= BROADCAST_CELLS else "merge")


def _verify_candidate_pairs(
    cells: DataFrame, segments: DataFrame, max_bits: int
) -> DataFrame:
    lows = segments.selectExpr("scope", "value AS low", "fingerprint AS a")
    highs = segments.selectExpr("scope", "value AS high", "fingerprint AS b")
    return (
        cells.join(lows, ["low", "scope"])
        .join(highs.hint("merge"), ["high", "scope"])
        .filter(f"bit_count(a ^ b) BETWEEN 1 AND {max_bits}")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
    )


def _scope_fingerprints_by_cell(
    cells: DataFrame, count: int, segments: DataFrame
) -> DataFrame:
    """Return each cell's fingerprints, with a separate search scope per cell."""
    cell_values = cells.select(
        "scope",
        xxhash64("scope", "low", "high").alias("cell"),
        explode(array_distinct(array("low", "high"))).alias("value"),
    )
    members = segments.join(_with_join_hint(cell_values, count), ["scope", "value"])
    return members.selectExpr("cell AS scope", "fingerprint", "bits")
