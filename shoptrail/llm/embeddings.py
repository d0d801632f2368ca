"""Near-duplicate embedding detection: join on spherical-cap filters, then verify cosine similarity.

Duplicate groups are never expanded into row pairs. Identical vectors are deduplicated into one
weighted node. Similar vectors are then packed into size-limited bundles, which inherit their
members' filters. Two bundles that share a filter are verified with one matrix multiplication, and
the task emits only link counts and one edge per member. Most bundles contain a single vector.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    first,
    forall,
    length,
    lit,
    monotonically_increasing_id,
    size,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.arrays import sizes_to_offsets, find_run_boundaries
from shoptrail.llm.cap_filters import (
    SKETCH_BITS,
    CapFilters,
    compute_sign_sketches,
    max_sketch_distance,
    l2_normalize,
)
from shoptrail.llm.groups import find_component_roots, propagate_min_labels
from shoptrail.operators.pairs import tiled_join
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.sources.scratch import scratch_table

VECTORS_PER_BUNDLE = 256
VECTORS_PER_CHUNK = 2048
SKETCH_COLUMNS = tuple(f"sketch_{word}" for word in range(SKETCH_BITS // 64))
SKETCH_FIELDS = ", ".join(f"{name} long" for name in SKETCH_COLUMNS)
MEMBER_DTYPE = np.dtype([("node", "<i8"), ("copies", "<i8")])


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.9999, seed: int = 0
) -> DataFrame:
    """Cluster `embeddings` (vec_id, embedding), linking rows with cosine similarity >= `threshold`.

    Similarity is computed in double precision, and no pair below the threshold is linked. A pair
    exactly at the threshold is found with probability `recall`, which rises for more similar pairs.

    Returns one row per input row: vec_id, n_links (number of other rows linked directly),
    component_id (minimum id in the connected component) and kept (vec_id equals component_id).
    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different lengths. Duplicate rows link to each other. A row with a null id
    can be linked, but never supplies the component id and is not kept.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("threshold must be in (0, 1] and recall in (0, 1)")
    vector = col("embedding").cast("array<double>")
    hashed_vectors = embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        _hash_vector(vector).alias("digest"),
    )
    distinct_vectors = (
        hashed_vectors.filter(_is_valid_vector(col("vector")))
        .groupBy("digest")
        .agg(
            first("vector").alias("vector"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
    )
    nodes = scratch_table(
        distinct_vectors.withColumn("node", monotonically_increasing_id())
    )

    # Split the allowed false negative rate evenly between the filter and sketch stages.
    stage_recall = (1 + recall) / 2
    bundles = scratch_table(_build_bundles(nodes, threshold, stage_recall, seed))
    candidate_pairs = _find_candidate_bundle_pairs(
        bundles, max_sketch_distance(threshold, stage_recall)
    )
    matches = scratch_table(
        candidate_pairs.mapInArrow(
            partial(_verify_candidate_pairs, threshold),
            "node long, root long, links long",
        )
    )
    labeled_nodes = propagate_min_labels(
        nodes, matches.select("node", "root").filter("node != root")
    )
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    results = labeled_nodes.drop("vector").join(link_counts, "node", "left")
    ids = hashed_vectors.drop("vector")
    joined = salted_join(
        ids, scratch_table(results), measure_skew(ids, ["digest"]), "left"
    )
    component_id = coalesce("first", "vec_id")
    return joined.select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector, lambda x: x != 0)


def _hash_vector(vector: Column) -> Column:
    """Return a 128-bit hash of the vector, including its length because xxhash64 skips nulls."""
    return array(*[xxhash64(lit(salt), size(vector), vector) for salt in range(2)])


def _iter_vector_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (chunk, normalized vectors) for size-limited chunks of equal-length vectors."""
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for start, end in pairwise(
            find_run_boundaries(lengths, np.arange(len(batch)) // VECTORS_PER_CHUNK)
        ):
            chunk = batch.slice(start, end - start)
            yield chunk, l2_normalize(
                chunk["vector"].flatten().to_numpy().reshape(len(chunk), -1)
            )


def _build_bundles(
    nodes: DataFrame, threshold: float, recall: float, seed: int
) -> DataFrame:
    """Sort by sketch to colocate near-duplicates, then bundle consecutive similar vectors."""
    num_vectors = nodes.count()

    def add_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, vectors in _iter_vector_chunks(batches):
            columns = [*chunk.columns, *compute_sign_sketches(vectors, seed).T.copy()]
            yield pa.record_batch(columns, names=[*chunk.column_names, *SKETCH_COLUMNS])

    def bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dimensions = filters = None
        for chunk, vectors in _iter_vector_chunks(batches):
            if vectors.shape[1] != dimensions:
                dimensions = vectors.shape[1]
                filters = CapFilters(dimensions, num_vectors, threshold, recall, seed)
            yield _pack_bundles(chunk, vectors, filters, threshold)

    fields = "node long, copies long, vector array<double>"
    sort_keys = [size("vector"), *SKETCH_COLUMNS]
    return (
        nodes.select("node", "copies", "vector")
        .mapInArrow(add_sketches, f"{fields}, {SKETCH_FIELDS}")
        .repartitionByRange(*sort_keys, "node")
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            bundle_partition,
            f"bundle long, {SKETCH_FIELDS}, radius long, filters array<long>, "
            "dimensions long, members binary, vectors binary",
        )
    )


def _pack_bundles(
    chunk: pa.RecordBatch, vectors: np.ndarray, filters: CapFilters, threshold: float
) -> pa.RecordBatch:
    """Pack consecutive similar vectors into one row per bundle.

    A bundle uses its first member's sketch. Its radius is the maximum Hamming distance from that
    sketch to any other member's.
    """
    run_ids = sizes_to_offsets((vectors[1:] * vectors[:-1]).sum(axis=1) < threshold)
    bounds = find_run_boundaries(run_ids, np.arange(len(chunk)) // VECTORS_PER_BUNDLE)
    starts = bounds[:-1]
    bundle_indices = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    sketches = np.column_stack([chunk[name].to_numpy() for name in SKETCH_COLUMNS])
    diff_bits = np.unpackbits(
        (sketches ^ sketches[starts[bundle_indices]]).view(np.uint8), axis=1
    )
    members = np.rec.fromarrays(
        [chunk[name].to_numpy() for name in MEMBER_DTYPE.names], MEMBER_DTYPE
    )
    rows, filter_ids = filters.passed(vectors)
    order = np.argsort(rows, kind="stable")
    filter_bounds = np.searchsorted(rows[order], bounds).astype(np.int32)
    return pa.record_batch(
        {
            "bundle": chunk["node"].take(starts),
            **{name: chunk[name].take(starts) for name in SKETCH_COLUMNS},
            "radius": np.maximum.reduceat(
                diff_bits.sum(axis=1, dtype=np.int64), starts
            ),
            "filters": pa.ListArray.from_arrays(filter_bounds, filter_ids[order]),
            "dimensions": np.full(len(starts), vectors.shape[1]),
            "members": _serialize_row_ranges(np.asarray(members), bounds),
            "vectors": _serialize_row_ranges(vectors, bounds),
        }
    )


def _serialize_row_ranges(rows: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [rows[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _find_candidate_bundle_pairs(bundles: DataFrame, max_distance: int) -> DataFrame:
    """Return the members and vectors of each pair of bundles that share a filter.

    Multi-member bundles are also paired with themselves. The join condition uses sketch distance
    to prune false positives before any vectors are fetched.
    """

    def select_with_suffix(
        df: DataFrame, suffix: str, key_cols: list[str], value_cols: list[str]
    ) -> DataFrame:
        return df.select(
            *key_cols, *[col(name).alias(f"{name}_{suffix}") for name in value_cols]
        )

    join_keys = ["dimensions", "filter"]
    postings = bundles.withColumn("filter", explode(array_distinct("filters")))
    left, right = (
        select_with_suffix(
            postings, suffix, join_keys, ["bundle", "radius", *SKETCH_COLUMNS]
        )
        for suffix in "ab"
    )
    hamming_sql = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in SKETCH_COLUMNS
    )
    is_close = expr(
        f"bundle_a < bundle_b AND {hamming_sql} <= {max_distance} + radius_a + radius_b"
    )
    pairs = (
        tiled_join(left, right, join_keys, is_close)
        .select("bundle_a", "bundle_b")
        .distinct()
    )
    multi_member_bundles = bundles.filter(length("members") > MEMBER_DTYPE.itemsize)
    pairs = scratch_table(pairs.union(multi_member_bundles.select("bundle", "bundle")))
    for suffix in "ab":
        payloads = select_with_suffix(
            bundles, suffix, [], ["bundle", "members", "vectors"]
        )
        pairs = pairs.join(payloads, f"bundle_{suffix}")
    return pairs.select("members_a", "vectors_a", "members_b", "vectors_b")


def _verify_candidate_pairs(
    threshold: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = [
            _link_bundle_members(threshold, *(cell.as_py() for cell in row))
            for row in zip(*batch.columns)
        ]
        if matches:
            yield pa.record_batch(
                list(np.hstack(matches)), names=["node", "root", "links"]
            )


def _link_bundle_members(threshold: float, *payloads: bytes) -> np.ndarray:
    """Return the node, component root and link count for each linked member of two bundles."""
    left, right = (np.frombuffer(members, MEMBER_DTYPE) for members in payloads[::2])
    left_vectors = np.frombuffer(payloads[1]).reshape(len(left), -1)
    is_similar = (
        left_vectors @ np.frombuffer(payloads[3]).reshape(len(right), -1).T >= threshold
    )
    if payloads[0] == payloads[2]:
        is_similar = np.triu(is_similar, 1)
    nodes = np.append(left["node"], right["node"])
    link_counts = np.append(is_similar @ right["copies"], left["copies"] @ is_similar)
    rows, columns = np.nonzero(is_similar)
    roots = nodes[find_component_roots(len(nodes), rows, columns + len(left))]
    return np.stack((nodes, roots, link_counts))[:, link_counts > 0]
