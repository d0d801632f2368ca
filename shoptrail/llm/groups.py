"""Connected-component labeling for near-duplicate graphs."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from shoptrail.operators.components import connected_components
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.sources.scratch import scratch_table

EDGES_PER_TASK = 1_000_000


def propagate_min_labels(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return `nodes` (node long, first, ...) with `first` set to its connected component's minimum.

    `edges` has two node id columns. Both inputs are read more than once. Edges are contracted
    locally in size-limited partitions. If there are several, their results are merged with joins.
    """
    edge_count = edges.count()
    if not edge_count:
        return nodes
    num_partitions = math.ceil(edge_count / edges_per_task)
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _reduce_to_spanning_stars, "node long, component long"
    )
    if num_partitions > 1:
        non_roots = connected_components(star_edges)
        star_edges = non_roots.union(
            non_roots.select("component", "component").distinct()
        )
    node_components = scratch_table(star_edges)
    by_component = node_components.join(nodes, "node").groupBy("component")
    min_labels = scratch_table(by_component.agg(F.min("first").alias("reached")))
    node_labels = salted_join(
        node_components,
        min_labels,
        measure_skew(node_components, ["component"], edge_count),
    )
    joined = nodes.join(node_labels, "node", "left")
    return joined.withColumn("first", coalesce("reached", "first")).select(
        *nodes.columns
    )


def _reduce_to_spanning_stars(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition's edges to one (node, root) edge per node, preserving connectivity."""
    if edge_batches := list(batches):
        endpoints = np.stack(
            [
                column.to_numpy()
                for column in pa.Table.from_batches(edge_batches).columns
            ]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        yield pa.record_batch(
            {"a": nodes, "b": nodes[find_component_roots(len(nodes), *node_indices)]}
        )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Map nodes 0 to num_nodes - 1 to their component's minimum node, given edges (src, dst)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
