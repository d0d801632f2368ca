"""Weighted PageRank using one join and one aggregation per iteration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shoptrail.operators.frames import union_all
from shoptrail.operators.skew import measure_skew, salted_join
from shoptrail.sources.scratch import checkpoint

POOL_NODE_ID = -1
ITERATIONS_PER_CHECKPOINT = 10


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add a PageRank `score` to `nodes` (one row per `node`) from `edges` (source, target, weight).

    Scores start uniform and sum to 1. In each iteration a node distributes the `damping` fraction
    of its score over its outgoing edges by weight. The rest, or the whole score of a dangling node,
    goes to a teleport pool that is split evenly among all nodes. The pool is modelled as an extra
    node, so iterations need no separate action to sum it.
    """
    out_weights = edges.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("_sent")
    )
    vertices = checkpoint(
        nodes.join(out_weights, "node", "left").withColumns(
            {
                "_id": monotonically_increasing_id(),
                "_pooled": when(col("_sent").isNull(), 1.0).otherwise(1 - damping),
            }
        )
    )
    uniform_share = lit(1 / max(vertices.count(), 1))
    transitions = checkpoint(
        _transition_weights(vertices, edges, damping, uniform_share)
    )
    source_skew = measure_skew(transitions, ["_id"])
    scores = _sum_scores(
        vertices.select(_explode_with_pool_share("_id", uniform_share))
    )
    for iteration in range(1, iterations + 1):
        joined = salted_join(transitions, scores, source_skew)
        scores = _sum_scores(joined.withColumn("share", col("share") * col("score")))
        if iteration % ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return vertices.join(scores, "_id").select(*nodes.columns, "score")


def _explode_with_pool_share(receiver_col: str, share: Column) -> Column:
    """Emit two (receiver, share) rows: a node's share, and the part it next sends to the pool."""
    return inline(
        array(
            struct(col(receiver_col).alias("receiver"), share.alias("share")),
            struct(
                lit(POOL_NODE_ID).alias("receiver"),
                (share * col("_pooled")).alias("share"),
            ),
        )
    )


def _sum_scores(contributions: DataFrame) -> DataFrame:
    return contributions.groupBy(col("receiver").alias("_id")).agg(
        F.sum("share").alias("score")
    )


def _transition_weights(
    vertices: DataFrame, edges: DataFrame, damping: float, uniform_share: Column
) -> DataFrame:
    """Return the fraction of its score that each node or the pool (`_id`) sends to a receiver."""
    sources = vertices.select(col("node").alias("source"), "_id", "_sent")
    targets = vertices.select(
        col("node").alias("target"), col("_id").alias("_to"), "_pooled"
    )
    joined = salted_join(edges, sources, measure_skew(edges, ["source"]))
    joined = salted_join(joined, targets, measure_skew(edges, ["target"]))
    edge_shares = joined.select(
        "_id", _explode_with_pool_share("_to", damping * col("weight") / col("_sent"))
    )
    pool_shares = vertices.select(
        _explode_with_pool_share("_id", uniform_share)
    ).withColumn("_id", lit(POOL_NODE_ID))
    transitions = union_all([edge_shares, pool_shares])
    return transitions.groupBy("_id", "receiver").agg(F.sum("share").alias("share"))
