"""Markov chain absorption: the probability that a random walk reaches a goal before it exits.

States are eliminated in blocks. Each task computes the exit probabilities of its block, and
transitions into the block are redirected to those exits. The cost depends on the number of states,
not on the length of the walks. Once all states are eliminated, the probabilities are computed by
back-substitution, starting from the last block.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    least,
    lit,
    posexplode,
    xxhash64,
    zeroifnull,
)

from shoptrail.operators.frames import create_literal_df
from shoptrail.operators.ordering import add_row_numbers
from shoptrail.sources.scratch import checkpoint

BLOCK_STATES = 2048
TRANSITION_FIELDS = "state string, next_state string, moves double"


def compute_absorption_probabilities(
    transitions: DataFrame, goal: str, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Return (state, chance), the probability of reaching `goal` from each state.

    `transitions` holds observed counts as (state, next_state, moves); a null next_state is an exit.
    The goal must have no outgoing transitions, and the goal or an exit must be reachable from every
    state. Each task solves up to `block_size` states at a time.
    """
    remaining = _merge_transitions(transitions)
    eliminated = []
    while not remaining.isEmpty():
        blocks = checkpoint(_find_independent_blocks(remaining, block_size))
        eliminated.append(
            checkpoint(_compute_exit_probabilities(remaining.join(blocks, "state")))
        )
        redirects = eliminated[-1].toDF("next_state", "onward", "share")
        joined = remaining.join(blocks, "state", "left_anti").join(
            redirects, "next_state", "left"
        )
        remaining = _merge_transitions(
            joined.selectExpr(
                "state",
                "if(share IS NULL, next_state, onward) AS next_state",
                "moves * coalesce(share, 1) AS moves",
            )
        )
    goal_rows = [{"state": goal, "chance": 1.0}]
    probs = create_literal_df(
        transitions.sparkSession, goal_rows, "state: string, chance: double"
    )
    for exit_probs in reversed(eliminated):
        successors = exit_probs.join(
            probs.toDF("next_state", "ahead"), "next_state", "left"
        )
        prob = least(F.sum(col("moves") * zeroifnull("ahead")), lit(1.0))
        probs = checkpoint(probs.union(successors.groupBy("state").agg(prob)))
    return probs.where(col("state") != goal)


def _merge_transitions(transitions: DataFrame) -> DataFrame:
    # Self-loops affect the length of a walk, but not its absorption probability.
    outgoing = transitions.where(~col("state").eqNullSafe(col("next_state")))
    total = F.sum("moves").cast("double").alias("moves")
    return checkpoint(outgoing.groupBy("state", "next_state").agg(total))


def _find_independent_blocks(transitions: DataFrame, block_size: int) -> DataFrame:
    """Return (state, block) for blocks with no transitions between them, for parallel elimination.

    Low-degree states come first, since eliminating them adds few transitions. A state with a
    neighbour in an earlier block is deferred to a later iteration.
    """
    endpoints = transitions.select(
        posexplode(array("state", "next_state")).alias("end", "state")
    )
    degrees = endpoints.groupBy("state").agg(
        count("*").alias("degree"), F.min("end").alias("end")
    )
    states = degrees.where("end = 0").withColumn("lot", xxhash64("state"))
    ranked = add_row_numbers(states, ["degree", "lot", "state"], "rank", start=0)
    blocks = ranked.selectExpr("state", f"rank div {block_size} AS block")
    deferred = (
        transitions.join(blocks, "state")
        .join(blocks.toDF("next_state", "next_block"), "next_state")
        .where("block != next_block")
        .selectExpr("if(block > next_block, state, next_state) AS state")
    )
    return blocks.join(deferred.distinct(), "state", "left_anti")


def _compute_exit_probabilities(transitions: DataFrame) -> DataFrame:
    """Replace each block's transitions with its first-exit probabilities to outside states."""

    def solve_block(block: pd.DataFrame) -> pd.DataFrame:
        sources, states = pd.factorize(block["state"])
        targets = states.get_indexer(block["next_state"])
        counts = block["moves"].to_numpy()
        is_internal = targets >= 0
        system = np.diag(np.bincount(sources, counts))
        system[sources[is_internal], targets[is_internal]] = -counts[is_internal]
        # The transposed system needs no pivoting, so a state that is never visited gets exactly 0.
        visits = np.linalg.inv(system.T)
        outgoing = block[~is_internal].assign(source=sources[~is_internal])
        exit_dfs = []
        for _, group in outgoing.groupby("next_state", dropna=False):
            probs = group["moves"].to_numpy() @ visits[group["source"]]
            columns = {
                "state": states,
                "next_state": group["next_state"].iloc[0],
                "moves": probs,
            }
            exit_dfs.append(pd.DataFrame(columns)[probs > 0])
        return pd.concat(exit_dfs)

    return transitions.groupBy("block").applyInPandas(solve_block, TRANSITION_FIELDS)
