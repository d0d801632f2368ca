"""A many-to-many join for generating pairs, such as products bought together."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.operators.skew import lookup_join, task_count
from shoptrail.sources.scratch import checkpoint

TILE_SIDE = 256


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    condition: Column,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Inner join `left` and `right` on `keys`, keeping the pairs that satisfy `condition`.

    A key with many rows is split into tiles of about `tile_side` rows per side, which are spread
    across tasks. Every pair belongs to exactly one tile, so none is lost or duplicated. Both sides
    are read more than once, and their non-key columns must have distinct names.
    """
    join_keys = list(keys)
    grids = checkpoint(_compute_tile_grids(left, right, keys, tile_side))
    if not grids.isEmpty():
        left = _replicate_to_tiles(left, grids, keys, own="_row", across="_column")
        right = _replicate_to_tiles(right, grids, keys, own="_column", across="_row")
        join_keys += ["_row", "_column"]
    # The output is far larger than the input, so partitions must not be coalesced by input size.
    num_tasks = task_count(left.sparkSession)
    joined = left.repartition(num_tasks, *join_keys).join(
        right.repartition(num_tasks, *join_keys), join_keys
    )
    return joined.filter(condition).drop("_row", "_column")


def _compute_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_side: int
) -> DataFrame:
    """Return the tile grid dimensions for each key that needs more than one tile."""
    is_left = col("_is_left")
    tagged_keys = left.select(*keys, lit(True).alias("_is_left")).union(
        right.select(*keys, lit(False))
    )
    grids = tagged_keys.groupBy(*keys).agg(
        ceil(count_if(is_left) / tile_side).alias("_rows"),
        ceil(count_if(~is_left) / tile_side).alias("_columns"),
    )
    return grids.filter(col("_rows") * col("_columns") > 1)


def _replicate_to_tiles(
    df: DataFrame, grids: DataFrame, keys: Sequence[str], own: str, across: str
) -> DataFrame:
    """Hash each row to one index on the `own` axis and replicate it along the `across` axis."""
    own_count, across_count = (coalesce(f"{axis}s", lit(1)) for axis in (own, across))
    return lookup_join(df, grids, keys, "left").select(
        *df.columns,
        pmod(xxhash64(*df.columns), own_count).alias(own),
        explode(sequence(lit(0), across_count - 1)).alias(across),
    )
