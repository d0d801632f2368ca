"""Test the generic operators against brute-force implementations on skewed data."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from shoptrail.operators.components import connected_components
from shoptrail.operators.markov import compute_absorption_probabilities
from shoptrail.operators.ordering import (
    PrecedingAggregate,
    GroupAggregate,
    Lag,
    LagArray,
    add_subset_row_numbers,
    add_row_numbers,
    add_window_measures,
)
from shoptrail.operators.pairs import tiled_join
from shoptrail.operators.skew import (
    Skew,
    lookup_join,
    measure_skew,
    single_group_skew,
    salted_join,
)
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.samples import make_df

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 'hot', half of them identical."""
    rng = random.Random(1)
    rows = [("hot", rng.randrange(100)) for _ in range(300)] + [("hot", 50)] * 300
    rows += [
        (rng.choice([None, *map(str, range(40))]), rng.randrange(9)) for _ in range(300)
    ]
    rng.shuffle(rows)
    return make_df(spark, rows, "key string, value int").repartition(8).checkpoint()


@pytest.fixture
def many_tasks(configure):
    configure("spark.sql.shuffle.partitions", "16")


def largest_task_share(df) -> float:
    partition_sizes = Counter(
        row[-1] for row in df.select("*", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_measure_skew_splits_only_hot_keys(spark, skewed):
    splits_by_key = dict(
        collect_sorted_rows(
            skewed.select("key", measure_skew(skewed, ["key"]).ways).distinct()
        )
    )
    assert splits_by_key["hot"] > 1
    assert list(splits_by_key.values()).count(1) >= len(splits_by_key) - 3
    assert measure_skew(spark.range(1000), ["id"]).ways is None
    assert measure_skew(spark.range(0), ["id"]).ways is None


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_and_lookup_joins_match_standard_join(spark, skewed, how):
    lookup_df = make_df(
        spark, [("hot", 1), ("3", 2), ("unused", 3), (None, 4)], "key string, extra int"
    )
    expected = skewed.join(lookup_df, "key", how)
    assert_results_equal(
        salted_join(skewed, lookup_df, measure_skew(skewed, ["key"]), how), expected
    )
    assert_results_equal(lookup_join(skewed, lookup_df, ["key"], how), expected)


@pytest.mark.usefixtures("many_tasks")
def test_hot_keys_and_duplicate_rows_are_split_across_partitions(skewed):
    skew = measure_skew(skewed, ["key"])
    assert (
        largest_task_share(salted_join(skewed, skewed.groupBy("key").count(), skew))
        < 0.3
    )
    assert (
        largest_task_share(
            add_window_measures(skewed, skew, ["value"], before=Lag("value"))
        )
        < 0.2
    )


def test_rows_are_numbered_in_order_with_nulls_first(skewed):
    numbered_df = add_row_numbers(skewed, ["key", "value"], "number", start=-5)
    assert collect_sorted_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(collect_sorted_rows(skewed), start=-5)
    ]


@pytest.mark.parametrize("row_count", [1, 30_000, 5_000_000])
def test_row_numbers_are_independent_of_row_count_hint(skewed, row_count):
    numbered_df = add_row_numbers(
        skewed, ["key", "value"], "number", row_count=row_count
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, n) for n, row in enumerate(collect_sorted_rows(skewed), start=1)
    ]


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark):
    duplicates_df = spark.range(40_000, numPartitions=8).select(
        lit(None).cast("int").alias("key")
    )
    numbered_df = add_row_numbers(duplicates_df, ["key"], "number", row_count=40_000)
    assert largest_task_share(numbered_df) < 0.4
    assert_results_equal(
        numbered_df.select("number"), spark.range(1, 40_001).toDF("number")
    )


def test_subset_row_numbers_match_global_row_numbers(skewed):
    in_subset = col("value") >= 48
    numbered_df = add_row_numbers(skewed, ["key", "value"], "number")
    subset_df = add_subset_row_numbers(
        skewed, skewed.filter(in_subset).orderBy("value"), 15, "number"
    )
    assert_results_equal(
        subset_df, numbered_df.filter(in_subset).orderBy("number").limit(15)
    )


@pytest.mark.parametrize("split", ["no key", "hot keys", "every key"])
def test_window_measures_match_sequential_computation_per_group(
    skewed, configure, split
):
    configure("spark.sql.shuffle.partitions", "40")
    skew = {
        "no key": Skew(("key",)),
        "hot keys": measure_skew(skewed, ["key"]),
        "every key": Skew(("key",), lit(2), slices=40),
    }[split]
    windowed_df = add_window_measures(
        skewed,
        skew,
        ["value"],
        count=PrecedingAggregate(F.sum, lit(1)),
        total=PrecedingAggregate(F.sum, "value"),
        least=PrecedingAggregate(F.min, "value"),
        overall=GroupAggregate(F.max, "value"),
        previous=Lag("value"),
        trail=LagArray("value", 3),
    )
    groups, expected = defaultdict(list), []
    for key, value in collect_sorted_rows(skewed):
        groups[key].append(value)
    for key, values in groups.items():
        for n, value in enumerate(values):
            preceding = values[:n]
            lags = (preceding[::-1] + [None] * 3)[:3]
            running_aggregates = (n, sum(preceding), min(preceding, default=None))
            expected.append(
                (key, value, *running_aggregates, max(values), lags[0], lags)
            )
    assert collect_sorted_rows(windowed_df) == expected


@pytest.mark.usefixtures("many_tasks")
def test_lag_array_spans_slices_shorter_than_its_length(spark):
    windowed_df = add_window_measures(
        spark.range(4), single_group_skew(spark), ["id"], trail=LagArray("id", 3)
    )
    assert collect_sorted_rows(windowed_df)[2:] == [(2, [1, 0, None]), (3, [2, 1, 0])]


@pytest.mark.usefixtures("many_tasks")
def test_tiled_join_emits_each_pair_once_and_splits_hot_keys(skewed):
    left = skewed.distinct().checkpoint()
    right = left.filter("value % 3 = 0").withColumnRenamed("value", "other")
    join_condition = col("value") < col("other")
    pairs = tiled_join(left, right, ["key"], join_condition, tile_side=8)
    assert_results_equal(pairs, left.join(right, "key").filter(join_condition))
    assert largest_task_share(pairs) < 0.3


def test_connected_components_handles_long_chains_and_large_star_graphs(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(200), 200)),
        *[(999, n) for n in range(500, 800)],
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(60)]
    edges += [(900, 900), *edges[:9]]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )
    assert (
        collect_sorted_rows(connected_components(make_df(spark, edges, "a int, b int")))
        == expected
    )


@pytest.mark.parametrize("block_states", [100, 1])
def test_absorption_probabilities_with_cycles_and_dead_ends(spark, block_states):
    transitions = [
        ("a", "a", 10**6),
        ("a", "b", 1),
        ("a", None, 99),
        ("b", "a", 1),
        ("b", "goal", 49),
    ]
    transitions += [("b", "dead end", 50), ("dead end", None, 3)]
    transitions_df = make_df(
        spark, transitions, "state string, next_state string, moves bigint"
    )
    probabilities = dict(
        collect_sorted_rows(
            compute_absorption_probabilities(transitions_df, "goal", block_states)
        )
    )
    expected_b = 0.49 / (1 - 0.01 * 0.01)
    assert probabilities == pytest.approx(
        {"a": expected_b / 100, "b": expected_b, "dead end": 0}, abs=1e-11
    )


@pytest.mark.parametrize(("states", "block_states"), [(2000, 2048), (30, 12)])
def test_slowly_converging_random_walk_matches_closed_form(spark, states, block_states):
    """A symmetric walk on 0..N from n ends at N with probability n / N but can take millions of steps."""
    state_names = [None, *map(str, range(1, states + 1)), "goal"]
    transitions = [
        (state_names[n], state_names[n + step], 7)
        for n in range(1, states + 1)
        for step in (-1, 1)
    ]
    transitions_df = make_df(
        spark, transitions, "state string, next_state string, moves bigint"
    )
    probabilities = dict(
        collect_sorted_rows(
            compute_absorption_probabilities(transitions_df, "goal", block_states)
        )
    )
    assert probabilities == pytest.approx(
        {name: int(name) / (states + 1) for name in state_names[1:-1]}
    )
