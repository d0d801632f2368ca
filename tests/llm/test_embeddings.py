from collections import Counter
from itertools import product

import numpy as np
import pytest

from shoptrail.llm.cap_filters import CapFilters, l2_normalize
from shoptrail.llm.embeddings import cluster_embeddings
from tests.llm.brute_force import connected_components, smallest_id
from tests.llm.corpus import with_clashing_columns


def run(spark, rows):
    df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )
    return Counter(map(tuple, cluster_embeddings(df).collect()))


def rotate_vectors(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_returns_exactly_the_directions_meeting_threshold():
    filters = CapFilters(48, 100, 0.9, 0.99, seed=1)
    points = l2_normalize(np.random.default_rng(1).normal(size=(50, 48)))
    directions = np.array(
        [np.concatenate(codewords) for codewords in product(*filters.codewords)]
    )
    expected = np.nonzero(points @ directions.T >= filters.height)
    assert len(expected[0]) > 200
    assert sorted(zip(*filters.decode(points))) == list(zip(*expected))


@pytest.mark.parametrize(
    "dimensions, population", [(3, 100), (64, 10**6), (300, 10**4)]
)
def test_pairs_at_similarity_threshold_share_a_filter(dimensions, population):
    rng = np.random.default_rng(2)
    filters = CapFilters(dimensions, population, 0.9, 0.999, seed=0)
    vectors = l2_normalize(rng.normal(size=(1000, dimensions)))
    left, right = (
        set(zip(*filters.passed(side)))
        for side in (vectors, rotate_vectors(rng, vectors, 0.9))
    )
    assert len({row for row, _ in left & right}) >= 990


def test_neighbor_counts_and_clusters_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(3)
    base = l2_normalize(rng.normal(size=(200, 64)))
    neighbors = rotate_vectors(rng, base[:100], 0.901)
    duplicates = np.repeat(base[-1:], 400, axis=0)
    parts = [
        base,
        neighbors,
        rotate_vectors(rng, neighbors[:50], 0.93),
        rotate_vectors(rng, base[100:150], 0.899),
    ]
    parts += [
        duplicates[:100],
        rotate_vectors(rng, duplicates, 0.999),
        rotate_vectors(rng, duplicates[:150], 0.95),
    ]
    vectors = rng.permutation(np.concatenate(parts))
    rows = list(enumerate((3 * vectors).tolist()))
    adjacency = (vectors @ vectors.T >= 0.9).tolist()
    components = connected_components(len(rows), lambda a, b: adjacency[a][b])
    min_ids = [smallest_id(rows, component) for component in components]
    assert run(spark, rows) == Counter(
        (n, sum(adjacency[n]) - 1, min_id, n == min_id)
        for n, min_id in enumerate(min_ids)
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None, 2.0],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e300, 2e300]),
    ]
    rows += [(21, [1.0, 2.0, 0.0]), (22, [-1.0, -2.0]), (23, [1e-320]), (24, [5.0])]
    assert run(spark, rows) == Counter(
        [(n, 0, n, True) for n in [*range(12), 21, 22]]
        + [(20, 2, 20, True), (20, 2, 20, True), (None, 2, 20, False)]
        + [(23, 1, 23, True), (24, 1, 23, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not run(spark, [])
