import random
import re
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from shoptrail.llm import simhash
from shoptrail.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_by_simhash,
)
from shoptrail.sources.scratch import scratch_table
from tests.llm.brute_force import connected_components, smallest_id
from tests.llm.corpus import make_documents_df, edge_case_rows, make_unique_text

ALL_BITS = (1 << 64) - 1


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    clusters = connected_components(
        len(rows), lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return fingerprints, clusters


@pytest.fixture(scope="module")
def rows():
    words = make_unique_text(1, 900).split()
    return [
        *edge_case_rows(),
        *[(100 - n, " ".join(words[n : n + 800])) for n in range(60)],
        *[
            (n, make_unique_text(2, 30).upper() if n % 2 else make_unique_text(2, 30))
            for n in range(200, 240)
        ],
    ]


def test_clusters_match_brute_force_on_edge_cases(spark, rows, as_if_large):
    fingerprints, clusters = brute_force(rows)
    assert any(len({fingerprints[n] for n in cluster}) > 5 for cluster in clusters)
    result = cluster_by_simhash(make_documents_df(spark, rows)).collect()
    assert Counter((a, b & ALL_BITS, c) for a, b, c in result) == Counter(
        (row[0], fingerprint, smallest_id(rows, cluster))
        for row, fingerprint, cluster in zip(rows, fingerprints, clusters)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, rows):
    docs_df = make_documents_df(spark, rows)
    clusters = set(map(frozenset, brute_force(rows)[1]))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        smallest_id(rows, cluster) for cluster in clusters
    )


@pytest.mark.parametrize(
    "max_bits, cell_pairs", [(1, 100), (2, 4), (3, 400), (4, 10**6)]
)
def test_finds_all_near_duplicate_pairs_regardless_of_cell_splits(
    spark, max_bits, cell_pairs
):
    rng = random.Random(max_bits)
    base_fingerprint = rng.getrandbits(64)
    variable_bits = [0, 1, 7, 15, 16, 21, 31, 32, 42, 47, 62, 63]
    bit_flips = (rng.sample(variable_bits, rng.randint(0, 4)) for _ in range(200))
    fingerprints = sorted(
        {
            (base_fingerprint ^ sum(1 << n for n in bits)) - (1 << 63)
            for bits in bit_flips
        }
    )
    df = spark.createDataFrame(zip(fingerprints), "fingerprint long")
    assert sorted(
        map(tuple, find_near_duplicate_pairs(df, max_bits, cell_pairs).collect())
    ) == [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & ALL_BITS).bit_count() <= max_bits
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_variants_are_not_broadcast_even_when_file_is_small(spark, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain()
        return scratch_table(df)

    monkeypatch.setattr(simhash, "scratch_table", explain_and_materialize)
    find_near_duplicate_pairs(
        spark.range(500).selectExpr("xxhash64(id) AS fingerprint"), 2
    )
    plans = capsys.readouterr().out
    assert "variant" in plans and "Broadcast" not in plans


def test_cells_above_threshold_are_joined_without_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(simhash, "BROADCAST_CELLS", -1)
    pairs_df = find_near_duplicate_pairs(
        spark.range(16).toDF("fingerprint"), 2, cell_pairs=100
    )
    pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, pairs_df.collect())) == [
        (a, b) for a, b in combinations(range(16), 2) if (a ^ b).bit_count() <= 2
    ]


def test_full_fingerprint_table_is_not_broadcast(spark, capsys):
    cluster_by_simhash(
        make_documents_df(spark, [(n, make_unique_text(n, 20)) for n in range(5)])
    ).explain()
    assert "Broadcast" not in capsys.readouterr().out
