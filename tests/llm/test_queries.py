"""Check query outputs against reference implementations and test the pipeline end to end."""

import hashlib
import os
import re
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shoptrail.llm import queries
from shoptrail.llm.token_store import TokenStore
from shoptrail.plain_sql import plain_sql
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.llm.corpus import edge_case_rows, make_unique_text
from tests.llm.test_simhash import reference_fingerprint
from tests.llm.test_substrings import brute_force

BASE_PHRASES = {
    b"gnu general public license": "gpl",
    b"apache license": "apache",
    b"cc by": "cc-by",
    b"mit license": "mit",
}


@pytest.fixture(scope="module")
def folder(test_data):
    return str(test_data / "sf0.001")


def texts_of(path) -> list[tuple]:
    return collect_sorted_rows(pq.read_table(path).select([0, 1]))


def test_substring_dedup_digests_match_brute_force(spark, folder):
    expected = brute_force(texts_of(f"{folder}/documents.parquet"), 35)
    assert collect_sorted_rows(queries.substring_dedup(spark, folder)) == sorted(
        (*counts, hashlib.sha256(deduped_text.encode()).hexdigest())
        for *counts, deduped_text in expected
    )


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    """Write edge-case data, including texts sharing a passage and a chain of near-duplicate vectors."""
    path = tmp_path_factory.mktemp("corpus")
    overlapping_docs = [
        (
            n,
            f"{make_unique_text(n, 9)} {make_unique_text(0, 33 + n)} {make_unique_text(50 + n, 9)}",
        )
        for n in range(1, 5)
    ]
    ids, texts = zip(*edge_case_rows(), *overlapping_docs, (5, "again " * 36))
    pq.write_table(pa.table({"doc_id": ids, "text": texts}), path / "documents.parquet")
    chain = [(n, [np.cos(0.2 * n), np.sin(0.2 * n), 0.0]) for n in range(9)]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [np.nan, 0, 0],
        [np.inf, 0, 0],
    ]
    extra_rows = [
        chain[3],
        (None, [0.0, 0.0, 1.0]),
        (30, [0.0, 0.0, 2.0]),
        (31, [1.0, 0.0]),
    ]
    ids, vectors = zip(*chain, *enumerate(invalid_vectors, 20), *extra_rows)
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors}), path / "embeddings.parquet"
    )
    return str(path)


@pytest.mark.parametrize("data", ["folder", "odd_folder"])
@pytest.mark.parametrize("query", [queries.substring_dedup, queries.embedding_dedup])
def test_query_matches_reference_sql(spark, request, query, data):
    path = request.getfixturevalue(data)
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{path}/{name}.parquet").create_view(name)
        expected = connection.sql(plain_sql(query)).to_arrow_table()
    assert_results_equal(query(spark, path), expected)


def test_license_scan_detects_base_phrases(spark, folder):
    scanned = collect_sorted_rows(queries.license_scan(spark, folder))
    for (doc_id, text), row in zip(
        texts_of(f"{folder}/documents.parquet"), scanned, strict=True
    ):
        words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        labels_by_position = {
            n: label
            for phrase, label in BASE_PHRASES.items()
            for n in range(len(words))
            if words[n : n + len(phrase.split())] == phrase.split()
        }
        position_bounds = min(labels_by_position, default=None), max(
            labels_by_position, default=None
        )
        labels = sorted(set(labels_by_position.values()))
        assert row[:6] == (
            doc_id,
            len(words),
            len(labels_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row[6].split(",")) and 0 <= row[7] <= 1
    assert any(row[2] for row in scanned)


def test_pipeline_applies_every_stage(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    stages_dir = Path(urlparse(result.inputFiles()[0]).path).parents[1]
    source = f"{folder}/documents.parquet"
    paths = [source, *(stages_dir / name for name, _ in corpus_pipeline.STAGES[:-1])]
    assert all(
        pq.read_table(path).column_names == pq.read_schema(source).names
        for path in paths
    )
    raw, filtered, deduped, decontaminated, mixed = map(texts_of, paths)
    assert set(raw) > set(filtered) > set(deduped) > set(decontaminated) > set(mixed)

    fingerprints = [reference_fingerprint(text) for _, text in deduped]
    assert all(
        (a ^ b).bit_count() > 2
        for n, a in enumerate(fingerprints)
        for b in fingerprints[:n]
    )
    benchmark_items = [item for _, item in texts_of(f"{folder}/benchmark.parquet")]
    assert not any(
        item in text for item in benchmark_items for _, text in decontaminated
    )
    assert set(Counter(mixed).values()) == {1, 2}

    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    encoded_docs = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for _, text in mixed
    ]
    assert collect_sorted_rows(result) == [
        (
            doc_id,
            offset,
            len(token_ids),
            zlib.crc32(b"".join(n.to_bytes(4, "little") for n in token_ids)),
        )
        for (doc_id, _), token_ids, offset in zip(
            mixed, encoded_docs, accumulate(map(len, encoded_docs), initial=0)
        )
    ]


def test_cli_persists_token_store_and_refuses_to_overwrite(
    spark, folder, tmp_path, capsys
):
    output_dir = str(tmp_path / "tokens")
    with pytest.raises(FileNotFoundError):
        corpus_pipeline.main([folder, output_dir, "--tokenizer-dir", str(tmp_path)])
    corpus_pipeline.main([folder, output_dir])
    with pytest.raises(FileExistsError):
        corpus_pipeline.main([folder, output_dir])

    store = TokenStore.open(output_dir)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    texts = dict(texts_of(f"{folder}/documents.parquet"))
    stored = {
        doc_id: token_ids
        for doc_id in texts
        if (token_ids := store.get(doc_id)) is not None
    }
    assert stored and f" of {len(stored)} documents " in capsys.readouterr().out
    assert all(
        tokenizer.decode(token_ids[:-1].tolist()) == texts[doc_id]
        for doc_id, token_ids in stored.items()
    )


def test_url_filter_blocks_unlisted_pages_with_mined_rules(spark, test_data):
    unlisted_rows = (
        queries.url_filter(spark, str(test_data / "sf0.1"))
        .filter("rule IS NULL")
        .collect()
    )
    blocked_words = set(queries.BLOCKED_HOST_WORDS)
    verdicts = {
        (row.verdict, blocked_words.isdisjoint(re.split(r"\W", row.host)))
        for row in unlisted_rows
    }
    assert verdicts == {("allow", True), ("block", False)}
