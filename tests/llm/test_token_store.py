import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptrail.llm.encoding import Encoder, load_tokenizer_state
from shoptrail.llm.perfect_hash import (
    assign_buckets,
    find_pilots,
    compute_fingerprints,
    assign_slots,
)
from shoptrail.llm.token_store import TokenStore, write_token_store
from tests.llm.corpus import make_documents_df, edge_case_rows, make_unique_text

FRAGMENTS = [
    *"a1.é日 \n\t\r\x1f\x85\xa0 　\U0001f600'",
    "'s",
    "  ",
    "<|endoftext|>",
    "the",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def state():
    return load_tokenizer_state(tokenizer_path())


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_per_word_encoding_matches_full_text_encoding(state, texts):
    expected = [
        state["tokenizer"].encode(text, add_special_tokens=False).ids for text in texts
    ]
    for cache in ({}, state["memo"]):
        packed_ids = Encoder("<u2", **{**state, "memo": cache}).encode(pa.array(texts))
        assert [np.frombuffer(ids, "<u2").tolist() for ids in packed_ids] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 10, 50_000])
def test_hash_is_minimal_and_perfect(count):
    fingerprints = compute_fingerprints(np.arange(count) * 7 - 20)
    pilots = find_pilots(fingerprints)[assign_buckets(fingerprints, count)]
    assert sorted(assign_slots(fingerprints, pilots, count)) == list(range(count))


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_round_trip_preserves_edge_case_rows(spark, tmp_path, name, end_id):
    rows = [
        *edge_case_rows(),
        *[(n, make_unique_text(n, n % 17)) for n in range(200, 0, -1)],
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    store_dir = str(tmp_path / "a store")
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id))
        for doc_id, text in rows
    ]
    write_token_store(
        make_documents_df(spark, rows), store_dir, tokenizer_path(name), end_id
    )
    store = TokenStore.open(store_dir)
    stored_rows = sorted(store.read(spark).collect(), key=lambda row: row.start)
    token_ids = [tuple(np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows]

    assert Counter(zip((row.doc_id for row in stored_rows), token_ids)) == Counter(
        expected
    )
    non_null_doc_ids = sorted(doc_id for doc_id, _ in rows if doc_id is not None)
    assert [row.doc_id for row in stored_rows] == [*non_null_doc_ids, None, None]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        list(map(len, token_ids))
    ).tolist()
    shard_bytes = b"".join(
        Path(store_dir, file).read_bytes() for file, size in store.shards if size
    )
    assert np.array_equal(
        np.frombuffer(shard_bytes, store.id_type), np.concatenate(token_ids)
    )
    first_tokens_by_id = {
        row.doc_id: tokens
        for row, tokens in reversed(list(zip(stored_rows, token_ids)))
    }
    assert all(
        tuple(store.get(doc_id)) == first_tokens_by_id[doc_id]
        for doc_id in non_null_doc_ids
    )


def test_missing_keys_are_rejected_by_fingerprint(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, make_unique_text(n, 3)) for n in range(0, 100, 2)]
    )
    store = write_token_store(docs_df, str(tmp_path), tokenizer_path(), 2)
    assert [n for n in range(100) if store.get(n) is not None] == list(range(0, 100, 2))
    lookup_keys_df = spark.createDataFrame(
        [(4,), (4,), (5,), (None,), (98,)], "doc_id int"
    )
    assert sorted(row.doc_id for row in store.lookup(lookup_keys_df).collect()) == [
        4,
        98,
    ]
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, str(tmp_path), tokenizer_path(), 2)


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        make_documents_df(spark, []), str(tmp_path), tokenizer_path(), 2
    )
    assert store.shards == [] and store.get(1) is None
    assert (
        store.read(spark).isEmpty()
        and store.lookup(spark.range(3).toDF("doc_id")).isEmpty()
    )
