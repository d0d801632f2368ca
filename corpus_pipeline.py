"""Preprocess raw documents into a tokenized training dataset.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory, and processes the full
output of the previous stage. Every stage except the last returns rows of `documents`.

    python corpus_pipeline.py DATA_DIR STORE_DIR [--tokenizer-dir FOLDER]
"""

import argparse
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.mixing import apply_mix_plan, plan_mix
from shoptrail.llm.queries import (
    END_ID,
    MIX_OPTIONS,
    SIMHASH_OPTIONS,
    read_table,
    stored_token_digests,
    tokenizer_path,
)
from shoptrail.llm.simhash import drop_near_duplicates
from shoptrail.llm.token_store import TokenStore, write_token_store
from shoptrail.llm.toxicity import drop_toxic, train_toxicity
from shoptrail.session import build_session
from shoptrail.sources.locations import Location
from shoptrail.sources.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, train_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_near_duplicates(docs, **SIMHASH_OPTIONS)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, which may duplicate or drop rows."""
    return apply_mix_plan(plan_mix(docs, **MIX_OPTIONS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return stored_token_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_store", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    return _apply_stages(STAGES, spark, sf_dir)


def build_training_set(
    spark: SparkSession, data_dir: str, store_dir: str, tokenizer_dir: str | None = None
) -> TokenStore:
    """Run the pipeline like `run`, but persist the token store to the new directory `store_dir`.

    Fails before reading any documents if the vocabulary is missing or `store_dir` is not empty.
    """
    tokenizer_file = tokenizer_path(tokenizer_dir)
    if not os.path.isfile(tokenizer_file):
        raise FileNotFoundError(tokenizer_file)
    if Location(spark, store_dir).entry_count():
        raise FileExistsError(store_dir)
    return write_token_store(
        _apply_stages(STAGES[:-1], spark, data_dir), store_dir, tokenizer_file, END_ID
    )


def _apply_stages(
    stages: Sequence[tuple[str, Callable]], spark: SparkSession, data_dir: str
) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in stages:
        with scratch_scope():
            stage(spark, docs, data_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a store of token ids."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("store_dir", help="a new folder that all executors can write")
    parser.add_argument(
        "--tokenizer-dir", help="the vocabulary's folder (default: TOKENIZER_DIR)"
    )
    options = vars(parser.parse_args(argv))
    store = build_training_set(build_session("corpus pipeline"), **options)
    doc_count, token_count = (
        sum(size for _, size in files) for files in (store.indexes, store.shards)
    )
    print(f"{token_count} token ids of {doc_count} documents are in {store.uri}")


if __name__ == "__main__":
    main()
