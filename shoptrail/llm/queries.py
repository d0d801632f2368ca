"""Queries that run each corpus operator on a full input table with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2

from shoptrail.llm.decontamination import build_contamination_report
from shoptrail.llm.embeddings import cluster_embeddings
from shoptrail.llm.licenses import scan_licenses
from shoptrail.llm.lines import remove_repeated_lines
from shoptrail.llm.mixing import cycled_weights, plan_mix
from shoptrail.llm.simhash import cluster_by_simhash
from shoptrail.llm.substrings import remove_repeated_passages
from shoptrail.llm.token_store import write_token_store
from shoptrail.llm.toxicity import toxicity_score, train_toxicity
from shoptrail.llm.urls import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    label_from_blocklists,
    mine_block_rules,
)
from shoptrail.sources.inputs import input_path
from shoptrail.sources.scratch import scratch_folder

TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 2
SIMHASH_OPTIONS = {"shingle_words": 3, "max_bits": 2}
MIX_OPTIONS = {
    "weights": cycled_weights((3, 1, 2)),
    "total_share": 1.5,
    "max_epochs": 2,
}
PASSAGE_WORDS = 35
MAX_LINE_EDITS = 2
MIN_COSINE = 0.9
FOLDS = 5
SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
BLOCKED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and read each one back through the index."""
    return stored_token_digests(read_table(spark, data_dir, "documents"))


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the vocabulary file path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def stored_token_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store to shared scratch; return each row's start, n_tokens and checksum."""
    spark = docs.sparkSession
    tokenizer_file = tokenizer_path(tokenizer_dir)
    store = write_token_store(
        docs, scratch_folder(spark, "tokens"), tokenizer_file, END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return store.read(spark).select("doc_id", "start", "n_tokens", checksum)


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        read_table(spark, data_dir, "documents"), **SIMHASH_OPTIONS
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_OPTIONS)
    sampled_words = (col("size") * col("repeats")).alias("taken")
    return plan.select(
        "document.doc_id", "size", "source_size", "target", sampled_words, "repeats"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), PASSAGE_WORDS
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, allowing edits to 20% of the item's words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the site rules, falling back to rules mined from blocklist labels."""
    pages = read_table(spark, data_dir, "pages")
    mined_rules = mine_block_rules(
        label_from_blocklists(pages, SITE_RULES, BLOCKED_HOST_WORDS)
    )
    return classify_urls(pages, SITE_RULES, mined_rules)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its cluster."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), MIN_COSINE)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 2 of an earlier line."""
    return remove_repeated_lines(
        read_table(spark, data_dir, "documents"), MAX_LINE_EDITS
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document and the positions of base phrase matches."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("detections", lambda d: d["is_base"])
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with one of five folds held out."""
    is_held_out = (
        crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    ).eqNullSafe(0)
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    score = toxicity_score(train_toxicity(docs, labels.filter(~is_held_out)))
    scored = docs.select("doc_id", is_held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
