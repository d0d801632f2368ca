"""Train a subword classifier on toxicity labels and use it to score a corpus."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    greatest,
    lit,
    log,
    xxhash64,
)

from shoptrail.llm.arrays import slice_text_batches
from shoptrail.llm.documents import text_or_empty
from shoptrail.llm.subwords import (
    BUCKETS,
    PADDING,
    SubwordBags,
    SubwordClassifier,
    HashedSubwords,
)
from shoptrail.sources.scratch import checkpoint, scratch_scope, scratch_table

# Critical value of the likelihood-ratio test (G-test) at p = 0.001.
MIN_ASSOCIATION = 10.83

# A subword also needs this toxic-to-clean frequency ratio and must occur in this many toxic texts.
MIN_LIFT = 2
MIN_TOXIC_TEXTS = 3

# Fixed-point scale factor. Integer weights make sums independent of aggregation order.
WEIGHT_PARTITIONS = 64


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    dimensions: int = 8,
    steps: int = 200,
) -> SubwordClassifier:
    """Fit a classifier on at most `max_rows` distinct labelled texts, without truncating them.

    `labels` has columns doc_id and toxic (0 or 1). Texts are deduplicated and sampled by text hash.
    Subwords are counted on the executors, and every subword significantly associated with toxic
    texts gets an embedding. Model size is bounded only by the number of hash buckets.

    Null labels and ids are ignored. An id with conflicting labels is toxic, and a text is toxic if
    at least half of its labelled ids are. If either class is missing, all texts get the same score.
    """
    labels_by_doc = labels.filter(col("toxic").isin(0, 1)).groupBy("doc_id")
    texts = docs.select("doc_id", text_or_empty()).withColumn(
        "digest", xxhash64("text")
    )
    text_labels = (
        labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
        .join(texts.select("doc_id", "digest").distinct(), "doc_id")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
    )
    sampled_labels = checkpoint(text_labels.orderBy("digest").limit(max_rows))
    sampled_texts = texts.join(broadcast(sampled_labels), ["doc_id", "digest"])
    with scratch_scope():
        sample = scratch_table(
            sampled_texts.groupBy("digest", "toxic").agg(F.max("text").alias("text"))
        )
        vocabulary = _select_vocabulary(sample)
        return SubwordClassifier.fit(
            vocabulary, _build_subword_bags(sample, vocabulary), dimensions, steps
        )


def toxicity_score(model: SubwordClassifier) -> Column:
    """Return the probability that a row's full `text` is toxic.

    Null and empty texts are scored from the bias term alone.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        margins = model.margin_table()
        for texts in batches:
            slices = slice_text_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate(
                    [model.scores(batch["text"], margins) for batch in slices]
                )
            )

    return arrow_udf(score, "double")(text_or_empty())


def drop_toxic(
    docs: DataFrame, model: SubwordClassifier, threshold: float = 0.5
) -> DataFrame:
    """Return the rows scoring below `threshold`, unchanged. Scores depend only on the text."""
    return docs.filter(toxicity_score(model) < threshold)


def _count_subwords_per_text(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        HashedSubwords(batch["text"].slice(row, 1)).counts()
        for row in range(len(batch))
    )


def _compute_subword_weights(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each bucket's weight in clean and toxic texts, and its toxic document frequency.

    Each text contributes the square root of its count, so repetition matters but no text dominates.
    """
    weights = np.zeros((2, BUCKETS), np.int64)
    toxic_doc_freq = np.zeros(BUCKETS, np.int32)
    for batch in batches:
        for label, (buckets, counts) in zip(
            batch["toxic"].to_pylist(), _count_subwords_per_text(batch)
        ):
            weights[label, buckets] += np.rint(
                WEIGHT_PARTITIONS * np.sqrt(counts)
            ).astype(np.int64)
            if label:
                toxic_doc_freq[buckets] += 1
    used_buckets = np.flatnonzero(weights.any(axis=0))
    names = ["bucket", "clean", "toxic", "toxic_texts"]
    yield pa.record_batch(
        [
            used_buckets,
            *(label_weights[used_buckets] for label_weights in weights),
            toxic_doc_freq[used_buckets],
        ],
        names=names,
    )


def _select_vocabulary(sample: DataFrame) -> np.ndarray:
    """Return the sorted hash buckets that are significantly overrepresented in toxic texts."""

    def entropy(*counts: Column) -> Column:
        terms = [n * log(greatest(n, lit(1))) for n in (sum(counts), *counts)]
        return (terms[0] - sum(terms[1:])) / WEIGHT_PARTITIONS

    weights = scratch_table(
        sample.mapInArrow(
            _compute_subword_weights,
            "bucket long, clean long, toxic long, toxic_texts int",
        )
        .groupBy("bucket")
        .agg(*[F.sum(name).alias(name) for name in ("clean", "toxic", "toxic_texts")])
    )
    clean, toxic = col("clean"), col("toxic")
    totals = weights.agg(F.sum(clean), F.sum(toxic)).first()
    total_clean, total_toxic = (lit(float(total or 0)) for total in totals)
    complement_entropy = entropy(total_clean - clean, total_toxic - toxic)
    g_statistic = 2 * (
        entropy(total_clean, total_toxic) - entropy(clean, toxic) - complement_entropy
    )
    significant_buckets = (
        weights.filter(col("toxic_texts") >= MIN_TOXIC_TEXTS)
        .filter(toxic * total_clean > MIN_LIFT * clean * total_toxic)
        .filter(g_statistic >= MIN_ASSOCIATION)
        .select("bucket")
    )
    return np.array(
        sorted(row.bucket for row in significant_buckets.collect()), np.int64
    )


def _compute_term_frequencies(
    vocabulary: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns, frequencies = [], []
        for buckets, counts in _count_subwords_per_text(batch):
            _, vocab_indices, bucket_indices = np.intersect1d(
                vocabulary, buckets, True, return_indices=True
            )
            columns.append(vocab_indices.astype(np.int32))
            frequencies.append(
                (counts[bucket_indices] / (counts.sum() + PADDING)).astype(np.float32)
            )
        yield (
            batch.drop_columns("text")
            .append_column("columns", pa.array(columns, pa.list_(pa.int32())))
            .append_column("shares", pa.array(frequencies, pa.list_(pa.float32())))
        )


def _build_subword_bags(sample: DataFrame, vocabulary: np.ndarray) -> SubwordBags:
    schema = "digest long, toxic int, columns array<int>, shares array<float>"
    table = (
        sample.mapInArrow(partial(_compute_term_frequencies, vocabulary), schema)
        .toArrow()
        .sort_by("digest")
    )
    columns, frequencies = (
        table[name].combine_chunks() for name in ("columns", "shares")
    )
    arrays = (
        table["toxic"],
        columns.value_parent_indices(),
        columns.flatten(),
        frequencies.flatten(),
    )
    return SubwordBags(*(array.to_numpy() for array in arrays))
