"""Exact substring deduplication using super-k-mer partitioning.

A window's minimiser is the smallest hash among its word n-grams, so equal windows have equal
minimisers. Consecutive windows that share one are shuffled to its bucket as a single string, a
super-k-mer. This shuffles about three times the text size instead of one copy per window. Each
bucket then sorts its windows and counts them exactly. See Deorowicz et al., "KMC 2" (2015).

Strings are deduplicated map-side before the shuffle. A minimiser inside boilerplate can still be
shared by many distinct strings and cause skew. A counting pass finds these hot keys, and their
windows are partitioned individually.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    octet_length,
    sort_array,
    struct,
)

from shoptrail.llm.arrays import (
    to_utf8_bytes,
    sizes_to_offsets,
    concat_ranges,
    find_run_boundaries,
    splitmix64_finalize,
    slice_text_batches,
)
from shoptrail.llm.documents import DOC_KEY, DOC_KEY_FIELDS, select_keyed_texts
from shoptrail.llm.joins import join_stored
from shoptrail.llm.words import Words, rolling_hashes
from shoptrail.operators.skew import task_count
from shoptrail.sources.scratch import scratch_table

MINIMISER_WORDS = 4
CHUNK_SOURCE_BYTES = 4 << 20

# The list of hot minimisers is sent to every task, so it is limited to the heaviest ones. It only
# affects partitioning, never the results.
MAX_HOT_KEYS = 1 << 20

SPAN_COLUMNS = (*DOC_KEY, "first_word", "end_word")
SPAN_FIELDS = f"{DOC_KEY_FIELDS}, first_word int, end_word int"
SPAN_DTYPE = np.dtype(
    [*zip(SPAN_COLUMNS, ("<i8", "<i8", "<i4", "<i4")), ("repeated", "?")]
)


def remove_repeated_passages(
    docs: DataFrame, window_size: int = 35, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every sequence of `window_size` consecutive words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including repeats within a document, and duplicates are detected on the original
    input. Each bucket handles the windows of about `bucket_bytes` of text.

    Returns one row per input row: doc_id, n_words, n_removed, spans (the removed word ranges,
    zero-based and end-exclusive) and text (the remaining words, joined by spaces). A null or empty
    text has no words. A duplicate row counts as a second occurrence. Null and duplicate ids get no
    special handling.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one word")
    texts = select_keyed_texts(docs)
    spans = _find_repeated_spans(texts.drop("doc_id"), window_size, bucket_bytes)
    doc_spans = spans.groupBy(*DOC_KEY).agg(
        collect_set(struct(*SPAN_COLUMNS[2:])).alias("spans")
    )
    return (
        join_stored(texts, scratch_table(doc_spans), DOC_KEY, "left")
        .select("doc_id", "text", sort_array("spans").alias("spans"))
        .mapInArrow(
            _remove_spans,
            "doc_id long, n_words long, n_removed long, "
            "spans array<struct<first_word: long, end_word: long>>, text string",
        )
    )


def _find_repeated_spans(
    texts: DataFrame, window_size: int, bucket_bytes: int
) -> DataFrame:
    """Return possibly overlapping word ranges that together cover all repeated windows."""
    num_tasks = task_count(texts.sparkSession)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitioner = _WindowPartitioner(
        window_size,
        buckets=num_tasks * max(math.ceil(total_bytes / bucket_bytes / num_tasks), 1),
    )
    hot_keys = (
        texts.select("text")
        .mapInArrow(partitioner.loads, "minimiser long, bytes long")
        .groupBy("minimiser")
        .agg(F.sum("bytes").alias("bytes"))
        .filter(col("bytes") > 2 * total_bytes / partitioner.buckets)
        .orderBy(desc("bytes"), "minimiser")
        .limit(MAX_HOT_KEYS)
    )
    partitioner = replace(
        partitioner, crowded=hot_keys.toArrow()["minimiser"].to_numpy()
    )
    return (
        texts.mapInArrow(
            partitioner.parcels, "bucket int, places binary, strings binary"
        )
        .repartitionById(num_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partitioner.count_buckets, SPAN_FIELDS)
    )


@dataclass(frozen=True)
class _WindowPartitioner:
    """Assigns windows to buckets and provides the map-side and reduce-side task functions."""

    window: int
    buckets: int
    crowded: np.ndarray = field(
        default_factory=lambda: np.empty(0, np.int64), compare=False
    )

    def loads(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the minimiser and byte size of each super-k-mer, deduplicated per batch slice."""
        for batch in slice_text_batches(batches, CHUNK_SOURCE_BYTES):
            words = Words(to_utf8_bytes(batch["text"]))
            hashes = words.hashes()
            starts, ends, minimisers = self._super_kmers(words, hashes)
            prefix_sums = sizes_to_offsets(hashes.view(np.int64))
            unique_idx = np.unique(
                prefix_sums[ends] - prefix_sums[starts], return_index=True
            )[1]
            sizes = words.starts[ends] - words.starts[starts]
            yield pa.record_batch(
                {"minimiser": minimisers[unique_idx], "bytes": sizes[unique_idx]}
            )

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield one row per slice and bucket, with its compressed super-k-mers and their spans.

        Only the first occurrence of a string includes its text. Duplicates are sent as an empty
        string, which marks them as repeated, and can go to any bucket.
        """
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in slice_text_batches(batches, CHUNK_SOURCE_BYTES):
            words = Words(to_utf8_bytes(batch["text"]))
            starts, ends, partition_keys = self._routed(words)
            if not len(starts):
                continue
            strings, seen = words.joined(starts, ends), {}
            first_idx = np.array(
                [seen.setdefault(string, i) for i, string in enumerate(strings)]
            )
            dup_idx = np.flatnonzero(first_idx != np.arange(len(strings)))
            strings = np.array(strings, object)
            strings[dup_idx], partition_keys[dup_idx] = (
                b"",
                partition_keys[dup_idx] + dup_idx,
            )

            text_idx = np.searchsorted(words.bounds, starts, "right") - 1
            spans = np.zeros(len(strings), SPAN_DTYPE)
            for name in DOC_KEY:
                spans[name] = batch[name].to_numpy()[text_idx]
            spans["first_word"] = starts - words.bounds[text_idx]
            spans["end_word"] = ends - words.bounds[text_idx]
            spans["repeated"][first_idx[dup_idx]] = True

            buckets = splitmix64_finalize(partition_keys.view(np.uint64)) % np.uint64(
                self.buckets
            )
            order = np.argsort(buckets, kind="stable")
            buckets, spans, strings = buckets[order], spans[order], strings[order]
            bounds = find_run_boundaries(buckets)
            yield pa.record_batch(
                {
                    "bucket": buckets[bounds[:-1]].astype(np.int32),
                    "places": [spans[a:b].tobytes() for a, b in pairwise(bounds)],
                    "strings": [
                        compress(b"\n".join(strings[a:b])) for a, b in pairwise(bounds)
                    ],
                }
            )

    def count_buckets(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            for spans in self._count_bucket(bucket_rows):
                if len(spans):
                    yield pa.record_batch(
                        {name: spans[name].copy() for name in SPAN_COLUMNS}
                    )

    def _super_kmers(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return (starts, ends, minimisers) for the maximal runs of windows sharing a minimiser."""
        ngram_size = min(MINIMISER_WORDS, self.window)
        starts, text_idx = words.windows(self.window)
        minimisers = _sliding_min(
            rolling_hashes(hashes, ngram_size), self.window - ngram_size + 1
        )[starts]
        bounds = find_run_boundaries(text_idx, minimisers)
        ends = starts[bounds[1:] - 1] + self.window
        return starts[bounds[:-1]], ends, minimisers[bounds[:-1]].view(np.int64)

    def _routed(self, words: Words) -> tuple[np.ndarray, ...]:
        """Key super-k-mers by minimiser, splitting hot ones into windows keyed by window hash."""
        hashes = words.hashes()
        starts, ends, minimisers = self._super_kmers(words, hashes)
        is_hot = np.isin(minimisers, self.crowded)
        if not is_hot.any():
            return starts, ends, minimisers
        window_starts = concat_ranges(
            starts[is_hot], (ends - starts)[is_hot] - self.window + 1
        )
        return (
            np.append(starts[~is_hot], window_starts),
            np.append(ends[~is_hot], window_starts + self.window),
            np.append(
                minimisers[~is_hot],
                rolling_hashes(hashes, self.window)[window_starts].view(np.int64),
            ),
        )

    def _count_bucket(self, bucket_rows: Iterable[tuple]) -> Iterator[np.ndarray]:
        """Yield the spans of a bucket's repeated windows. Only distinct strings stay in memory."""
        decompress = zstandard.ZstdDecompressor().decompress
        seen = {b"": 0}
        first_spans = [np.zeros(1, SPAN_DTYPE)]
        repeated_ids = set()
        for _, packed_spans, packed_strings in bucket_rows:
            spans = np.frombuffer(packed_spans.as_py(), SPAN_DTYPE)
            num_seen = len(seen)
            strings = decompress(packed_strings.as_py()).split(b"\n")
            string_ids = np.array(
                [seen.setdefault(string, len(seen)) for string in strings]
            )
            is_duplicate = string_ids < num_seen
            if len(seen) > num_seen:
                first_spans.append(spans[~is_duplicate])
            repeated_ids.update(string_ids[is_duplicate].tolist())
            yield spans[is_duplicate]

        spans = np.concatenate(first_spans)
        words = Words(list(seen))
        spans["repeated"][list(repeated_ids)] = True
        starts, string_idx = words.windows(self.window)
        is_repeated = spans["repeated"][string_idx] | _flag_duplicate_windows(
            words, starts, self.window
        )
        starts = starts[is_repeated]
        string_idx = string_idx[is_repeated]
        bounds = find_run_boundaries(string_idx, starts - np.arange(len(starts)))
        starts = starts[bounds[:-1]]
        string_idx = string_idx[bounds[:-1]]
        run_spans = spans[string_idx]
        run_spans["first_word"] += starts - words.bounds[string_idx]
        run_spans["end_word"] = (
            run_spans["first_word"] + np.diff(bounds) + self.window - 1
        )
        yield run_spans


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _flag_duplicate_windows(
    words: Words, starts: np.ndarray, window_size: int
) -> np.ndarray:
    """Flag duplicate windows by sorting on hash, then on text to rule out hash collisions."""
    candidates = np.flatnonzero(
        _flag_duplicates(rolling_hashes(words.hashes(), window_size)[starts])
    )
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[candidates] = _flag_duplicates(
        np.array(
            words.joined(starts[candidates], starts[candidates] + window_size), object
        )
    )
    return is_duplicate


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    order = np.argsort(values)
    sorted_values = values[order]
    is_duplicate = np.zeros(len(values), bool)
    match_idx = np.flatnonzero(sorted_values[1:] == sorted_values[:-1])
    is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
    return is_duplicate


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge each text's sorted spans and join the words outside them."""
    spans_type = pa.list_(pa.struct({"first_word": pa.int64(), "end_word": pa.int64()}))
    for batch in slice_text_batches(batches):
        words = Words(to_utf8_bytes(batch["text"]))
        merged = [_merge_spans(spans or []) for spans in batch["spans"].to_pylist()]
        cleaned = []
        for (start, end), spans in zip(pairwise(words.bounds.tolist()), merged):
            offsets = words.starts[
                [start, *(start + pos for span in spans for pos in span), end]
            ]
            cleaned.append(
                b"".join(words.data[a:b] for a, b in offsets.reshape(-1, 2).tolist())[
                    :-1
                ]
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(words.bounds),
                "n_removed": [
                    sum(end - start for start, end in spans) for spans in merged
                ],
                "spans": pa.array(merged, spans_type),
                "text": pa.array(cleaned, pa.binary()).view(pa.string()),
            }
        )


def _merge_spans(spans: list[dict]) -> list[tuple[int, int]]:
    merged = []
    for start, end in map(dict.values, spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged
