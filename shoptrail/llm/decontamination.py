"""Benchmark decontamination of training documents using word-level fuzzy matching.

An item that allows k edits is split into k + 1 n-grams, so any matching passage contains at least
one of them unchanged. Exact n-gram matches identify candidate regions, and Myers' bit-parallel
algorithm (1999) computes the exact edit distance within each region.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from shoptrail.llm.arrays import slice_text_batches
from shoptrail.llm.documents import (
    DOC_KEY,
    DOC_KEY_FIELDS,
    select_keyed_texts,
    text_or_empty,
    drop_documents_by_key,
)
from shoptrail.llm.joins import join_stored
from shoptrail.llm.words import Words, rolling_hashes
from shoptrail.operators.frames import union_all
from shoptrail.sources.scratch import scratch_table

BLOCK_BYTES = 16 << 20
PREFILTER_BITS = 24
MATCH_FIELDS = (
    f"{DOC_KEY_FIELDS}, doc_id long, item_id long, distance long, end_word long"
)


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find the items of `benchmark` (item_id, text) that occur anywhere in each document.

    Words are case-insensitive runs of letters and digits. A passage matches if its word-level edit
    distance to the item is at most `error_rate` times the item's word count. Null items and those
    shorter than `min_words` are skipped because they would match by chance. The benchmark is sent
    to tasks in blocks of about `block_bytes`, and each block requires one scan of the documents.

    Returns the document key, doc_id, item_id, distance (minimum edit distance) and end_word (end
    position of the first best match). Results are deduplicated and null ids are preserved.
    """
    if not 0 <= error_rate < 1:
        raise ValueError("error_rate must be at least 0 and below 1")
    items = benchmark.select(col("item_id").cast("long"), text_or_empty()).distinct()
    total_bytes = items.agg(F.sum(octet_length("text") + 8)).first()[0] or 1
    num_blocks = math.ceil(total_bytes / block_bytes)
    texts = select_keyed_texts(docs)
    block_matches = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        index = _NgramIndex(block.toArrow(), error_rate, max(min_words, 1))
        block_matches.append(
            scratch_table(
                texts.mapInArrow(partial(_search_batches, index), MATCH_FIELDS)
            )
        )
    return union_all(block_matches).distinct()


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return doc_id, contaminated, n_items and the minimum edit distance for each input row."""
    matches = find_benchmark_items(docs, benchmark, **options)
    match_stats = matches.groupBy(*DOC_KEY).agg(
        count("*").alias("n"), F.min("distance").alias("distance")
    )
    return join_stored(
        select_keyed_texts(docs).drop("text"),
        scratch_table(match_stats),
        DOC_KEY,
        "left",
    ).select(
        "doc_id",
        col("n").isNotNull().alias("contaminated"),
        zeroifnull("n").alias("n_items"),
        "distance",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents matched by `find_benchmark_items`. Rows with empty text are kept."""
    return drop_documents_by_key(docs, find_benchmark_items(docs, benchmark, **options))


def find_best_match(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return (edit distance, end position) of the first best match of `pattern` within `text`.

    The current edit matrix column is stored as two bit vectors: its +1 and -1 vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = diag_zero & horiz_pos & full_mask
        best = min(best, (distance, end))
    return best


class _NgramIndex:
    """Index of one benchmark block, storing sorted hashes, items and offsets per n-gram length."""

    def __init__(self, items: pa.Table, error_rate: float, min_words: int):
        self.item_ids = items["item_id"].combine_chunks()
        self._words = Words.folded(items["text"].combine_chunks())
        self._sizes = np.diff(self._words.bounds).tolist()
        self._budgets = [int(size * error_rate) for size in self._sizes]
        ngrams_by_length = defaultdict(list)
        for item_idx, (size, max_edits) in enumerate(zip(self._sizes, self._budgets)):
            if size >= min_words:
                for start, end in pairwise(
                    i * size // (max_edits + 1) for i in range(max_edits + 2)
                ):
                    ngrams_by_length[end - start].append((item_idx, start))
        self._pieces, word_hashes = {}, self._words.hashes()
        for length, ngrams in ngrams_by_length.items():
            ngrams = np.array(ngrams)
            starts = self._words.bounds[ngrams[:, 0]] + ngrams[:, 1]
            hashes = rolling_hashes(word_hashes, length)[starts]
            order = np.argsort(hashes)
            self._pieces[length] = hashes[order], ngrams[order]

    def sieve(self) -> np.ndarray:
        """Build a prefilter of n-gram hash prefixes so most positions skip the binary search."""
        prefilter = np.zeros(1 << PREFILTER_BITS, bool)
        for hashes, _ in self._pieces.values():
            prefilter[hashes >> (64 - PREFILTER_BITS)] = True
        return prefilter

    def matches(
        self, words: Words, prefilter: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (text index, item index, distance, end word) for matches within the edit limit."""
        for (text_idx, item_idx), candidate_starts in self._hits(
            words, prefilter
        ).items():
            text_start, text_end = words.bounds[text_idx : text_idx + 2].tolist()
            size = self._sizes[item_idx]
            max_edits = self._budgets[item_idx]
            regions = []
            for candidate in sorted(candidate_starts):
                start = max(candidate - max_edits, text_start)
                stop = min(candidate + size + max_edits, text_end)
                if regions and start <= regions[-1][1]:
                    start = regions.pop()[0]
                regions.append((start, stop))
            pattern = self._words.between(*self._words.bounds[item_idx : item_idx + 2])
            results = (
                (find_best_match(pattern, words.between(lo, hi)), lo)
                for lo, hi in regions
            )
            distance, end_word = min(
                (edits, lo + match_end - text_start)
                for (edits, match_end), lo in results
            )
            if distance <= max_edits:
                yield text_idx, item_idx, distance, end_word

    def _hits(
        self, words: Words, prefilter: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to candidate start positions from n-gram hash matches."""
        word_hashes = words.hashes()
        candidate_starts = defaultdict(set)
        for length, (ngram_hashes, ngrams) in self._pieces.items():
            hashes = rolling_hashes(word_hashes, length)
            positions = np.flatnonzero(
                prefilter[(hashes >> (64 - PREFILTER_BITS)).view(np.int64)]
            )
            lower_bounds = np.searchsorted(ngram_hashes, hashes[positions], "left")
            upper_bounds = np.searchsorted(ngram_hashes, hashes[positions], "right")
            text_indices = np.searchsorted(words.bounds, positions, "right") - 1
            hits = np.column_stack(
                (text_indices, positions, lower_bounds, upper_bounds)
            )[lower_bounds < upper_bounds]
            for text_idx, position, lo, hi in hits.tolist():
                for item_idx, offset in ngrams[lo:hi].tolist():
                    candidate_starts[text_idx, item_idx].add(position - offset)
        return candidate_starts


def _search_batches(
    index: _NgramIndex, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefilter = index.sieve()
    for batch in slice_text_batches(batches):
        if matches := list(index.matches(Words.folded(batch["text"]), prefilter)):
            text_indices, item_indices, distances, end_words = map(
                pa.array, zip(*matches)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(text_indices)
                        for name in (*DOC_KEY, "doc_id")
                    },
                    "item_id": index.item_ids.take(item_indices),
                    "distance": distances,
                    "end_word": end_words,
                }
            )
