"""Tokenize batches of texts into flat arrays, avoiding a Python object per word."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.arrays import (
    to_utf8_bytes,
    sizes_to_offsets,
    concat_ranges,
    splitmix64_finalize,
)

SPACE = ord(" ")
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
OTHER_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]"
HASH_BASE = 0x9E3779B97F4A7C15


class Words:
    """A batch of texts split on runs of separator bytes, with words indexed across all texts.

    `data` holds every word followed by one space. Word i starts at byte offset `starts[i]`, and
    text t spans word indices `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE):
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        self.data = b" ".join([*texts, b""]).translate(translation_table)
        buffer = np.frombuffer(self.data, np.uint8)
        space_offsets = np.flatnonzero(buffer == SPACE)
        gaps = np.diff(space_offsets, prepend=-1)
        is_word_end = gaps > 1
        if not is_word_end.all():
            self.data = np.delete(buffer, space_offsets[~is_word_end]).tobytes()
            space_offsets = space_offsets[is_word_end]
            gaps = gaps[is_word_end]
        self.starts = sizes_to_offsets(gaps)
        self.bounds = np.searchsorted(
            space_offsets, sizes_to_offsets([len(text) + 1 for text in texts])
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into case-folded alphanumeric words, for matching that ignores formatting."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), OTHER_PUNCTUATION, " "
        )
        sharp_s = "ß".encode()
        return cls(
            [text.replace(sharp_s, b"ss") for text in to_utf8_bytes(normalized)],
            NOT_ALPHANUMERIC,
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def between(self, start: int, end: int) -> list[bytes]:
        return self.data[self.starts[start] : self.starts[end]].split()

    def joined(self, start_indices: np.ndarray, end_indices: np.ndarray) -> list[bytes]:
        """Return the space-joined words of each range. Ranges must be non-empty."""
        data = self.data
        end_offsets = (self.starts[end_indices] - 1).tolist()
        return [
            data[start:end]
            for start, end in zip(self.starts[start_indices].tolist(), end_offsets)
        ]

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start word index and text index of each `length`-word n-gram within a text."""
        counts = np.maximum(np.diff(self.bounds) - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its first and last eight bytes.

        Collisions are possible, so verify matches with an exact comparison.
        """
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = uint64_view[starts] << (64 - 8 * np.minimum(lengths, 8)).view(
            np.uint64
        )
        long_words = np.flatnonzero(lengths > 8)
        suffixes = uint64_view[starts[long_words] + lengths[long_words] - 8]
        hashes[long_words] += splitmix64_finalize(suffixes) + lengths[long_words].view(
            np.uint64
        )
        return splitmix64_finalize(hashes)


def rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of `length` values by recursive doubling."""
    if length == 1:
        return hashes
    if length % 2:
        return (
            rolling_hashes(hashes, length - 1)[:-1] * np.uint64(HASH_BASE)
            + hashes[length - 1 :]
        )
    half = length // 2
    half_hashes = rolling_hashes(hashes, half)
    return (
        half_hashes[:-half] * np.uint64(pow(HASH_BASE, half, 1 << 64))
        + half_hashes[half:]
    )
