"""Encoding of texts to token ids with the `tokenizers` library."""

import json
import re
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from shoptrail.llm.arrays import to_utf8_bytes, strings_from_offsets, sizes_to_offsets

MAX_CACHE_ENTRIES = 1_000_000
PIECES_PER_CALL = 32


def load_tokenizer_state(path: str) -> dict:
    """Load the state for an `Encoder`. Broadcast it so all tasks on a worker share one cache."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    return {
        "tokenizer": tokenizer,
        "token_bytes": token_bytes,
        "memo": (
            {} if _can_split_on_whitespace(json.loads(tokenizer.to_str())) else None
        ),
    }


def _can_split_on_whitespace(config: dict) -> bool:
    """Check for plain byte-level BPE, where no token spans a word and the whitespace after it."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model["type"]) == ("ByteLevel", "BPE")
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Encodes texts as packed token ids without adding special tokens.

    Byte-level BPE tokenizes each word independently, so for those tokenizers texts are split into
    words and each distinct word is encoded once. This gives the same ids as encoding the whole
    text, at a fraction of the cost.
    """

    def __init__(
        self,
        id_dtype: str,
        tokenizer: Tokenizer,
        token_bytes: np.ndarray,
        memo: dict | None,
    ):
        self._id_type = np.dtype(id_dtype)
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._memo = memo

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._memo is None:
            return [
                np.array(self._ids(text), self._id_type).tobytes()
                for text in texts.tolist()
            ]
        utf8_texts = to_utf8_bytes(texts)
        data = b"".join(utf8_texts)
        text_offsets = sizes_to_offsets(list(map(len, utf8_texts)))
        split_offsets = _piece_offsets(data, text_offsets)
        pieces = strings_from_offsets(data, split_offsets).dictionary_encode()
        packed = pa.array(
            self._recall(to_utf8_bytes(pieces.dictionary)), pa.large_binary()
        )
        _, offsets, ids = packed.take(pieces.indices).buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return [ids[start:end].to_pybytes() for start, end in pairwise(bounds.tolist())]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _recall(self, pieces: list[bytes]) -> list[bytes]:
        """Return the packed token ids of distinct pieces, encoding only cache misses."""
        cached = list(map(self._memo.get, pieces))
        new_entries = self._encode_pieces(
            [piece for piece, ids in zip(pieces, cached) if ids is None]
        )
        self._memo.update(
            islice(new_entries.items(), max(MAX_CACHE_ENTRIES - len(self._memo), 0))
        )
        return [ids or new_entries[piece] for piece, ids in zip(pieces, cached)]

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode pieces in batches, concatenating them only where token boundaries are preserved."""
        data = b"".join(pieces)
        offsets = sizes_to_offsets(list(map(len, pieces)))
        is_batch_boundary = ~np.isin(offsets, _piece_offsets(data, offsets[:0]))
        is_batch_boundary[::PIECES_PER_CALL] = is_batch_boundary[-1] = True
        batch_texts = (
            data[start:end].decode()
            for start, end in pairwise(offsets[is_batch_boundary].tolist())
        )
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, batch_texts)), self._id_type
        )
        bounds = (
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * ids.itemsize
        )
        packed = ids.tobytes()
        return dict(
            zip(pieces, (packed[start:end] for start, end in pairwise(bounds.tolist())))
        )


def _piece_offsets(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of text boundaries and of spaces or newlines after known non-whitespace."""
    padded = np.frombuffer(b"   " + data + b" ", np.uint8)
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    # No whitespace character has a UTF-8 lead byte in C3-DF (two bytes) or E4-EF (three bytes).
    follows_non_whitespace = (
        (prev1 - 0x21 < 0x5E) | (prev2 - 0xC3 < 0x1D) | (prev3 - 0xE4 < 0x0C)
    )
    is_boundary = follows_non_whitespace & (
        (current == ord(" ")) | (current == ord("\n"))
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
