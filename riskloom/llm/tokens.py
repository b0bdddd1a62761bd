"""Encode texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from riskloom.llm.arrays import sizes_to_offsets
from riskloom.llm.texts import flatten_bytes, split_bytes

# Limits for each worker's word-to-token-ids cache, which uses about 40 MB when full.
MAX_CACHED_WORDS = 250_000
MAX_CACHED_WORD_BYTES = 24
_WORDS_PER_CALL = 256


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the tokenizer uses the standard byte-level split and preserves the input bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
    )


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Mark positions where the byte-level pre-tokenizer splits regardless of wider context."""
    printable = (data > 0x20) & (data < 0x7F)
    letter = (data | 0x20) - np.uint8(ord("a")) < 26
    space, newline = data == 0x20, data == 0x0A
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (
        printable[:-1] & (space | newline)[1:] | letter[:-1] & (printable & ~letter)[1:]
    )
    is_start[:-2] |= space[:-1] & printable[1:]
    is_start[2:-1] |= printable[:-2] & newline[1:-1] & printable[2:]
    return is_start


class Encoder:
    """A faster way to get the ids of ``Tokenizer.encode`` with ``add_special_tokens=False``.

    A byte-level tokenizer encodes words independently, so each distinct word is encoded only once.
    Other tokenizers, and texts that contain an added token, fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Each task has one core, so the library's own threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _is_plain_byte_level(json.loads(tokenizer_json))
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added = [token.content.encode() for token in added_tokens]
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of all texts, and the per-text offsets."""
        sanitized = [
            text.decode(errors="replace").encode() for text in texts.to_pylist()
        ]
        needs_fallback = [
            not self._by_word or any(token in t for token in self._added)
            for t in sanitized
        ]
        fast_path_texts = pa.array(
            [b"" if skip else t for t, skip in zip(sanitized, needs_fallback)],
            pa.large_binary(),
        )
        encoded = self._encode_by_word(fast_path_texts).to_pylist()
        for index in np.flatnonzero(needs_fallback):
            encoded[index] = self._ids([[sanitized[index].decode()]]).tobytes()
        ids, offsets = flatten_bytes(pa.array(encoded, pa.large_binary()))
        return ids.view(np.uint32), offsets // 4

    def _ids(self, sequences: list[list[str]]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(
            sequences, is_pretokenized=True, add_special_tokens=False
        )
        return np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_start = _mark_word_starts(data)
        is_start[text_offsets] = True
        boundaries = np.flatnonzero(is_start)
        words = split_bytes(data, boundaries).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.array(list(map(self._known.get, distinct_words)), object)
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[indices] = self._learn(distinct_words[indices].tolist())
        ids, word_offsets = flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return split_bytes(ids, word_offsets[np.searchsorted(boundaries, text_offsets)])

    def _learn(self, words: list[bytes]) -> np.ndarray:
        ids = self._ids([list(map(bytes.decode, words))])
        token_byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        word_offsets = np.searchsorted(
            token_byte_offsets, sizes_to_offsets(list(map(len, words)))
        )
        encoded = split_bytes(ids, 4 * word_offsets).to_numpy(zero_copy_only=False)
        if len(self._known) < MAX_CACHED_WORDS:
            self._known.update(
                entry
                for entry in zip(words, encoded)
                if len(entry[0]) <= MAX_CACHED_WORD_BYTES
            )
        return encoded
