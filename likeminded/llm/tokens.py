"""Tokenization with the ``tokenizers`` library, caching token ids per distinct word."""

import json
import os
import string
import zlib
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from likeminded.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    strings_to_buffers,
    strings_from_buffers,
)

# The cache is scanned once per text chunk, so chunks are larger here than in other modules.
CHUNK_BYTES = 3 << 20
CACHE_BYTES = 64 << 20

Encode = Callable[[pa.Array], pa.ListArray]

_WORDS_PER_CALL = 32
_CALLS_PER_BATCH = 256

# Normalizer and pre-tokenizer configs known to split text at every `_word_offsets` boundary.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_CACHEABLE_CONFIGS = (
    (None, _BYTE_LEVEL | {"use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                _BYTE_LEVEL | {"use_regex": False},
            ],
        },
    ),
)

_BEFORE_SPACE, _BEFORE_PUNCTUATION = 1, 2
_SPLIT_AFTER_FLAGS = np.zeros(256, np.uint8)
_SPLIT_AFTER_FLAGS[list((string.digits + string.punctuation).encode())] = _BEFORE_SPACE
_SPLIT_AFTER_FLAGS[list(string.ascii_letters.encode())] = (
    _BEFORE_SPACE | _BEFORE_PUNCTUATION
)
_SPLIT_BEFORE_FLAGS = np.zeros(256, np.uint8)
_SPLIT_BEFORE_FLAGS[list(string.whitespace.encode())] = _BEFORE_SPACE
_SPLIT_BEFORE_FLAGS[list(b'!"#$%&()*,-.:;?')] = _BEFORE_PUNCTUATION
_LATIN_1_LEAD = 0xC3


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def make_encoder(spark: SparkSession, path: str, end_id: int) -> Encode:
    """Return an executor-side function that tokenizes each text and appends ``end_id``.

    No other special tokens are added. The tokenizer file is read on the driver and broadcast, so
    executors don't need a local copy.
    """
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda texts: _get_worker_encoder(definition.value).encode(texts, end_id)


def ids_crc32(ids: pa.ListArray) -> list[int]:
    """Return the CRC-32 of each list of ids, encoded as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    return [
        zlib.crc32(values[start:end])
        for start, end in pairwise(ids.offsets.to_pylist())
    ]


class CachingEncoder:
    """Tokenizer wrapper that caches ids per word and produces the same ids as full-text encoding.

    Most words in a corpus recur, and caching is safe as long as no token spans two words. If that
    isn't known to hold for a tokenizer, the encoder falls back to tokenizing full texts.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_word_caching(json.loads(definition))
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Return the token ids of each non-null text, followed by ``end_id``."""
        data, text_offsets = strings_to_buffers(texts)
        if self._word_by_word:
            word_offsets = _word_offsets(data, text_offsets)
        else:
            word_offsets = np.unique(text_offsets)
        words = strings_from_buffers(data, word_offsets).dictionary_encode()
        cache_idx = self._look_up(words.dictionary)
        cached_ids = self._ids.take(cache_idx)
        word_idx = words.indices.to_numpy()
        starts = cached_ids.offsets.to_numpy()
        lengths = np.diff(starts)[word_idx]
        ids = cached_ids.values.to_numpy()[expand_ranges(starts[word_idx], lengths)]
        offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        return pa.ListArray.from_arrays(
            offsets + np.arange(len(offsets)), terminated_ids
        )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``words``, tokenizing and caching any misses."""
        while self._words.nbytes + self._ids.nbytes > self._cache_bytes and len(
            self._words
        ):
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        if len(misses):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            new_words = words.take(misses)
            self._ids = pa.concat_arrays([self._ids, self._tokenize(new_words)])
            self._words = pa.concat_arrays([self._words, new_words])
        return cache_idx

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids.

        For speed, words are concatenated into one input where the tokenizer would split them again.
        """
        data, offsets = strings_to_buffers(words)
        is_input_boundary = np.ones(len(offsets), bool)
        if self._word_by_word:
            is_input_boundary[1:-1] = ~np.isin(
                offsets[1:-1], _word_offsets(data, offsets[:1])
            )
            is_input_boundary[::_WORDS_PER_CALL] = True
        inputs = strings_from_buffers(data, offsets[is_input_boundary]).to_pylist()
        ids, starts = [], []
        for batch_start in range(0, len(inputs), _CALLS_PER_BATCH):
            batch = inputs[batch_start : batch_start + _CALLS_PER_BATCH]
            for encoding in self._tokenizer.encode_batch(
                batch, add_special_tokens=False
            ):
                ids.append(encoding.ids)
                starts += [start for start, _ in encoding.offsets]
        char_offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
        starts = (
            np.repeat(
                char_offsets[is_input_boundary][:-1],
                [len(input_ids) for input_ids in ids],
            )
            + starts
        )
        values = np.fromiter(chain.from_iterable(ids), np.int32)
        return pa.ListArray.from_arrays(np.searchsorted(starts, char_offsets), values)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> CachingEncoder:
    """Return the worker process's shared encoder, so its cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachingEncoder(definition)


def _word_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of word boundaries in UTF-8 data.

    Splits between a visible character and whitespace, and between a letter and punctuation.
    """
    split_flags = _SPLIT_AFTER_FLAGS[data[:-1]]
    split_flags[1:] |= data[:-2] == _LATIN_1_LEAD
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_flags & _SPLIT_BEFORE_FLAGS[data[1:]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _supports_word_caching(definition: dict) -> bool:
    def is_cache_safe(token: dict) -> bool:
        data = np.frombuffer(f"a{token['content']}".encode(), np.uint8)
        has_no_flags = not any(
            token[flag] for flag in ("lstrip", "rstrip", "single_word", "normalized")
        )
        return has_no_flags and len(_word_offsets(data, np.zeros(1, int))) == 1

    is_known_config = (
        definition["normalizer"],
        definition["pre_tokenizer"],
    ) in _WORD_CACHEABLE_CONFIGS
    return (
        is_known_config
        and not definition["post_processor"]
        and all(map(is_cache_safe, definition["added_tokens"]))
    )
