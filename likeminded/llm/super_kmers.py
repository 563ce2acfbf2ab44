"""Compact encoding of sliding word windows for the shuffle that co-locates duplicates.

A window's *minimiser* is the minimum hash of its short word n-grams. Identical windows share a
minimiser, as do most adjacent windows. A run of windows with the same minimiser, a *super-k-mer*,
is therefore shuffled as one string (Deorowicz et al., Bioinformatics 2015). Each task compresses
its strings for one destination into a *shuffle block*.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from likeminded.llm.batches import (
    lengths_to_offsets,
    find_run_offsets,
    strings_to_buffers,
    strings_from_buffers,
)
from likeminded.llm.words import WhitespaceWords, SpanHasher, mix64, window_starts

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class ShuffleBlock(NamedTuple):
    """Compressed super-k-mers, or known duplicate spans if ``strings`` is None."""

    route: int
    labels: bytes
    strings: bytes | None

    def spans(self) -> np.ndarray:
        """Return the document id and word range of each span in a block without ``strings``."""
        return _decompress_int_rows(self.labels, 3)


class SuperKmers(NamedTuple):
    """Strings of space-terminated words, with their source positions and partition keys."""

    strings: pa.Array
    doc_id: np.ndarray
    position: np.ndarray
    n_words: np.ndarray
    key: np.ndarray

    @classmethod
    def cut(
        cls, docs: pa.RecordBatch, window: int, minimiser: int, hot: pd.Index
    ) -> "SuperKmers":
        """Extract all super-k-mers. A window with a ``hot`` minimiser is keyed by its own hash."""
        words = WhitespaceWords(docs["text"])
        hasher = SpanHasher(_hash_words(words.data, words.offsets))
        first_word, row_idx = window_starts(words.first, window)
        min_hashes = hasher.sliding(minimiser)
        for _ in range(window - minimiser):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        key = mix64(min_hashes[first_word]).view(np.int64)
        if len(hot):
            is_hot = hot.get_indexer(key) >= 0
            key[is_hot] = hasher(first_word[is_hot], first_word[is_hot] + window).view(
                np.int64
            )
        runs = find_run_offsets(row_idx, key)
        first_word = first_word[runs[:-1]]
        row_idx = row_idx[runs[:-1]]
        n_words = np.diff(runs) + window - 1
        strings = _extract_substrings(
            words.data, words.offsets[first_word], words.offsets[first_word + n_words]
        )
        doc_id = docs["doc_id"].to_numpy()[row_idx]
        return cls(
            strings, doc_id, first_word - words.first[row_idx], n_words, key[runs[:-1]]
        )

    @classmethod
    def concat(cls, parts: Sequence["SuperKmers"]) -> "SuperKmers":
        """Concatenate batches of super-k-mers."""
        strings, *metadata = zip(*parts)
        return cls(pa.concat_arrays(strings), *map(np.concatenate, metadata))

    @classmethod
    def unpack(cls, blocks: Sequence[ShuffleBlock]) -> "SuperKmers":
        """Decompress shuffle blocks into one batch of super-k-mers."""
        doc_id, position, n_words, key = np.hstack(
            [_decompress_int_rows(block.labels, 4) for block in blocks]
        )
        joined = b"".join(zstandard.decompress(block.strings) for block in blocks)
        data = np.frombuffer(joined, np.uint8)
        strings = strings_from_buffers(
            data, _word_offsets(data)[lengths_to_offsets(n_words)]
        )
        return cls(strings, doc_id, position, n_words, key)

    def pack(self, n_buckets: int, buckets_per_route: int) -> Iterator[ShuffleBlock]:
        """Yield one compressed block per route.

        Strings that also occur in an earlier document in this batch are emitted as duplicate spans,
        so their text isn't shuffled.
        """
        string_id = self.strings.dictionary_encode().indices.to_numpy()
        min_doc_id = np.full(len(string_id), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, string_id, self.doc_id)
        is_duplicate = self.doc_id > min_doc_id[string_id]
        if is_duplicate.any():
            start = self.position[is_duplicate]
            spans = merge_spans(
                self.doc_id[is_duplicate], start, start + self.n_words[is_duplicate]
            )
            yield ShuffleBlock(
                -1 - int(spans[0, 0]) % n_buckets, _compress_int_rows(spans), None
            )

        bucket = self.key % n_buckets
        route = bucket // buckets_per_route
        order = np.flatnonzero(~is_duplicate)
        order = order[np.argsort(route[order], kind="stable")]
        data, offsets = strings_to_buffers(self.strings.take(order))
        metadata = np.stack([self.doc_id, self.position, self.n_words, bucket])[
            :, order
        ]
        compressor = zstandard.ZstdCompressor()
        for low, high in pairwise(find_run_offsets(route[order])):
            strings = compressor.compress(data[offsets[low] : offsets[high]])
            yield ShuffleBlock(
                int(route[order[low]]),
                _compress_int_rows(metadata[:, low:high]),
                strings,
            )

    def repeats(self, window: int) -> np.ndarray:
        """Return the spans of windows that also occur under a smaller ``doc_id`` in this batch.

        Sorting by hash filters out unique windows. The remaining candidates are sorted by their
        bytes, so hash collisions can't cause false positives.
        """
        data, string_offsets = strings_to_buffers(self.strings)
        offsets = _word_offsets(data)
        first_word, row_idx = window_starts(
            np.searchsorted(offsets, string_offsets), window
        )
        hashes = SpanHasher(_hash_words(data, offsets))(first_word, first_word + window)
        order = np.argsort(hashes)
        counts = np.diff(find_run_offsets(hashes[order]))
        candidates = order[np.repeat(counts > 1, counts)]
        first_word = first_word[candidates]
        row_idx = row_idx[candidates]

        windows = _extract_substrings(
            data, offsets[first_word], offsets[first_word + window]
        )
        rank = pc.rank(windows, tiebreaker="dense").to_numpy()
        doc_id = self.doc_id[row_idx]
        min_doc_id = np.full(len(rank) + 1, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_id, rank, doc_id)
        is_duplicate = doc_id > min_doc_id[rank]
        start = (
            self.position[row_idx]
            + first_word
            - lengths_to_offsets(self.n_words)[row_idx]
        )[is_duplicate]
        return merge_spans(doc_id[is_duplicate], start, start + window)


def merge_spans(doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans and return stacked document ids, starts and ends."""
    by_start = np.lexsort([start, doc_id])
    by_end = np.lexsort([end, doc_id])
    doc_id = doc_id[by_start]
    start = start[by_start]
    end = end[by_end]
    is_boundary = np.ones(len(start) + 1, bool)
    is_boundary[1:-1] = (doc_id[1:] != doc_id[:-1]) | (start[1:] > end[:-1])
    return np.stack(
        [doc_id[is_boundary[:-1]], start[is_boundary[:-1]], end[is_boundary[1:]]]
    )


def _word_offsets(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a fast hash of each word's length and its first, middle and last eight bytes."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    starts = offsets[:-1]
    lengths = np.diff(offsets) - 1
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_idx = np.flatnonzero(lengths > 8)
    starts = starts[long_idx]
    extra_bytes = lengths[long_idx] - 8
    middle = uint64_view[starts + extra_bytes // 2]
    last = uint64_view[starts + extra_bytes]
    hashes[long_idx] ^= mix64(mix64(middle + extra_bytes.astype(np.uint64)) ^ last)
    return hashes


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    raw_bytes = data.tobytes()
    joined = b"".join(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    )
    return strings_from_buffers(
        np.frombuffer(joined, np.uint8), lengths_to_offsets(ends - starts)
    )


def _compress_int_rows(rows: np.ndarray) -> bytes:
    """Compress integer rows by byte plane, since most planes are constant.

    The first row holds document ids, which are mostly ascending, so it is delta-encoded.
    """
    encoded = np.vstack([np.diff(rows[0], prepend=0), rows[1:]])
    planes = np.ascontiguousarray(encoded, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes())


def _decompress_int_rows(compressed: bytes, n_rows: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(8, -1)
    encoded = np.ascontiguousarray(planes.T).view("<i8").reshape(n_rows, -1)
    return np.vstack([np.cumsum(encoded[0]), encoded[1:]])
