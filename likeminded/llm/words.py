"""Vectorized tokenization of text batches into offset arrays, and hashing of arbitrary spans."""

import sys
import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from likeminded.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    strings_to_buffers,
)

LETTER = 1
CAPITAL = 2
MARK = 4
DIGIT = 8
PUNCTUATION = 16

_SPACE = 0x20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_ROW_BITS = 12
_ROW_SIZE = 1 << _ROW_BITS
_CLASSES = {"L": LETTER, "M": MARK, "N": DIGIT, "P": PUNCTUATION, "S": PUNCTUATION}


class WhitespaceWords:
    """A batch of non-null texts tokenized on ASCII whitespace.

    ``data`` holds the UTF-8 bytes, with one space after each word. Word i starts at ``offsets[i]``,
    and text t has ``counts[t]`` words starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array):
        data, text_offsets = strings_to_buffers(_append_space(texts))
        is_word_byte = (data != _SPACE) & ((data < 0x09) | (data > 0x0D))
        is_word_end = np.zeros(len(data), bool)
        is_word_end[1:] = is_word_byte[:-1] & ~is_word_byte[1:]
        self.data = np.where(is_word_byte, data, _SPACE)[is_word_byte | is_word_end]
        self.offsets = np.concatenate([[0], np.flatnonzero(self.data == _SPACE) + 1])
        self.first = np.searchsorted(np.flatnonzero(is_word_end), text_offsets)
        self.counts = np.diff(self.first)


class Characters:
    """Lowercased code points (``codes``) and character ``classes`` for a batch of non-null texts.

    Text t starts at ``offsets[t]``, and each text is followed by a space.
    """

    def __init__(self, texts: pa.Array):
        texts = _append_space(texts)
        joined = strings_to_buffers(texts)[0].tobytes().decode()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4").astype(np.intp)
        lower_case, classes = _unicode_tables()
        self.codes = lower_case[code_points]
        self.classes = classes[code_points]
        self.offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())

    def are(self, class_flags: int) -> np.ndarray:
        """Return a mask of the characters that match any of ``class_flags``."""
        return (self.classes & class_flags) != 0

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the characters selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))


class Words:
    """Tokens formed by runs of the given character classes, spanning ``starts`` to ``ends``.

    Text t has ``counts[t]`` words starting at word index ``first[t]``.
    """

    def __init__(self, characters: Characters, class_flags: int):
        boundaries = np.flatnonzero(np.diff(characters.are(class_flags), prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, characters.offsets)
        self.counts = np.diff(self.first)
        self.hash_span = SpanHasher(characters.codes)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The case-insensitive hash of each word."""
        return self.hash_span(self.starts, self.ends)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return lengths_to_parent_indices(self.counts)


class SpanHasher:
    """Computes the 64-bit Karp-Rabin hash of any span of an integer sequence in constant time."""

    def __init__(self, values: np.ndarray):
        n_rows = len(values) // _ROW_SIZE + 1
        prefix_sums = np.zeros(n_rows * _ROW_SIZE + 1, np.uint64)
        prefix_sums[1 : len(values) + 1] = values
        terms = prefix_sums[1:].reshape(n_rows, _ROW_SIZE)
        row_powers, col_powers = _build_power_tables(_BASE, n_rows)
        terms *= col_powers
        terms *= row_powers[:, None]
        self._sums = np.cumsum(prefix_sums, out=prefix_sums)[: len(values) + 1]
        self._inverses = _build_power_tables(_BASE_INVERSE, n_rows)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        row_inverses, col_inverses = self._inverses
        hashes = self._sums[ends] - self._sums[starts]
        hashes *= row_inverses[starts >> _ROW_BITS]
        hashes *= col_inverses[starts & _ROW_SIZE - 1]
        return mix64(hashes)

    def sliding(self, width: int) -> np.ndarray:
        """Hash every sliding window of ``width`` values."""
        starts = np.arange(len(self._sums) - width)
        return self(starts, starts + width)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values across all bits. The mapping is bijective."""
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def window_starts(
    text_offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and text index of every ``width``-word window within a single text.

    ``text_offsets`` holds the index of each text's first word, followed by the total word count.
    """
    n_windows = np.maximum(np.diff(text_offsets) - width + 1, 0)
    return expand_ranges(text_offsets[:-1], n_windows), lengths_to_parent_indices(
        n_windows
    )


def _append_space(texts: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")


def _build_power_tables(base: int, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Build row and column lookup tables whose products are the powers of ``base`` modulo 2**64."""
    exponents = (
        np.arange(n_rows, dtype=np.uint64) * _ROW_SIZE,
        np.arange(_ROW_SIZE, dtype=np.uint64),
    )
    return tuple(np.uint64(base) ** axis_exponents for axis_exponents in exponents)


@cache
def _unicode_tables() -> tuple[np.ndarray, np.ndarray]:
    lower_case = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    classes = np.zeros(sys.maxunicode + 1, np.uint8)
    for code, category in enumerate(
        map(unicodedata.category, map(chr, range(len(classes))))
    ):
        if category in ("Lu", "Lt"):
            lower_case[code], classes[code] = (
                ord(chr(code).lower()[0]),
                LETTER | CAPITAL,
            )
        elif category[0] in _CLASSES:
            classes[code] = _CLASSES[category[0]]
    return lower_case, classes
