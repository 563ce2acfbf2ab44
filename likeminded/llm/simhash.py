"""Near-duplicate detection by Hamming distance between SimHash fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from likeminded.llm.batches import (
    Columns,
    map_text_chunks,
    lengths_to_parent_indices,
    expand_ranges,
)
from likeminded.llm.documents import filter_documents_by_id, select_texts
from likeminded.llm.gray_index import BLOCK_ROWS, find_spanning_edges
from likeminded.llm.words import WhitespaceWords
from likeminded.operators.graph import connected_components
from likeminded.operators.skew import salted_lookup_join, find_heavy_keys_from_sizes
from likeminded.workspace import materialize

_SEED = 42
_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and 64-bit SimHash ``fingerprint``.

    Text is split on ASCII whitespace, and A to Z are lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all words of a shorter text. A fingerprint bit is set if
    it is set in the XXH64 hash of more than half of the shingles, counting duplicates. A text with
    no words has fingerprint zero.
    """

    def fingerprint_chunk(chunk: pa.RecordBatch) -> Columns:
        words = WhitespaceWords(pc.ascii_lower(chunk["text"]))
        width = np.minimum(words.counts, shingle_words)
        n_shingles = words.counts - np.maximum(width - 1, 0)
        first_word = expand_ranges(words.first[:-1], n_shingles)
        row_idx = lengths_to_parent_indices(n_shingles)
        starts = words.offsets[first_word]
        ends = words.offsets[first_word + width[row_idx]] - 1
        data = words.data.tobytes()
        spans = zip(starts.tolist(), ends.tolist())
        hashes = np.array(
            [xxh64_intdigest(data[start:end], _SEED) for start, end in spans], "<u8"
        )
        return chunk["doc_id"], _majority_bits(hashes, row_idx, n_shingles)

    return map_text_chunks(
        select_texts(docs), fingerprint_chunk, "doc_id BIGINT, fingerprint BIGINT"
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints within ``max_distance`` bits are connected. They are deduplicated before the
    search, so identical fingerprints add no search cost.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("id"), F.count("*").alias("n")
        )
    )
    codes = distinct.selectExpr("id", "fingerprint AS code")
    edges = find_spanning_edges(codes, max_distance, block_rows).toDF(
        "user_id", "other_user_id"
    )
    nodes = distinct.selectExpr("id AS user_id").distinct()
    components = connected_components(nodes, edges).toDF("id", "component_id")
    heavy_keys = find_heavy_keys_from_sizes(distinct, "fingerprint", "n")
    grouped = salted_lookup_join(
        fingerprints, distinct.join(components, "id"), "fingerprint", heavy=heavy_keys
    )
    return grouped.select("doc_id", "fingerprint", "component_id")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints match if their Hamming distance is at most ``max_distance``. No matches are missed.

    Null, empty and blank texts have fingerprint zero, which is matched like any other. Texts are
    never truncated, and tied bits resolve to 0. Duplicate rows each produce an output row. Other
    columns and rows with a null ``doc_id`` are ignored. Empty input returns an empty result.
    """
    return group_fingerprints(compute_fingerprints(docs, shingle_words), max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns."""
    groups = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_documents_by_id(docs, groups.where("doc_id = component_id"))


def _majority_bits(
    hashes: np.ndarray, row_idx: np.ndarray, n_hashes: np.ndarray
) -> np.ndarray:
    """Return the bits set in more than half of each row's hashes, using per-byte histograms."""
    histograms = (
        np.bincount(row_idx * 256 + byte, minlength=256 * len(n_hashes)).reshape(
            -1, 256
        )
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    majority = (
        2 * np.hstack([counts @ _BITS_OF_BYTE for counts in histograms])
        > n_hashes[:, None]
    )
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
