"""Per-document text compression to reduce shuffle size.

Spark's default shuffle codec compresses prose to about two thirds of its size and can't be changed
per job. Zstandard compresses it to under half, and rows also stay compressed during a join's sort.
"""

from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from likeminded.llm.batches import (
    CHUNK_BYTES,
    Batches,
    Columns,
    map_text_chunks,
    split_batch_by_size,
)
from likeminded.llm.documents import select_texts


def compress(docs: DataFrame) -> DataFrame:
    """Compress each text, returning ``doc_id``, ``n_bytes`` (original size) and ``compressed``."""

    def compress_chunk(chunk: pa.RecordBatch) -> Columns:
        raw_texts = chunk["text"].cast(pa.binary()).to_pylist()
        compressor = zstandard.ZstdCompressor()
        return (
            chunk["doc_id"],
            list(map(len, raw_texts)),
            list(map(compressor.compress, raw_texts)),
        )

    return map_text_chunks(
        select_texts(docs),
        compress_chunk,
        "doc_id BIGINT, n_bytes BIGINT, compressed BINARY",
    )


def iter_decompressed_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield :func:`compress` output with ``text`` restored, in chunks of about ``chunk_bytes``."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for chunk in split_batch_by_size(
            batch, batch["n_bytes"].to_numpy(), chunk_bytes
        ):
            raw_texts = list(map(decompress, chunk["compressed"].to_pylist()))
            yield chunk.append_column(
                "text", pa.array(raw_texts, pa.binary()).view(pa.string())
            )
