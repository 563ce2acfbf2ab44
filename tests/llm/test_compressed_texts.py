"""Tests for lossless text compression and chunked decompression."""

from likeminded.llm.compressed_texts import compress, iter_decompressed_chunks
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, clean_doc_rows


def test_edge_case_documents_round_trip(spark):
    batches = compress(make_docs_df(spark, EDGE_CASE_DOCS)).toArrow().to_batches()
    rows = [
        row for chunk in iter_decompressed_chunks(batches) for row in chunk.to_pylist()
    ]
    assert sorted((row["doc_id"], row["text"]) for row in rows) == sorted(
        clean_doc_rows(EDGE_CASE_DOCS)
    )


def test_chunks_are_split_by_uncompressed_size(spark):
    compressed = compress(
        make_docs_df(spark, [(i, "x" * 1000) for i in range(50)])
    ).toArrow()
    chunks = iter_decompressed_chunks(
        compressed.combine_chunks().to_batches(), chunk_bytes=5000
    )
    assert [len(chunk) for chunk in chunks] == [5] * 10
