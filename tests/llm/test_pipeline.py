"""Tests for each corpus pipeline stage, using injected benchmark contamination and duplicates."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from likeminded.llm.documents import SCHEMAS
from likeminded.workspace import materialize
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, generate_text
from tests.support import table


def write_benchmark(data_dir, text):
    pq.write_table(
        pa.table({"item_id": [1], "text": [text]}), data_dir / "benchmark.parquet"
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    write_benchmark(tmp_path, generate_text(20, 50))
    injected_rows = [
        (30, generate_text(30_000, 3) + " and a new ending"),
        (31, f"{generate_text(99, 51)} {generate_text(20, 50)}"),
    ]
    docs_df = make_docs_df(
        spark, [(*row, "xx") for row in EDGE_CASE_DOCS + injected_rows], "lang STRING"
    )
    dropped_ids_by_stage = [{None, 7, 8, 9, 17}, {13, 2**63 - 1}, {30}, {31}]
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        filtered_df = materialize(stage(spark, docs_df, str(tmp_path)))
        remaining_ids -= dropped_ids
        assert (
            filtered_df.columns == docs_df.columns
            and {row.doc_id for row in filtered_df.collect()} == remaining_ids
        )
        docs_df = filtered_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert sorted(
        row.doc_id for row in packed_df.collect() if row.piece == 0
    ) == sorted(remaining_ids)


@pytest.mark.parametrize(
    "name, expected",
    [
        ("language_id", [3, 3, 4]),
        ("exact_dedup", [2, 3, 4]),
        ("simhash_near_dedup", [1, 3, 4]),
        ("benchmark_decontamination", [1, 2, 3, 3, 4]),
        ("best_fit_packing", [1, 2, 3, 3, 4, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, name, expected
):
    write_benchmark(tmp_path, generate_text(20, 50))
    rows = [
        (1, None),
        (2, " "),
        (3, "twice"),
        (3, "twice"),
        (4, "long " * 5000),
        (None, "no id"),
    ]
    docs_df = make_docs_df(spark, [(*row, None) for row in rows], "lang STRING")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, str(tmp_path))
    assert sorted(row.doc_id for row in result_df.collect()) == expected


def test_sample_corpus_end_to_end(spark, sample_dir):
    packed_rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert 160 < len({row.doc_id for row in packed_rows}) < 190
    assert len({row.ids_crc32 for row in packed_rows}) == len(packed_rows)


def test_empty_corpus(spark, tmp_path):
    write_benchmark(tmp_path, generate_text(20, 50))
    table(spark, [], SCHEMAS["documents"]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
