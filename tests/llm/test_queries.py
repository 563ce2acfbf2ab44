"""Tests for corpus queries on sample tables: output schemas, and SQL parity where available."""

import zlib
from hashlib import sha256
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from likeminded.llm import queries, queries_sql
from tests.llm.corpus import read_sample_rows
from tests.support import assert_same_table, get_physical_plan, run_sql


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }


def collect_one_row_per_text(result_df, texts, expected_schema):
    assert result_df.schema.simpleString().startswith(
        f"struct<doc_id:bigint,{expected_schema}"
    )
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    return rows


def fold(row, n_folds):
    return zlib.crc32(str(row.doc_id).encode()) % n_folds


@pytest.mark.parametrize(
    "query", [queries.texts_without_repeats, queries.exact_duplicate_groups]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    documents = pq.read_table(Path(sample_dir, "documents.parquet"))
    sql = getattr(queries_sql, query.__name__.upper())
    expected = run_sql(sql, sample_dir, documents=documents)
    assert_same_table(query(spark, sample_dir).toArrow(), expected)


def test_near_duplicate_groups(spark, sample_dir, texts):
    result_df = queries.near_duplicate_groups(spark, sample_dir)
    rows = collect_one_row_per_text(
        result_df, texts, "fingerprint:string,component_id:bigint"
    )
    assert all(row.fingerprint == f"{int(row.fingerprint, 16):016x}" for row in rows)
    assert len({(texts[row.doc_id], row.component_id) for row in rows}) == len(
        set(texts.values())
    )


def test_document_languages(spark, sample_dir, texts):
    result_df = queries.document_languages(spark, sample_dir)
    rows = collect_one_row_per_text(
        result_df, texts, "held_out:boolean,lang_pred:string,score:double"
    )
    assert all(
        row.held_out == (fold(row, 3) == 1) and 0 <= row.score <= 1 for row in rows
    )


def test_toxicity_scores(spark, sample_dir, texts):
    result_df = queries.toxicity_scores(spark, sample_dir)
    for row in collect_one_row_per_text(
        result_df, texts, "held_out:boolean,score:double,predicted:int"
    ):
        assert row.held_out == (fold(row, 5) == 0) and row.predicted == (
            row.score >= 0.5
        )


def test_mixture_shards(spark, sample_dir, texts):
    result_df = queries.mixture_shards(spark, sample_dir)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Pandas", "RDD")
    )
    expected_schema = (
        "size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    )
    rows = collect_one_row_per_text(result_df, texts, expected_schema)
    assert {row.shard for row in rows} == set(range(24))
    for row in rows:
        text_bytes = texts[row.doc_id].encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )


def test_personal_data_spans(spark, sample_dir, texts):
    count_fields = "n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint"
    result_df = queries.personal_data_spans(spark, sample_dir)
    rows = collect_one_row_per_text(
        result_df, texts, f"{count_fields},base_sha256:string,spans:string"
    )
    assert any(row.n_email for row in rows)
    for row in rows:
        assert row.spans.count("email:") == row.n_email == texts[row.doc_id].count("@")
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()


def test_packed_sequences(spark, sample_dir, texts):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows if row.piece == 0) == sorted(texts)
    assert (
        len({row.sequence_id for row in rows})
        <= sum(row.length for row in rows) / 4096 + 2
    )


def test_benchmark_overlaps(spark, sample_dir, texts):
    items = [row["text"] for row in read_sample_rows(sample_dir, "benchmark")]
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = collect_one_row_per_text(
        queries.benchmark_overlaps(spark, sample_dir), texts, "contaminated"
    )
    contaminated_ids = {row.doc_id for row in rows if row.contaminated}
    assert (
        verbatim_ids
        and verbatim_ids <= contaminated_ids
        and len(contaminated_ids) < len(texts) / 10
    )
