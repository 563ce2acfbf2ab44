"""Tests that shards are balanced, contiguous, deterministic and stratified by source."""

from collections import Counter

import pytest

from likeminded.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, collect_sorted_rows

SOURCES = ["big"] * 1000 + ["middle"] * 333 + [None] * 100 + ["small"] * 14 + ["single"]
ROWS = [(n, f"text {n}", source) for n, source in enumerate(SOURCES)]


def make_docs_with_source_df(spark, rows):
    return make_docs_df(spark, rows, "source STRING")


def assert_shards_balanced_and_contiguous(sharded_rows, n_shards):
    shard_sizes = Counter(row.shard for row in sharded_rows)
    assert set(shard_sizes) <= set(range(n_shards))
    assert (
        max(shard_sizes.values()) - min(shard_sizes[shard] for shard in range(n_shards))
        <= 1
    )
    slots = sorted((row.shard, row.slot) for row in sharded_rows)
    assert slots == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_shards_and_prefix_preserve_source_distribution(spark):
    sharded_rows = (
        assign_shards(make_docs_with_source_df(spark, ROWS), 7)
        .orderBy("shard", "slot")
        .collect()
    )
    assert sorted(row.doc_id for row in sharded_rows) == list(range(len(ROWS)))
    assert_shards_balanced_and_contiguous(sharded_rows, 7)
    shard_source_counts = Counter((row.shard, row.source) for row in sharded_rows)
    prefix_source_counts = Counter(row.source for row in sharded_rows[:50])
    for source, count in Counter(SOURCES).items():
        assert all(
            abs(shard_source_counts[shard, source] - count / 7) < 2
            for shard in range(7)
        )
        assert abs(prefix_source_counts[source] - 50 * count / len(ROWS)) < 2


def test_assignment_depends_on_seed_not_partitioning(spark):
    def collect_assignments(session, seed):
        docs_df = make_docs_with_source_df(session, ROWS).repartition(3)
        return collect_sorted_rows(
            assign_shards(docs_df, 7, seed=seed).select("doc_id", "shard", "slot")
        )

    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    assert (
        collect_assignments(spark, 0)
        == collect_assignments(no_coalesce_session, 0)
        != collect_assignments(spark, 1)
    )


def test_edge_case_documents_with_more_shards_than_rows(spark):
    docs_df = make_docs_with_source_df(spark, [(*row, None) for row in EDGE_CASE_DOCS])
    sharded_df = assign_shards(docs_df, 24)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns)
    rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(EDGE_CASE_DOCS)
    assert_shards_balanced_and_contiguous(rows, 24)


def test_writes_each_document_exactly_once(spark, tmp_path):
    path = str(tmp_path / "shards")
    write_shards(
        make_docs_with_source_df(spark, [*ROWS, ROWS[0], (None, "lost", "big")]),
        path,
        3,
    )
    written_rows = spark.read.parquet(path).collect()
    assert sorted((row.doc_id, row.text, row.source) for row in written_rows) == ROWS
    assert_shards_balanced_and_contiguous(written_rows, 3)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_docs_with_source_df(spark, []), 24).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_docs_with_source_df(spark, []), 0)
