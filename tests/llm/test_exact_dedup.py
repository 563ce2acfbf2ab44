"""Tests for exact deduplication against an in-memory grouping by normalised text."""

from collections import defaultdict
from hashlib import sha256

from likeminded.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def naive_groups(rows):
    groups = defaultdict(list)
    for doc_id, text in clean_doc_rows(rows):
        groups["".join(split_words(text))].append((-len(text), doc_id))
    return sorted(
        (
            doc_id,
            min(members)[1],
            len(members),
            rank == 0,
            sha256(content.encode()).hexdigest(),
        )
        for content, members in groups.items()
        for rank, (_, doc_id) in enumerate(sorted(members))
    )


def test_edge_case_documents(spark):
    actual = collect_sorted_rows(
        find_exact_duplicates(make_docs_df(spark, EDGE_CASE_DOCS))
    )
    assert actual == naive_groups(EDGE_CASE_DOCS)
    assert [row[:4] for row in actual if row[0] in (7, 9)] == [
        (7, 9, 3, False),
        (9, 9, 3, True),
    ]


def test_groups_spanning_partitions_and_arrow_batches(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    prefix = generate_text(20, 0)
    rows = [
        (i, f"{prefix} {i % 40 if i % 3 else 'same'}" + " " * (i % 7))
        for i in range(600)
    ]
    assert collect_sorted_rows(
        find_exact_duplicates(make_docs_df(session, rows))
    ) == naive_groups(rows)


def test_deduplication_preserves_columns(spark):
    docs_df = make_docs_df(
        spark, [(1, "a b"), (2, "a  b"), (3, "c"), (3, "c"), (4, None), (None, "d")]
    )
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(deduplicated_df)] == [
        (2, "a  b"),
        (3, "c"),
        (4, None),
    ]


def test_empty_input(spark):
    assert find_exact_duplicates(make_docs_df(spark, [])).collect() == []
