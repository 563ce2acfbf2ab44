"""Tests for filtering documents by ID."""

from likeminded.llm.documents import filter_documents_by_id
from tests.llm.corpus import make_docs_df, collect_sorted_rows
from tests.support import get_physical_plan, table


def make_ids_df(spark, doc_ids):
    return table(spark, [(doc_id,) for doc_id in doc_ids], "doc_id BIGINT")


def test_keeps_longest_text_per_selected_id(any_layout):
    hot_key_rows = [
        (doc_id, "x" * length) for doc_id in (5, 6) for length in range(100)
    ]
    rows = [
        (1, "a"),
        (2, "b"),
        (3, None),
        (4, None),
        (4, ""),
        (None, "no id"),
        *hot_key_rows,
    ]
    docs_df = make_docs_df(any_layout, rows).repartition(4)
    filtered_df = filter_documents_by_id(
        docs_df, make_ids_df(any_layout, [1, 1, 3, 4, 5, 99, None])
    )
    assert filtered_df.columns == docs_df.columns
    assert [row[:2] for row in collect_sorted_rows(filtered_df)] == [
        (1, "a"),
        (3, None),
        (4, ""),
        (5, "x" * 99),
    ]


def test_dropping_few_documents_avoids_sort_and_shuffle(spark):
    docs_df = make_docs_df(spark, [(doc_id, "text") for doc_id in range(100)])
    filtered_df = filter_documents_by_id(docs_df, make_ids_df(spark, range(90)))
    plan = get_physical_plan(filtered_df)
    assert "Sort" not in plan and "hashpartitioning" not in plan
    assert filtered_df.count() == 90


def test_empty_documents_or_ids_return_no_rows(spark):
    assert (
        filter_documents_by_id(
            make_docs_df(spark, []), make_ids_df(spark, [1])
        ).collect()
        == []
    )
    assert (
        filter_documents_by_id(
            make_docs_df(spark, [(1, "a")]), make_ids_df(spark, [])
        ).collect()
        == []
    )
