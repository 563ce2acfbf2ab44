"""Tests for substring deduplication against a naive reference that indexes every window."""

import random

import pandas as pd
import pyarrow as pa
import pytest

from likeminded.llm.substring_dedup import (
    plan_shuffle_stages,
    remove_duplicate_substrings,
)
from likeminded.llm.super_kmers import SuperKmers
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)


def naive_remove_duplicate_substrings(rows, window):
    tokenized_docs = [
        (doc_id, split_words(text)) for doc_id, text in sorted(clean_doc_rows(rows))
    ]
    first_doc_ids, result = {}, []
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - window + 1):
            if (
                first_doc_ids.setdefault(tuple(words[start : start + window]), doc_id)
                < doc_id
            ):
                removed.update(range(start, start + window))
        deduped_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        boundaries = sorted(removed ^ {pos + 1 for pos in removed})
        result.append(
            (
                doc_id,
                deduped_text,
                len(words),
                len(removed),
                list(zip(boundaries[::2], boundaries[1::2])),
            )
        )
    return sorted(result)


def generate_overlapping_docs(n_docs):
    """Generate documents from unique text and shared spans, with boilerplate in about a third."""
    rng = random.Random(0)
    shared_words = generate_text(2000, 0, vocabulary=50).split()
    rows = []
    for doc_id in rng.sample(range(10_000), n_docs):
        start = rng.randrange(len(shared_words))
        boilerplate = generate_text(11, 1) if doc_id % 3 == 0 else ""
        parts = [
            generate_text(9, doc_id),
            boilerplate,
            generate_text(5, -doc_id),
            *shared_words[start : start + doc_id % 30],
        ]
        rows.append((doc_id, " ".join(parts)))
    return rows


def make_super_kmers(rows, hot_keys=()):
    batch = pa.record_batch(list(zip(*rows)), names=["doc_id", "text"])
    return SuperKmers.cut(batch, 13, 4, pd.Index(hot_keys))


def test_edge_case_documents_match_reference(spark):
    rows = [
        *EDGE_CASE_DOCS,
        (20, "la " * 12),
        (21, "so " + "la " * 13),
        (22, generate_text(20_000, 3) + " end"),
    ]
    assert collect_sorted_rows(
        remove_duplicate_substrings(make_docs_df(spark, rows))
    ) == naive_remove_duplicate_substrings(rows, 13)


@pytest.mark.parametrize(
    "window, layout",
    [
        (13, {}),
        (13, {"bucket_bytes": 2000, "fanout": 4}),
        (13, {"bucket_bytes": 300, "fanout": 11}),
        (5, {"minimiser": 1}),
        (1, {}),
    ],
)
def test_result_is_independent_of_partitioning(spark, window, layout):
    rows = generate_overlapping_docs(600)
    deduped_df = remove_duplicate_substrings(
        make_docs_df(spark, rows).repartition(5), window, **layout
    )
    assert collect_sorted_rows(deduped_df) == naive_remove_duplicate_substrings(
        rows, window
    )


@pytest.mark.parametrize(
    "n_buckets, n_tasks, n_shuffles",
    [(1, 1, 1), (200, 8, 1), (10_000, 300, 1), (33_000_000, 1_000_000, 2)],
)
def test_every_shuffle_uses_all_tasks(n_buckets, n_tasks, n_shuffles):
    stages = plan_shuffle_stages(n_buckets, n_tasks, 2048)
    shuffles = [stage for stage in stages if stage.lanes]
    assert len(shuffles) == n_shuffles and shuffles[-1].lanes == stages[-1].width == 1
    assert all(-(-n_buckets // width) * lanes >= n_tasks for width, lanes in shuffles)


def test_hash_collisions_are_not_treated_as_duplicates():
    # The fast hash skips the tenth character of a long word, so these texts collide.
    texts = [f"{'a' * 9}{letter}{'a' * 40} {generate_text(12, 0)}" for letter in "bcb"]
    kmers = make_super_kmers(list(enumerate(texts)))
    assert len(set(kmers.key)) == 1
    assert kmers.repeats(13).T.tolist() == [[2, 0, 13]]


def test_adjacent_windows_are_merged_and_deduplicated_before_shuffle():
    kmers = make_super_kmers([(doc_id, generate_text(1012, 0)) for doc_id in range(50)])
    blocks = list(kmers.pack(n_buckets=8, buckets_per_route=1))
    unpacked = SuperKmers.unpack([block for block in blocks if block.strings])
    assert set(unpacked.doc_id) == {0} and len(unpacked.strings) < 250
    assert sum(unpacked.n_words - 12) == 1000


def test_hot_minimiser_is_split_across_keys():
    rows = [
        (
            n,
            f"{generate_text(8, n + 2)} {generate_text(10, 1)} {generate_text(8, -n - 9999)}",
        )
        for n in range(300)
    ]
    key_counts = pd.Series(make_super_kmers(rows).key).value_counts()
    assert key_counts.max() > 100
    assert (
        pd.Series(make_super_kmers(rows, key_counts.index[key_counts > 9]).key)
        .value_counts()
        .max()
        <= 9
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).collect() == []
