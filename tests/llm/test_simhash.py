"""Tests for SimHash fingerprints and near-duplicate groups against brute-force references."""

import random
import re

import pytest
from xxhash import xxh64_intdigest

from likeminded.llm import simhash
from likeminded.llm.gray_index import find_spanning_edges
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    generate_text,
    collect_sorted_rows,
    split_words,
)
from tests.support import table


def signed(bits):
    return bits - (bits >> 63 << 64)


def naive_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def naive_groups(fingerprints, max_distance):
    component_ids, unvisited = {}, {code for _, code in fingerprints}
    for doc_id, code in sorted(fingerprints):
        frontier = {code} & unvisited
        while frontier:
            unvisited -= frontier
            component_ids |= dict.fromkeys(frontier, doc_id)
            frontier = {
                candidate
                for candidate in unvisited
                if any(
                    ((node ^ candidate) % 2**64).bit_count() <= max_distance
                    for node in frontier
                )
            }
    return sorted((doc_id, code, component_ids[code]) for doc_id, code in fingerprints)


def test_edge_case_documents(spark):
    rows = [*EDGE_CASE_DOCS, (1, generate_text(30_000, 3) + " and a new ending")]
    fingerprints = [
        (doc_id, naive_fingerprint(text)) for doc_id, text in clean_doc_rows(rows)
    ]
    actual = collect_sorted_rows(
        simhash.find_near_duplicates(make_docs_df(spark, rows))
    )
    assert actual == naive_groups(fingerprints, 2)
    components = {doc_id: component for doc_id, _, component in actual}
    assert (components[9], components[13], components[14]) == (7, 3, 1)


@pytest.mark.parametrize("max_distance, block_rows", [(0, 100), (2, 7), (3, 300)])
def test_groups_match_reference_across_block_boundaries(
    spark, max_distance, block_rows
):
    rng = random.Random(max_distance)
    codes = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(200))]
    while len(codes) < 1000:
        flipped_bits = rng.sample(range(64), rng.randrange(5))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    fingerprints = list(zip(rng.sample(range(5000), len(codes)), map(signed, codes)))
    fingerprints_df = table(spark, fingerprints, "doc_id BIGINT, fingerprint BIGINT")
    result_df = simhash.group_fingerprints(fingerprints_df, max_distance, block_rows)
    assert collect_sorted_rows(result_df) == naive_groups(fingerprints, max_distance)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    codes = {signed(1 << a | 1 << b) for a in range(64) for b in range(64)}
    codes_df = table(spark, list(enumerate(codes)), "id BIGINT, code BIGINT")
    assert find_spanning_edges(codes_df, 2).count() < 2 * len(codes)


def test_keeps_one_document_per_group(cramped):
    rows = [(i, generate_text(50, i if i % 3 else 0)) for i in range(150)] + [
        (1, generate_text(50, 1))
    ]
    docs_df = make_docs_df(cramped, rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [row[0] for row in collect_sorted_rows(deduplicated_df)] == [
        i for i in range(150) if i % 3 or i == 0
    ]


def test_empty_input(spark):
    assert simhash.find_near_duplicates(make_docs_df(spark, [])).collect() == []
