"""Tests for sequence packing: validity, token preservation and efficiency vs. sequential best fit."""

import bisect
import random
import struct
import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from likeminded.llm.packing import assemble_sequences, pack_best_fit, pack_documents
from likeminded.llm.tokens import get_tokenizer_path
from tests.llm.corpus import EDGE_CASE_DOCS, make_docs_df, clean_doc_rows
from tests.support import table

VOCABULARY_FILE = "word_bpe_49k.json"


def make_lengths_df(spark, lengths):
    return table(spark, list(enumerate(lengths)), "doc_id BIGINT, length BIGINT")


def validate_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total_length = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total_length <= capacity
    return sorted([row.length for row in rows] for rows in sequences.values())


def sequential_best_fit(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        bin_index = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(bin_index) if bin_index < len(free_space) else capacity)
            - length,
        )
    return len(free_space)


def test_assigns_each_piece_to_best_fit_sequence(spark):
    packed_rows = pack_best_fit(
        make_lengths_df(spark, [6, 2, 7, 3, 8, 4]), 10
    ).collect()
    assert validate_sequences(packed_rows, 10) == [[6, 4], [7, 3], [8, 2]]


def test_resolves_conflicts_by_rank(spark):
    packed_rows = pack_best_fit(make_lengths_df(spark, [7, 6, 3, 3]), 10).collect()
    sequence_by_doc = {row.doc_id: row.sequence_id for row in packed_rows}
    assert (
        sequence_by_doc[2]
        == sequence_by_doc[0]
        != sequence_by_doc[1]
        == sequence_by_doc[3]
    )


def test_skewed_lengths_pack_as_well_as_sequential_best_fit(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    rng = random.Random(0)
    lengths = [min(512, 1 + int(rng.lognormvariate(4.5, 1))) for _ in range(2000)] + [
        77
    ] * 1000
    packed_rows = pack_best_fit(make_lengths_df(session, lengths), 512).collect()
    assert sorted((row.doc_id, row.length) for row in packed_rows) == list(
        enumerate(lengths)
    )
    assert len(validate_sequences(packed_rows, 512)) <= 1.002 * sequential_best_fit(
        lengths, 512
    )


@pytest.mark.parametrize("length, n_sequences", [(1, 20), (35, 1000), (100, 2000)])
def test_equal_lengths_pack_optimally(spark, length, n_sequences):
    packed_rows = pack_best_fit(make_lengths_df(spark, [length] * 2000), 100).collect()
    assert len(validate_sequences(packed_rows, 100)) == n_sequences


def test_preserves_all_tokens_of_edge_case_documents(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_DOCS)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(VOCABULARY_FILE))
    packed_df = pack_documents(
        docs_df, get_tokenizer_path(VOCABULARY_FILE), 1, 256, with_ids=True
    )
    expected = []
    for doc_id, text in clean_doc_rows(EDGE_CASE_DOCS):
        token_ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for start in range(0, len(token_ids), 256):
            piece = token_ids[start : start + 256]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc_id, start // 256, start, len(piece), checksum, piece))
    packed_rows = packed_df.collect()
    assert sorted(row[:6] for row in packed_rows) == sorted(expected)
    validate_sequences(packed_rows, 256)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][row.offset :][: row.length] == row.ids
        for row in packed_rows
    )


def test_empty_input(spark):
    assert (
        pack_documents(
            make_docs_df(spark, []), get_tokenizer_path(VOCABULARY_FILE), 1, 256
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_best_fit(make_lengths_df(spark, [5, length]), 10)
