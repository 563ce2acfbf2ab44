"""Tests that token ids match the reference tokenizer and round-trip through ORC."""

import json
import struct
import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from tokenizers import Tokenizer

from likeminded.llm.token_files import (
    compute_checksums,
    read_token_files,
    write_token_files,
)
from likeminded.llm.tokens import CachingEncoder, get_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    generate_text,
    collect_sorted_rows,
)
from tests.support import get_physical_plan

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
FRAGMENTS = [
    *" \t\n\r\x0b\x0c\x00\x1c\x85  .,!'\"-<|>_07aZÉé×ßİΣ̸́한ᄒ😀",
    *("  ", "'s", "'ll", "the", " word", "<|endoftext|>", "<|startoftext|>"),
]


@cache
def encoders(name):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return CachingEncoder(tokenizer_json, cache_bytes=4000), Tokenizer.from_str(
        tokenizer_json
    )


def reference_token_ids(tokenizer, text):
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def read_first_stripe_footer(spark, path):
    """Return the first stripe's streams and encodings, which only the Java reader exposes."""
    apache = spark._jvm.org.apache
    options = apache.orc.OrcFile.readerOptions(spark._jsc.hadoopConfiguration())
    reader = apache.orc.OrcFile.createReader(apache.hadoop.fs.Path(str(path)), options)
    return " ".join(
        reader.rows().readStripeFooter(reader.getStripes()[0]).toString().split()
    )


@pytest.mark.parametrize("name", [BYTE_LEVEL, WORD_LEVEL])
@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join), max_size=6)
)
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    encoder, tokenizer = encoders(name)
    actual = encoder.encode(pa.array(texts, pa.string()), 2).to_pylist()
    assert actual == [reference_token_ids(tokenizer, text) for text in texts]


def test_texts_are_not_split_when_tokenizer_merges_across_words():
    config = json.loads(
        Path(get_tokenizer_path(BYTE_LEVEL)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"] |= {"use_regex": False, "add_prefix_space": True}
    texts = ["One, two.  Three!", "", "four"]
    actual = CachingEncoder(json.dumps(config)).encode(pa.array(texts), 2).to_pylist()
    assert actual == [
        reference_token_ids(Tokenizer.from_str(json.dumps(config)), text)
        for text in texts
    ]


def test_edge_case_documents_round_trip_in_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        make_docs_df(session, EDGE_CASE_DOCS),
        str(tmp_path),
        get_tokenizer_path(BYTE_LEVEL),
        2,
    )
    doc_ids, texts = zip(*sorted(clean_doc_rows(EDGE_CASE_DOCS)))
    token_ids = [reference_token_ids(encoders(BYTE_LEVEL)[1], text) for text in texts]
    lengths = list(map(len, token_ids))
    offsets = list(accumulate(lengths, initial=0))
    tokens_df = read_token_files(session, str(tmp_path))
    assert collect_sorted_rows(tokens_df) == list(
        zip(doc_ids, offsets, lengths, token_ids)
    )
    checksums = [zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)) for ids in token_ids]
    assert collect_sorted_rows(compute_checksums(tokens_df)) == list(
        zip(doc_ids, offsets, lengths, checksums)
    )

    files = sorted(tmp_path.glob("tokens/*.orc"))
    doc_ids_per_file = [orc.read_table(file)["doc_id"].to_pylist() for file in files]
    assert len(files) > 1 and sum(doc_ids_per_file, []) == list(doc_ids)


def test_files_have_stripes_and_indexes_for_predicate_pushdown(spark, tmp_path):
    docs = make_docs_df(spark, [(2 * n, generate_text(60, n)) for n in range(4000)])
    write_token_files(
        docs, str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 2, 64 << 10, 1000
    )
    files = [orc.ORCFile(file) for file in tmp_path.glob("tokens/*.orc")]
    assert sum(file.nstripes for file in files) > len(files)
    assert {file.row_index_stride for file in files} == {1000}
    footer = read_first_stripe_footer(spark, next(tmp_path.glob("tokens/*.orc")))
    assert (
        "kind: BLOOM_FILTER_UTF8 column: 1 " in footer
        and "kind: ROW_INDEX column: 1 " in footer
    )
    assert footer.count("kind: DIRECT_V2") == 6

    filtered_df = read_token_files(spark, str(tmp_path), [10, 11, 7000])
    assert "In(doc_id" in get_physical_plan(filtered_df, "formatted")
    assert [row[0] for row in collect_sorted_rows(filtered_df)] == [10, 7000]


def test_empty_input(spark, tmp_path):
    write_token_files(
        make_docs_df(spark, []), str(tmp_path), get_tokenizer_path(BYTE_LEVEL), 2
    )
    assert compute_checksums(read_token_files(spark, str(tmp_path))).collect() == []
