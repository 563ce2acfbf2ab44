"""Cross-document substring deduplication using super-k-mer partitioning.

Sliding windows of words are bucketed by minimiser, and each bucket is sorted to find duplicates.
Buckets have a fixed size, so their number grows with the corpus. Three techniques limit skew:

- Duplicates within a task are resolved map-side, and only the earliest copy's text is shuffled.
- Windows with a hot minimiser, one that is frequent in different contexts, are routed individually.
- No task writes to more than ``fanout`` destinations. Beyond that, blocks are shuffled in stages,
  which keeps them large enough to compress and resolves more duplicates early. Every stage uses all
  tasks, and once each bucket is contained in one task, the remaining stages need no shuffle.

Which duplicates are resolved map-side depends on row order. Every map task therefore sorts its
input, so that a retry after executor loss produces identical blocks.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.llm.batches import (
    Batches,
    Columns,
    iter_text_chunks,
    map_partitions,
    map_text_chunks,
    lengths_to_offsets,
    expand_ranges,
    strings_from_buffers,
    build_struct_lists,
)
from likeminded.llm.compressed_texts import compress, iter_decompressed_chunks
from likeminded.llm.documents import select_texts
from likeminded.llm.super_kmers import ShuffleBlock, SuperKmers, merge_spans
from likeminded.llm.words import WhitespaceWords

# Hot minimisers only affect partitioning, so the list can be capped to keep the broadcast at 8 MB.
_MAX_HOT_MINIMISERS = 1 << 20
_HOT_SAMPLE_HITS = 40
_TEXT_BYTES_PER_SUPER_KMER = 32
_BUFFER_BYTES = 24 << 20
_COMPRESSION_RATIO = 3

_SHUFFLE_BLOCK_SCHEMA = "route BIGINT, labels BINARY, strings BINARY"
_RESULT_SCHEMA = (
    "doc_id BIGINT, text STRING, n_words BIGINT, n_removed BIGINT, "
    "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"
)


class ShuffleStage(NamedTuple):
    """A partitioning stage with ``width`` buckets per route and ``lanes`` tasks per route.

    If ``lanes`` is 0, blocks stay in the task that produced them.
    """

    width: int
    lanes: int


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 13, **partition_options: int
) -> DataFrame:
    """Return ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.

    Text is split on ASCII whitespace, and words are compared without normalization. A word is
    removed if it is part of ``window`` consecutive words that also occur in an input document with
    a smaller id. The remaining words are joined by single spaces. ``removed`` lists the spans as
    end-exclusive word offsets. ``partition_options`` are passed to :func:`find_duplicate_spans`.

    A null text has no words, a text shorter than a window loses none, and long texts are searched
    in full. Repetition within a single document is not treated as duplication. Rows that share a
    ``doc_id`` are treated as copies of one document and have the same positions removed. Other
    columns and rows with a null ``doc_id`` are ignored. Empty input returns an empty result.
    """
    spans = find_duplicate_spans(docs, window, **partition_options).groupBy("doc_id")
    spans_by_doc = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    joined = compress(docs).join(spans_by_doc, "doc_id", "left")
    return map_partitions(
        joined,
        lambda batches: map(_remove_spans, iter_decompressed_chunks(batches)),
        _RESULT_SCHEMA,
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 13,
    minimiser: int = 4,
    bucket_bytes: int = 3 << 20,
    fanout: int = 2048,
) -> DataFrame:
    """Return ``doc_id``, ``start`` and ``end`` of the duplicate spans, which may overlap.

    The last three options tune partitioning and don't change which words are covered:
    ``minimiser`` is the minimiser length in words, ``bucket_bytes`` is the text size per bucket,
    and ``fanout`` is the maximum number of destinations per task.
    """
    spark = docs.sparkSession
    docs = select_texts(docs)
    minimiser = min(minimiser, window)
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_tasks = settings.get_shuffle_partitions(spark)
    n_buckets = max(n_tasks, math.ceil(n_bytes / bucket_bytes))
    first_stage, *later_stages = plan_shuffle_stages(n_buckets, n_tasks, fanout)
    extract_kmers = partial(SuperKmers.cut, window=window, minimiser=minimiser)
    hot_keys = spark.sparkContext.broadcast(
        _find_hot_minimisers(docs, extract_kmers, n_bytes / n_buckets)
    )

    def pack_texts(batches: Batches, width: int) -> Iterator[Columns]:
        kmer_chunks = (
            extract_kmers(chunk, hot=hot_keys.value)
            for chunk in iter_text_chunks(batches)
        )
        for buffer in _batch_by_size(kmer_chunks, lambda kmers: kmers.strings.nbytes):
            yield from _blocks_to_columns(
                SuperKmers.concat(buffer).pack(n_buckets, width)
            )

    def repack_blocks(batches: Batches, width: int) -> Iterator[Columns]:
        for route, blocks in _group_by_route(batches):
            for buffer in _batch_by_size(
                blocks,
                lambda block: _COMPRESSION_RATIO * len(block.strings or block.labels),
            ):
                output_blocks = (
                    buffer
                    if route < 0
                    else SuperKmers.unpack(buffer).pack(n_buckets, width)
                )
                yield from _blocks_to_columns(output_blocks)

    def find_partition_spans(batches: Batches) -> Iterator[Columns]:
        for route, blocks in _group_by_route(batches):
            if route < 0:
                yield from (block.spans() for block in blocks)
            else:
                yield SuperKmers.unpack(list(blocks)).repeats(window)

    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    blocks = _shuffle_blocks(sorted_docs, pack_texts, first_stage)
    for stage in later_stages:
        blocks = _shuffle_blocks(blocks, repack_blocks, stage)
    return map_partitions(
        blocks, find_partition_spans, "doc_id BIGINT, start BIGINT, end BIGINT"
    )


def plan_shuffle_stages(
    n_buckets: int, n_tasks: int, fanout: int
) -> list[ShuffleStage]:
    """Plan stages that each divide the route width by ``fanout``, down to one bucket per route."""
    if fanout < 2:
        raise ValueError("A task must address at least two destinations")
    stages, width, needs_shuffle = [], n_buckets, True
    while width > 1 or not stages:
        width = math.ceil(width / fanout)
        tasks_per_route = (
            math.ceil(n_tasks / math.ceil(n_buckets / width)) if needs_shuffle else 0
        )
        stages.append(ShuffleStage(width, tasks_per_route))
        needs_shuffle = tasks_per_route > 1
    return stages


def _find_hot_minimisers(
    docs: DataFrame, extract_kmers: Callable, bucket_bytes: float
) -> pd.Index:
    """Sample the documents to estimate which minimisers would fill half a bucket."""
    threshold = max(bucket_bytes / _TEXT_BYTES_PER_SUPER_KMER / 2, _HOT_SAMPLE_HITS)

    def count_keys(chunk: pa.RecordBatch) -> Columns:
        kmers = extract_kmers(chunk, hot=pd.Index([]))
        is_duplicate = pd.Index(kmers.strings.dictionary_encode().indices).duplicated()
        return np.unique(kmers.key[~is_duplicate], return_counts=True)

    key_counts = map_text_chunks(
        docs.sample(_HOT_SAMPLE_HITS / threshold, seed=1),
        count_keys,
        "key BIGINT, n BIGINT",
    )
    hot_keys = (
        key_counts.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .where(f"n > {_HOT_SAMPLE_HITS}")
    )
    return pd.Index(
        hot_keys.orderBy(F.desc("n")).limit(_MAX_HOT_MINIMISERS).toArrow()["key"]
    )


def _shuffle_blocks(df: DataFrame, pack: Callable, stage: ShuffleStage) -> DataFrame:
    """Build blocks from the rows with ``pack`` and partition them by route.

    Routes are equal in size, so they are assigned round-robin; hashing them would introduce skew.
    """
    blocks = map_partitions(df, partial(pack, width=stage.width), _SHUFFLE_BLOCK_SCHEMA)
    if stage.lanes:
        n_tasks = settings.get_shuffle_partitions(df.sparkSession)
        salted_route = f"route * {stage.lanes} + pmod(xxhash64(labels), {stage.lanes})"
        blocks = blocks.repartitionById(
            n_tasks, F.expr(f"int(pmod({salted_route}, {n_tasks}))")
        )
    return blocks.sortWithinPartitions("route", "labels")


def _group_by_route(batches: Batches) -> Iterator[tuple[int, Iterator[ShuffleBlock]]]:
    rows = (row for batch in batches for row in zip(*batch.columns))
    return groupby(
        (ShuffleBlock(*(value.as_py() for value in row)) for row in rows),
        attrgetter("route"),
    )


def _blocks_to_columns(blocks: Iterable[ShuffleBlock]) -> Iterator[Columns]:
    if columns := list(zip(*blocks)):
        yield columns


def _batch_by_size(items: Iterable, size_of: Callable) -> Iterator[list]:
    """Group consecutive items into batches of roughly ``_BUFFER_BYTES``."""
    buffer, size = [], 0
    for item in items:
        buffer.append(item)
        size += size_of(item)
        if size >= _BUFFER_BYTES:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _remove_spans(chunk: pa.RecordBatch) -> Columns:
    words = WhitespaceWords(chunk["text"])
    spans = chunk["spans"]
    row_idx = pc.list_parent_indices(spans).to_numpy()
    bounds = (
        np.minimum(bound.to_numpy(), words.counts[row_idx])
        for bound in spans.flatten().flatten()
    )
    row_idx, start, end = merge_spans(row_idx, *bounds)

    n_bytes = np.diff(words.offsets)
    keep_mask = np.ones(len(n_bytes), bool)
    keep_mask[expand_ranges(words.first[row_idx] + start, end - start)] = False
    deduped_texts = strings_from_buffers(
        words.data[np.repeat(keep_mask, n_bytes)],
        lengths_to_offsets(n_bytes * keep_mask)[words.first],
    )
    n_removed = np.bincount(row_idx, end - start, len(chunk)).astype(np.int64)
    removed = build_struct_lists(row_idx, len(chunk), start=start, end=end)
    return (
        chunk["doc_id"],
        pc.ascii_rtrim(deduped_texts, " "),
        words.counts,
        n_removed,
        removed,
    )
