"""Exact deduplication by sorting on the text and comparing the full text of adjacent rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeminded.llm.batches import Batches, Columns, map_partitions
from likeminded.llm.documents import filter_documents_by_id, select_texts
from likeminded.workspace import materialize

_WHITE_SPACE = r"[\x20\x09-\x0D]+"
_SPLITTER_BYTES = 32
_RUNS_SCHEMA = "doc_id BIGINT, serial BIGINT, run BIGINT, first_id BIGINT, splitter BINARY, edge BINARY"


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are duplicates if they are identical after removing ASCII whitespace, and the digest is
    computed on that normalised form. Each duplicate group keeps the text with the most code points,
    with ties broken by the smallest ``doc_id``.

    Rows are range-partitioned by a splitter key and sorted by normalised text within each
    partition. Each run of equal adjacent rows is represented by its first row. The partition key is
    only a prefix of the text, followed by its digest and the tie-breaking columns. This keeps the
    partitioner's sample small and spreads even a very large duplicate group across many partitions.
    Runs at partition boundaries are then merged by comparing their full texts.

    Null, empty and blank texts form one group. Texts are compared in full regardless of length. A
    repeated input row is counted each time and marked ``kept`` at most once. Other columns and rows
    with a null ``doc_id`` are ignored. Empty input returns an empty result.
    """
    content = F.regexp_replace("text", _WHITE_SPACE, "").cast("binary")
    splitter = F.concat(
        F.substring("content", 1, _SPLITTER_BYTES), F.unhex(F.sha2("content", 256))
    )
    tie_breakers = [F.desc("n_chars"), "doc_id"]
    sorted_docs = (
        select_texts(docs)
        .select("doc_id", F.length("text").alias("n_chars"), content.alias("content"))
        .withColumn("splitter", splitter)
        .repartitionByRange("splitter", *tie_breakers)
        .sortWithinPartitions("content", *tie_breakers)
        .select(
            "doc_id",
            "content",
            "splitter",
            F.monotonically_increasing_id().alias("serial"),
        )
    )
    runs = materialize(map_partitions(sorted_docs, _assign_run_ids, _RUNS_SCHEMA))
    # A run never spans range partitions, so this window holds at most one partition's rows.
    runs_with_size = runs.withColumn(
        "run_size", F.count("doc_id").over(Window.partitionBy("run"))
    )

    text_window = Window.partitionBy("edge")
    # Small enough to broadcast: at most two rows per range partition.
    boundary_runs = runs_with_size.where("edge IS NOT NULL").select(
        "run",
        F.min(F.struct("run", "first_id")).over(text_window).alias("head"),
        F.sum("run_size").over(text_window).alias("joined_size"),
    )
    return (
        runs_with_size.where("doc_id IS NOT NULL")
        .join(F.broadcast(boundary_runs), "run", "left")
        .selectExpr(
            "doc_id",
            "coalesce(head.first_id, first_id) AS keep_id",
            "coalesce(joined_size, run_size) AS group_size",
            "serial = coalesce(head.run, run) AS kept",
            "lower(hex(substring(splitter, -32))) AS text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks ``kept``, with all their columns."""
    return filter_documents_by_id(docs, find_exact_duplicates(docs).where("kept"))


def _assign_run_ids(batches: Batches) -> Iterator[Columns]:
    """Assign each row of a sorted partition a ``run`` ID: the ``serial`` of the first equal row.

    The runs with the minimum and maximum splitter may continue in another partition. Each emits an
    extra boundary row with a null ``doc_id`` and its text in ``edge``.
    """
    prev_content = None
    prev_run_head = np.zeros((2, 1), np.int64)
    boundary_runs = set()
    for batch in batches:
        content = batch["content"]
        splitters = batch["splitter"]
        is_run_start = np.empty(len(batch), bool)
        is_run_start[0] = content[0].as_py() != prev_content
        is_run_start[1:] = pc.not_equal(content[1:], content[:-1]).to_numpy(
            zero_copy_only=False
        )
        row_ids = np.stack([batch["serial"].to_numpy(), batch["doc_id"].to_numpy()])
        run_heads = np.hstack([prev_run_head, row_ids[:, is_run_start]])[
            :, np.cumsum(is_run_start)
        ]
        yield batch["doc_id"], batch["serial"], *run_heads, splitters, pa.nulls(
            len(batch)
        )

        prev_content = content[-1].as_py()
        prev_run_head = run_heads[:, -1:]
        for bound in pc.min_max(splitters).values():
            row = pc.index(splitters, bound).as_py()
            boundary_runs.add(
                (bound.as_py(), *run_heads[:, row].tolist(), content[row].as_py())
            )
        boundary_runs = {min(boundary_runs), max(boundary_runs)}
    for splitter, run_id, first_id, text in sorted(boundary_runs):
        yield [None], [None], [run_id], [first_id], [splitter], [text]
