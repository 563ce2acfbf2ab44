"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

Documents are split into *pieces*, and a *gap* is the free space left in a sequence. All pending
pieces are matched to gaps in parallel, in supersteps:

1. Open new sequences, using a lower bound on how many the longer pending pieces need.
2. Range-sort pieces and gaps together by descending size.
3. Sweep in that order to find each piece's successor: the smallest gap that fits it.
4. Assign pieces with the same successor by rank; each later piece takes the next larger gap.
5. Shrink gaps by the lengths assigned to them, and defer unmatched pieces to the next superstep.

Steps 3 and 4 are implemented as bracket matching: a gap opens a bracket and a piece closes the most
recent one. Matched rows are therefore adjacent among rows of equal depth, and no task needs the
whole sort order. Each superstep is materialized, so losing an executor costs at most one superstep.
Only counts by size are collected to the driver.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeminded.llm import tokens
from likeminded.llm.batches import (
    Columns,
    map_text_chunks,
    lengths_to_offsets,
    lengths_to_parent_indices,
)
from likeminded.llm.documents import select_texts
from likeminded.operators.ranking import with_global_row_number
from likeminded.workspace import materialize

_PIECES_SCHEMA = (
    "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize the documents and pack them into sequences of at most ``capacity`` tokens.

    Each document is encoded as its token IDs followed by ``end_id``. It is split only if it exceeds
    ``capacity``, into full-length pieces and a remainder. Each output row has ``doc_id``, the
    ``piece`` index, its ``start`` in the document, ``length``, ``ids_crc32``, ``ids`` (if
    ``with_ids`` is set), ``sequence_id`` and ``offset``.

    A null or empty text produces one piece of length 1. A repeated input row is packed each time.
    Other columns and rows with a null ``doc_id`` are ignored. Empty input returns an empty result.
    """
    encode = tokens.make_encoder(docs.sparkSession, tokenizer_file, end_id)

    def tokenize_and_split(chunk: pa.RecordBatch) -> Columns:
        token_ids = encode(chunk["text"])
        n_tokens = token_ids.value_lengths().to_numpy()
        n_pieces = -(-n_tokens // capacity)
        row_indices = lengths_to_parent_indices(n_pieces)
        piece_indices = (
            np.arange(len(row_indices)) - lengths_to_offsets(n_pieces)[row_indices]
        )
        lengths = np.minimum(n_tokens[row_indices] - piece_indices * capacity, capacity)
        piece_tokens = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), token_ids.values
        )
        columns = [
            chunk["doc_id"].take(row_indices),
            piece_indices,
            piece_indices * capacity,
            lengths,
        ]
        return [
            *columns,
            tokens.ids_crc32(piece_tokens),
            *([piece_tokens] if with_ids else []),
        ]

    schema = f"{_PIECES_SCHEMA}, ids ARRAY<INT>" if with_ids else _PIECES_SCHEMA
    return pack_best_fit(
        map_text_chunks(
            select_texts(docs), tokenize_and_split, schema, tokens.CHUNK_BYTES
        ),
        capacity,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's ``ids`` and its pieces' ``doc_ids`` and ``offsets``, in order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to pieces with a ``doc_id`` and a ``length``.

    Pieces of equal length are placed in ``doc_id`` order. Other columns are preserved, but existing
    ``sequence_id`` and ``offset`` columns are replaced. A length outside 1 to ``capacity`` raises
    ``ValueError``.
    """
    spark = pieces.sparkSession
    pieces = materialize(
        pieces.drop("sequence_id", "offset").select(
            F.monotonically_increasing_id().alias("key"),
            F.col("doc_id").cast("long").alias("turn"),
            F.col("length").cast("long").alias("size"),
            F.struct("*").alias("row"),
        )
    )
    # State rows with a null key are gaps; the rest are pieces. A piece with an offset is placed.
    state = pieces.selectExpr(
        "key", "turn", "size", "bigint(NULL) AS sequence_id", "bigint(NULL) AS offset"
    )
    supersteps, n_sequences = [state], 0
    while True:
        pending = state.where("offset IS NULL")
        piece_counts, gap_counts = _count_by_size(pending, capacity)
        if not piece_counts.any():
            break
        n_new = _min_new_sequences(piece_counts, gap_counts)
        new_sequences = spark.range(n_sequences, n_sequences + n_new).selectExpr(
            "id AS turn", f"{capacity}L AS size", "id AS sequence_id"
        )
        n_sequences += n_new
        gap_counts[capacity] += n_new
        pieces_and_gaps = pending.unionByName(new_sequences, allowMissingColumns=True)
        state = materialize(
            _update_gaps(_match(pieces_and_gaps, piece_counts, gap_counts), capacity)
        )
        supersteps.append(state)
    placed = reduce(DataFrame.union, supersteps).where("offset IS NOT NULL")
    return pieces.join(placed, "key").select("row.*", "sequence_id", "offset")


def _count_by_size(pending: DataFrame, capacity: int) -> np.ndarray:
    """Count the pending pieces and the gaps of each size from 0 to ``capacity``."""
    size = F.when(F.col("size").between(1, capacity), F.col("size")).otherwise(0)
    histogram = pending.groupBy(size).agg(F.count("key"), F.count_if(F.isnull("key")))
    counts = np.zeros((2, capacity + 1), np.int64)
    for size, *size_counts in histogram.collect():
        counts[:, size] = size_counts
    if counts[0, 0]:
        raise ValueError(
            f"{counts[0, 0]} pieces don't have a length from 1 to {capacity}"
        )
    return counts


def _min_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For every size, the pieces at least that large need enough total space and enough slots. Only
    pieces over half the longest length are counted. Opening sequences for shorter pieces would
    consume them while they could still fill gaps exactly.
    """
    capacity = len(gap_counts) - 1
    sizes = np.arange(len(gap_counts))
    piece_counts = piece_counts * (2 * sizes > np.flatnonzero(piece_counts)[-1])
    excess_tokens = _reverse_cumsum((piece_counts - gap_counts) * sizes).max()
    cum_pieces = _reverse_cumsum(piece_counts)
    cum_gaps = _reverse_cumsum(gap_counts)
    slot_bound = max(
        -((cum_gaps[size::size].sum() - cum_pieces[size]) // (capacity // size))
        for size in np.flatnonzero(piece_counts)
    )
    return int(max(0, -(-excess_tokens // capacity), slot_bound))


def _match(
    pieces_and_gaps: DataFrame, piece_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return the usable gaps and the pending pieces, with ``sequence_id`` set on matched pieces.

    A gap that fits the longest piece several times is exploded into that many slots, each sized to
    the space guaranteed to remain for it. This places many short pieces in few supersteps.
    """
    min_size, max_size = np.flatnonzero(piece_counts)[[0, -1]]
    slot_sizes = (
        f"sequence(size, IF(key IS NULL, least(size, {max_size}), size), -{max_size}L)"
    )
    exploded = pieces_and_gaps.where(f"size >= {min_size}").withColumn(
        "room", F.explode(F.expr(slot_sizes))
    )
    sort_keys = [F.desc("room"), F.isnotnull("key"), "turn", "key"]
    ranked = with_global_row_number(exploded, sort_keys, "rank", first=0)

    slot_counts = gap_counts.copy()
    for size in range(len(slot_counts) - 1 - max_size, max_size - 1, -1):
        slot_counts[size] += slot_counts[size + max_size]
    preceding_counts = pa.table(
        {
            "room": np.arange(len(slot_counts)),
            "pieces_ahead": _reverse_cumsum(piece_counts) - piece_counts,
            "offers_ahead": _reverse_cumsum(slot_counts),
        }
    )
    depth = F.expr(
        "IF(key IS NULL, rank + 1 - 2 * pieces_ahead, 2 * offers_ahead - rank)"
    )
    successor = F.lag("sequence_id").over(Window.partitionBy(depth).orderBy("rank"))
    return (
        ranked.join(
            F.broadcast(pieces_and_gaps.sparkSession.createDataFrame(preceding_counts)),
            "room",
        )
        .withColumn("sequence_id", F.coalesce("sequence_id", successor))
        .where("room = size")
    )


def _update_gaps(matched: DataFrame, capacity: int) -> DataFrame:
    """Assign offsets to the matched pieces and subtract their lengths from the gaps."""
    # Each unmatched piece gets its own window partition. Within a sequence, the gap row sorts last.
    sequence_window = Window.partitionBy(
        F.expr("coalesce(sequence_id, -1 - key)")
    ).orderBy(F.isnull("key"), "rank")
    preceding_frame = sequence_window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = sequence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_size = F.max(F.expr("IF(key IS NULL, size, NULL)")).over(full_frame)
    return (
        matched.withColumn(
            "left", gap_size - F.coalesce(F.sum("size").over(preceding_frame), F.lit(0))
        )
        .selectExpr(
            "key",
            "turn",
            "IF(key IS NULL, left, size) AS size",
            "sequence_id",
            f"IF(key IS NULL, NULL, {capacity} - left) AS offset",
        )
        .where("size > 0")
    )


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]
