"""Hamming-distance search over 64-bit codes using a hierarchical index in Gray order.

Codes that are close in Gray order share many bits (Tang et al., EDBT 2015). Each index node covers
a contiguous range of that order and stores a ``mask`` of the bits shared by all its codes, along
with their values as ``pattern``. Masks only grow from parent to child, so the distance between two
nodes is a lower bound for their descendants, and pairs that exceed the threshold can be pruned.

Codes are grouped into blocks. The levels above the blocks are DataFrames, traversed with joins.
Each remaining block pair is searched by one task. Blocks are split by row count, so dense clusters
are split as well.

Two close codes can't have a majority of their differing bits in both halves. The index is therefore
built for two *views*, each with a different half in the high bits and a tighter threshold
(allowance) for that half. This loses no edges, and each block is compared with about log n other
blocks instead of (log n)^2.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.llm.batches import Batches, Columns, map_partitions
from likeminded.operators.ranking import with_global_row_number
from likeminded.workspace import materialize

BLOCK_ROWS = 8192

_UPPER_FANOUT = 32
_LOWER_FANOUT = 4
_PAIR_BATCH_SIZE = 1 << 15

Levels = list[tuple[np.ndarray, np.ndarray]]


def find_spanning_edges(
    codes: DataFrame, max_distance: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return edges (``id``, ``other_id``) between rows that have an ``id`` and a unique ``code``.

    Two rows are in the same connected component if and only if a path of codes links them with a
    Hamming distance of at most ``max_distance`` per step. Each task emits only a spanning forest of
    the close pairs it finds.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("The distance must be from 0 to 63 bits")
    allowances = (max_distance // 2, (max_distance - 1) // 2)
    blocks, n_blocks = _build_blocks(codes, block_rows)
    pairs = _find_candidate_block_pairs(blocks, n_blocks, max_distance, allowances)
    for side in ("a", "b"):
        members = blocks.selectExpr(
            "view", f"block AS {side}", f"codes AS {side}_codes", f"ids AS {side}_ids"
        )
        pairs = pairs.join(members.hint("merge"), ["view", side])
    search = partial(_search_blocks, max_distance=max_distance, allowances=allowances)
    return map_partitions(pairs, search, "id BIGINT, other_id BIGINT")


def _build_blocks(codes: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    """Split both views into blocks in Gray order. Return the blocks and their count per view."""
    swapped_halves = "shiftleft(code, 32) | shiftrightunsigned(code, 32)"
    views = codes.selectExpr(
        "id", f"posexplode(array(code, {swapped_halves})) AS (view, code)"
    )
    # The Gray rank is the prefix XOR of the code's bits, starting from the most significant.
    views = views.withColumn("gray_rank", F.col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        views = views.withColumn(
            "gray_rank", F.expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    ranked = with_global_row_number(views, ["view", "gray_rank"], "position", first=0)
    n_codes = ranked.count() // 2
    block_id = F.expr(f"(position - view * {n_codes}L) div {block_rows} AS block")
    blocks = ranked.groupBy("view", block_id).agg(
        F.bit_and("code").alias("in_all"),
        F.bit_or("code").alias("in_any"),
        F.sort_array(F.collect_list(F.struct("position", "code", "id"))).alias(
            "members"
        ),
    )
    flattened = blocks.selectExpr(
        "* EXCEPT (members)", "members.code AS codes", "members.id AS ids"
    )
    return materialize(flattened), -(-n_codes // block_rows)


def _find_candidate_block_pairs(
    blocks: DataFrame, n_blocks: int, max_distance: int, allowances: tuple[int, int]
) -> DataFrame:
    """Traverse the index top-down to find block pairs ``a`` <= ``b`` that may hold close codes."""
    pairs = blocks.sparkSession.range(0, 2, 1, 1).selectExpr(
        "int(id) AS view", "0L a", "0L b"
    )
    blocks_per_node = 1
    while blocks_per_node < n_blocks:
        blocks_per_node *= _UPPER_FANOUT
    diff_bits = "(a_pattern ^ b_pattern) & a_mask & b_mask"
    while blocks_per_node := blocks_per_node // _UPPER_FANOUT:
        nodes = blocks.groupBy(
            "view", F.expr(f"block div {blocks_per_node} AS node")
        ).agg(
            F.expr("~(bit_and(in_all) ^ bit_or(in_any)) AS mask"),
            F.expr("bit_and(in_all) AS pattern"),
        )
        for side in ("a", "b"):
            children = nodes.selectExpr(
                "view",
                f"node div {_UPPER_FANOUT} AS {side}",
                *(f"{name} AS {side}_{name}" for name in ("node", "mask", "pattern")),
            )
            pairs = pairs.join(children, ["view", side])
        pairs = pairs.where(
            f"a_node <= b_node AND bit_count({diff_bits}) <= {max_distance} "
            f"AND bit_count(shiftrightunsigned({diff_bits}, 32)) <= array{allowances}[view]"
        ).selectExpr("view", "a_node AS a", "b_node AS b")
    return pairs


def _search_blocks(
    batches: Batches, max_distance: int, allowances: tuple[int, int]
) -> Iterator[Columns]:
    for batch in batches:
        for row, view in enumerate(batch["view"].to_pylist()):
            a_codes, b_codes, a_ids, b_ids = (
                batch[name][row].values.to_numpy()
                for name in ("a_codes", "b_codes", "a_ids", "b_ids")
            )
            same_block = batch["a"][row] == batch["b"][row]
            ids = a_ids if same_block else np.concatenate([a_ids, b_ids])
            roots = np.arange(len(ids))
            for a, b in _find_close_code_pairs(
                a_codes, b_codes, same_block, max_distance, allowances[view]
            ):
                _union_sets(roots, a, b + len(ids) - len(b_ids))
            min_ids = ids.copy()
            np.minimum.at(min_ids, roots, ids)
            needs_edge = ids != min_ids[roots]
            yield ids[needs_edge], min_ids[roots[needs_edge]]


def _find_close_code_pairs(
    a_codes: np.ndarray,
    b_codes: np.ndarray,
    same_block: bool,
    max_distance: int,
    allowance: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse two block indexes together, depth first, and yield the positions of close codes."""
    height = 1
    while _LOWER_FANOUT**height < max(len(a_codes), len(b_codes)):
        height += 1
    a_levels = _build_index_levels(a_codes, height)
    b_levels = _build_index_levels(b_codes, height)
    a_child, b_child = np.divmod(np.arange(_LOWER_FANOUT**2), _LOWER_FANOUT)
    stack = [(height - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a_parents, b_parents = stack.pop()
        (a_mask, a_pattern), (b_mask, b_pattern) = a_levels[level], b_levels[level]
        a = np.add.outer(a_parents * _LOWER_FANOUT, a_child).ravel()
        b = np.add.outer(b_parents * _LOWER_FANOUT, b_child).ravel()
        is_valid = (a < len(a_mask)) & (b < len(b_mask)) & ((a <= b) | (not same_block))
        a, b = a[is_valid], b[is_valid]
        diff_bits = (a_pattern[a] ^ b_pattern[b]) & a_mask[a] & b_mask[b]
        is_close = np.bitwise_count(diff_bits) <= max_distance
        is_close &= np.bitwise_count(diff_bits >> np.uint64(32)) <= allowance
        a, b = a[is_close], b[is_close]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, a[batch_slice], b[batch_slice]))


def _build_index_levels(codes: np.ndarray, height: int) -> Levels:
    """Return the node masks and patterns for each level of a block's index, from the leaves up."""
    and_bits = or_bits = codes.view(np.uint64)
    levels = []
    for _ in range(height):
        levels.append((~(and_bits ^ or_bits), and_bits))
        group_starts = np.arange(0, len(and_bits), _LOWER_FANOUT)
        and_bits = np.bitwise_and.reduceat(and_bits, group_starts)
        or_bits = np.bitwise_or.reduceat(or_bits, group_starts)
    return levels


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair in place, in a union-find forest with full path compression."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
