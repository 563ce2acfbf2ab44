"""Benchmark contamination detection using spaced seeds to tolerate word substitutions.

A *seed* is the hash of the words at the 1s of a fixed mask, so a substitution at a 0 doesn't affect
it. The masks guarantee that every overlap within the tolerance shares at least one seed with the
benchmark. The corpus and benchmark are joined on seed, and each hit is verified using its context.

Almost no corpus seeds have a match, so a size-capped Bloom filter drops non-matches before the
shuffle. A benchmark that saturates the filter makes the join larger but doesn't change the result.

A phrase shared by many items, such as a template prefix, produces a skewed seed with many contexts.
To avoid comparing a hit with every context, both sides enumerate the few possible alignments of an
overlap around the seed and are joined on the words that each alignment requires to match.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.llm.batches import Batches, Columns, iter_text_chunks, map_partitions
from likeminded.llm.documents import select_texts
from likeminded.llm.words import DIGIT, LETTER, MARK, Characters, Words, mix64
from likeminded.operators.skew import salted_lookup_join
from likeminded.workspace import materialize, create_small_dataframe

# Together, these masks detect any 13-word overlap with at most two substitutions.
MASKS = ("1111101", "1011000111")

# The Bloom filter has one 64-bit block per seed, capped at 32 MB. Each seed sets four bits in its
# block.
_MAX_CELL_BITS = 22
_PROBES = (0, 6, 12, 18)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SEEDS = "id BIGINT, n_words BIGINT, mask INT, seed BIGINT, start BIGINT, around ARRAY<BIGINT>"
_MATCH = ["site", "item_id", "width"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_substitutions: int = 2,
    min_words: int = 8,
    masks: Sequence[str] = MASKS,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_overlap_words`` and ``item_ids`` for each row.

    Words are case-insensitive runs of letters and digits. A document is contaminated if ``window``
    consecutive words match a span of one benchmark ``text`` with at most ``max_substitutions``
    substitutions. Shorter items must match exactly and in full. Items with fewer than ``min_words``
    words are skipped because clean text would match them by chance. ``n_overlap_words`` counts the
    words covered by overlaps. ``item_ids`` lists the matched items; if several match at the same
    position, only the smallest id is reported. Raises ``ValueError`` if the masks could miss an
    overlap.

    Null and empty texts never match, and texts are searched without truncation. Items with a null
    ``item_id`` count as matches but aren't listed. Rows with the same ``doc_id`` all get the same
    combined result. Other columns and rows with a null ``doc_id`` are ignored. An empty benchmark
    leaves all documents clean, and empty input gives an empty result.
    """
    _validate_masks(masks, window, max_substitutions, min_words)
    items_df = benchmark.selectExpr("bigint(item_id) AS id", "text").where(
        "text IS NOT NULL"
    )
    benchmark_seeds_df = materialize(
        _extract_seeds(items_df, masks, window)
        .where(f"n_words >= {min_words}")
        .selectExpr("*", "around AS expected", f"least(n_words, {window}) AS width")
        .groupBy("mask", "seed", "expected", "width")
        .agg(F.min("id").alias("item_id"))
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(benchmark_seeds_df)
    )
    hits_df = materialize(
        _extract_seeds(
            select_texts(docs).toDF("id", "text"), masks, window, bloom_filter
        ).withColumn("site", F.unhex(F.md5(F.to_json(F.struct("seed", "around")))))
    )
    # Copies of a passage share site keys, so deduplicate to verify each candidate only once.
    candidates_df = hits_df.select("site", "mask", "seed", "around").distinct()
    verified_df = _verify_candidates(
        candidates_df, benchmark_seeds_df, masks, window, max_substitutions, min_words
    )
    covered_positions = "flatten(collect_set(sequence(start + first, start + last)))"
    overlaps_df = (
        salted_lookup_join(hits_df.select("id", "start", "site"), verified_df, "site")
        .groupBy(F.col("id").alias("doc_id"))
        .agg(
            F.expr(
                f"bigint(size(array_distinct({covered_positions}))) AS n_overlap_words"
            ),
            F.expr("sort_array(collect_set(item_id)) AS item_ids"),
        )
    )
    return (
        select_texts(docs)
        .join(overlaps_df, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_overlap_words IS NOT NULL AS contaminated",
            "coalesce(n_overlap_words, 0) AS n_overlap_words",
            "coalesce(item_ids, array()) AS item_ids",
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows that :func:`find_contamination` reports as clean, preserving all columns."""
    contamination_df = find_contamination(docs, benchmark, **options)
    # Materialize the ids so the planner knows their size and can broadcast a small list instead of
    # shuffling the texts.
    contaminated_ids_df = materialize(
        contamination_df.where("contaminated").select("doc_id")
    )
    return docs.where(F.isnotnull("doc_id")).join(
        contaminated_ids_df, docs.doc_id == contaminated_ids_df.doc_id, "left_anti"
    )


def _validate_masks(
    masks: Sequence[str], window: int, max_substitutions: int, min_words: int
) -> None:
    shifted_masks = [
        int(mask, 2) << shift
        for mask in masks
        for shift in range(window - len(mask) + 1)
    ]
    for substituted_positions in combinations(range(window), max_substitutions):
        substitution_bits = sum(1 << position for position in substituted_positions)
        if all(shifted_mask & substitution_bits for shifted_mask in shifted_masks):
            raise ValueError(
                f"The masks miss {window} words with changes at {substituted_positions}"
            )
    if min(map(len, masks)) > min_words or max(map(len, masks)) > window:
        raise ValueError(f"One mask must fit in {min_words} words, and all in {window}")


def _extract_seeds(
    df: DataFrame,
    masks: Sequence[str],
    window: int,
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract the seeds of each ``text``, keeping only those that pass ``bloom_filter`` if given.

    ``around`` holds the hashes of the words that can share a window with the seed, beginning at
    word index ``start``. Positions outside the text are padded with nulls.
    """

    def extract_partition_seeds(batches: Batches) -> Iterator[Columns]:
        for chunk in iter_text_chunks(batches):
            words = Words(Characters(chunk["text"]), LETTER | MARK | DIGIT)
            for mask_index, mask in enumerate(masks):
                seeds = _compute_masked_hashes(words.hashes, mask)
                positions = (
                    np.arange(len(seeds))
                    if bloom_filter is None
                    else _probe_bloom_filter(seeds, bloom_filter.value)
                )
                rows = np.searchsorted(words.first, positions, side="right") - 1
                fits_in_text = positions + len(mask) <= words.first[rows + 1]
                positions = positions[fits_in_text]
                rows = rows[fits_in_text]
                context_positions = positions[:, None] + np.arange(
                    len(mask) - window, window
                )
                out_of_bounds = (context_positions < words.first[rows, None]) | (
                    context_positions >= words.first[rows + 1, None]
                )
                hashes = words.hashes.view(np.int64)[
                    np.where(out_of_bounds, positions[:, None], context_positions)
                ]
                contexts = pa.ListArray.from_arrays(
                    np.arange(
                        0, context_positions.size + 1, context_positions.shape[1]
                    ),
                    pa.array(hashes.ravel(), mask=out_of_bounds.ravel()),
                )
                selected_seeds = seeds[positions].view(np.int64)
                context_starts = context_positions[:, 0] - words.first[rows]
                mask_indices = np.full(len(positions), mask_index)
                yield chunk["id"].take(rows), words.counts[
                    rows
                ], mask_indices, selected_seeds, context_starts, contexts

    return map_partitions(df, extract_partition_seeds, _SEEDS)


def _compute_masked_hashes(hashes: np.ndarray, mask: str) -> np.ndarray:
    n_positions = max(len(hashes) - len(mask) + 1, 0)
    seeds = np.full(n_positions, int(mask, 2), np.uint64)
    for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
        seeds *= _MULTIPLIER
        seeds += hashes[offset : offset + n_positions]
    return mix64(seeds)


def _build_bloom_filter(benchmark_seeds_df: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter of the benchmark seeds.

    A seed's high bits select its block, and its low bits select which bits to set.
    """
    index_bits = min(benchmark_seeds_df.count().bit_length() + 1, _MAX_CELL_BITS)
    probe_bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _PROBES
    )
    block_index = F.shiftrightunsigned("seed", 64 - index_bits).alias("cell")
    populated_blocks = (
        benchmark_seeds_df.groupBy(block_index)
        .agg(F.expr(f"bit_or({probe_bits}) AS bits"))
        .toArrow()
    )
    blocks = np.zeros(1 << index_bits, np.int64)
    blocks[populated_blocks["cell"].to_numpy()] = populated_blocks["bits"].to_numpy()
    return blocks.view(np.uint64)


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that may be in the Bloom filter."""
    bits = blocks[(seeds >> np.uint64(65 - len(blocks).bit_length())).view(np.int64)]
    indices = np.arange(len(seeds))
    for shift in _PROBES:
        hits = np.flatnonzero(((bits >> ((seeds >> shift) & 63)) & 1).astype(bool))
        indices = indices[hits]
        seeds = seeds[hits]
        bits = bits[hits]
    return indices


def _verify_candidates(
    candidates_df: DataFrame,
    benchmark_seeds_df: DataFrame,
    masks: Sequence[str],
    window: int,
    max_substitutions: int,
    min_words: int,
) -> DataFrame:
    """Return the ``first`` and ``last`` overlapping word positions for each matching candidate.

    Each candidate is checked against either its seed's benchmark contexts or the possible
    alignments, whichever are fewer. Both strategies give the same result.
    """
    alignments = list(
        _enumerate_alignments(masks, window, max_substitutions, min_words)
    )
    seed_counts_df = benchmark_seeds_df.groupBy("seed").count()
    heavy_seeds_df = materialize(
        seed_counts_df.where(F.col("count") > len(alignments) / len(masks)).select(
            "seed"
        )
    )
    if heavy_seeds_df.isEmpty():
        matches_df = _match_by_seed(
            candidates_df, benchmark_seeds_df, window, max_substitutions
        )
    else:
        light_seeds_df = salted_lookup_join(
            benchmark_seeds_df, heavy_seeds_df, "seed", "left_anti"
        )
        heavy_dfs = (
            salted_lookup_join(df, heavy_seeds_df, "seed", "left_semi")
            for df in (candidates_df, benchmark_seeds_df)
        )
        light_matches_df = _match_by_seed(
            candidates_df, light_seeds_df, window, max_substitutions
        )
        matches_df = light_matches_df.union(_match_by_alignment(*heavy_dfs, alignments))
    return matches_df.groupBy("site").agg(
        F.min("item_id").alias("item_id"),
        F.min("shift").alias("first"),
        F.expr("max(shift + width - 1) AS last"),
    )


def _match_by_seed(
    candidates_df: DataFrame,
    benchmark_seeds_df: DataFrame,
    window: int,
    max_substitutions: int,
) -> DataFrame:
    """Find overlaps by comparing each candidate with every benchmark context of its seed.

    ``shift`` is the offset of the overlap within the candidate's context.
    """
    n_substitutions = (
        "aggregate(slice(changed, shift + 1, int(width)), 0, (sum, one) -> sum + one)"
    )
    allowed_substitutions = f"IF(width = {window}, {max_substitutions}, 0)"
    matching_shifts = f"filter(sequence(0, size(around) - int(width)), shift -> {n_substitutions} <= {allowed_substitutions})"
    return (
        salted_lookup_join(candidates_df, benchmark_seeds_df.drop("mask"), "seed")
        .selectExpr("*", "zip_with(around, expected, (a, b) -> int(a <> b)) AS changed")
        .selectExpr(*_MATCH, f"explode({matching_shifts}) AS shift")
    )


def _enumerate_alignments(
    masks: Sequence[str], window: int, max_substitutions: int, min_words: int
) -> Iterator[tuple[int, int, int, list[int]]]:
    """Yield each alignment around a seed: mask index, shift, length and required positions."""
    for mask_index, mask in enumerate(masks):
        seed_start = window - len(mask)
        seed_positions = {
            seed_start + offset for offset, bit in enumerate(mask) if bit == "1"
        }
        for length in range(min(min_words, window), window + 1):
            allowed_substitutions = max_substitutions if length == window else 0
            for shift in range(window - length, seed_start + 1):
                non_seed_positions = [
                    pos
                    for pos in range(shift, shift + length)
                    if pos not in seed_positions
                ]
                for positions in combinations(
                    non_seed_positions,
                    max(len(non_seed_positions) - allowed_substitutions, 0),
                ):
                    yield mask_index, shift, length, sorted(
                        {*positions, *seed_positions}
                    )


def _match_by_alignment(
    candidates_df: DataFrame, benchmark_seeds_df: DataFrame, alignments: list[tuple]
) -> DataFrame:
    """Find overlaps like :func:`_match_by_seed`, but join on each alignment's required words.

    Benchmark contexts with the same words under an alignment are deduplicated before the join.
    """
    spark = candidates_df.sparkSession
    join_keys = ["seed", "words"]
    # Safe to broadcast: the number of alignments depends only on the options (257 by default).
    alignments_df = F.broadcast(
        create_small_dataframe(spark, alignments, ["mask", "shift", "length", "places"])
    )

    def expand_alignments(df: DataFrame, context_col: str) -> DataFrame:
        required_words = f"transform(places, place -> {context_col}[place])"
        return (
            df.repartition(settings.get_shuffle_partitions(spark), context_col)
            .join(alignments_df, "mask")
            .where(
                f"{context_col}[shift] IS NOT NULL AND {context_col}[shift + length - 1] IS NOT NULL"
            )
            .withColumn(
                "words", F.expr(f"xxhash64(shift, length, places, {required_words})")
            )
        )

    benchmark_groups = (
        expand_alignments(benchmark_seeds_df, "expected")
        .where("length = width")
        .groupBy(*join_keys, "width", "shift")
    )
    candidate_keys_df = materialize(
        expand_alignments(candidates_df, "around").select("site", *join_keys)
    )
    matches_df = salted_lookup_join(
        candidate_keys_df,
        benchmark_groups.agg(F.min("item_id").alias("item_id")),
        join_keys,
    )
    return matches_df.select(*_MATCH, "shift")
