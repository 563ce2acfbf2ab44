"""Personal data (PII) detection by bootstrapping from seed matches and their context patterns.

The seeds are well-formed email addresses, IP addresses, card numbers and phone numbers. The tokens
around a seed or any other candidate identifier form *patterns*, and distinct values are
*instances*. Two steps alternate over the bipartite instance-pattern graph (following Pantel and
Pennacchiotti, ACL 2006):

- A pattern's reliability for a kind is the fraction of its instances that are of that kind.
- An instance's confidence for a kind is the probability that at least one of its trusted patterns
  is correct.

For example, "call me on <>" generalises from international numbers to local ones, whose other
contexts then yield more matches. Instances are stored as digests rather than raw values.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeminded.llm.batches import Columns, map_text_chunks
from likeminded.llm.documents import select_texts
from likeminded.llm.mentions import KINDS, TRIGGER, find_mentions
from likeminded.operators.skew import find_heavy_keys, salted_lookup_join
from likeminded.workspace import materialize

_MENTIONS_SCHEMA = (
    "doc_id BIGINT, mentions ARRAY<STRUCT<"
    "kind: INT, start: BIGINT, end: BIGINT, instance: BINARY, patterns: ARRAY<STRING>>>"
)
# Z-score for the Wilson lower bound on a pattern's reliability. Many patterns are tested, and one
# that occurs with only a few seeds shouldn't be trusted by chance.
_WILSON_Z_SCORE = 2.58


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_reliability: float = 0.45,
    min_confidence: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id`` and personal data ``spans``, ordered by kind and then position.

    Each span has a ``kind`` (email, ip, card or phone), ``start`` and ``end`` (in code points, end
    exclusive), ``is_seed`` and ``confidence``. Seeds are the leftmost non-overlapping matches of
    each kind that pass validation, and are always included. Patterns that reach ``min_reliability``
    are trusted, and a value that reaches ``min_confidence`` is flagged wherever it occurs, with
    ties going to the first kind. ``iterations`` caps the number of bootstrapping steps from a seed,
    which limits semantic drift.

    A null or empty text has no spans. Texts are scanned in full regardless of length. Each repeated
    input row gets its own result but adds no evidence. Other columns and rows with a null
    ``doc_id`` are ignored. Empty input returns an empty result.
    """
    scanned = materialize(
        map_text_chunks(select_texts(docs), _scan, _MENTIONS_SCHEMA).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    mentions = scanned.select("row", F.inline("mentions"))
    known_instances = _bootstrap(mentions, iterations, min_reliability, min_confidence)
    candidates = mentions.where("kind IS NULL").select(
        "row", "start", "end", "instance"
    )
    span = F.expr("struct(kind, start, end, false AS is_seed, confidence)")
    matches_by_row = salted_lookup_join(
        candidates, known_instances, "instance"
    ).groupBy("row")
    seed_spans = F.expr(
        "transform(filter(mentions, m -> m.kind IS NOT NULL),"
        " m -> struct(m.kind, m.start, m.end, true AS is_seed, 1D AS confidence))"
    )
    sorted_spans = F.sort_array(F.concat("seeds", F.coalesce("discovered", F.array())))
    spans = F.transform(
        sorted_spans, lambda s: s.withField("kind", F.get(F.lit(list(KINDS)), s.kind))
    )
    return (
        scanned.select("row", "doc_id", seed_spans.alias("seeds"))
        .join(
            matches_by_row.agg(F.collect_list(span).alias("discovered")), "row", "left"
        )
        .select("doc_id", spans.alias("spans"))
    )


def _scan(chunk: pa.RecordBatch) -> Columns:
    prefiltered = pc.if_else(
        pc.match_substring_regex(chunk["text"], TRIGGER), chunk["text"], ""
    )
    mentions = [
        list(find_mentions(text)) if text else [] for text in prefiltered.to_pylist()
    ]
    return chunk["doc_id"], mentions


def _bootstrap(
    mentions: DataFrame, iterations: int, min_reliability: float, min_confidence: float
) -> DataFrame:
    """Return the seed and discovered instances, each with its ``kind`` and ``confidence``."""
    edges = materialize(
        mentions.selectExpr("instance", "explode(patterns) AS pattern").distinct()
    )
    heavy_keys = {key: find_heavy_keys(edges, key) for key in ("instance", "pattern")}
    # Prune patterns with too few instances to be trusted, even if all of them were seeds.
    pattern_counts = edges.groupBy("pattern").agg(F.count("*").alias("n"))
    pattern_counts = pattern_counts.where(
        _wilson_lower_bound(F.col("n"), F.col("n")) >= min_reliability
    )
    edges = materialize(
        salted_lookup_join(
            edges, pattern_counts, "pattern", heavy=heavy_keys["pattern"]
        )
    )

    seeds = mentions.where("kind IS NOT NULL").selectExpr(
        "instance", "kind", "1D AS confidence"
    )
    known_instances = seeds = materialize(_select_best_kind(seeds))
    n_known = known_instances.count()
    for _ in range(iterations):
        trusted_patterns = (
            salted_lookup_join(
                edges, known_instances, "instance", heavy=heavy_keys["instance"]
            )
            .groupBy("pattern", "kind")
            .agg(
                _wilson_lower_bound(F.sum("confidence"), F.max("n")).alias(
                    "reliability"
                )
            )
            .where(F.col("reliability") >= min_reliability)
        )
        inferred_instances = (
            salted_lookup_join(
                edges, trusted_patterns, "pattern", heavy=heavy_keys["pattern"]
            )
            .groupBy("instance", "kind")
            .agg(
                F.expr("least(1 - exp(sum(ln(1 - reliability))), 0.999D) AS confidence")
            )
            .where(F.col("confidence") >= min_confidence)
        )
        known_instances = materialize(
            _select_best_kind(seeds.union(inferred_instances))
        )
        prev_n_known = n_known
        n_known = known_instances.count()
        if n_known == prev_n_known:
            break
    return known_instances


def _select_best_kind(scored: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.round("confidence", 9)).alias("doubt"), "kind")).alias(
        "best"
    )
    return (
        scored.groupBy("instance")
        .agg(best)
        .selectExpr("instance", "best.kind", "-best.doubt AS confidence")
    )


def _wilson_lower_bound(successes: Column, n: Column) -> Column:
    """Return the lower bound of the Wilson score interval for the proportion ``successes / n``."""
    margin = _WILSON_Z_SCORE * F.sqrt(
        successes * (1 - successes / n) + _WILSON_Z_SCORE**2 / 4
    )
    return (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (n + _WILSON_Z_SCORE**2)
