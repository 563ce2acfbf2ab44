"""Set similarity joins that find users with overlapping profiles without comparing all pairs.

Both searches use prefix filtering (Xiao et al., WWW 2008). Two profiles that reach the overlap
threshold must also share some of their rarer entries, so the frequent entries, which generate
nearly all pairs, are excluded from the join. No qualifying pair is missed.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.pairing import (
    PAIR,
    with_other_prefix,
    canonicalize_pairs,
    join_shared_ratings,
)
from likeminded.operators.ranking import with_group_row_number
from likeminded.operators.skew import many_to_many_join, salted_lookup_join
from likeminded.workspace import materialize

# Fraction of the required overlap that each profile excludes from the join. The rest must match in
# the join, which prunes the many pairs that match only once or twice.
_UNJOINED_FRACTION = 0.75


def find_overlapping_users(matrix: DataFrame, min_jaccard: float = 0.5) -> DataFrame:
    """Find user pairs whose rated movies have a Jaccard similarity of at least ``min_jaccard``."""
    entries = matrix.select(RATING_KEY)
    candidates = _generate_candidate_pairs(
        entries,
        needed=lambda size, other_size: f"{min_jaccard / (1 + min_jaccard)}D * ({size} + {other_size})",
        least_needed=lambda size: f"{min_jaccard}D * {size}",
    )
    return canonicalize_pairs(
        join_shared_ratings(candidates, entries)
        .groupBy(*PAIR, "n_entries")
        .agg(F.expr("count(*) AS n_shared"))
        .selectExpr(*PAIR, "n_shared", "n_shared / (n_entries - n_shared) AS jaccard")
        .where(f"jaccard >= {min_jaccard}")
    )


def find_copied_profiles(
    matrix: DataFrame, min_equal: int = 10, min_fraction: float = 0.5
) -> DataFrame:
    """Find user pairs that gave identical ratings to many of their movies.

    ``n_equal`` counts identical ratings among the ``n_shared`` movies that both rated. It must be at
    least ``min_equal`` and at least ``min_fraction`` of the ``n_either`` movies that either rated.
    """
    entries = matrix.select(*RATING_KEY, "rating")

    def min_overlap(size: str) -> str:
        return f"greatest({min_equal}, {min_fraction}D * {size})"

    candidates = _generate_candidate_pairs(
        entries, lambda size, _: min_overlap(size), min_overlap
    )
    return canonicalize_pairs(
        join_shared_ratings(candidates, entries)
        .groupBy(*PAIR, "n_entries")
        .agg(
            F.expr("count(*) AS n_shared"),
            F.expr("count_if(rating = other_rating) AS n_equal"),
        )
        .selectExpr(*PAIR, "n_shared", "n_equal", "n_entries - n_shared AS n_either")
        .where(f"n_equal >= {min_overlap('n_either')}")
    )


def _generate_candidate_pairs(
    entries: DataFrame,
    needed: Callable[[str, str], str],
    least_needed: Callable[[str], str],
) -> DataFrame:
    """Return pairs that may reach the required overlap, with their combined size as ``n_entries``.

    An entry is a row without its ``user_id``. ``needed`` builds SQL for a profile's required overlap
    with a smaller one, given both sizes. ``least_needed`` is its lower bound for any smaller one.
    """
    entry_cols = [name for name in entries.columns if name != "user_id"]
    with_frequency = materialize(
        salted_lookup_join(entries, entries.groupBy(entry_cols).count(), entry_cols)
    )
    ranked_entries = materialize(
        with_group_row_number(with_frequency, "user_id", ["count", *entry_cols])
        .where("count > 1")
        .selectExpr("user_id", *entry_cols, "position", "group_size AS size")
    )

    def ceil_with_tolerance(overlap: str) -> str:
        return f"ceil({overlap} - 1e-6)"

    def select_prefixes(overlap: str) -> DataFrame:
        suffix_length = f"least({ceil_with_tolerance(overlap)} - 1, ceil({_UNJOINED_FRACTION}D * {ceil_with_tolerance(overlap)}))"
        with_suffix_length = ranked_entries.withColumn(
            "unjoined", F.expr(suffix_length)
        )
        return with_suffix_length.where("position <= size - unjoined")

    larger = select_prefixes(least_needed("size"))
    smaller = select_prefixes(needed("size", "size"))
    required_overlap = ceil_with_tolerance(needed("size", "other_size"))
    return materialize(
        many_to_many_join(
            larger,
            with_other_prefix(smaller, *entry_cols),
            entry_cols,
            grouped_by="user_id",
        )
        .where("size > other_size OR (size = other_size AND user_id > other_user_id)")
        .where(f"other_size >= {required_overlap}")
        .groupBy(*PAIR, "size", "other_size")
        .agg(
            F.expr("count(*) AS n_met"),
            F.expr("max(greatest(unjoined, other_unjoined)) AS n_unjoined"),
            F.expr(
                "min(least(size - position, other_size - other_position)) AS n_later"
            ),
        )
        .where(f"n_met + least(n_unjoined, n_later) >= {required_overlap}")
        .selectExpr(*PAIR, "size + other_size AS n_entries")
    )
