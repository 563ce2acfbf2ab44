"""Pearson similarity between users, with means computed over their shared movies only.

A similarity is undefined (null) when either user's ratings of those movies have zero variance.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.correlation import MOMENTS, cell_terms, pearson, rating_terms
from likeminded.functions.scale import SCORE_DECIMAL_PLACES, round_score
from likeminded.operators.id_sets import IdSet
from likeminded.operators.matrix import (
    RATING_KEY,
    select_finite_ratings,
    aggregate_rating_cells,
)
from likeminded.operators.pairing import (
    PAIR,
    PER_PAIR,
    with_other_prefix,
    co_ratings,
    first_pair_from_cells,
    canonicalize_pairs,
    find_shared_movies,
    sum_over_shared_movies,
)
from likeminded.operators.selection import drop_undefined, filter_ratings_by_user
from likeminded.operators.skew import (
    many_to_many_join,
    find_heavy_keys,
    salted_lookup_join,
)
from likeminded.workspace import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def with_moment_terms(
    df: DataFrame, x_column: str = "rating", y_column: str = "other_rating"
) -> DataFrame:
    """Add ``x`` and ``y`` as doubles, their squares ``xx`` and ``yy`` and their product ``xy``."""
    x = F.col(x_column).cast("double")
    y = F.col(y_column).cast("double")
    return df.withColumns({"x": x, "y": y, "xx": x * x, "yy": y * y, "xy": x * y})


def aggregate_pair_moments(terms: DataFrame) -> DataFrame:
    """Sum the moment terms per pair and add the row count ``n``."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in MOMENTS if name != "n")
    return terms.groupBy(PAIR).agg(*sums, F.expr("count(*) AS n"))


def with_pearson(moments: DataFrame) -> DataFrame:
    """Add the Pearson ``similarity`` computed from summed moments."""
    return moments.withColumn("similarity", F.expr(pearson()))


def co_rating_terms(ratings: DataFrame) -> DataFrame:
    """Return the moment terms of :func:`compute_user_similarity`, per movie and pair of raters."""
    pairs = co_ratings(
        materialize(select_finite_ratings(ratings).distinct()), ordered=False
    )
    return (
        with_moment_terms(pairs).withColumn("n", F.expr("1L")).select(*PAIR, *MOMENTS)
    )


def first_pair_similarity(cells: DataFrame) -> DataFrame:
    """Compute moments and similarity for directed pairs, using only one rater pair per movie."""
    return with_pearson(
        aggregate_pair_moments(with_moment_terms(first_pair_from_cells(cells)))
    )


def compute_all_pair_similarities(
    target_cells: DataFrame, cells: DataFrame
) -> DataFrame:
    """Compute moments and similarity between target users and all who share a movie with them.

    ``target_cells`` holds the target users' rating cells. Undefined similarities are included. The
    cost per target user is linear in the size of ``cells``.
    """
    joined = many_to_many_join(
        target_cells,
        with_other_prefix(cells, "movie_id"),
        "movie_id",
        grouped_by="user_id",
    )
    sums = (
        F.expr(f"sum({term}) AS {name}")
        for name, term in cell_terms("", "other_").items()
    )
    return with_pearson(
        joined.where("user_id <> other_user_id").groupBy(PAIR).agg(*sums)
    )


def compute_vector_pearson(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row of ``similarity`` and ``n`` for two tables of ``movie_id`` and ``rating``.

    ``n`` counts the observations: all combinations of their finite ratings of the same movie.
    """
    left, right = (
        aggregate_rating_cells(df.withColumn("user_id", F.lit(0)))
        for df in (left, right)
    )
    terms = cell_terms("", "other_")
    moments = left.join(with_other_prefix(right, "movie_id"), "movie_id").selectExpr(
        *(f"coalesce(sum({term}), 0) AS {name}" for name, term in terms.items())
    )
    return with_pearson(moments).select("similarity", "n")


def compute_user_pair_pearson(ratings: DataFrame, user_id, other_user_id) -> DataFrame:
    """Apply :func:`compute_vector_pearson` to two users from the same ratings table."""
    return compute_vector_pearson(
        *(filter_ratings_by_user(ratings, uid) for uid in (user_id, other_user_id))
    )


def compare_profiles(profiles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Like :func:`compute_vector_pearson`, for each profile and stored user sharing 2+ movies.

    ``profiles`` has ``profile_id``, ``movie_id`` and ``rating``. Profile ids are independent of
    user ids, and profiles aren't compared with each other.
    """
    profile_cells = aggregate_rating_cells(
        profiles.withColumn("user_id", F.col("profile_id"))
    )
    cells = profile_cells.selectExpr("*", "true AS is_profile").union(
        aggregate_rating_cells(ratings).selectExpr("*", "false")
    )

    def build_terms(left_prefix: str, right_prefix: str) -> dict[str, str]:
        return cell_terms(left_prefix, right_prefix) | {"n_movies": "1L"}

    cells = materialize(cells.drop("lowest", "varies"))
    moments = sum_over_shared_movies(
        cells, build_terms, min_shared=2, side="is_profile"
    )
    return with_pearson(moments.where("n_movies >= 2")).selectExpr(
        "user_id AS profile_id", "other_user_id AS user_id", "similarity", "n"
    )


def compute_user_similarity(ratings: DataFrame, *, all_zeros: bool = True) -> DataFrame:
    """Apply :func:`compute_cell_similarity` to raw ratings.

    Exact duplicates count once; all re-ratings are included.
    """
    cells = materialize(
        aggregate_rating_cells(select_finite_ratings(ratings).distinct())
    )
    return compute_cell_similarity(cells, all_zeros=all_zeros)


def compute_cell_similarity(
    cells: DataFrame, *, all_zeros: bool = True, skewed_movies: dict | None = None
) -> DataFrame:
    """Like :func:`compute_matrix_similarity`, but for aggregated rating cells.

    ``cells`` is the output of :func:`~likeminded.operators.matrix.aggregate_rating_cells`.

    Every combination of two users' ratings of a movie is an observation, so a single shared movie
    yields a similarity (always zero) if both users gave it multiple distinct ratings. Such pairs
    have no weight in a prediction and can be numerous; with ``all_zeros=False`` they may be omitted.
    """
    varies_column = "varies" if all_zeros else None
    cells = cells.drop("lowest") if all_zeros else cells.drop("lowest", "varies")
    moments = sum_over_shared_movies(
        _compact_cells_for_shuffle(cells),
        cell_terms,
        min_shared=2,
        enough_alone=varies_column,
        crowded=skewed_movies,
    )
    return _select_defined_similarities(moments)


def compute_cell_similarity_by_movie(
    cells: DataFrame, skewed_movies: dict | None = None
) -> DataFrame:
    """Return each pair's similarity in both directions, with one row per shared movie.

    Similarities match :func:`compute_cell_similarity` with ``all_zeros=False``. Each row also has
    both users' ``n_ratings`` and ``total`` for the movie.
    """
    cells = _compact_cells_for_shuffle(cells.drop("lowest", "varies"))
    shared_movies = find_shared_movies(cells, min_shared=2, crowded=skewed_movies)
    terms = cell_terms("", "other_")
    moment_exprs = (
        f"sum({term}) OVER ({PER_PAIR}) AS {name}" for name, term in terms.items()
    )
    return drop_undefined(
        with_pearson(shared_movies.selectExpr("*", *moment_exprs)), "similarity"
    )


def compute_incremental_similarity(
    new_ratings: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Recompute the rows of :func:`compute_user_similarity` affected by ``new_ratings``.

    ``ratings`` must be deduplicated and include ``new_ratings``. A pair is affected if either user
    has a new rating for a movie they share. Only ratings that such a pair could share are joined.
    """
    heavy_keys = {key: find_heavy_keys(ratings, key) for key in RATING_KEY}

    def semi_join(df: DataFrame, key: str, lookup: DataFrame) -> DataFrame:
        return salted_lookup_join(
            df, lookup.select(key).distinct(), key, "left_semi", heavy=heavy_keys[key]
        )

    co_rater_ratings = semi_join(
        ratings, "user_id", semi_join(ratings, "movie_id", new_ratings)
    )
    cells = aggregate_rating_cells(
        semi_join(
            co_rater_ratings, "movie_id", semi_join(ratings, "user_id", new_ratings)
        )
    )
    updated_keys = new_ratings.selectExpr(*RATING_KEY, "true AS fresh").distinct()
    active_users = new_ratings.selectExpr("user_id", "true AS active").distinct()
    flagged_cells = salted_lookup_join(
        cells.join(updated_keys, RATING_KEY, "left"),
        active_users,
        "user_id",
        "left",
        heavy=heavy_keys["user_id"],
    )

    def build_terms(left_prefix: str, right_prefix: str) -> dict[str, str]:
        return cell_terms(left_prefix, right_prefix) | {
            "n_fresh": f"int({left_prefix}fresh OR {right_prefix}fresh)"
        }

    cells = materialize(flagged_cells.drop("lowest").fillna(False))
    moments = sum_over_shared_movies(
        cells, build_terms, min_shared=2, enough_alone="varies", focus="active"
    )
    return _select_defined_similarities(moments.where("n_fresh > 0"))


def compute_matrix_similarity(
    matrix: DataFrame, min_shared: int = 2, focus: DataFrame | None = None
) -> DataFrame:
    """Compute the ``similarity`` of all pairs for which it is defined, larger id first.

    ``n`` is the number of shared movies and is at least ``min_shared``. If ``focus``, a table of
    ``user_id``, is given, only the pairs that include one of those users are computed.
    """
    ratings = matrix.select(*RATING_KEY, "rating")
    focus_column = None if focus is None else "in_focus"
    if focus_column:
        ratings = materialize(
            IdSet(focus, "user_id").mark(ratings, "user_id", focus_column)
        )
    effective_min_shared = max(min_shared, 2)
    moments = sum_over_shared_movies(
        ratings, rating_terms, min_shared=effective_min_shared, focus=focus_column
    )
    return _select_defined_similarities(moments).where(f"n >= {min_shared}")


def compute_positive_similarity(matrix: DataFrame, min_shared: int) -> DataFrame:
    """Return the :func:`positive_part` of :func:`compute_matrix_similarity`."""
    return positive_part(compute_matrix_similarity(matrix, min_shared))


def positive_part(pairs: DataFrame) -> DataFrame:
    """Round similarities and keep the pairs whose rounded value is positive."""
    positive_pairs = pairs.where(f"similarity * 1e{SCORE_DECIMAL_PLACES} >= 0.5")
    return positive_pairs.withColumn("similarity", round_score("similarity"))


def compute_pair_statistics(matrix: DataFrame) -> DataFrame:
    """Compute moments and similarity (possibly null) for all pairs sharing at least two movies."""
    moments = sum_over_shared_movies(
        matrix.select(*RATING_KEY, "rating"), rating_terms, min_shared=2
    )
    return with_pearson(moments.where("n >= 2"))


def summarize_similarity_by_overlap(matrix: DataFrame) -> DataFrame:
    """Return pair counts and similarity statistics grouped by the number of shared movies.

    Most pairs share one movie and have no similarity. To avoid enumerating them, their count is
    derived by subtracting the co-ratings of larger overlaps from the total number of co-ratings.
    """
    overlap_stats = materialize(
        compute_pair_statistics(matrix)
        .select(
            F.col("n").alias("n_shared"), round_score("similarity").alias("similarity")
        )
        .groupBy("n_shared")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.expr("count(similarity) AS n_defined"),
            F.expr("count_if(similarity > 0) AS n_positive"),
            F.expr("count_if(abs(similarity) = 1) AS n_perfect"),
            F.expr("avg(similarity) AS avg_similarity"),
        )
    )
    co_rating_counts = matrix.groupBy("movie_id").agg(
        F.expr("count(*) * (count(*) - 1) div 2 AS n")
    )
    signed_counts = co_rating_counts.select("n").union(
        overlap_stats.selectExpr("-n_shared * n_pairs")
    )
    single_overlap_count = signed_counts.selectExpr("sum(n) AS n_pairs").where(
        "n_pairs > 0"
    )
    return overlap_stats.union(
        single_overlap_count.selectExpr(
            "1L", "n_pairs", "0L", "0L", "0L", "double(NULL)"
        )
    )


def estimate_similarity_quantiles(
    similarities: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate ``similarity`` at each ``percentile``, with rank error up to 0.01% of ``n_pairs``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = similarities.agg(
        F.lit(list(percentiles)).alias("percentile"),
        F.percentile_approx("similarity", probabilities, 10_000).alias("similarity"),
        F.count("*").alias("n_pairs"),
    )
    return quantiles.selectExpr("inline(arrays_zip(percentile, similarity))", "n_pairs")


def _compact_cells_for_shuffle(cells: DataFrame) -> DataFrame:
    """Set ``squares`` to zero for single-rating cells to reduce shuffle size.

    The value can be derived from ``total``, and zeros compress well.
    """
    return cells.withColumn("squares", F.expr("IF(n_ratings = 1, 0D, squares)"))


def _select_defined_similarities(moments: DataFrame) -> DataFrame:
    defined_pairs = drop_undefined(with_pearson(moments), "similarity")
    return canonicalize_pairs(defined_pairs.select(*PAIR, "similarity", "n"))
