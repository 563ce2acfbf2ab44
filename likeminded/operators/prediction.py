"""Rating prediction from the ratings of similar users.

The basic prediction is the similarity-weighted mean of other users' ratings. Weights are signed
and the result is not clamped, so it can fall outside the rating scale, and it is null when the
weights sum to zero. Its ``confidence`` is the mean absolute weight.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.functions.aggregates import MIN_TOTAL_WEIGHT, weighted_mean
from likeminded.functions.scale import clamp_rating, round_score
from likeminded.operators.id_sets import IdSet
from likeminded.operators.matrix import (
    RATING_KEY,
    Split,
    cells_from_value_counts,
    select_finite_ratings,
    aggregate_rating_cells,
    transposed,
)
from likeminded.operators.pairing import (
    PAIR,
    with_other_prefix,
    symmetrize_pairs,
    join_shared_ratings,
)
from likeminded.operators.selection import drop_undefined, filter_ratings_by_user
from likeminded.operators.similarity import (
    compute_cell_similarity_by_movie,
    compute_matrix_similarity,
    aggregate_pair_moments,
    positive_part,
    with_moment_terms,
    with_pearson,
)
from likeminded.operators.skew import (
    KeySizes,
    find_skewed_ids,
    many_to_many_join,
    fits_broadcast,
    find_heavy_keys,
    join_with_links,
    salted_lookup_join,
    estimate_self_join_fanout,
)
from likeminded.operators.votes import in_stages, votes_from_one_pairing
from likeminded.workspace import materialize

# A matrix is sparse if its self-join fan-out (mean co-raters per rating) is at most this value.
SMALL_AUDIENCE = 40


def neighbour_ratings(edges: DataFrame, ratings: DataFrame) -> DataFrame:
    """Join each directed pair to the finite ratings of its second user, aliased as ``rated_by``."""
    neighbours = edges.selectExpr("user_id", "other_user_id AS rated_by", "similarity")
    finite_ratings = select_finite_ratings(ratings).withColumnRenamed(
        "user_id", "rated_by"
    )
    joined = many_to_many_join(neighbours, finite_ratings, "rated_by")
    return joined.select("user_id", "rated_by", "movie_id", "rating", "similarity")


def predict_ratings(
    weighted_ratings: DataFrame,
    user_column: str = "user_id",
    item_column: str = "movie_id",
    rating_column: str = "rating",
    similarity_column: str = "similarity",
) -> DataFrame:
    """Aggregate :func:`neighbour_ratings` to a ``prediction`` and ``confidence`` per user and movie.

    A rating with a null similarity does not affect the prediction but lowers the confidence.
    """
    weight = f"`{similarity_column}`"
    return weighted_ratings.groupBy(user_column, item_column).agg(
        weighted_mean(f"`{rating_column}`", weight).alias("prediction"),
        F.expr(f"sum(abs({weight})) / count(*) AS confidence"),
    )


def neighbour_votes(
    targets: DataFrame,
    matrix: DataFrame,
    pairs: DataFrame,
    crowded: dict | None = None,
    *,
    narrow: bool = False,
) -> DataFrame:
    """Return one row per target (user, movie) and neighbour who rated that movie.

    ``pairs`` holds each edge once, larger id first. The output has the target columns, the pair
    columns and the prefixed rating columns. The join can start from a movie's raters or from a
    user's neighbours. Targets on skewed movies use whichever has the lower fan-out, which avoids
    a self-join on a hot key. Pass the matrix's skewed movies as ``crowded`` to save a scan.

    Set ``narrow`` when the targets exclude many users and movies, to filter out their edges and
    ratings during the scan. It does not change the result.
    """
    raters, edges = with_other_prefix(matrix, "movie_id"), symmetrize_pairs(pairs)
    if narrow:
        raters = IdSet(targets, "movie_id").narrow(raters, "movie_id")
        edges = IdSet(targets, "user_id").narrow(edges, "user_id")

    def join_via_raters(target_subset: DataFrame) -> DataFrame:
        return join_with_links(target_subset, raters, "movie_id", edges, PAIR)

    crowded = find_skewed_ids(matrix, "movie_id") if crowded is None else crowded
    if not crowded:
        return join_via_raters(targets)

    is_skewed = F.col("movie_id").isin(list(crowded))
    # Joining via neighbours reshuffles every edge, which isn't worth it for few candidate votes.
    if targets.where(is_skewed).count() * max(crowded.values()) <= matrix.count():
        return join_via_raters(targets)

    # Safe to broadcast: one row per skewed movie, and their number is bounded.
    rater_counts = (
        matrix.where(is_skewed).groupBy("movie_id").agg(F.expr("count(*) AS n_raters"))
    )
    degrees = edges.groupBy("user_id").agg(F.expr("count(*) AS n_links"))
    skewed_targets = materialize(
        targets.join(F.broadcast(rater_counts), "movie_id").join(degrees, "user_id")
    )
    low_degree_targets = skewed_targets.where("n_links < n_raters").select(
        targets.columns
    )
    high_degree_targets = skewed_targets.where("n_links >= n_raters").select(
        targets.columns
    )
    target_edges = many_to_many_join(low_degree_targets, edges, "user_id")
    votes_via_edges = target_edges.join(
        raters.where(is_skewed), ["other_user_id", "movie_id"]
    )
    return join_via_raters(
        targets.where(~is_skewed).union(high_degree_targets)
    ).unionByName(votes_via_edges)


def predict_targets(
    targets: DataFrame,
    matrix: DataFrame,
    pairs: DataFrame,
    crowded: dict | None = None,
    *,
    narrow: bool = False,
) -> DataFrame:
    """Add ``prediction``, ``confidence`` and ``support`` to distinct (user, movie) rows.

    ``pairs`` have a ``similarity`` and the larger id first; ``support`` counts the ratings used.
    """
    ratings = matrix.select(*RATING_KEY, "rating")
    votes = neighbour_votes(
        targets.select(RATING_KEY), ratings, pairs, crowded, narrow=narrow
    )
    return _with_predictions(targets, votes)


def fit_and_generate_votes(
    stages: Sequence[DataFrame],
    targets: DataFrame,
    *,
    min_shared: int = 2,
    weigh: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    levels: Sequence[DataFrame] = (),
    by_item: bool = False,
) -> DataFrame:
    """Fit similarities on training ratings and return the neighbour votes for held-out cells.

    The ratings are split into one or more disjoint ``stages``. The ratings up to and including
    each ``stage`` vote on the cells of the next, and the full set votes on the distinct
    ``targets``. Each vote has that stage, the cell key, ``similarity`` and ``other_rating``.
    Neighbours are the movie's other raters or, if ``by_item``, the user's other movies.

    ``weigh`` may filter rows or adjust their ``similarity``, based on that value and the overlap
    ``n``. ``levels`` holds one baseline table of ``user_id`` and ``level`` per stage. Each
    neighbour's baseline is subtracted from the ratings in their votes.

    A sparse matrix yields about as many similarities as votes, so it is cheaper to compute both in
    a single pairing pass. Otherwise there are far fewer similarities, so they are materialized and
    joined to the votes. Both strategies give the same result.
    """
    if by_item and levels:
        raise ValueError("Levels belong to users, who don't vote by item")
    stages, targets = [
        df.select(*RATING_KEY, "rating") for df in stages
    ], targets.select(RATING_KEY)
    is_sparse = (
        estimate_self_join_fanout(reduce(DataFrame.union, stages), "movie_id")
        <= SMALL_AUDIENCE
    )
    if by_item:
        stages, targets = [transposed(df) for df in stages], transposed(targets)
    cumulative_ratings = list(accumulate(stages, DataFrame.union))
    heavy_users = find_heavy_keys(cumulative_ratings[-1], "user_id") if levels else {}

    def generate_stage_votes(stage: int, stage_targets: DataFrame) -> DataFrame:
        ratings = cumulative_ratings[stage]
        pairs = materialize(
            weigh(compute_matrix_similarity(ratings, min_shared)).drop("n")
        )
        if levels:
            ratings = salted_lookup_join(
                ratings, levels[stage], "user_id", heavy=heavy_users
            )
            ratings = materialize(
                ratings.selectExpr(*RATING_KEY, "rating - level AS rating")
            )
        return neighbour_votes(stage_targets.select(RATING_KEY), ratings, pairs)

    if is_sparse:
        votes = weigh(
            votes_from_one_pairing(stages, targets, min_shared, sieve=by_item)
        )
        votes = _subtract_baselines(votes, levels, heavy_users) if levels else votes
    else:
        votes = in_stages(
            [generate_stage_votes(*args) for args in enumerate([*stages[1:], targets])]
        )
    votes = transposed(votes) if by_item else votes
    return votes.select("stage", *RATING_KEY, "similarity", "other_rating")


def predict_held_out(split: Split) -> DataFrame:
    """Predict test ratings as in :func:`predict_targets`, using all training-set similarities."""
    training, test = split
    return _with_predictions(
        test.select(*RATING_KEY, "rating"), fit_and_generate_votes([training], test)
    )


def predict_item_based(split: Split, min_shared: int = 3) -> DataFrame:
    """Predict test ratings from the user's own training ratings of positively similar movies."""
    training, test = split
    votes = fit_and_generate_votes(
        [training], test, min_shared=min_shared, weigh=positive_part, by_item=True
    )
    predictions = _with_predictions(test.select(*RATING_KEY, "rating"), votes)
    return predictions.select(*RATING_KEY, "rating", "prediction", "support")


def predict_mean_centred(split: Split) -> DataFrame:
    """Predict test ratings as the user's mean plus neighbours' weighted mean-centred ratings.

    Weights are normalised by the sum of their absolute values, so they can't cancel out, and the
    result is clamped to the rating scale. With zero ``support`` it falls back to the user's mean.
    """
    training, test = split
    heavy_users = find_heavy_keys(training, "user_id")
    user_means = materialize(
        training.groupBy("user_id").agg(F.avg("rating").alias("mean"))
    )

    def round_and_drop_zeros(pairs: DataFrame) -> DataFrame:
        return pairs.withColumn("similarity", round_score("similarity")).where(
            "similarity <> 0"
        )

    offsets = (
        fit_and_generate_votes(
            [training],
            test,
            weigh=round_and_drop_zeros,
            levels=[user_means.toDF("user_id", "level")],
        )
        .groupBy(RATING_KEY)
        .agg(
            F.expr("sum(similarity * other_rating) / sum(abs(similarity)) AS shift"),
            F.expr("count(*) AS support"),
        )
    )
    joined = salted_lookup_join(test, user_means, "user_id", heavy=heavy_users).join(
        offsets, RATING_KEY, "left"
    )
    return joined.select(
        *RATING_KEY,
        "rating",
        clamp_rating(F.expr("mean + coalesce(shift, 0)")).alias("prediction"),
        F.expr("coalesce(support, 0) AS support"),
    )


def predict_for_user(matrix: DataFrame, user_id) -> DataFrame:
    """Predict one user's unrated movies from all users with a defined similarity to that user.

    Only that user's pairs are generated, so the cost is linear in the size of the matrix.
    """
    ratings = matrix.select(*RATING_KEY, "rating")
    user_ratings = filter_ratings_by_user(ratings, user_id)
    other_ratings = with_other_prefix(
        ratings.where(F.col("user_id") != user_id), "movie_id"
    )
    moments = aggregate_pair_moments(
        with_moment_terms(salted_lookup_join(other_ratings, user_ratings, "movie_id"))
    )
    edges = drop_undefined(with_pearson(moments), "similarity")
    votes = salted_lookup_join(
        other_ratings, edges.select("other_user_id", "similarity"), "other_user_id"
    )
    predictions = votes.groupBy("movie_id").agg(*_vote_aggregates("other_rating"))
    return predictions.join(user_ratings, "movie_id", "left_anti")


def predict_own_ratings(similarities: DataFrame, ratings: DataFrame) -> DataFrame:
    """Weight each user's own ratings by the similarities of the pairs where they are ``user_id``.

    The weights factor out, so this returns the user's mean rating of each movie unless they sum to
    zero. Intended as a sanity check of the model pipeline, not for recommendations.
    """
    weights = similarities.groupBy("user_id").agg(F.sum("similarity").alias("weight"))
    heavy_users = find_heavy_keys(ratings, "user_id")
    return (
        salted_lookup_join(
            aggregate_rating_cells(ratings), weights, "user_id", heavy=heavy_users
        )
        .where(f"abs(weight * n_ratings) > {MIN_TOTAL_WEIGHT}")
        .selectExpr(*RATING_KEY, "total / n_ratings AS prediction")
    )


def predict_from_neighbours(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Like :func:`predict_ratings`, but uses rating cells so duplicates don't inflate the join."""
    neighbour_cells = with_other_prefix(_select_cell_totals(cells), "movie_id")
    neighbours = edges.select(*PAIR, "similarity")
    return _predict_from_all_votes(
        many_to_many_join(
            neighbours, neighbour_cells, "other_user_id", grouped_by="user_id"
        )
    )


def predict_rated_from_neighbours(cells: DataFrame, edges: DataFrame) -> DataFrame:
    """Like :func:`predict_from_neighbours`, but only for movies the user has rated."""
    return _predict_from_all_votes(
        join_shared_ratings(
            edges.select(*PAIR, "similarity"), _select_cell_totals(cells)
        )
    )


def predict_rated(cells: DataFrame, crowded: dict | None = None) -> DataFrame:
    """Fit all similarities on rating cells and predict each cell from its movie's other raters."""
    return _aggregate_cell_predictions(compute_cell_similarity_by_movie(cells, crowded))


def predict_rated_from_all_raters(value_counts: DataFrame) -> DataFrame:
    """Add predictions to rating value counts, using all of a movie's other raters as neighbours.

    Raters with an undefined or zero similarity only lower the confidence, so they are just
    counted. Two users who each gave a movie multiple distinct ratings always have a defined
    similarity, though it may be zero.
    """
    cells = cells_from_value_counts(value_counts)
    skewed_movies = find_skewed_ids(cells, "movie_id")
    movie_counts = cells.groupBy("movie_id").agg(
        F.expr("sum(n_ratings) AS n_all"), F.expr("count_if(varies) AS n_varying")
    )
    max_rows_per_key = settings.get_max_rows_per_key(value_counts.sparkSession)
    heavy_movies = {
        (movie_id,): size
        for movie_id, size in skewed_movies.items()
        if size > max_rows_per_key
    }
    weight_sql = "coalesce(total_weight, IF(varies AND n_varying > 1, 0, NULL))"
    confidence_sql = f"{weight_sql} / (n_all - n_ratings) AS confidence"
    return (
        salted_lookup_join(value_counts, movie_counts, "movie_id", heavy=heavy_movies)
        .where("n_all > n_ratings")
        .join(predict_rated(cells, skewed_movies), RATING_KEY, "left")
        .selectExpr(
            *RATING_KEY, "rating", "copies", "lowest", "prediction", confidence_sql
        )
    )


def _subtract_baselines(
    votes: DataFrame, levels: Sequence[DataFrame], heavy: KeySizes
) -> DataFrame:
    """Subtract each neighbour's baseline from their vote, broadcasting the baselines if they fit."""
    baseline_columns = [f"level_{stage}" for stage in range(len(levels))]
    pivot_exprs = (
        f"max(IF(stage = {stage}, level, NULL)) AS {name}"
        for stage, name in enumerate(baseline_columns)
    )
    by_neighbour = in_stages(levels).groupBy(F.col("user_id").alias("other_user_id"))
    baselines = by_neighbour.agg(*map(F.expr, pivot_exprs))
    if fits_broadcast(baselines):
        baselines, heavy = F.broadcast(baselines), {}
    centred_rating = F.col("other_rating") - F.array(*baseline_columns)[F.col("stage")]
    joined = salted_lookup_join(votes, baselines, "other_user_id", heavy=heavy)
    return joined.withColumn("other_rating", centred_rating)


def _with_predictions(targets: DataFrame, votes: DataFrame) -> DataFrame:
    predictions = votes.groupBy(RATING_KEY).agg(*_vote_aggregates("other_rating"))
    return targets.join(predictions, RATING_KEY, "left").fillna({"support": 0})


def _vote_aggregates(rating: str) -> list:
    return [
        weighted_mean(rating, "similarity").alias("prediction"),
        F.expr("avg(abs(similarity)) AS confidence"),
        F.expr("count(*) AS support"),
    ]


def _select_cell_totals(cells: DataFrame) -> DataFrame:
    return cells.select(*RATING_KEY, "n_ratings", "total")


def _aggregate_cell_predictions(votes: DataFrame) -> DataFrame:
    return votes.groupBy(RATING_KEY).agg(
        weighted_mean("other_total", "similarity", "other_n_ratings").alias(
            "prediction"
        ),
        F.expr("sum(abs(similarity) * other_n_ratings) AS total_weight"),
        F.expr("sum(other_n_ratings) AS n_votes"),
    )


def _predict_from_all_votes(votes: DataFrame) -> DataFrame:
    confidence_sql = "total_weight / n_votes AS confidence"
    return _aggregate_cell_predictions(votes).selectExpr(
        *RATING_KEY, "prediction", confidence_sql
    )
