"""DuckDB reference queries for holdout predictions and evaluation metrics."""

from likeminded.plans.inputs_sql import (
    ACCURACY_PCT,
    DATED_MATRIX,
    MATRIX,
    MOVIE_GENRES,
    WITH_SPLIT,
    all_pairs_sql,
    neighbours,
    predicted,
    top_recommendations_sql,
)

_HOLDOUT_PREDICTIONS = predicted("test", "training")
_COVERAGE = "count(rating) AS n_test, count(prediction) AS n_predicted"
_MAE = "avg(abs(prediction - rating)) AS mae"
_RMSE = "sqrt(avg((prediction - rating) ** 2)) AS rmse"


def _split_evaluation_sql(
    splits_sql: str, train_operator: str, split_column: str
) -> str:
    """Build a query that evaluates each split on its own copy of the data, keyed by split ID."""
    projection = "[trial, user_id] AS user_id, [trial, movie_id] AS movie_id, rating"
    return f"""
        WITH parts AS ({splits_sql}),
        copies AS (SELECT * FROM parts, (SELECT DISTINCT part AS trial FROM parts)),
        training AS (SELECT {projection} FROM copies WHERE part {train_operator} trial),
        test AS (SELECT trial, {projection} FROM copies WHERE part = trial)
        SELECT trial::INT AS {split_column}, {_COVERAGE}, {_MAE}, {ACCURACY_PCT} AS accuracy_pct
        FROM {_HOLDOUT_PREDICTIONS} GROUP BY trial"""


PREDICT_MEAN_CENTRED = f"""
    {WITH_SPLIT},
    means AS (SELECT user_id, avg(rating) AS mean FROM training GROUP BY user_id),
    edges AS (SELECT *, round(similarity, 9) AS s FROM {all_pairs_sql("training")} WHERE s <> 0),
    shifts AS (
        SELECT t.user_id, t.movie_id, count(*) AS support,
               sum(s * (r.rating - mean)) / sum(abs(s)) AS shift
        FROM test t JOIN training r ON r.movie_id = t.movie_id
        JOIN edges e ON e.user_id = t.user_id AND e.other_user_id = r.user_id
        JOIN means ON means.user_id = r.user_id GROUP BY ALL)
    SELECT user_id, movie_id, rating,
           least(5, greatest(0.5, mean + coalesce(shift, 0))) AS prediction,
           coalesce(support, 0) AS support
    FROM test JOIN means USING (user_id) LEFT JOIN shifts USING (user_id, movie_id)"""

PREDICT_ITEM_BASED = f"""
    {WITH_SPLIT},
    edges AS (
        SELECT *, round(similarity, 9) AS s FROM {all_pairs_sql("training", "movie_id", "user_id")}
        WHERE s > 0 AND n >= 3),
    votes AS (
        SELECT t.user_id, t.movie_id, sum(r.rating * s) / sum(s) AS prediction, count(*) AS support
        FROM test t JOIN edges e ON e.movie_id = t.movie_id
        JOIN training r ON r.user_id = t.user_id AND r.movie_id = e.other_movie_id GROUP BY ALL)
    SELECT test.*, prediction, coalesce(support, 0) AS support
    FROM test LEFT JOIN votes USING (user_id, movie_id)"""

HOLDOUT_ACCURACY = f"""
    {WITH_SPLIT}
    SELECT user_id, {_COVERAGE}, 1 - avg(abs(prediction - rating)) / 5 AS accuracy
    FROM {_HOLDOUT_PREDICTIONS} GROUP BY user_id"""

BASELINE_ACCURACY = f"""
    {WITH_SPLIT},
    scored AS (
        SELECT rating, prediction AS neighbours, (SELECT avg(rating) FROM training) AS global_mean,
               (SELECT avg(rating) FROM training WHERE user_id = p.user_id) AS user_mean,
               (SELECT avg(rating) FROM training WHERE movie_id = p.movie_id) AS movie_mean
        FROM {_HOLDOUT_PREDICTIONS} p WHERE prediction IS NOT NULL)
    """ + " UNION ALL ".join(
    f"""SELECT '{method}' AS method, count(*) AS n, {_MAE}, {_RMSE}, {ACCURACY_PCT} AS accuracy_pct
        FROM (SELECT rating, {method} AS prediction FROM scored)"""
    for method in ("neighbours", "global_mean", "user_mean", "movie_mean")
)

ACCURACY_BY_CONFIDENCE = f"""
    {WITH_SPLIT}
    SELECT least(floor(10 * round(confidence, 9)), 9)::INT AS band, count(*) AS n, {_MAE},
           count(*) FILTER (round(prediction, 6) NOT BETWEEN 0.5 AND 5) AS n_off_scale
    FROM {_HOLDOUT_PREDICTIONS} WHERE prediction IS NOT NULL GROUP BY band"""

ACCURACY_BY_GENRE = f"""
    {WITH_SPLIT}
    SELECT coalesce(genre, 'unknown') AS genre, {_COVERAGE}, {_MAE}
    FROM {_HOLDOUT_PREDICTIONS} LEFT JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY 1"""

NEIGHBOURHOOD_SIZE_SWEEP = f"""
    {WITH_SPLIT}, edges AS {neighbours("training", 50)}
    """ + " UNION ALL ".join(
    f"""SELECT {k} AS k, {_COVERAGE}, {_MAE}, {_RMSE}
        FROM test LEFT JOIN (
            SELECT e.user_id, movie_id, sum(rating * similarity) / sum(similarity) AS prediction
            FROM edges e JOIN training r ON r.user_id = neighbour_id WHERE rank <= {k} GROUP BY ALL
        ) USING (user_id, movie_id)""" for k in (5, 10, 20, 50)
)

CROSS_VALIDATED_ACCURACY = _split_evaluation_sql(
    f"SELECT *, (((user_id::HUGEINT + movie_id) % 5 + 5) % 5)::BIGINT AS part FROM {MATRIX}",
    "<>",
    "fold",
)

YEARLY_BACKTEST = _split_evaluation_sql(
    f"SELECT *, year(rated_on) AS part FROM {DATED_MATRIX}", "<", "test_year"
)

RANKING_QUALITY = f"""
    {WITH_SPLIT}
    SELECT user_id, count(*) AS n_liked, count(rank) AS hits, hits / n_liked AS recall,
           coalesce(sum(1 / log2(rank + 1)), 0)
               / sum(1 / log2(nth + 1)) FILTER (nth <= 10) AS ndcg
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id) AS nth FROM test WHERE rating >= 4)
    LEFT JOIN {top_recommendations_sql("training")} USING (user_id, movie_id) GROUP BY user_id"""

RECOMMENDATION_COVERAGE = f"""
    SELECT band, count(*) AS n_movies, count(slots) AS n_recommended,
           coalesce(sum(slots), 0)::BIGINT AS n_slots
    FROM (SELECT movie_id, (2 ** floor(log2(count(*))))::BIGINT AS band FROM {MATRIX} GROUP BY 1)
    LEFT JOIN (SELECT movie_id, count(*) AS slots FROM {top_recommendations_sql(MATRIX)} GROUP BY 1)
    USING (movie_id) GROUP BY band"""
