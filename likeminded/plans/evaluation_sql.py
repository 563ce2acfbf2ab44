"""DuckDB reference queries for the recommender's batch job and its stages."""

from likeminded.plans.inputs_sql import (
    ACCURACY_PCT,
    DISTINCT_FINITE_RATINGS,
    FINITE_RATINGS,
    SIGNED_WEIGHTED_MEAN,
    all_pairs_sql,
    correlation_sql,
    predicted,
)


def _csv_round_trip_sql(column: str) -> str:
    return f"nullif(translate({column}, chr(13) || chr(10), '  '), '') AS {column}"


def _accuracy_sql(matched_sql: str) -> str:
    return f"""
        SELECT user_id, sum(abs(rating - prediction)) / 5 AS deviation, count(*) AS n,
               avg(confidence) AS avg_confidence, 1 - deviation / n AS accuracy
        FROM ({matched_sql}) GROUP BY user_id"""


def _ranking_sql(accuracies_sql: str) -> str:
    return f"""
        SELECT *, row_number() OVER (ORDER BY round(accuracy, 9) DESC, user_id) AS rank
        FROM ({accuracies_sql}) WHERE accuracy IS NOT NULL"""


LOAD_DATASET = f"""
    SELECT ratings.*, {_csv_round_trip_sql("title")}, {_csv_round_trip_sql("genres")}
    FROM ratings LEFT JOIN movies USING (movie_id)"""

READ_CSV = (
    f"SELECT user_id, movie_id, {_csv_round_trip_sql('tag')}, tagged_at FROM movie_tags"
)

FIRST_PAIR_PER_ITEM = f"""
    SELECT a.movie_id, a.user_id, b.user_id AS other_user_id, a.rating, b.rating AS other_rating
    FROM {FINITE_RATINGS} a JOIN {FINITE_RATINGS} b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    QUALIFY row_number() OVER (
        PARTITION BY a.movie_id ORDER BY a.user_id, b.user_id, a.rating, b.rating) = 1"""

FIRST_PAIR_TERMS = f"""
    SELECT *, rating AS x, other_rating AS y, x * x AS xx, y * y AS yy, x * y AS xy
    FROM ({FIRST_PAIR_PER_ITEM})"""

SIMILARITY_MODEL = f"""
    SELECT user_id, other_user_id, sum(x) AS x, sum(y) AS y, sum(xx) AS xx, sum(yy) AS yy,
           sum(xy) AS xy, count(*) AS n, {correlation_sql("rating", "other_rating")} AS similarity
    FROM ({FIRST_PAIR_TERMS}) GROUP BY ALL"""

FIRST_PAIR_MOMENTS = f"SELECT * EXCLUDE similarity FROM ({SIMILARITY_MODEL})"

DEFINED_SIMILARITIES = (
    f"SELECT * FROM ({SIMILARITY_MODEL}) WHERE similarity IS NOT NULL"
)

NEIGHBOUR_RATINGS = f"""
    SELECT e.user_id, r.user_id AS rated_by, movie_id, rating, similarity
    FROM ({SIMILARITY_MODEL}) e JOIN {FINITE_RATINGS} r ON r.user_id = e.other_user_id"""

_PREDICTION = f"{SIGNED_WEIGHTED_MEAN} AS prediction, sum(abs(similarity)) / count(*) AS confidence"

PREDICT_RATINGS = f"""
    SELECT user_id, movie_id, {_PREDICTION} FROM ({NEIGHBOUR_RATINGS}) r GROUP BY ALL"""

WITH_ACTUALS = (
    f"SELECT * FROM {FINITE_RATINGS} JOIN ({PREDICT_RATINGS}) USING (user_id, movie_id)"
)

USER_ACCURACY = _accuracy_sql(WITH_ACTUALS)

EVALUATE_RECOMMENDER = _ranking_sql(USER_ACCURACY)

ACCURACY_RANKING = f"{EVALUATE_RECOMMENDER} QUALIFY rank <= 20"

_MATCHED_FROM_ALL_PAIRS = f"""
    SELECT * FROM {FINITE_RATINGS} JOIN (
        SELECT c.user_id, c.movie_id, {_PREDICTION}
        FROM (SELECT DISTINCT user_id, movie_id FROM {FINITE_RATINGS}) c
        JOIN {FINITE_RATINGS} r ON r.movie_id = c.movie_id
        JOIN {all_pairs_sql(FINITE_RATINGS)} e ON e.user_id = c.user_id AND e.other_user_id = r.user_id
        GROUP BY ALL
    ) USING (user_id, movie_id)"""

EVALUATE_RECOMMENDER_ALL_PAIRS = _ranking_sql(_accuracy_sql(_MATCHED_FROM_ALL_PAIRS))

PREDICT_OWN_RATINGS = f"""
    SELECT user_id, movie_id, {SIGNED_WEIGHTED_MEAN} AS prediction
    FROM {all_pairs_sql(DISTINCT_FINITE_RATINGS)} JOIN {FINITE_RATINGS} r USING (user_id)
    WHERE user_id > other_user_id GROUP BY user_id, movie_id HAVING prediction IS NOT NULL"""

GLOBAL_ACCURACY = f"""
    SELECT {ACCURACY_PCT} AS accuracy_pct, count(prediction) AS n
    FROM {predicted(DISTINCT_FINITE_RATINGS, DISTINCT_FINITE_RATINGS)}"""

_STRICT_ACCURACY = f"""
    SELECT user_id, 1 - avg(abs(rating - prediction)) / 5 AS accuracy, count(prediction) AS n
    FROM {predicted(DISTINCT_FINITE_RATINGS, DISTINCT_FINITE_RATINGS)} GROUP BY user_id"""

STRICT_ACCURACY_RANKING = f"""
    SELECT user_id, rank, accuracy, n FROM ({_ranking_sql(_STRICT_ACCURACY)}) WHERE rank <= 20"""

LOAD_RATINGS_BY_HEADER = """
    SELECT 'export' AS source, user_id, movie_id, rating, NULL::BIGINT AS rated_at FROM ratings
    UNION ALL
    SELECT 'feed', user_id, movie_id, rating, rated_at FROM rating_feed WHERE kind = 'rate'"""
