"""DuckDB reference queries for the recommendation jobs."""

from likeminded.plans.inputs_sql import (
    MATRIX,
    MOVIE_GENRES,
    SIGNED_WEIGHTED_MEAN,
    all_pairs_sql,
    neighbours,
    top_recommendations_sql,
)

RECOMMEND_TOP_MOVIES = f"""
    SELECT user_id, movie_id, rank, title, prediction, confidence, support
    FROM {top_recommendations_sql(MATRIX)} LEFT JOIN movies USING (movie_id)"""

EXPLAIN_RECOMMENDATIONS = f"""
    WITH edges AS {neighbours(MATRIX, 20)}
    SELECT e.user_id, neighbour_id, r.movie_id, rating, similarity,
           similarity / sum(similarity) OVER (PARTITION BY e.user_id) AS weight
    FROM {top_recommendations_sql(MATRIX)} l
    JOIN edges e ON e.user_id = l.user_id
    JOIN {MATRIX} r ON r.user_id = neighbour_id AND r.movie_id = l.movie_id
    WHERE l.rank = 1"""

PREDICT_FOR_USER = f"""
    SELECT movie_id, {SIGNED_WEIGHTED_MEAN} AS prediction, avg(abs(similarity)) AS confidence,
           count(*) AS support
    FROM {all_pairs_sql(MATRIX)} e JOIN {MATRIX} r ON r.user_id = e.other_user_id
    WHERE e.user_id = 1 AND similarity IS NOT NULL
      AND movie_id NOT IN (SELECT movie_id FROM {MATRIX} WHERE user_id = 1)
    GROUP BY movie_id"""

_MOVIE_SCORES = f"""(
    SELECT movie_id, count(*) AS n,
           (sum(rating) + 10 * (SELECT avg(rating) FROM {MATRIX})) / (count(*) + 10) AS score
    FROM {MATRIX} GROUP BY movie_id)"""

POPULAR_UNSEEN_MOVIES = f"""
    SELECT user_id, movie_id,
           row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, movie_id) AS rank,
           score
    FROM (SELECT * FROM (SELECT DISTINCT user_id FROM ratings), {_MOVIE_SCORES})
    ANTI JOIN {MATRIX} USING (user_id, movie_id) QUALIFY rank <= 10"""

GENRE_TOP_MOVIES = f"""
    SELECT genre, movie_id,
           row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, movie_id) AS rank,
           title, score, n
    FROM {_MOVIE_SCORES} JOIN {MOVIE_GENRES} USING (movie_id) JOIN movies USING (movie_id)
    QUALIFY rank <= 20"""

LIKED_TOGETHER_RULES = f"""
    WITH likes AS (SELECT user_id, movie_id FROM {MATRIX} WHERE rating >= 4),
    premises AS (
        SELECT *, count(*) OVER (PARTITION BY if_movie_id, and_movie_id) AS n_premise
        FROM (SELECT user_id, a.movie_id AS if_movie_id,
                     nullif(b.movie_id, a.movie_id) AS and_movie_id
              FROM likes a JOIN likes b USING (user_id) WHERE a.movie_id <= b.movie_id)
        QUALIFY n_premise >= 5),
    shares AS (
        SELECT movie_id, count(*) / (SELECT count(DISTINCT user_id) FROM likes) AS share
        FROM likes GROUP BY movie_id)
    SELECT if_movie_id, and_movie_id, movie_id, count(*) AS n_users,
           n_users / n_premise AS confidence, confidence / share AS lift
    FROM premises JOIN likes USING (user_id) JOIN shares USING (movie_id)
    WHERE movie_id <> if_movie_id AND movie_id IS DISTINCT FROM and_movie_id
    GROUP BY if_movie_id, and_movie_id, movie_id, n_premise, share
    HAVING n_users >= 5 AND confidence >= 0.5"""
