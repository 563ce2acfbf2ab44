"""DuckDB reference queries for the similarity jobs."""

from likeminded.plans.inputs_sql import (
    DISTINCT_FINITE_RATINGS,
    FINITE_RATINGS,
    MATRIX,
    all_pairs_sql,
    correlation_sql,
    neighbours,
)

USER_SIMILARITY = f"""
    SELECT * FROM {all_pairs_sql(DISTINCT_FINITE_RATINGS)}
    WHERE user_id > other_user_id AND similarity IS NOT NULL"""

CO_RATING_TERMS = f"""
    SELECT a.user_id, b.user_id AS other_user_id, a.rating AS x, b.rating AS y,
           x * x AS xx, y * y AS yy, x * y AS xy, 1::BIGINT AS n
    FROM {DISTINCT_FINITE_RATINGS} a JOIN {DISTINCT_FINITE_RATINGS} b
      ON a.movie_id = b.movie_id AND a.user_id > b.user_id"""

PAIR_STATISTICS = f"""
    SELECT a.user_id, b.user_id AS other_user_id, sum(a.rating) AS x, sum(b.rating) AS y,
           sum(a.rating ** 2) AS xx, sum(b.rating ** 2) AS yy, sum(a.rating * b.rating) AS xy,
           count(*) AS n, {correlation_sql("a.rating", "b.rating")} AS similarity
    FROM {MATRIX} a JOIN {MATRIX} b ON a.movie_id = b.movie_id AND a.user_id > b.user_id
    GROUP BY ALL HAVING n >= 2"""

CLOSEST_CO_RATINGS = f"""
    SELECT a.user_id, b.user_id AS other_user_id, a.movie_id, a.rating, b.rating AS other_rating
    FROM {neighbours(MATRIX, 1)} e
    JOIN {MATRIX} a ON a.user_id = e.user_id
    JOIN {MATRIX} b ON b.user_id = neighbour_id AND b.movie_id = a.movie_id"""

PEARSON_BETWEEN = f"""
    SELECT {correlation_sql("a.rating", "b.rating")} AS similarity, count(*) AS n
    FROM {FINITE_RATINGS} a JOIN {FINITE_RATINGS} b USING (movie_id) WHERE a.user_id = 1 AND b.user_id = 2"""

SIMILARITY_BY_OVERLAP = f"""
    SELECT n AS n_shared, count(*) AS n_pairs, count(s) AS n_defined,
           count(*) FILTER (s > 0) AS n_positive, count(*) FILTER (abs(s) = 1) AS n_perfect,
           avg(s) AS avg_similarity
    FROM (SELECT n, round(similarity, 9) AS s FROM {all_pairs_sql(MATRIX)}
          WHERE user_id > other_user_id)
    GROUP BY n"""

TOP_NEIGHBOURS = f"SELECT * FROM {neighbours(MATRIX, 20)}"

SIMILAR_MOVIES = f"""
    SELECT * RENAME (neighbour_id AS other_movie_id)
    FROM {neighbours(MATRIX, 10, "movie_id", "user_id")}"""

OVERLAPPING_USERS = f"""
    WITH sizes AS (SELECT user_id, count(*) AS size FROM {MATRIX} GROUP BY ALL)
    SELECT p.user_id, other_user_id, n AS n_shared, n / (a.size + b.size - n) AS jaccard
    FROM {all_pairs_sql(MATRIX)} p
    JOIN sizes a ON a.user_id = p.user_id JOIN sizes b ON b.user_id = other_user_id
    WHERE p.user_id > other_user_id AND jaccard >= 0.5"""

TASTE_COMMUNITIES = f"""
    WITH RECURSIVE links AS (
        SELECT * FROM {all_pairs_sql(MATRIX)} WHERE n >= 8 AND round(similarity, 9) >= 0.8),
    reached(user_id, other_id) AS (
        SELECT user_id, user_id FROM {MATRIX}
        UNION
        SELECT reached.user_id, other_user_id FROM reached JOIN links ON links.user_id = other_id)
    SELECT user_id, min(other_id) AS community_id, count(*) AS community_size
    FROM reached GROUP BY user_id"""

COMPARE_NEW_PROFILES = f"""
    SELECT p.user_id AS profile_id, r.user_id,
           {correlation_sql("p.rating", "r.rating")} AS similarity, count(*) AS n
    FROM (SELECT DISTINCT * FROM rating_feed WHERE kind = 'rate' AND isfinite(rating)) p
    JOIN {FINITE_RATINGS} r USING (movie_id)
    GROUP BY p.user_id, r.user_id HAVING count(DISTINCT movie_id) >= 2"""
