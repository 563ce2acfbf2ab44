"""DuckDB reference queries for the abuse detection jobs."""

from likeminded.plans.inputs_sql import DATED_MATRIX, MATRIX

COPIED_PROFILES = f"""
    WITH sized AS (SELECT *, count(*) OVER (PARTITION BY user_id) AS size FROM {MATRIX})
    SELECT a.user_id, b.user_id AS other_user_id, count(*) AS n_shared,
           count(*) FILTER (a.rating = b.rating) AS n_equal,
           min(a.size + b.size) - count(*) AS n_either
    FROM sized a JOIN sized b ON a.movie_id = b.movie_id AND a.user_id > b.user_id
    GROUP BY 1, 2 HAVING n_equal >= 10 AND 2 * n_equal >= n_either"""

RATING_FLOODS = f"""
    WITH days AS (
        SELECT movie_id, rated_on, count(*) AS n_day, avg(rating) AS day_avg
        FROM {DATED_MATRIX} GROUP BY ALL HAVING n_day >= 5)
    SELECT days.*, count(*) AS n_other, avg(rating) AS other_avg
    FROM days JOIN {DATED_MATRIX} r ON r.movie_id = days.movie_id AND r.rated_on <> days.rated_on
    GROUP BY 1, 2, 3, 4 HAVING n_other >= 5 AND round(abs(day_avg - other_avg), 9) >= 1.5"""
