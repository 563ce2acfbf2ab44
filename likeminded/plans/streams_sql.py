"""DuckDB reference queries that compute each streaming job's final output in a single batch."""

from likeminded.plans.inputs_sql import (
    ACCURACY_PCT,
    LATEST_EVENTS,
    MATRIX,
    HAS_VALID_TIMESTAMP,
    RATED_ON,
    RATING_EVENTS,
    all_pairs_sql,
    predicted,
)
from likeminded.plans.maintenance_sql import RATING_LINE_STATUS

STREAM_INGEST_RATING_FILES = f"""
    SELECT file_name, count(*) FILTER (status = 'skipped') AS n_skipped,
           count(*) FILTER (status = 'ok') AS n_accepted,
           count(*) - n_skipped - n_accepted AS n_rejected
    FROM {RATING_LINE_STATUS} GROUP BY file_name"""

STREAM_USER_STATS = f"""
    SELECT user_id, count(*) AS rating_count, sum(rating) AS rating_sum, avg(rating) AS rating_avg
    FROM {RATING_EVENTS} GROUP BY user_id"""

STREAM_CURRENT_RATINGS = f"""
    SELECT user_id, movie_id, rating, rated_at, event_id FROM {LATEST_EVENTS} WHERE kind = 'rate'"""

STREAM_USER_SIMILARITY = f"""
    WITH arrived AS (SELECT DISTINCT user_id, movie_id, rating FROM {RATING_EVENTS})
    SELECT * FROM {all_pairs_sql("arrived")} WHERE user_id > other_user_id AND similarity IS NOT NULL"""

STREAM_SCORE_RATINGS = f"""
    SELECT event_id, user_id, movie_id, rating, prediction, confidence, support
    FROM {predicted(RATING_EVENTS, MATRIX)}"""

STREAM_DAILY_ACCURACY = f"""
    SELECT {RATED_ON} AS rated_on, count(*) AS n_events, count(prediction) AS n_predicted,
           {ACCURACY_PCT} AS accuracy_pct
    FROM {predicted(RATING_EVENTS, MATRIX)} WHERE {HAS_VALID_TIMESTAMP} GROUP BY rated_on"""

STREAM_TRENDING_MOVIES = f"""
    SELECT window_start, movie_id,
           row_number() OVER (
               PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, movie_id) AS rank,
           count(DISTINCT user_id) AS n_users, avg(rating) AS rating_avg
    FROM (SELECT *, (floor(rated_at / 21600)::BIGINT - unnest([0, 1, 2, 3])) * 21600 AS window_start
          FROM {RATING_EVENTS} WHERE abs(rated_at::HUGEINT - logged_at) <= 3600)
    GROUP BY window_start, movie_id QUALIFY rank <= 10"""

STREAM_RATING_SESSIONS = f"""
    WITH paced AS (
        SELECT *, rated_at - lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS pause
        FROM {RATING_EVENTS} WHERE abs(rated_at::HUGEINT - logged_at) <= 86400),
    numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (
            PARTITION BY user_id ORDER BY rated_at) AS sitting
        FROM paced)
    SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end,
           count(*) AS n_events, count(DISTINCT movie_id) AS n_movies, avg(rating) AS rating_avg
    FROM numbered GROUP BY user_id, sitting"""
