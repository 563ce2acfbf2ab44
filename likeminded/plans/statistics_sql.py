"""DuckDB reference queries for the descriptive statistics jobs."""

from likeminded.plans.inputs_sql import MATRIX, MOVIE_GENRES, HAS_VALID_TIMESTAMP

RATING_SUM_PER_USER = """
    SELECT user_id, sum(rating) FILTER (isfinite(rating)) AS rating_sum FROM ratings GROUP BY ALL"""

RATING_COUNT_PER_USER = (
    "SELECT user_id, count(*) AS rating_count FROM ratings GROUP BY ALL"
)

RATING_AVG_PER_USER = """
    SELECT user_id, avg(rating) FILTER (isfinite(rating)) AS rating_avg FROM ratings GROUP BY ALL"""

USER_IDS = "SELECT DISTINCT user_id FROM ratings"

ITEM_IDS = "SELECT DISTINCT movie_id FROM ratings"

MATRIX_SHAPE = """
    SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies FROM ratings"""

MOVIE_RATING_STATS = f"""
    SELECT movie_id, title, count(rating) AS n_raters,
           count(rating) * (count(rating) - 1) // 2 AS n_pairs, avg(rating) AS rating_avg,
           median(rating) AS rating_median, stddev_samp(rating) AS rating_stddev
    FROM movies FULL JOIN {MATRIX} USING (movie_id) GROUP BY movie_id, title"""

MOVIE_TOP_TAGS = f"""
    SELECT movie_id, tag,
           row_number() OVER (PARTITION BY movie_id ORDER BY count(*) DESC, tag) AS rank,
           count(*) AS n_users, avg(rating) AS rating_avg
    FROM (SELECT DISTINCT user_id, movie_id, lower(trim(tag, ' ')) AS tag FROM movie_tags)
    LEFT JOIN {MATRIX} USING (user_id, movie_id)
    WHERE tag <> '' GROUP BY movie_id, tag QUALIFY rank <= 5"""

USER_GENRE_PROFILE = f"""
    SELECT user_id, coalesce(genre, 'unknown') AS genre, count(*) AS n, avg(rating) AS rating_avg,
           count(*) / min(n_overall) AS share, avg(rating) - min(avg_overall) AS lift
    FROM (SELECT *, count(*) OVER w AS n_overall, avg(rating) OVER w AS avg_overall
          FROM {MATRIX} WINDOW w AS (PARTITION BY user_id))
    LEFT JOIN {MOVIE_GENRES} USING (movie_id) GROUP BY 1, 2"""

_MOVIE_NOT_IN_CATALOG = "movie_id NOT IN (SELECT movie_id FROM movies)"

_QUALITY_RULES = [
    ("rating_missing", "ratings", "rating IS NULL OR isnan(rating)"),
    (
        "rating_off_scale",
        "ratings",
        "NOT isnan(rating) AND rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)",
    ),
    ("rating_time", "ratings", f"rated_at IS NULL OR NOT ({HAS_VALID_TIMESTAMP})"),
    (
        "rating_repeat",
        "(SELECT row_number() OVER (PARTITION BY user_id, movie_id) AS nth FROM ratings)",
        "nth > 1",
    ),
    ("rating_unlisted", "ratings", _MOVIE_NOT_IN_CATALOG),
    (
        "user_under_20",
        "(SELECT count(DISTINCT movie_id) AS n FROM ratings GROUP BY user_id)",
        "n < 20",
    ),
    ("movie_untitled", "movies", "title IS NULL OR trim(title, ' ') = ''"),
    (
        "movie_unused",
        "movies",
        "movie_id NOT IN (SELECT movie_id FROM ratings UNION SELECT movie_id FROM movie_tags)",
    ),
    ("movie_unlinked", "movies", "movie_id NOT IN (SELECT movie_id FROM movie_links)"),
    ("tag_blank", "movie_tags", "tag IS NULL OR trim(tag, ' ') = ''"),
    ("tag_unlisted", "movie_tags", _MOVIE_NOT_IN_CATALOG),
]

DATASET_QUALITY_REPORT = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) AS n_checked, count(*) FILTER (failed) AS n_failed
        FROM (SELECT {failure_condition} AS failed FROM {source})"""
    for rule, source, failure_condition in _QUALITY_RULES
)
