"""Shared DuckDB SQL fragments for rating inputs and brute-force similarity."""

FINITE_RATINGS = (
    "(SELECT user_id, movie_id, rating FROM ratings WHERE isfinite(rating))"
)

DISTINCT_FINITE_RATINGS = f"(SELECT DISTINCT * FROM {FINITE_RATINGS})"

HAS_VALID_TIMESTAMP = (
    "rated_at >= epoch(DATE '1995-01-01') AND rated_at < epoch(DATE '2100-01-01')"
)

RATED_ON = "(DATE '1970-01-01' + (rated_at // 86400)::INT)"

_QUALIFY_LATEST = """QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1"""

MATRIX = f"(SELECT * FROM ratings WHERE rating BETWEEN 0.5 AND 5 {_QUALIFY_LATEST})"

DATED_MATRIX = f"""(
    SELECT *, {RATED_ON} AS rated_on FROM ratings
    WHERE rating BETWEEN 0.5 AND 5 AND {HAS_VALID_TIMESTAMP} {_QUALIFY_LATEST})"""

WITH_SPLIT = f"""
    WITH marked AS (
        SELECT *, row_number() OVER (
                PARTITION BY user_id ORDER BY rated_at DESC NULLS LAST, movie_id DESC
            ) <= count(*) OVER (PARTITION BY user_id) // 5 AS held_out
        FROM {MATRIX}),
    training AS (SELECT user_id, movie_id, rating FROM marked WHERE NOT held_out),
    test AS (SELECT user_id, movie_id, rating FROM marked WHERE held_out)"""

MOVIE_GENRES = """(
    SELECT DISTINCT movie_id, lower(trim(piece, ' ')) AS genre
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM movies)
    WHERE genre NOT IN ('', '(no genres listed)'))"""

RATING_EVENTS = """(
    SELECT DISTINCT * FROM rating_feed WHERE kind = 'rate' AND rating BETWEEN 0.5 AND 5)"""

LATEST_EVENTS = """(
    SELECT * FROM rating_feed
    WHERE rated_at IS NOT NULL
      AND (kind = 'retract' OR (kind = 'rate' AND rating BETWEEN 0.5 AND 5))
    QUALIFY row_number() OVER (
        PARTITION BY user_id, movie_id ORDER BY rated_at DESC, event_id DESC) = 1)"""

SIGNED_WEIGHTED_MEAN = """
    CASE WHEN abs(sum(similarity)) > 1e-9 THEN sum(r.rating * similarity) / sum(similarity) END"""

ACCURACY_PCT = """
    100 - 100 * sum(abs(prediction - rating))
        / nullif(sum(greatest(prediction, rating)) FILTER (prediction IS NOT NULL), 0)"""


def correlation_sql(x: str, y: str) -> str:
    """Return SQL for a correlation aggregate that is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def all_pairs_sql(
    ratings_sql: str, entity_col: str = "user_id", join_key: str = "movie_id"
) -> str:
    """Return SQL for all ordered entity pairs that share a ``join_key``, with ``similarity`` and ``n``."""
    return f"""(
        SELECT a.{entity_col}, b.{entity_col} AS other_{entity_col},
               {correlation_sql("a.rating", "b.rating")} AS similarity, count(*) AS n
        FROM {ratings_sql} a JOIN {ratings_sql} b ON a.{join_key} = b.{join_key} AND a.{entity_col} <> b.{entity_col}
        GROUP BY ALL)"""


def neighbours(
    ratings_sql: str, k: int, entity_col: str = "user_id", join_key: str = "movie_id"
) -> str:
    """Return SQL for the top ``k`` neighbours with positive similarity and at least three co-ratings."""
    return f"""(
        SELECT {entity_col}, other_{entity_col} AS neighbour_id,
               row_number() OVER (PARTITION BY {entity_col} ORDER BY s DESC, other_{entity_col}) AS rank,
               s AS similarity, n AS n_shared
        FROM (SELECT *, round(similarity, 9) AS s FROM {all_pairs_sql(ratings_sql, entity_col, join_key)})
        WHERE s > 0 AND n >= 3 QUALIFY rank <= {k})"""


def top_recommendations_sql(ratings_sql: str) -> str:
    """Return SQL for each user's top ten unrated movies that at least two of their 20 neighbours rated."""
    return f"""(
        SELECT *, row_number() OVER (
            PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS rank
        FROM (SELECT e.user_id, r.movie_id, count(*) AS support, avg(similarity) AS confidence,
                     sum(r.rating * similarity) / sum(similarity) AS prediction
              FROM {neighbours(ratings_sql, 20)} e JOIN {ratings_sql} r ON r.user_id = e.neighbour_id
              GROUP BY ALL HAVING support >= 2)
        ANTI JOIN {ratings_sql} USING (user_id, movie_id)
        QUALIFY rank <= 10)"""


def predicted(targets_sql: str, ratings_sql: str) -> str:
    """Return SQL that adds ``prediction``, ``confidence`` and ``support`` using all defined similarities."""
    return f"""(
        SELECT t.*, prediction, confidence, coalesce(support, 0) AS support
        FROM {targets_sql} t LEFT JOIN (
            SELECT c.user_id, c.movie_id, {SIGNED_WEIGHTED_MEAN} AS prediction,
                   avg(abs(similarity)) AS confidence, count(*) AS support
            FROM (SELECT DISTINCT user_id, movie_id FROM {targets_sql}) c
            JOIN {ratings_sql} r ON r.movie_id = c.movie_id
            JOIN {all_pairs_sql(ratings_sql)} e ON e.user_id = c.user_id AND e.other_user_id = r.user_id
            WHERE similarity IS NOT NULL GROUP BY ALL
        ) USING (user_id, movie_id))"""
