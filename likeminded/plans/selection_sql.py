"""DuckDB reference queries for the selection jobs."""

TAGS_OF_MOVIE = "SELECT * FROM movie_tags WHERE movie_id = 1"

RATINGS_OF_USER = "SELECT * FROM ratings WHERE user_id = 1"

RATINGS_BY_AUDIENCE = """
    SELECT * FROM ratings WHERE user_id IN (SELECT user_id FROM ratings WHERE movie_id = 1)"""

RATINGS_RELATED_TO_USER = """
    SELECT * FROM ratings WHERE movie_id IN (SELECT movie_id FROM ratings WHERE user_id = 1)"""

LIMIT_RATINGS = """
    SELECT * FROM ratings
    ORDER BY user_id, movie_id, rating NULLS FIRST, rated_at NULLS FIRST LIMIT 30000"""
