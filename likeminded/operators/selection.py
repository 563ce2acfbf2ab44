"""Row filtering and selection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.operators.id_sets import IdSet
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.ranking import take_ordered
from likeminded.operators.skew import salted_lookup_join


def filter_by_id(rows: DataFrame, id_column: str, value) -> DataFrame:
    """Return the rows whose ``id_column`` equals ``value``."""
    return rows.where(F.col(id_column) == value)


def filter_ratings_by_user(ratings: DataFrame, user_id) -> DataFrame:
    """Return all ratings by the given user."""
    return filter_by_id(ratings, "user_id", user_id)


def related_rows(
    rows: DataFrame, id_column: str, value, common_column: str
) -> DataFrame:
    """Return the rows that share a ``common_column`` value with the given id, including its own."""
    join_keys = filter_by_id(rows, id_column, value).select(common_column).distinct()
    return salted_lookup_join(rows, join_keys, common_column, "left_semi").select(
        rows.columns
    )


def ratings_related_to_user(ratings: DataFrame, user_id) -> DataFrame:
    """Return all ratings of the movies that the given user has rated."""
    return related_rows(ratings, "user_id", user_id, "movie_id")


def ratings_related_to_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings of the movies that any of the distinct ``users`` has rated."""
    user_ratings = IdSet(users, "user_id").keep(ratings, "user_id")
    return IdSet(user_ratings, "movie_id").keep(ratings, "movie_id")


def drop_undefined(rows: DataFrame, score_column: str) -> DataFrame:
    """Drop the rows whose score is null or NaN."""
    return rows.dropna(subset=[score_column])


def limit_ratings(ratings: DataFrame, max_rows: int) -> DataFrame:
    """Return the first ``max_rows`` rows in file order: by user, movie, then the other columns."""
    non_key_columns = [name for name in ratings.columns if name not in RATING_KEY]
    return take_ordered(ratings, RATING_KEY + non_key_columns, max_rows)
