"""Jobs that select subsets of the input tables."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators import selection
from likeminded.sources.tables import read_table


def tags_of_movie(spark: SparkSession, data_dir: str, movie_id: int = 1) -> DataFrame:
    """Return all raw tags for the given movie."""
    return selection.filter_by_id(
        read_table(spark, data_dir, "movie_tags"), "movie_id", movie_id
    )


def ratings_of_user(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Return all raw ratings by the given user."""
    return selection.filter_ratings_by_user(
        read_table(spark, data_dir, "ratings"), user_id
    )


def ratings_by_audience(
    spark: SparkSession, data_dir: str, movie_id: int = 1
) -> DataFrame:
    """Return all ratings by the users who rated the given movie."""
    ratings = read_table(spark, data_dir, "ratings")
    return selection.related_rows(ratings, "movie_id", movie_id, "user_id")


def ratings_related_to_user(
    spark: SparkSession, data_dir: str, user_id: int = 1
) -> DataFrame:
    """Return all ratings of the movies the given user rated, as input for neighbour search."""
    return selection.ratings_related_to_user(
        read_table(spark, data_dir, "ratings"), user_id
    )


def limit_ratings(spark: SparkSession, data_dir: str, cap: int = 30_000) -> DataFrame:
    """Return the first ``cap`` ratings in file order as a small, deterministic subset."""
    return selection.limit_ratings(read_table(spark, data_dir, "ratings"), cap)
