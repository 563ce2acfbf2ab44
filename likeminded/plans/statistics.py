"""Jobs that compute descriptive statistics for users, movies and the dataset."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators import catalog, estimates, quality, statistics
from likeminded.plans.inputs import read_matrix
from likeminded.sources.tables import read_table


def rating_sum_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each user's finite ratings."""
    return _user_statistic(spark, data_dir, "rating_sum")


def rating_count_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's rating rows, including those with null or invalid values."""
    return _user_statistic(spark, data_dir, "rating_count")


def rating_avg_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of each user's finite ratings."""
    return _user_statistic(spark, data_dir, "rating_avg")


def user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user IDs in the ratings table."""
    return statistics.user_ids(read_table(spark, data_dir, "ratings"))


def item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct movie IDs in the ratings table."""
    return statistics.item_ids(read_table(spark, data_dir, "ratings"))


def matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of distinct users and movies."""
    return statistics.matrix_shape(read_table(spark, data_dir, "ratings"))


def approx_matrix_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly active users and movies, and the growth of the rating matrix."""
    return estimates.estimate_monthly_counts(read_table(spark, data_dir, "ratings"))


def approx_co_rater_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of co-raters per user without generating user pairs."""
    return estimates.estimate_co_rater_counts(read_matrix(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics and the number of rater pairs for each movie."""
    movies = read_table(spark, data_dir, "movies")
    return statistics.movie_statistics(read_matrix(spark, data_dir), movies)


def movie_top_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's five most used tags and its mean rating among each tag's users."""
    tags = read_table(spark, data_dir, "movie_tags")
    return catalog.top_tags(tags, read_matrix(spark, data_dir))


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating frequency and mean rating per genre."""
    movies = read_table(spark, data_dir, "movies")
    return statistics.genre_profiles(read_matrix(spark, data_dir), movies)


def dataset_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each documented data quality rule across the four input tables."""
    table_names = ("ratings", "movies", "movie_tags", "movie_links")
    return quality.build_quality_report(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def _user_statistic(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ratings = read_table(spark, data_dir, "ratings")
    return statistics.user_statistics(ratings).select("user_id", name)
