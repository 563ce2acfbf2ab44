"""Readers for the rating matrix and train/test split that most jobs use as input."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators.matrix import (
    Split,
    build_rating_matrix,
    hold_out_latest,
    latest_valid_ratings,
)
from likeminded.operators.skew import find_heavy_keys
from likeminded.sources.tables import read_table


def read_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest valid rating for each user and movie."""
    return build_rating_matrix(read_table(spark, data_dir, "ratings"))


def read_split(spark: SparkSession, data_dir: str, *, times: bool = True) -> Split:
    """Read the rating matrix and hold out the most recent 20% of each user's ratings.

    Jobs that don't need ``rated_at`` can pass ``times=False`` to store less data.
    """
    ratings_df = read_table(spark, data_dir, "ratings")
    heavy_keys = find_heavy_keys(ratings_df, "user_id")
    return hold_out_latest(
        ratings_df, heavy=heavy_keys, keep=latest_valid_ratings, times=times
    )
