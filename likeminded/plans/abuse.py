"""Jobs that detect rating abuse."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators import anomalies, overlap
from likeminded.operators.matrix import build_dated_rating_matrix
from likeminded.plans.inputs import read_matrix
from likeminded.sources.tables import read_table


def copied_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with near-duplicate ratings, which would dominate each other's recommendations."""
    return overlap.find_copied_profiles(read_matrix(spark, data_dir))


def rating_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a movie received a burst of ratings far from its usual average."""
    return anomalies.detect_rating_floods(
        build_dated_rating_matrix(read_table(spark, data_dir, "ratings"))
    )


def suspect_rating_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account from 0 to 1 for signs of automated or coordinated activity, with reasons."""
    ratings_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    return anomalies.score_suspicious_accounts(ratings_df, feed_df)
