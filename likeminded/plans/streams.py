"""Run the streaming jobs by replaying stored tables in arrival order.

Passing the ``output_dir`` of an interrupted run resumes the job from where that run stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators.matrix import latest_valid_ratings
from likeminded.sources.tables import read_table
from likeminded.streaming.activity import RatingSessions, TrendingMovies
from likeminded.streaming.job import StreamJob
from likeminded.streaming.ratings import (
    CurrentRatings,
    LiveSimilarity,
    RatingFileIngest,
    UserStats,
)
from likeminded.streaming.replay import replay
from likeminded.streaming.scoring import DailyAccuracy, ScoredRatings
from likeminded.workspace import output_folder


def stream_ingest_rating_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming rating files and count the skipped, accepted and rejected lines per file."""
    job = RatingFileIngest(spark, output_folder(spark, output_dir))
    return replay(job, read_table(spark, data_dir, "rating_lines"), "line_id")


def stream_user_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running count, sum and mean of ratings for each user."""
    return _replay_feed(UserStats(spark, output_folder(spark, output_dir)), data_dir)


def stream_current_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table of the latest rating per user and movie, excluding retracted ratings."""
    return _replay_feed(
        CurrentRatings(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_user_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update user similarities as ratings arrive."""
    return _replay_feed(
        LiveSimilarity(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_score_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a prediction to each incoming rating, using a model fitted on the exported ratings."""
    matrix = latest_valid_ratings(read_table(spark, data_dir, "ratings"))
    return _replay_feed(
        ScoredRatings(spark, output_folder(spark, output_dir), matrix), data_dir
    )


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute daily accuracy on incoming ratings for a model fitted on the exported ratings."""
    matrix = latest_valid_ratings(read_table(spark, data_dir, "ratings"))
    return _replay_feed(
        DailyAccuracy(spark, output_folder(spark, output_dir), matrix), data_dir
    )


def stream_trending_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the top ten movies by distinct rater count in each 24-hour sliding window."""
    return _replay_feed(
        TrendingMovies(spark, output_folder(spark, output_dir)), data_dir
    )


def stream_rating_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each user's ratings so recommendations can be refreshed after each session."""
    return _replay_feed(
        RatingSessions(spark, output_folder(spark, output_dir)), data_dir
    )


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay(job, read_table(job.spark, data_dir, "rating_feed"), "logged_at")
