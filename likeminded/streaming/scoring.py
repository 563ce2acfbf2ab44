"""Streaming jobs that score incoming ratings with a fitted neighbourhood model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.functions.aggregates import (
    accuracy_percentage,
    total_absolute_error,
    total_max_rating,
)
from likeminded.functions.dates import is_valid_timestamp, to_utc_date
from likeminded.operators.changes import rating_events
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.prediction import predict_targets
from likeminded.operators.similarity import compute_matrix_similarity
from likeminded.operators.skew import find_skewed_ids, salted_lookup_join
from likeminded.sources.outputs import similarity_table
from likeminded.sources.store import sum_by_key
from likeminded.streaming.job import StreamJob


class ModelScoringJob(StreamJob):
    """Base class for jobs that score each rating event once with a static model.

    The model is fitted on ``matrix`` on the first run and persisted in the job directory, so a
    resumed job uses the same model.
    """

    def __init__(self, spark: SparkSession, job_dir: str, matrix: DataFrame):
        super().__init__(spark, job_dir)
        ratings = self.table(
            "model_ratings", "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
        )
        ratings.replace(matrix.select(*RATING_KEY, "rating"), "fitted")
        self._matrix = ratings.read()
        similarities = similarity_table(spark, f"{job_dir}/model_similarities")
        if not similarities.has("fitted"):
            similarities.replace(
                compute_matrix_similarity(self._matrix).drop("n"), "fitted"
            )
        self._pairs = similarities.read()
        self._crowded = find_skewed_ids(self._matrix, "movie_id")

    def transform(self, stream: DataFrame) -> DataFrame:
        return rating_events(stream).dropDuplicates(["event_id"])

    def scored(self, events: DataFrame) -> DataFrame:
        """Add ``prediction``, ``confidence`` and ``support`` to a batch of events.

        If the batch's ids can be broadcast, the model is filtered at scan time to the pairs of the
        batch's users and the ratings of its movies. Larger batches skip the filter, because it
        would shuffle the entire model, which costs as much as using the model unfiltered.
        """
        targets = events.select(RATING_KEY).distinct()
        model = (self._matrix, self._pairs, self._crowded)
        predictions = predict_targets(targets, *model, narrow=True)
        return salted_lookup_join(events, predictions, RATING_KEY)


class ScoredRatings(ModelScoringJob):
    """Stores every rating event together with the model's prediction for it."""

    def __init__(self, spark: SparkSession, job_dir: str, matrix: DataFrame):
        super().__init__(spark, job_dir, matrix)
        self.events = self.table(
            "scored_events",
            "event_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, prediction DOUBLE, "
            "confidence DOUBLE, support BIGINT",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        columns = [
            "event_id",
            *RATING_KEY,
            "rating",
            "prediction",
            "confidence",
            "support",
        ]
        self.events.append(self.scored(batch).select(columns), label)

    def result(self) -> DataFrame:
        return self.events.read()


class DailyAccuracy(ModelScoringJob):
    """Tracks the model's coverage and accuracy per UTC day.

    The table stores additive totals, so arbitrarily late events still update their day's metrics.
    """

    def __init__(self, spark: SparkSession, job_dir: str, matrix: DataFrame):
        super().__init__(spark, job_dir, matrix)
        self.days = self.table(
            "daily_totals",
            "rated_on DATE, n_events BIGINT, n_predicted BIGINT, error DOUBLE, extent DOUBLE",
            sum_by_key("rated_on"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return super().transform(stream.where(is_valid_timestamp()))

    def apply(self, batch: DataFrame, label: str) -> None:
        daily_totals = (
            self.scored(batch)
            .groupBy(to_utc_date().alias("rated_on"))
            .agg(
                F.expr("count(*) AS n_events"),
                F.expr("count(prediction) AS n_predicted"),
                total_absolute_error().alias("error"),
                total_max_rating().alias("extent"),
            )
        )
        self.days.append(daily_totals, label)

    def result(self) -> DataFrame:
        accuracy = accuracy_percentage(F.col("error"), F.col("extent"))
        return self.days.read().select("rated_on", "n_events", "n_predicted", accuracy)
