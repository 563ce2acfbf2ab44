"""Streaming jobs that ingest ratings and incrementally update the tables derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.operators import changes
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.pairing import PAIR
from likeminded.operators.similarity import compute_incremental_similarity
from likeminded.operators.statistics import user_statistics
from likeminded.sources import deliveries
from likeminded.sources.outputs import rating_log
from likeminded.sources.store import keep_latest_by_key, sum_by_key
from likeminded.streaming.job import StreamJob


class RatingFileIngest(StreamJob):
    """Parses CSV lines into typed ratings, quarantines invalid lines and audits counts per file."""

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.ratings = self.table("ratings", deliveries.ACCEPTED_RATINGS_SCHEMA)
        self.quarantine = self.table("quarantine", deliveries.QUARANTINE_SCHEMA)
        self.audit = self.table(
            "audit",
            "file_name STRING, n_skipped BIGINT, n_accepted BIGINT, n_rejected BIGINT",
            sum_by_key("file_name"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return deliveries.parse_rating_lines(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        counts = batch.groupBy("file_name").agg(
            F.expr(f"count_if({deliveries.IS_SKIPPED}) AS n_skipped"),
            F.expr(f"count_if({deliveries.IS_ACCEPTED}) AS n_accepted"),
            F.expr(f"count_if({deliveries.IS_REJECTED}) AS n_rejected"),
        )
        self.ratings.append(deliveries.select_accepted_ratings(batch), label)
        self.quarantine.append(deliveries.select_rejected_lines(batch), label)
        self.audit.append(counts, label)

    def result(self) -> DataFrame:
        return self.audit.read()


class UserStats(StreamJob):
    """Maintains each user's running count, sum and mean of rating events.

    An event may be redelivered at any time, so deduplication state retains all event ids.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.stats = self.table(
            "user_stats",
            "user_id BIGINT, rating_count BIGINT, rating_sum DOUBLE, rating_avg DOUBLE",
            keep_latest_by_key("user_id"),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return user_statistics(
            changes.rating_events(stream).dropDuplicates(["event_id"])
        )

    def reads_once(self, label: str) -> bool:
        return not self.stats.has(label)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.stats.append(batch, label)

    def result(self) -> DataFrame:
        return self.stats.read()


class CurrentRatings(StreamJob):
    """Maintains the current ratings by applying rating and retraction events.

    The latest event takes precedence regardless of arrival order, so the table is the only state.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.log = rating_log(spark, f"{job_dir}/ratings")

    def transform(self, stream: DataFrame) -> DataFrame:
        return changes.feed_as_log(stream)

    def reads_once(self, label: str) -> bool:
        return not self.log.has(label)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.log.append(changes.last_changes(batch), label)

    def result(self) -> DataFrame:
        return changes.standing_ratings(self.log.read())


class LiveSimilarity(StreamJob):
    """Maintains all defined user similarities over the distinct ratings received so far.

    Each micro-batch recomputes and upserts only the pairs where either user has a new rating for a
    co-rated movie. Ratings are never retracted, so a defined similarity never becomes undefined.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.ratings = self.table(
            "ratings", "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
        )
        self.similarities = self.table(
            "similarities",
            "user_id BIGINT, other_user_id BIGINT, similarity DOUBLE, n BIGINT",
            keep_latest_by_key(*PAIR),
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            changes.rating_events(stream).select(*RATING_KEY, "rating").dropDuplicates()
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        self.ratings.append(batch, label)
        self.similarities.append(
            compute_incremental_similarity(batch, self.ratings.read()), label
        )

    def result(self) -> DataFrame:
        return self.similarities.read()
