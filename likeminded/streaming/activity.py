"""Event-time streaming jobs for trending movies and user rating sessions.

Both expect events roughly ordered by ``logged_at``, and aggregate only those whose ``rated_at`` is
within ``max_drift`` of it. This bounds event lateness and therefore state size.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from likeminded.functions.dates import DAY, HOUR
from likeminded.operators.changes import rating_events
from likeminded.operators.ranking import top_k
from likeminded.operators.skew import salted_lookup_join
from likeminded.sources.store import MergeStrategy, keep_latest_by_key
from likeminded.sources.tables import SCHEMAS
from likeminded.streaming.job import StreamJob
from likeminded.workspace import materialize

# Allowed lateness, by logged_at, of a first delivery. Later arrivals are treated as redeliveries.
DELIVERY_DELAY_TOLERANCE = HOUR

# Upper bound on watermark timestamps, in epoch seconds. Spark's watermark starts at the epoch.
_MAX_WATERMARK_SECONDS = 9 * 10**12


class TrendingMovies(StreamJob):
    """Ranks the top ``k`` movies by distinct users in 24-hour windows that slide every six hours.

    Events whose ``rated_at`` is more than an hour from ``logged_at`` go to a side output instead.
    """

    output_mode = "update"
    max_drift = HOUR
    window, slide = DAY, 6 * HOUR

    def __init__(self, spark: SparkSession, job_dir: str, k: int = 10):
        super().__init__(spark, job_dir)
        self.k = k
        self.untimely = self.table(
            "untimely_events", SCHEMAS["rating_feed"], keep_latest_by_key("event_id")
        )
        keep_latest = keep_latest_by_key("window_start", "movie_id")
        self.charts = self.table(
            "charts",
            "window_start BIGINT, movie_id BIGINT, rank BIGINT, n_users BIGINT, rating_avg DOUBLE",
            MergeStrategy(
                ["window_start"], lambda df: self._leaders(keep_latest.reduce(df))
            ),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        drifted_events = rating_events(stream).where(
            ~_is_within_max_drift(self.max_drift)
        )
        side_output = drifted_events.writeStream.foreachBatch(
            lambda batch, batch_id: self.untimely.append(batch, f"batch-{batch_id}")
        )
        return super().writers(stream) | {"untimely": side_output}

    def transform(self, stream: DataFrame) -> DataFrame:
        offset_expr = (
            f"explode(sequence(0, {self.window - self.slide}, {self.slide})) AS back"
        )
        start_expr = f"try_subtract(rated_at, pmod(rated_at, {self.slide}) + back)"
        # Numeric window starts support any event time. The watermark is only for state eviction.
        events = (
            rating_events(stream)
            .where(_is_within_max_drift(self.max_drift))
            .selectExpr("*", offset_expr)
            .withColumn("window_start", F.expr(start_expr))
            .where("window_start IS NOT NULL")
            .withColumn("opened", _clamp_to_watermark_range("window_start"))
            .withWatermark(
                "opened",
                f"{self.window + 2 * self.max_drift + DELIVERY_DELAY_TOLERANCE} seconds",
            )
            .dropDuplicates(["event_id", "window_start", "opened"])
            .select("window_start", "opened", "movie_id", "user_id", "rating")
        )
        # Streaming doesn't support distinct counts, so union in deduplicated user rows to count.
        distinct_users = events.drop("rating").dropDuplicates()
        return (
            events.drop("user_id")
            .unionByName(distinct_users, allowMissingColumns=True)
            .groupBy("window_start", "opened", "movie_id")
            .agg(
                F.count("user_id").alias("n_users"), F.avg("rating").alias("rating_avg")
            )
            .drop("opened")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        # Counts only increase, so a movie outside a batch's top k can't be in the overall top k.
        self.charts.append(self._leaders(batch), label)

    def result(self) -> DataFrame:
        return self.charts.read()

    def _leaders(self, counts: DataFrame) -> DataFrame:
        top_movies = top_k(
            counts, ["window_start"], [F.desc("n_users"), "movie_id"], self.k
        )
        return top_movies.select(
            "window_start", "movie_id", "rank", "n_users", "rating_avg"
        )


class RatingSessions(StreamJob):
    """Sessionizes each user's ratings, allowing at most ``gap`` seconds between consecutive events.

    A session stays open, stored as one row per movie, while an event could still extend it or merge
    it with another. It is then aggregated into the ``closed`` table, which identifies the users
    whose recommendations need refreshing. Unlike ``session_window``, this never sends all of a
    high-volume user's events to a single task.
    """

    max_drift = DAY

    def __init__(self, spark: SparkSession, job_dir: str, gap: int = 1800):
        super().__init__(spark, job_dir)
        self.gap = gap
        base_schema = (
            "user_id BIGINT, session_start BIGINT, session_end BIGINT, n_events BIGINT"
        )
        self.open = self.table(
            "open_sessions", f"{base_schema}, movie_id BIGINT, rating_sum DOUBLE"
        )
        self.closed = self.table(
            "closed_sessions", f"{base_schema}, n_movies BIGINT, rating_avg DOUBLE"
        )

    def transform(self, stream: DataFrame) -> DataFrame:
        return (
            rating_events(stream)
            .where(_is_within_max_drift(self.max_drift))
            .withColumn("arrival", _clamp_to_watermark_range("logged_at"))
            .withWatermark("arrival", f"{DELIVERY_DELAY_TOLERANCE} seconds")
            .dropDuplicates(["event_id", "arrival"])
            .drop("arrival")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        max_logged_at = batch.agg(F.max("logged_at")).first()[0]
        if max_logged_at is None or self.open.has(label):
            return
        events = batch.selectExpr(
            "user_id",
            "rated_at AS session_start",
            "rated_at AS session_end",
            "1L AS n_events",
            "movie_id",
            "rating AS rating_sum",
        )
        sessions = materialize(self._joined_up(self.open.read().unionByName(events)))
        cutoff = max_logged_at - DELIVERY_DELAY_TOLERANCE - self.max_drift - self.gap
        self.closed.append(
            _aggregate_sessions(sessions.where(f"session_end < {cutoff}")), label
        )
        self.open.replace(sessions.where(f"session_end >= {cutoff}"), label)

    def result(self) -> DataFrame:
        return self.closed.read().unionByName(_aggregate_sessions(self.open.read()))

    def _joined_up(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions into one row per session and movie, with the full session bounds.

        A user's rows that start in the same ``gap``-second time bucket belong to the same session.
        Only the buckets need sorting, and their number per user is bounded by the open time range.
        """
        bucketed = partial_sessions.withColumn(
            "slot", F.expr(f"session_start - pmod(session_start, {self.gap})")
        )
        window_prefix = (
            "PARTITION BY user_id ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        gap_expr = f"earliest - max(latest) OVER ({window_prefix} 1 PRECEDING)"
        start_expr = f"max(IF(pause <= {self.gap}, NULL, earliest)) OVER ({window_prefix} CURRENT ROW)"
        end_expr = "max(latest) OVER (PARTITION BY user_id, session_start)"
        bounds = (
            bucketed.groupBy("user_id", "slot")
            .agg(
                F.min("session_start").alias("earliest"),
                F.max("session_end").alias("latest"),
            )
            .selectExpr("*", f"{gap_expr} AS pause")
            .selectExpr("*", f"{start_expr} AS session_start")
            .selectExpr("*", f"{end_expr} AS session_end")
        )
        return (
            salted_lookup_join(
                bucketed.drop("session_start", "session_end"),
                bounds,
                ["user_id", "slot"],
            )
            .groupBy("user_id", "session_start", "session_end", "movie_id")
            .agg(
                F.sum("n_events").alias("n_events"),
                F.sum("rating_sum").alias("rating_sum"),
            )
        )


def _aggregate_sessions(session_movies: DataFrame) -> DataFrame:
    return session_movies.groupBy("user_id", "session_start", "session_end").agg(
        F.expr("sum(n_events) AS n_events"),
        F.expr("count(*) AS n_movies"),
        F.expr("sum(rating_sum) / sum(n_events) AS rating_avg"),
    )


def _clamp_to_watermark_range(epoch_col: str) -> Column:
    """Convert epoch seconds to a timestamp, clamped to the range that watermarks support."""
    return F.expr(
        f"timestamp_seconds(least(greatest({epoch_col}, 1), {_MAX_WATERMARK_SECONDS}))"
    )


def _is_within_max_drift(max_drift: int) -> Column:
    drift = "try_subtract(rated_at, logged_at)"
    return F.expr(f"({drift} >= -{max_drift} AND {drift} <= {max_drift}) IS TRUE")
