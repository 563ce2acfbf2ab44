"""SCD Type 2 rating history built from a change log (see :mod:`likeminded.operators.changes`)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.ranking import latest, with_group_row_number
from likeminded.operators.skew import KeySizes, find_heavy_keys
from likeminded.workspace import materialize

CHANGE_KEY = [*RATING_KEY, "rated_at"]
HISTORY_SCHEMA = (
    "user_id BIGINT, movie_id BIGINT, version BIGINT, rating DOUBLE, valid_from BIGINT, "
    "valid_to BIGINT"
)


def deduplicate_changes(change_log: DataFrame) -> DataFrame:
    """Keep the latest event per user, movie and second, or else the highest exported rating."""
    return latest(
        change_log.where("rated_at IS NOT NULL"), CHANGE_KEY, ["event_id", "rating"]
    )


def filter_new_changes(existing: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the changes to upsert into ``existing``, an output of :func:`deduplicate_changes`."""
    existing_ids = existing.selectExpr(*CHANGE_KEY, "event_id AS known_id")
    incoming = deduplicate_changes(change_log).join(existing_ids, CHANGE_KEY, "left")
    return incoming.where("known_id IS NULL OR event_id > known_id").select(
        change_log.columns
    )


def build_validity_periods(changes: DataFrame) -> DataFrame:
    """Build one row per continuous validity period of a rating from deduplicated changes.

    ``valid_from`` is when the rating was set, and ``valid_to`` is when it was replaced or retracted,
    or null if it is current. ``version`` numbers the periods of each user and movie from 1. Keys
    whose changes fit in a task need one shuffle. Heavy keys, e.g. from bots, are split across tasks.
    """
    keyed_changes = changes.select(
        *CHANGE_KEY, "rating", F.concat_ws(":", *RATING_KEY).alias("cell")
    )
    heavy_keys = find_heavy_keys(keyed_changes, "cell")
    if not heavy_keys:
        return _build_periods_with_window(keyed_changes)
    is_heavy = F.col("cell").isin([cell for (cell,) in heavy_keys])
    unskewed_periods = _build_periods_with_window(keyed_changes.where(~is_heavy))
    return unskewed_periods.union(
        _build_periods_with_joins(keyed_changes.where(is_heavy), heavy_keys)
    )


def ratings_as_of(history: DataFrame, timestamp: int) -> DataFrame:
    """Return a snapshot of the rating matrix as of ``timestamp`` (in seconds, inclusive)."""
    snapshot = history.where(
        f"valid_from <= {timestamp} AND (valid_to <= {timestamp}) IS NOT TRUE"
    )
    return snapshot.selectExpr(*RATING_KEY, "rating", "valid_from AS rated_at")


def _build_periods_with_window(changes: DataFrame) -> DataFrame:
    window = Window.partitionBy(RATING_KEY).orderBy("rated_at")
    version = F.row_number().over(window).cast("long").alias("version")
    return (
        changes.withColumn("standing", F.lag("rating").over(window))
        .where("rating IS DISTINCT FROM standing")
        .withColumn("valid_to", F.lead("rated_at").over(window))
        .where("rating IS NOT NULL")
        .select(
            *RATING_KEY,
            version,
            "rating",
            F.col("rated_at").alias("valid_from"),
            "valid_to",
        )
    )


def _build_periods_with_joins(changes: DataFrame, heavy_keys: KeySizes) -> DataFrame:
    """Build periods by self-joining on adjacent row numbers, so a key can span multiple tasks."""
    join_keys = ["cell", "position"]

    def with_position(df: DataFrame) -> DataFrame:
        numbered = with_group_row_number(
            df.drop("position"), "cell", ["rated_at"], heavy_keys
        )
        return materialize(numbered.drop("group_size"))

    events = with_position(changes)
    previous = events.selectExpr(
        "cell", "position + 1 AS position", "rating AS standing"
    )
    transitions = with_position(
        events.join(previous, join_keys, "left").where(
            "rating IS DISTINCT FROM standing"
        )
    )
    end_times = transitions.selectExpr(
        "cell", "position - 1 AS position", "rated_at AS valid_to"
    )
    return with_position(
        transitions.where("rating IS NOT NULL").join(end_times, join_keys, "left")
    ).selectExpr(
        *RATING_KEY,
        "position AS version",
        "rating",
        "rated_at AS valid_from",
        "valid_to",
    )
