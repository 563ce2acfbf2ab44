"""Detect anomalous rating behaviour that would distort similarities."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.dates import DAY, is_valid_timestamp, to_utc_date
from likeminded.functions.scale import is_in_rating_range, round_score
from likeminded.operators.changes import rating_events
from likeminded.operators.matrix import RATING_KEY, build_rating_matrix
from likeminded.operators.overlap import find_copied_profiles
from likeminded.operators.pairing import symmetrize_pairs
from likeminded.operators.skew import KeySizes, find_heavy_keys, salted_lookup_join

# Abuse signals as (metric, lower threshold, upper threshold). Values up to the lower threshold are
# normal, and the signal reaches full strength at the upper threshold.
SIGNALS = {
    "bulk_volume": ("log10(n_ratings)", 2.7, 3.5),
    "inhuman_pace": ("busiest_day", 150, 500),
    "one_value": ("same_rating_share", 0.6, 0.9),
    "against_consensus": ("disagreement", 1.2, 2.2),
    "joins_floods": ("n_flood_ratings", 0, 4),
    "copied_profile": ("copy_share", 0.0, 0.8),
    "retracts_often": ("retraction_share", 0.25, 0.75),
}

# Score for a single signal at full strength. Below 1 because no signal is conclusive on its own.
SINGLE_SIGNAL_SCORE = 0.9

# Pseudo-count added to ratio denominators, so that accounts with few rows produce weak signals.
_SMOOTHING_COUNT = 3


def detect_rating_floods(
    dated_ratings: DataFrame, min_ratings: int = 5, min_gap: float = 1.5
) -> DataFrame:
    """Find UTC days when a movie's mean rating is at least ``min_gap`` from its mean on other days.

    The day itself and the other days combined must each have at least ``min_ratings`` ratings.
    """
    movie_window = "OVER (PARTITION BY movie_id)"
    return (
        dated_ratings.groupBy("movie_id", to_utc_date().alias("rated_on"))
        .agg(F.expr("count(*) AS n_day"), F.expr("sum(rating) AS day_sum"))
        .selectExpr(
            "*",
            f"sum(n_day) {movie_window} - n_day AS n_other",
            f"sum(day_sum) {movie_window} - day_sum AS other_sum",
        )
        .where(f"n_day >= {min_ratings} AND n_other >= {min_ratings}")
        .selectExpr(
            "movie_id",
            "rated_on",
            "n_day",
            "day_sum / n_day AS day_avg",
            "n_other",
            "try_divide(other_sum, n_other) AS other_avg",
        )
        .where(round_score("abs(day_avg - other_avg)") >= min_gap)
    )


def score_suspicious_accounts(ratings: DataFrame, feed: DataFrame) -> DataFrame:
    """Score every account with a valid rating for automated or coordinated behaviour.

    ``score`` ranges from 0 to 1 and combines the :data:`SIGNALS` as independent evidence.
    ``reasons`` lists those at half strength or more. ``reach`` counts other users' ratings of the
    account's movies, i.e. the predictions it can influence. The other columns are the raw metrics.
    """
    columns = [*RATING_KEY, "rating", "rated_at"]
    all_ratings = (
        ratings.where(is_in_rating_range())
        .select(columns)
        .union(rating_events(feed).select(columns))
    )
    matrix = build_rating_matrix(all_ratings)
    dated_ratings = matrix.where(is_valid_timestamp())
    heavy_keys = find_heavy_keys(matrix, "movie_id")
    feature_dfs = [
        _rating_distribution_features(matrix),
        _daily_activity_features(dated_ratings),
        _rating_deviation_features(matrix, heavy_keys),
        _flood_features(dated_ratings, heavy_keys),
        _copied_profile_features(matrix),
        _retraction_features(feed),
    ]
    features = reduce(
        lambda acc, df: acc.join(df, "user_id", "left"), feature_dfs
    ).fillna(0)

    strengths = {
        name: f"least(1, greatest(0, (double({metric}) - {lower}) / {upper - lower}))"
        for name, (metric, lower, upper) in SIGNALS.items()
    }
    benign_probability = " * ".join(
        f"(1 - {SINGLE_SIGNAL_SCORE} * {s})" for s in strengths.values()
    )
    reasons = ", ".join(
        f"IF({s} >= 0.5, '{name}', NULL)" for name, s in strengths.items()
    )
    return features.selectExpr(
        "user_id",
        f"1 - {benign_probability} AS score",
        f"array_compact(array({reasons})) AS reasons",
        "reach",
        "* EXCEPT (user_id, reach)",
    )


def _rating_distribution_features(matrix: DataFrame) -> DataFrame:
    return (
        matrix.groupBy("user_id", "rating")
        .count()
        .groupBy("user_id")
        .agg(
            F.expr("sum(count) AS n_ratings"),
            F.expr(
                f"max(count) / (sum(count) + {_SMOOTHING_COUNT}) AS same_rating_share"
            ),
        )
    )


def _daily_activity_features(dated_ratings: DataFrame) -> DataFrame:
    daily_counts = dated_ratings.groupBy(
        "user_id", F.expr(f"rated_at div {DAY}")
    ).count()
    return daily_counts.groupBy("user_id").agg(F.expr("max(count) AS busiest_day"))


def _rating_deviation_features(matrix: DataFrame, heavy_keys: KeySizes) -> DataFrame:
    """Measure how far each account's ratings deviate from the leave-one-out movie means."""
    movie_stats = matrix.groupBy("movie_id").agg(
        F.expr("count(*) - 1 AS n_others"), F.expr("sum(rating) AS total")
    )
    deviation = "IF(n_others >= 3, abs(rating - (total - rating) / n_others), NULL)"
    return (
        salted_lookup_join(matrix, movie_stats, "movie_id", heavy=heavy_keys)
        .groupBy("user_id")
        .agg(
            F.expr(
                f"sum({deviation}) / (count({deviation}) + {_SMOOTHING_COUNT}) AS disagreement"
            ),
            F.expr("sum(n_others) AS reach"),
        )
    )


def _flood_features(dated_ratings: DataFrame, heavy_keys: KeySizes) -> DataFrame:
    """Count each account's flood-day ratings closer to that day's mean than to the usual mean."""
    with_date = dated_ratings.withColumn("rated_on", to_utc_date())
    join_keys = ["movie_id", "rated_on"]
    return (
        salted_lookup_join(
            with_date,
            detect_rating_floods(dated_ratings),
            join_keys,
            heavy=None if heavy_keys else {},
        )
        .where("abs(rating - day_avg) < abs(rating - other_avg)")
        .groupBy("user_id")
        .agg(F.expr("count(*) AS n_flood_ratings"))
    )


def _copied_profile_features(matrix: DataFrame) -> DataFrame:
    copied_pairs = symmetrize_pairs(find_copied_profiles(matrix))
    return copied_pairs.groupBy("user_id").agg(
        F.expr("max(n_equal / n_either) AS copy_share")
    )


def _retraction_features(feed: DataFrame) -> DataFrame:
    retraction_share = f"count_if(kind = 'retract') / (count(*) + {_SMOOTHING_COUNT}) AS retraction_share"
    events = feed.select("event_id", "user_id", "kind").distinct()
    return events.groupBy("user_id").agg(F.expr(retraction_share))
