"""Evaluate predictions against actual user ratings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeminded.functions import aggregates
from likeminded.functions.scale import MAX_RATING, round_score
from likeminded.operators.matrix import RATING_KEY, select_finite_ratings
from likeminded.operators.ranking import with_global_row_number
from likeminded.operators.selection import drop_undefined
from likeminded.operators.skew import KeySizes, salted_lookup_join


def with_actuals(
    predictions: DataFrame, ratings: DataFrame, heavy: KeySizes | None = None
) -> DataFrame:
    """Inner join finite ratings to their predictions on user and movie."""
    return salted_lookup_join(
        select_finite_ratings(ratings), predictions, RATING_KEY, heavy=heavy
    )


def compute_user_accuracy(
    matched: DataFrame, max_rating: float = MAX_RATING
) -> DataFrame:
    """Compute ``deviation``, ``n``, ``avg_confidence`` and ``accuracy`` per user.

    Deviation is the total absolute error divided by ``max_rating``; accuracy is 1 - deviation / n.
    A null prediction counts as a row with zero error, whereas :func:`compute_strict_accuracy`
    excludes it. Rows are weighted by the ``copies`` column if it is present.
    """
    row_weight = "copies" if "copies" in matched.columns else "1L"
    confidence = "confidence" if "confidence" in matched.columns else "double(NULL)"
    n_with_confidence = f"sum({row_weight}) FILTER (WHERE {confidence} IS NOT NULL)"
    return (
        matched.groupBy("user_id")
        .agg(
            F.expr(
                f"sum({row_weight} * abs(rating - prediction)) / double({max_rating}) AS deviation"
            ),
            F.expr(f"sum({row_weight}) AS n"),
            F.expr(
                f"sum({row_weight} * {confidence}) / {n_with_confidence} AS avg_confidence"
            ),
        )
        .withColumn("accuracy", F.expr("1 - deviation / n"))
    )


def compute_strict_accuracy(
    matched: DataFrame, max_rating: float = MAX_RATING
) -> DataFrame:
    """Compute each user's ``accuracy`` over their ``n`` defined predictions."""
    per_user = drop_undefined(matched, "prediction").groupBy("user_id")
    return per_user.agg(aggregates.accuracy(max_rating), F.expr("count(*) AS n"))


def compute_global_accuracy(
    predictions: DataFrame, ratings: DataFrame, heavy: KeySizes | None = None
) -> DataFrame:
    """Return one row with ``accuracy_pct`` over the ``n`` ratings with a defined prediction."""
    matched = with_actuals(drop_undefined(predictions, "prediction"), ratings, heavy)
    return matched.agg(aggregates.accuracy_pct(), F.expr("count(*) AS n"))


def rank_users_by_accuracy(accuracies: DataFrame, k: int | None = None) -> DataFrame:
    """Add a 1-based ``rank`` to users with an accuracy, highest first. Keep the top ``k`` if set."""
    order = [round_score("accuracy").desc(), "user_id"]
    valid_accuracies = drop_undefined(accuracies, "accuracy")
    if k is None:
        return with_global_row_number(valid_accuracies, order, "rank")
    rank = F.row_number().over(Window.orderBy(*order)).cast("long")
    return valid_accuracies.orderBy(*order).limit(k).withColumn("rank", rank)
