"""Aggregate expressions for predicting from neighbours' ratings and evaluating the predictions.

The error metrics read ``prediction`` and ``rating`` and ignore rows with a null prediction.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from likeminded.functions.scale import MAX_RATING

# Signed weights can cancel out, so a sum within this tolerance is treated as zero.
MIN_TOTAL_WEIGHT = 1e-9


def weighted_mean(value: str, weight: str, count: str = "1") -> Column:
    """Return the weighted mean of ``value``, or null if the signed weights cancel out.

    The arguments are SQL expressions. ``value`` may be a pre-aggregated sum of ``count`` values.
    """
    total_weight = f"sum({weight} * {count})"
    mean = f"try_divide(sum({value} * {weight}), {total_weight})"
    return F.expr(f"IF(abs({total_weight}) > {MIN_TOTAL_WEIGHT}, {mean}, NULL)")


def coverage_counts() -> list[Column]:
    """Return the counts of non-null ratings (``n_test``) and predictions (``n_predicted``)."""
    return [
        F.expr("count(rating) AS n_test"),
        F.expr("count(prediction) AS n_predicted"),
    ]


def mae() -> Column:
    """Return the mean absolute error."""
    return F.expr("avg(abs(prediction - rating)) AS mae")


def rmse() -> Column:
    """Return the root mean squared error."""
    return F.expr("sqrt(avg(pow(prediction - rating, 2))) AS rmse")


def accuracy(max_rating: float = MAX_RATING) -> Column:
    """Return the accuracy, defined as ``1 - MAE / max_rating``."""
    return F.expr(
        f"1 - avg(abs(prediction - rating)) / double({max_rating}) AS accuracy"
    )


def total_absolute_error() -> Column:
    """Return the sum of the absolute errors."""
    return F.expr("sum(abs(prediction - rating))")


def total_max_rating() -> Column:
    """Return the sum of ``greatest(prediction, rating)`` over rows with a prediction."""
    return F.expr(
        "sum(greatest(prediction, rating)) FILTER (WHERE prediction IS NOT NULL)"
    )


def accuracy_percentage(error: Column, denominator: Column) -> Column:
    """Return ``1 - error / denominator`` in percent, or null for a zero or null denominator."""
    return (100 - 100 * F.try_divide(error, denominator)).alias("accuracy_pct")


def accuracy_pct() -> Column:
    """Return the overall accuracy as a percentage."""
    return accuracy_percentage(total_absolute_error(), total_max_rating())
