"""Distinct counts estimated with mergeable HyperLogLog sketches to avoid enumerating all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.dates import is_valid_timestamp, to_utc_date
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.skew import salted_lookup_join


def estimate_monthly_counts(ratings: DataFrame, precision: int = 14) -> DataFrame:
    """Count ratings per UTC month, and estimate monthly and cumulative distinct users and movies.

    The ratings are scanned once. The running totals merge one sketch per month, and valid
    timestamps span at most 1,260 months. At the default precision the standard error is 0.8%.
    """
    monthly_sketches = (
        ratings.where(is_valid_timestamp())
        .groupBy(F.trunc(to_utc_date(), "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS n_ratings"),
            F.expr(f"hll_sketch_agg(user_id, {precision}) AS users"),
            F.expr(f"hll_sketch_agg(movie_id, {precision}) AS movies"),
        )
    )
    cumulative_window = "OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING)"
    return monthly_sketches.selectExpr(
        "month_start",
        "n_ratings",
        "hll_sketch_estimate(users) AS n_users",
        "hll_sketch_estimate(movies) AS n_movies",
        f"hll_sketch_estimate(hll_union_agg(users) {cumulative_window}) AS users_to_date",
        f"hll_sketch_estimate(hll_union_agg(movies) {cumulative_window}) AS movies_to_date",
    )


def estimate_co_rater_counts(matrix: DataFrame, precision: int = 11) -> DataFrame:
    """Estimate each user's distinct co-rater count by merging the rater sketches of their movies.

    ``n_movies`` and ``n_co_ratings`` (other users' ratings of those movies) are exact. The estimate
    ``n_co_raters`` has a standard error of 2.3% at the default precision.
    """
    movie_sketches = matrix.groupBy("movie_id").agg(
        F.expr("count(*) - 1 AS n_others"),
        F.expr(f"hll_sketch_agg(user_id, {precision}) AS raters"),
    )
    return (
        salted_lookup_join(matrix.select(RATING_KEY), movie_sketches, "movie_id")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_movies"),
            F.expr("sum(n_others) AS n_co_ratings"),
            F.expr("max(n_others) AS at_least"),
            F.expr("hll_sketch_estimate(hll_union_agg(raters)) - 1 AS estimate"),
        )
        .selectExpr(
            "user_id",
            "n_movies",
            "n_co_ratings",
            "least(greatest(estimate, at_least), n_co_ratings) AS n_co_raters",
        )
    )
