"""Evaluation of predictions and recommendations on held-out ratings."""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from likeminded.functions.aggregates import (
    accuracy,
    accuracy_pct,
    coverage_counts,
    mae,
    rmse,
    weighted_mean,
)
from likeminded.functions.correlation import pearson, rating_terms
from likeminded.functions.dates import to_utc_date
from likeminded.functions.scale import is_in_rating_range, round_score
from likeminded.operators.catalog import explode_by_genre
from likeminded.operators.matrix import RATING_KEY, Split
from likeminded.operators.neighbours import top_neighbours
from likeminded.operators.pairing import PER_PAIR, find_shared_movies
from likeminded.operators.recommendation import LIST_LENGTH
from likeminded.operators.selection import drop_undefined
from likeminded.operators.skew import (
    find_heavy_keys,
    join_with_links,
    salted_lookup_join,
)
from likeminded.workspace import materialize


def compute_holdout_accuracy(predictions_df: DataFrame) -> DataFrame:
    """Compute ``n_test``, ``n_predicted`` and ``accuracy`` for each user."""
    return predictions_df.groupBy("user_id").agg(*coverage_counts(), accuracy())


def compare_with_baselines(predictions_df: DataFrame, train_df: DataFrame) -> DataFrame:
    """Compare neighbour prediction errors with global, user and movie mean baselines on the same ratings."""
    scored_df = materialize(drop_undefined(predictions_df, "prediction"))
    baselines_df = scored_df.withColumn(
        "global_mean", train_df.select(F.avg("rating")).scalar()
    )
    for key, method in (("user_id", "user_mean"), ("movie_id", "movie_mean")):
        means_df = train_df.groupBy(key).agg(F.avg("rating").alias(method))
        baselines_df = salted_lookup_join(
            baselines_df, means_df, key, heavy=find_heavy_keys(scored_df, key)
        )
    methods = ["neighbours", "global_mean", "user_mean", "movie_mean"]
    unpivoted_df = baselines_df.withColumnRenamed("prediction", "neighbours").unpivot(
        "rating", methods, "method", "prediction"
    )
    return _group_by_including_empty(unpivoted_df, "method", methods).agg(
        F.expr("count(prediction) AS n"), mae(), rmse(), accuracy_pct()
    )


def compute_accuracy_by_confidence(predictions_df: DataFrame) -> DataFrame:
    """Compute error metrics per ``band``, one of ten equal-width confidence buckets."""
    return (
        drop_undefined(predictions_df, "prediction")
        .withColumn("shown", F.round("prediction", 6))
        .groupBy(
            F.least(F.floor(10 * round_score("confidence")), F.lit(9))
            .cast("int")
            .alias("band")
        )
        .agg(
            F.expr("count(*) AS n"),
            mae(),
            F.count_if(~is_in_rating_range("shown")).alias("n_off_scale"),
        )
    )


def compute_accuracy_by_genre(
    predictions_df: DataFrame, movies_df: DataFrame
) -> DataFrame:
    """Compute coverage and error per ``genre``. A rating counts towards each of its movie's genres."""
    movie_metrics_df = predictions_df.groupBy("movie_id").agg(
        *coverage_counts(), F.expr("sum(abs(prediction - rating)) AS error")
    )
    return (
        explode_by_genre(movie_metrics_df, movies_df, heavy={})
        .groupBy("genre")
        .agg(
            F.expr("sum(n_test) AS n_test"),
            F.expr("sum(n_predicted) AS n_predicted"),
            F.expr("try_divide(sum(error), sum(n_predicted)) AS mae"),
        )
    )


def sweep_neighbourhood_sizes(
    split: Split, sizes: Sequence[int] = (5, 10, 20, 50)
) -> DataFrame:
    """Compute coverage and error per neighbourhood size ``k``, reusing the neighbours of the largest."""
    train_df, test_df = (df.select(*RATING_KEY, "rating") for df in split)
    neighbours_df = materialize(top_neighbours(train_df, max(sizes)))
    neighbour_ratings_df = train_df.toDF("neighbour_id", "movie_id", "other_rating")
    weights = (f"IF(rank <= {k}, similarity, NULL)" for k in sizes)
    prediction_exprs = (
        F.expr(f"sum(other_rating * {weight}) / sum({weight})") for weight in weights
    )
    predictions_df = (
        join_with_links(
            neighbours_df,
            test_df.select(RATING_KEY),
            "user_id",
            neighbour_ratings_df,
            ["neighbour_id", "movie_id"],
        )
        .groupBy(RATING_KEY)
        .agg(F.array(*prediction_exprs).alias("predictions"))
    )
    scored_df = (
        test_df.join(predictions_df, RATING_KEY, "left")
        .select(
            "rating", "predictions", F.posexplode(F.lit(list(sizes))).alias("slot", "k")
        )
        .selectExpr("k", "rating", "predictions[slot] AS prediction")
    )
    return _group_by_including_empty(scored_df, "k", sizes).agg(
        *coverage_counts(), mae(), rmse()
    )


def cross_validate(matrix_df: DataFrame, n_folds: int = 5) -> DataFrame:
    """Run k-fold cross-validation and return the coverage and error of each ``fold``."""
    fold_sql = (
        f"int((pmod(user_id, {n_folds}) + pmod(movie_id, {n_folds})) % {n_folds})"
    )
    splits_df = matrix_df.selectExpr(*RATING_KEY, "rating", f"{fold_sql} AS part")

    def sum_over_other_folds(term: str) -> str:
        when_clauses = (
            f"WHEN {fold} THEN sum(IF({fold} IN (part, other_part), 0, {term})) OVER ({PER_PAIR})"
            for fold in range(n_folds)
        )
        return f"CASE part {' '.join(when_clauses)} END"

    return _evaluate_splits(splits_df, "<>", sum_over_other_folds).withColumnRenamed(
        "part", "fold"
    )


def backtest_by_year(dated_matrix_df: DataFrame) -> DataFrame:
    """Compute coverage and error for each ``test_year``, training on all earlier years."""
    splits_df = dated_matrix_df.select(
        *RATING_KEY, "rating", F.year(to_utc_date()).alias("part")
    )

    def sum_over_earlier_years(term: str) -> str:
        # The neighbour's rating comes from an earlier year, so the later of the two is the test year.
        window_frame = "RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"sum({term}) OVER ({PER_PAIR} ORDER BY greatest(part, other_part) {window_frame})"

    return _evaluate_splits(splits_df, "<", sum_over_earlier_years).withColumnRenamed(
        "part", "test_year"
    )


def compute_ranking_metrics(
    recommendations_df: DataFrame,
    test_df: DataFrame,
    k: int = LIST_LENGTH,
    min_liked_rating: float = 4.0,
) -> DataFrame:
    """Compute hits, recall and NDCG for each user's top ``k`` against the test movies they liked."""
    ideal_dcg_values = F.lit(
        list(accumulate(1 / math.log2(rank + 1) for rank in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcg_values, F.expr(f"int(least(n_liked, {k}))"))
    return (
        test_df.where(f"rating >= {min_liked_rating}")
        .join(recommendations_df, RATING_KEY, "left")
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS n_liked"),
            F.expr("count(rank) AS hits"),
            F.expr("count(rank) / count(*) AS recall"),
            F.expr("coalesce(sum(1 / log2(rank + 1)), 0) AS gain"),
        )
        .withColumn("ndcg", F.col("gain") / ideal_dcg)
        .drop("gain")
    )


def compute_catalog_coverage(
    recommendations_df: DataFrame, matrix_df: DataFrame
) -> DataFrame:
    """Compute catalog coverage per popularity ``band``: the rating count rounded down to a power of two."""
    recommendation_counts_df = recommendations_df.groupBy("movie_id").agg(
        F.expr("count(*) AS n_slots")
    )
    return (
        matrix_df.groupBy("movie_id")
        .agg(F.expr("shiftleft(1L, length(bin(count(*))) - 1) AS band"))
        .join(recommendation_counts_df, "movie_id", "left")
        .groupBy("band")
        .agg(
            F.expr("count(*) AS n_movies"),
            F.expr("count(n_slots) AS n_recommended"),
            F.expr("coalesce(sum(n_slots), 0) AS n_slots"),
        )
    )


def _evaluate_splits(
    splits_df: DataFrame, comparison_op: str, build_sum_sql: Callable[[str], str]
) -> DataFrame:
    """Evaluate each split, training on the rows where ``other_part <comparison_op> part`` holds.

    User pairs are built once and reused for the similarities and predictions of every split.
    ``build_sum_sql`` returns SQL that sums a term over a pair's shared movies, restricted to the
    training data of the split being predicted.
    """
    moment_exprs = (
        f"{build_sum_sql(term)} AS {name}"
        for name, term in rating_terms("", "other_").items()
    )
    predictions_df = (
        find_shared_movies(splits_df, min_shared=2)
        .selectExpr("*", *moment_exprs)
        .where(f"other_part {comparison_op} part AND n > 1")
        .withColumn("similarity", F.expr(pearson()))
        .groupBy(RATING_KEY)
        .agg(weighted_mean("other_rating", "similarity").alias("prediction"))
    )
    scored_df = splits_df.join(predictions_df, RATING_KEY, "left")
    return scored_df.groupBy("part").agg(*coverage_counts(), mae(), accuracy_pct())


def _group_by_including_empty(
    df: DataFrame, column: str, values: Sequence
) -> GroupedData:
    """Group by ``column``, adding placeholder rows so each of ``values`` has a group even without data."""
    placeholders_df = df.sparkSession.range(1).select(
        F.explode(F.lit(list(values))).alias(column)
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True).groupBy(column)
