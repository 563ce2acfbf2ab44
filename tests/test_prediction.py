import math

import pytest

from likeminded import settings
from likeminded.operators import accuracy, prediction, similarity
from likeminded.recommender import PAIRING_STRATEGIES, Recommender
from likeminded.sources.tables import read_table
from tests.support import (
    RATINGS_SCHEMA,
    THREE_USER_RATINGS,
    assert_rows,
    assert_dataframes_equal,
    parquet_writes,
    measure_shuffle_bytes,
    table,
)

WEIGHTED_RATINGS_SCHEMA = f"{RATINGS_SCHEMA}, similarity DOUBLE"
PREDICTIONS_SCHEMA = "user_id BIGINT, movie_id BIGINT, prediction DOUBLE"
MATCHED_SCHEMA = f"{PREDICTIONS_SCHEMA}, rating DOUBLE"


def test_prediction_uses_signed_weights(spark):
    rating_weight_pairs = [
        (4.0, 0.06875238727711523),
        (3.0, -0.899228803025897),
        (4.0, 0.0),
    ]
    rows = [(1, 1371, *pair) for pair in rating_weight_pairs]
    weighted_ratings = table(spark, rows, "u INT, m INT, r DOUBLE, s DOUBLE")
    predictions = prediction.predict_ratings(weighted_ratings, "u", "m", "r", "s")
    assert_rows(predictions, [(1, 1371, 2.9172133175929793, 0.3226603967676707)])


def test_null_and_cancelling_weights(spark):
    rows = [(1, 1, 4.0, 1.0), (1, 1, 2.0, None), (1, 2, 3.0, None)]
    rows += [(1, 3, 1.0, 0.1), (1, 3, 2.0, 0.2), (1, 3, 5.0, -0.3)]
    predictions = prediction.predict_ratings(
        table(spark, rows, WEIGHTED_RATINGS_SCHEMA)
    )
    assert_rows(predictions, [(1, 1, 4.0, 0.5), (1, 2, None, None), (1, 3, None, 0.2)])


def test_predict_own_ratings_returns_input_except_for_lowest_user_id(spark):
    ratings = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA)
    predictions = prediction.predict_own_ratings(
        similarity.compute_user_similarity(ratings), ratings
    )
    assert_rows(predictions, [row for row in THREE_USER_RATINGS if row[0] != 1])


def test_users_are_ranked_by_accuracy_and_then_by_id(spark):
    pairs_by_user = {
        1: [(4.0, 4.0), (3.0, 3.0)],
        2: [(4.0, 2.0), (3.0, 1.5)],
        3: [(5.0, 0.0), (0.0, 5.0)],
        4: [(2.0, 4.0), (1.5, 3.0)],
        5: [(None, 1.0)],
    }
    rows = [
        (user, movie, *pair)
        for user in pairs_by_user
        for movie, pair in enumerate(pairs_by_user[user])
    ]
    accuracies = accuracy.compute_user_accuracy(table(spark, rows, MATCHED_SCHEMA))
    expected = [
        (1, None, 1.0, 1),
        (2, None, 0.65, 2),
        (4, None, 0.65, 3),
        (3, None, 0.0, 4),
    ]
    assert_rows(
        accuracy.rank_users_by_accuracy(accuracies).drop("deviation", "n"), expected
    )
    assert_rows(
        accuracy.rank_users_by_accuracy(accuracies, 2).drop("deviation", "n"),
        expected[:2],
    )


def test_only_strict_accuracy_excludes_null_predictions(spark):
    matched = table(spark, [(1, 1, 3.0, 4.0), (1, 2, None, 1.0)], MATCHED_SCHEMA)
    assert_rows(accuracy.compute_user_accuracy(matched), [(1, 0.2, 2, None, 0.9)])
    assert_rows(accuracy.compute_strict_accuracy(matched), [(1, 0.8, 1)])


def test_global_accuracy_ignores_null_nan_and_unmatched_predictions(spark):
    rating_rows = [
        (1, 1, 2.5),
        (1, 2, 4.0),
        (1, 3, 2.0),
        (2, 1, 1.5),
        (2, 2, 1.0),
        (2, 3, 0.5),
    ]
    prediction_rows = [
        (1, 1, 5.0),
        (1, 2, 2.0),
        (2, 1, 3.0),
        (2, 2, 2.0),
        (1, 3, None),
        (2, 3, math.nan),
    ]
    ratings = table(spark, rating_rows, RATINGS_SCHEMA)
    assert_rows(
        accuracy.compute_global_accuracy(
            table(spark, prediction_rows, PREDICTIONS_SCHEMA), ratings
        ),
        [(50.0, 4)],
    )
    unmatched = table(spark, [(9, 9, 1.0)], PREDICTIONS_SCHEMA)
    assert_rows(accuracy.compute_global_accuracy(unmatched, ratings), [(None, 0)])


def test_recommender_report_with_first_per_item_pairing(spark):
    report = Recommender(
        table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA), "first_per_item"
    ).report()
    assert_rows(report, [(1, 1.0, 2, 1.0, 0.5, 1)])


def test_all_pairs_recommender_handles_hot_movie(spark):
    """Each added user gives movie 2 two different ratings, so their similarities are all zero."""
    hot_ratings = spark.range(20, 200_020).selectExpr(
        "id div 2", "2L", "double(2 + id % 2)"
    )
    recommender = Recommender(
        table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA).union(hot_ratings)
    )
    accuracies = recommender.ranking.select("user_id", "accuracy")
    assert_rows(accuracies, [(2, 0.6), (3, -1.2213672050459192)])
    grouped_predictions = recommender.matched.where("user_id >= 10").groupBy(
        "prediction", "confidence"
    )
    assert_rows(grouped_predictions.count(), [(None, 0.0, 200_000)])


@pytest.mark.parametrize("pairing", PAIRING_STRATEGIES)
def test_optimized_stages_match_stepwise_results(spark, odd_dir, pairing):
    recommender = Recommender(read_table(spark, odd_dir, "ratings"), pairing)
    stepwise = prediction.predict_ratings(recommender.neighbour_ratings)
    assert_dataframes_equal(recommender.predictions, stepwise)
    assert_dataframes_equal(
        recommender.matched, accuracy.with_actuals(stepwise, recommender.ratings)
    )


@pytest.mark.parametrize("pairing", PAIRING_STRATEGIES)
def test_user_subset_matches_filtered_full_run(spark, odd_dir, pairing):
    full_run = Recommender(read_table(spark, odd_dir, "ratings"), pairing)
    subset_run = full_run.for_users([1, 3, 50, 12345])
    for stage in (
        "similarities",
        "neighbour_ratings",
        "predictions",
        "matched",
        "accuracies",
    ):
        assert_dataframes_equal(
            getattr(subset_run, stage),
            getattr(full_run, stage).where("user_id IN (1, 3, 50)"),
        )


def test_unknown_pairing_strategy_raises(spark):
    with pytest.raises(ValueError, match="pairing"):
        Recommender(table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA), "some")


def test_small_target_set_does_not_shuffle_full_model(spark):
    """Each of 2,000 users has 10 ratings and is paired with the 20 preceding users."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    matrix = session.range(20_000).selectExpr(
        "id div 10 AS user_id",
        "id div 10 + id % 10 AS movie_id",
        "1D + id % 3 AS rating",
    )
    pairs = session.range(40_000).selectExpr(
        "id div 20 AS user_id",
        "id div 20 - 1 - id % 20 AS other_user_id",
        "sin(id) AS similarity",
    )
    targets = session.range(100, 110).selectExpr("id AS user_id", "id + 12 AS movie_id")
    pruned_df, full_df = (
        prediction.predict_targets(targets, matrix, pairs, narrow=narrow)
        for narrow in (True, False)
    )
    assert measure_shuffle_bytes(pruned_df) < measure_shuffle_bytes(full_df) / 10
    assert_dataframes_equal(pruned_df, full_df.where("support > 0"))


def test_small_target_set_on_hot_movie_avoids_second_pass_over_pairs(spark):
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, "400")
    matrix = session.range(2000).selectExpr(
        "id AS user_id", "IF(id < 30, 2L, id) AS movie_id", "1D + id % 5 AS rating"
    )
    targets = table(session, [(50, 2)], "user_id BIGINT, movie_id BIGINT")
    pairs = table(
        session, [(50, 3, 0.5)], "user_id LONG, other_user_id LONG, similarity DOUBLE"
    )
    with parquet_writes() as writes:
        predictions = prediction.predict_targets(targets, matrix, pairs)
    assert not writes
    assert_rows(predictions, [(50, 2, 4.0, 0.5, 1)])
