"""Test that votes match across execution strategies and sparse matrices are self-joined only once."""

import random

import pytest

from likeminded import settings
from likeminded.operators import pairing, prediction, similarity
from likeminded.operators.matrix import Split, transposed
from tests.support import (
    RATINGS_SCHEMA,
    assert_dataframes_equal,
    parquet_writes,
    get_physical_plan,
    table,
)


def make_random_ratings(session, n_users, n_movies, density):
    """Generate random ratings where user 0 rates every movie and every user rates movie 0."""
    rng = random.Random(5)
    rows = [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(n_users)
        for movie in range(n_movies)
        if user * movie == 0 or rng.random() < density
    ]
    return table(session, rows, RATINGS_SCHEMA)


def make_random_split(session):
    matrix = make_random_ratings(session, 20, 30, 0.4)
    return Split(
        *(matrix.where(f"(user_id + movie_id) % 5 {op} 1") for op in ("<>", "="))
    )


@pytest.mark.parametrize(
    "n_movies, share, most_kept", [(100, 0.06, 0.5), (3000, 0.03, 1.0)]
)
def test_prefilter_drops_only_pairs_below_min_shared(spark, n_movies, share, most_kept):
    matrix = make_random_ratings(spark, 60, n_movies, share)
    all_pairs = pairing.co_ratings(matrix, ordered=False)
    filtered = pairing.find_shared_movies(
        matrix, min_shared=3, ordered=False, sieve="true"
    )
    overlap_expr = "count(*) OVER (PARTITION BY user_id, other_user_id) AS n"
    expected = all_pairs.selectExpr("*", overlap_expr).where("n >= 3").drop("n")
    assert_dataframes_equal(filtered.select(all_pairs.columns), expected)

    join_outputs = []
    original_grouped_join = pairing.grouped_join

    def grouped_join_spy(*args, **kwargs):
        join_outputs.append(original_grouped_join(*args, **kwargs))
        return join_outputs[-1]

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pairing, "grouped_join", grouped_join_spy)
        pairing.find_shared_movies(matrix, min_shared=3, ordered=False, sieve="true")
    assert join_outputs[0].count() <= most_kept * all_pairs.count()


@pytest.mark.parametrize("by_item", [False, True])
def test_single_pass_votes_match_votes_from_materialized_similarities(
    spark, monkeypatch, by_item
):
    """The densest row and column bypass the self-join, and some targets overlap the input ratings."""
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, "1200")
    session.conf.set(settings.BROADCAST_BYTES_CONF, "0")
    matrix = make_random_ratings(session, 50, 50, 0.25)
    bucket_expr = "(user_id + movie_id) % 5"
    stages = [matrix.where(f"{bucket_expr} < 3"), matrix.where(f"{bucket_expr} = 3")]
    baselines = [
        session.range(50).selectExpr("id AS user_id", f"id / {n} AS level")
        for n in (7, 9)
    ]
    options = {
        "min_shared": 3,
        "levels": () if by_item else baselines,
        "by_item": by_item,
    }
    single_pass = prediction.fit_and_generate_votes(
        stages, matrix.where(f"{bucket_expr} > 1"), **options
    )
    monkeypatch.setattr(prediction, "SMALL_AUDIENCE", -1)
    multi_pass = prediction.fit_and_generate_votes(
        stages, matrix.where(f"{bucket_expr} > 1"), **options
    )
    assert "held_0_is_target" in get_physical_plan(single_pass, "formatted")
    assert_dataframes_equal(single_pass, multi_pass)


def test_item_based_predictions_do_not_materialize_movie_pairs(spark):
    split = make_random_split(spark)
    with parquet_writes() as writes:
        predicted = prediction.predict_item_based(split)
    assert not any("other_user_id" in df.columns for df, _ in writes)
    training, test = map(transposed, split)
    pairs = similarity.compute_positive_similarity(training, 3)
    expected = transposed(prediction.predict_targets(test, training, pairs))
    assert_dataframes_equal(predicted, expected.select(predicted.columns))


def test_mean_centred_predictions_materialize_only_user_means(spark, monkeypatch):
    with parquet_writes() as writes:
        predicted = prediction.predict_mean_centred(make_random_split(spark))
    assert [df.columns for df, _ in writes] == [["user_id", "mean"]]
    monkeypatch.setattr(prediction, "SMALL_AUDIENCE", -1)
    assert_dataframes_equal(
        predicted, prediction.predict_mean_centred(make_random_split(spark))
    )


def test_held_out_predictions_materialize_similarities_only_when_movies_have_many_raters(
    spark,
):
    training, test = make_random_split(spark)
    with parquet_writes() as writes:
        predicted = prediction.predict_held_out(Split(training, test))
    assert not writes
    pairs = similarity.compute_matrix_similarity(training)
    assert_dataframes_equal(
        predicted, prediction.predict_targets(test, training, pairs)
    )

    dense = make_random_ratings(spark, 200, 5, 1.0)
    with parquet_writes() as writes:
        prediction.predict_held_out(
            Split(dense.where("movie_id > 0"), dense.where("movie_id = 0"))
        )
    assert any("similarity" in df.columns for df, _ in writes)
