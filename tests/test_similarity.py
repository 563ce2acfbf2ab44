import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators import pairing, similarity
from likeminded.operators.matrix import transposed
from likeminded.plans import similarity as jobs
from likeminded.plans import similarity_sql
from likeminded.plans.inputs import read_matrix
from tests.odd_tables import write_tables
from tests.support import (
    RATINGS_SCHEMA,
    THREE_USER_RATINGS,
    assert_rows,
    assert_dataframes_equal,
    assert_same_table,
    get_physical_plan,
    run_sql,
    table,
)

SIMILARITIES = [(3, 1, 1.0, 2), (3, 2, -0.8660254037844387, 3), (2, 1, -1.0, 2)]


def test_moment_terms_read_both_input_columns_before_overwriting_them(spark):
    df = table(spark, [(1, 2), (2_000_000_000, 3)], "x INT, y INT")
    terms = similarity.with_moment_terms(df, "y", "x")
    assert_rows(terms, [(2.0, 1.0, 4.0, 1.0, 2.0), (3.0, 2e9, 9.0, 4e18, 6e9)])


def test_pearson_from_summed_moments(spark):
    rows = [(9, 9, 29, 33, 24, 3), (9, 9, 27, 33, 27, 3), (0, 0, 0, 0, 0, 0)]
    moments = table(spark, rows, "x INT, y INT, xx INT, yy INT, xy INT, n INT")
    correlations = similarity.with_pearson(moments).select("xx", "similarity")
    assert_rows(correlations, [(29, -0.8660254037844387), (27, None), (0, None)])


def test_user_similarity_ignores_exact_duplicates(spark):
    assert_rows(
        similarity.compute_user_similarity(
            table(spark, THREE_USER_RATINGS * 2, RATINGS_SCHEMA)
        ),
        SIMILARITIES,
    )


def test_user_similarity_supports_string_ids(cramped):
    rows = [
        (f"u{user}", f"m{movie}", rating) for user, movie, rating in THREE_USER_RATINGS
    ]
    rows += [(f"fan{i}", "m2", 3.0) for i in range(50)]
    ratings = table(cramped, rows, "user_id STRING, movie_id STRING, rating DOUBLE")
    expected = [(f"u{user}", f"u{other}", *rest) for user, other, *rest in SIMILARITIES]
    assert_rows(similarity.compute_user_similarity(ratings), expected)


def test_zero_variance_user_has_null_similarity_despite_many_duplicates(spark):
    rows = [(1, movie, 3.2) for movie in (1, 2, 3)] + [
        (2, 1, 1.0),
        (2, 2, 2.0),
        (2, 3, 4.0),
    ]
    duplicates = spark.range(0, 500_000, 1, 1).selectExpr("1L", "1L", "3.2D")
    ratings = table(spark, rows, RATINGS_SCHEMA).union(duplicates)
    assert_rows(similarity.compute_user_pair_pearson(ratings, 1, 2), [(None, 500_003)])


def test_two_users_who_rerated_the_same_popular_movie_are_uncorrelated(any_layout):
    rows = [(1, 1, 1.0), (1, 1, 2.0), (2, 1, 3.0), (2, 1, 5.0)]
    ratings = table(
        any_layout, rows + [(user, 1, 4.0) for user in range(3, 60)], RATINGS_SCHEMA
    )
    assert_rows(similarity.compute_user_similarity(ratings), [(2, 1, 0.0, 4)])


def test_user_pair_pearson_is_symmetric_and_handles_unknown_users(spark):
    ratings = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA)
    assert_rows(
        similarity.compute_user_pair_pearson(ratings, 2, 3), [(-0.8660254037844387, 3)]
    )
    assert_rows(
        similarity.compute_user_pair_pearson(ratings, 3, 2), [(-0.8660254037844387, 3)]
    )
    assert_rows(similarity.compute_user_pair_pearson(ratings, 1, 9), [(None, 0)])


def test_vector_pearson_does_not_require_user_ids(spark):
    left, right = (
        table(spark, rows, "movie_id INT, rating INT")
        for rows in (
            [(2, 4), (4, 2), (5, 3), (6, None)],
            [(2, 1), (4, 4), (5, 4), (6, 1), (7, 1)],
        )
    )
    assert_rows(
        similarity.compute_vector_pearson(left, right), [(-0.8660254037844387, 3)]
    )


def test_compare_profiles_avoids_join_explosion_on_popular_movie(spark):
    """A naive join of the movie's 100,000 new and 100,000 stored raters yields 10 billion pairs."""
    popular_ratings = spark.range(10, 100_010).selectExpr(
        "id", "2L", "double(1 + id % 5)"
    )
    stored = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA).union(popular_ratings)
    profiles = stored.where("user_id > 2").withColumnRenamed("user_id", "profile_id")
    assert_rows(
        similarity.compare_profiles(profiles, stored),
        [*SIMILARITIES[:2], (3, 3, 1.0, 3)],
    )


def test_first_pair_per_item_returns_the_minimum_pair(spark):
    ratings = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA)
    all_pairs = pairing.co_ratings(ratings)
    assert all_pairs.count() == 14
    min_pairs = all_pairs.groupBy("movie_id").agg(
        F.min(F.struct(all_pairs.columns[1:])).alias("pair")
    )
    expected = [(2, 1, 2, 1.0, 4.0), (4, 1, 2, 4.0, 2.0), (5, 2, 3, 3.0, 4.0)]
    assert_rows(min_pairs.select("movie_id", "pair.*"), expected)
    assert_rows(pairing.first_pair_per_item(ratings), expected)


def test_focus_filters_to_pairs_involving_the_given_users(any_layout, odd_dir):
    matrix = read_matrix(any_layout, odd_dir)
    focus_users = table(any_layout, [(3,), (20,), (20,), (12345,)], "user_id BIGINT")
    expected = similarity.compute_matrix_similarity(matrix).where(
        "user_id IN (3, 20) OR other_user_id IN (3, 20)"
    )
    assert_dataframes_equal(
        similarity.compute_matrix_similarity(matrix, focus=focus_users), expected
    )


def test_excluding_popular_movies_from_broadcast_join_preserves_results(spark, odd_dir):
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, "100")
    expected = run_sql(similarity_sql.TOP_NEIGHBOURS, odd_dir)
    assert_same_table(jobs.top_neighbours(session, odd_dir).toArrow(), expected)


@pytest.mark.parametrize("min_shared", [2, 3, 5])
def test_excluding_overlapping_popular_movies_from_join_preserves_all_pairs(
    spark, min_shared
):
    rng = random.Random(min_shared)
    rows = [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(120)
        for movie in range(40)
        if rng.random() < (0.6 if movie < 5 else 0.04)
    ]
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, "200")
    actual, expected = (
        similarity.compute_matrix_similarity(
            table(spark_session, rows, RATINGS_SCHEMA), min_shared
        )
        for spark_session in (session, spark)
    )
    assert "held_4_rating" in get_physical_plan(actual, "formatted")
    assert_dataframes_equal(actual, expected)


def test_movie_rated_by_all_users_is_excluded_from_self_join(spark):
    """A self-join on the movie's 300,000 raters would produce 45 billion pairs."""
    popular_ratings = spark.range(10, 300_010).selectExpr(
        "id", "2L", "double(1 + id % 5)"
    )
    matrix = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA).union(popular_ratings)
    assert_rows(similarity.compute_user_similarity(matrix), SIMILARITIES)
    overlaps = similarity.summarize_similarity_by_overlap(matrix).select(
        "n_shared", "n_pairs"
    )
    assert_rows(overlaps, [(1, 300_003 * 300_002 // 2 - 3), (2, 2), (3, 1)])


def test_popular_movies_only_pair_users_who_rated_more_than_one(spark):
    popular_ratings = spark.range(10, 300_010).selectExpr(
        "id", "array(2L, 4L, 5L)[int(id % 3)]", "3.0D"
    )
    matrix = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA).union(popular_ratings)
    assert_rows(similarity.compute_matrix_similarity(matrix), SIMILARITIES)
    assert_rows(
        similarity.compute_matrix_similarity(matrix, min_shared=3), SIMILARITIES[1:2]
    )


def test_transposing_twice_returns_the_original_matrix(spark):
    ratings = table(spark, THREE_USER_RATINGS, RATINGS_SCHEMA)
    assert_dataframes_equal(transposed(transposed(ratings)), ratings)


def test_approximate_neighbours_are_exact_without_popular_movies(spark, odd_dir):
    expected = run_sql(similarity_sql.TOP_NEIGHBOURS, odd_dir).drop_columns("rank")
    assert_same_table(jobs.approx_top_neighbours(spark, odd_dir).toArrow(), expected)


@pytest.mark.parametrize("n_users", [2400, 7200])
def test_approximate_neighbours_have_high_recall_on_dense_matrix(
    spark, tmp_path, n_users
):
    matrix = np.random.default_rng(0).integers(1, 11, (n_users, 12)) / 2
    ratings = [
        (user, movie, value, 0) for (user, movie), value in np.ndenumerate(matrix)
    ]
    approx = jobs.approx_top_neighbours(
        spark, write_tables(tmp_path, ratings=ratings)
    ).toPandas()
    exact = np.corrcoef(matrix)
    np.fill_diagonal(exact, -1)
    assert (
        np.abs(approx.similarity - exact[approx.user_id, approx.neighbour_id]).max()
        < 1e-9
    )
    assert set(approx.n_shared) == {12} and approx.groupby("user_id").size().max() == 20
    assert not approx.duplicated(["user_id", "neighbour_id"]).any()
    exact.partition(-20, axis=1)
    assert (
        approx.similarity >= exact[approx.user_id, -20] - 1e-9
    ).sum() >= 0.85 * 20 * n_users


def test_popular_movie_with_few_pairs_does_not_add_rating_columns(spark):
    """With 30 raters the movie is a heavy key here, but has fewer pairs than the total rating count."""
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, "400")
    extra_ratings = session.range(10, 2010).selectExpr(
        "id", "IF(id < 37, 2L, id)", "3.0D"
    )
    pairs = similarity.compute_matrix_similarity(
        table(session, THREE_USER_RATINGS, RATINGS_SCHEMA).union(extra_ratings)
    )
    assert "held_0_rating" not in get_physical_plan(pairs, "formatted")
    assert_rows(pairs, SIMILARITIES)


@pytest.mark.parametrize("tile_rows", [200, 10**6])
def test_shared_movies_are_listed_once_with_or_without_skew_handling(spark, tile_rows):
    rng = random.Random(4)
    rows = [
        (user, movie, float(rng.randint(1, 5)))
        for user in range(120)
        for movie in range(40)
        if rng.random() < (0.6 if movie < 3 else 0.04)
    ]
    session = spark.newSession()
    session.conf.set(settings.TILE_ROWS_CONF, str(tile_rows))
    matrix = table(session, rows, RATINGS_SCHEMA)
    actual = pairing.find_shared_movies(matrix, min_shared=2)
    expected = pairing.co_ratings(matrix)
    assert ("held_2_rating" in get_physical_plan(actual, "formatted")) == (
        tile_rows == 200
    )
    overlap_expr = "count(*) OVER (PARTITION BY user_id, other_user_id) AS n"
    assert_dataframes_equal(
        *(
            df.selectExpr(*expected.columns, overlap_expr).where("n > 1")
            for df in (actual, expected)
        )
    )
