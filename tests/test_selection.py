import math

from likeminded.operators import selection
from tests.support import RATINGS_SCHEMA, assert_rows, table

USER_MOVIE_PAIRS = [(1, 1), (1, 2), (2, 2), (2, 3)]


def test_filter_by_id(spark):
    df = table(spark, USER_MOVIE_PAIRS, "id INT, common INT")
    assert_rows(selection.filter_by_id(df, "id", 1), [(1, 1), (1, 2)])
    assert_rows(selection.filter_by_id(df, "id", 9), [])


def test_related_rows_preserves_columns_and_duplicates(spark):
    df = table(
        spark, [*USER_MOVIE_PAIRS, (1, 2), (1, None), (3, None)], "id INT, common INT"
    )
    related = df.transform(selection.related_rows, "id", 1, "common")
    assert_rows(related, [(1, 1), (1, 2), (1, 2), (2, 2)])
    assert_rows(selection.related_rows(df, "id", 9, "common"), [])


def test_ratings_related_to_user(spark):
    keys = [(1, 1), (1, 2), (2, 2), (2, 3), (3, 1), (3, 3)]
    ratings = table(spark, [(*key, 5.0) for key in keys], RATINGS_SCHEMA)
    related = selection.ratings_related_to_user(ratings, 1)
    assert_rows(related.drop("rating"), [(1, 1), (1, 2), (2, 2), (3, 1)])


def test_drop_undefined(spark):
    scores = table(
        spark, [(1, 0.0), (2, None), (3, math.nan), (None, 1.0)], "id INT, score DOUBLE"
    )
    assert_rows(selection.drop_undefined(scores, "score"), [(1, 0.0), (None, 1.0)])


def test_limit_sorts_nulls_first_and_nan_last(any_layout):
    rows = [(2, 1, 1.0)] * 60 + [
        (1, 1, math.nan),
        (1, 1, 5.0),
        (1, 1, None),
        (3, 0, 1.0),
    ]
    ratings = table(any_layout, rows, RATINGS_SCHEMA)
    assert_rows(selection.limit_ratings(ratings, 2), [(1, 1, None), (1, 1, 5.0)])
    assert_rows(selection.limit_ratings(ratings, 53), rows[10:63])
