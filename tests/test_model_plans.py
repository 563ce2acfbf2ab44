"""Tests that model query plans avoid redundant passes over the ratings."""

import pytest

from likeminded.models import blend
from tests.support import parquet_writes, get_physical_plan


def make_dated_matrix(session):
    return session.range(120).selectExpr(
        "IF(id < 50, 0, id div 10) AS user_id",
        "IF(id < 50, id, id % 13) AS movie_id",
        "1D + pmod(hash(id), 5) AS rating",
        "id AS rated_at",
    )


def test_blend_generates_pairs_once_for_training_and_prediction(spark):
    matrix = make_dated_matrix(spark)
    with parquet_writes() as writes:
        predictions = blend.predict_blended(
            matrix.select("user_id", "movie_id"), matrix
        )
    plans = [get_physical_plan(df) for df in (predictions, *(df for df, _ in writes))]
    assert sum(plan.count("Generate posexplode(_") for plan in plans) == 1
