"""Tests for the trained models on held-out, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from likeminded import settings
from likeminded.models import blend
from tests.support import RATINGS_SCHEMA, table

VECTORS_SCHEMA = "id BIGINT, vector ARRAY<FLOAT>"


def run_concurrently(job, *job_args):
    with ThreadPoolExecutor() as pool:
        return list(pool.map(lambda args: job(*args).toArrow(), job_args))


@pytest.fixture(scope="module")
def splitting(spark):
    """Return a session that fits most users and the popular movies across multiple shards."""
    session = spark.newSession()
    session.conf.set(settings.KEY_ROWS_CONF, "15")
    return session


def test_blend_fits_on_small_training_set(spark):
    """Each user's latest rating is their lowest, so the next prediction should also be low."""
    rows = [(user, i, 4.0 - 2 * (i == 4), i) for user in range(10) for i in range(5)]
    training = table(spark, rows, f"{RATINGS_SCHEMA}, rated_at BIGINT")
    target = table(spark, [(0, 9)], "user_id BIGINT, movie_id BIGINT")
    assert 2.0 < blend.predict_blended(target, training).first().prediction < 3.0


def make_small_ratings_df(session):
    rows = [(user, i, 1.0 + user * i % 5, i) for user in range(8) for i in range(6)]
    return table(session, rows, f"{RATINGS_SCHEMA}, rated_at BIGINT")
