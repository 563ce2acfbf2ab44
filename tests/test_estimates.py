"""Tests that compare sketch-based estimates with exact results."""

import numpy as np
import pytest

from likeminded.plans import similarity, statistics
from likeminded.plans.inputs_sql import (
    MATRIX,
    HAS_VALID_TIMESTAMP,
    RATED_ON,
    all_pairs_sql,
)
from tests.support import run_sql, fetch_sql_rows


@pytest.fixture(params=["larger", "odd", "empty"])
def setup(request):
    session = request.getfixturevalue("cramped" if request.param == "odd" else "spark")
    return session, request.getfixturevalue(f"{request.param}_dir")


def test_monthly_counts_are_within_five_percent(setup):
    exact_sql = f"""
        WITH dated AS (
            SELECT *, date_trunc('month', {RATED_ON})::DATE AS month
            FROM ratings WHERE {HAS_VALID_TIMESTAMP})
        SELECT month, count(*), count(DISTINCT user_id), count(DISTINCT movie_id),
               (SELECT count(DISTINCT user_id) FROM dated WHERE month <= d.month),
               (SELECT count(DISTINCT movie_id) FROM dated WHERE month <= d.month)
        FROM dated d GROUP BY month ORDER BY month"""
    estimates = sorted(statistics.approx_matrix_shape(*setup).collect())
    for estimate, expected in zip(
        estimates, fetch_sql_rows(exact_sql, setup[1]), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_co_rater_counts_are_within_ten_percent(setup):
    exact_sql = f"""
        SELECT a.user_id, count(DISTINCT movie_id), count(*) - count(DISTINCT movie_id),
               count(DISTINCT b.user_id) - 1
        FROM {MATRIX} a JOIN {MATRIX} b USING (movie_id) GROUP BY 1 ORDER BY 1"""
    estimates = sorted(statistics.approx_co_rater_counts(*setup).collect())
    for estimate, expected in zip(
        estimates, fetch_sql_rows(exact_sql, setup[1]), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3] == pytest.approx(expected[3], rel=0.1)


def test_quantiles_are_within_half_a_percentile(setup):
    pairs_sql = f"FROM {all_pairs_sql(MATRIX)} WHERE user_id > other_user_id AND similarity IS NOT NULL"
    values = run_sql(pairs_sql, setup[1])["similarity"].to_numpy()
    quantiles = similarity.approx_similarity_quantiles(*setup).collect()
    assert len(quantiles) == (7 if len(values) else 0)
    for percentile, value, n_pairs in quantiles:
        assert n_pairs == len(values)
        assert 100 * np.mean(values < value - 1e-9) <= percentile + 0.5
        assert 100 * np.mean(values <= value + 1e-9) >= percentile - 0.5
