"""Tests that packed join rows keep shuffles small and preserve their values."""

import pytest

from likeminded.operators import similarity, skew
from tests.support import (
    assert_dataframes_equal,
    get_physical_plan,
    measure_shuffle_bytes,
)


@pytest.fixture(scope="module")
def fixed_plans(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


@pytest.mark.parametrize("first_id", [0, 5 * 10**9])
def test_grouped_join_shuffles_few_bytes_per_match(fixed_plans, first_id):
    """Each of 100 keys has 1,000 ratings, which are shuffled once if the key is matched."""
    id_expr = f"{first_id} + pmod(xxhash64(id), 10000000) AS b"
    rating_expr = "(1 + pmod(hash(id), 10)) / 2 AS rating"
    right = fixed_plans.range(100_000).selectExpr(
        "id % 100 AS key", id_expr, rating_expr
    )

    def measure_join_bytes(n_keys):
        left = fixed_plans.range(n_keys).selectExpr("id AS key", "id % 100 AS a")
        joined = skew.grouped_join(left, right, "key", ["a", "b"])
        return measure_shuffle_bytes(joined.selectExpr("max(b)", "sum(rating)"))

    assert 3 < (measure_join_bytes(100) - measure_join_bytes(1)) / 99_000 < 4.5


@pytest.mark.parametrize(
    "member",
    [
        "id",
        "int(id - 1500)",
        "nullif(id + 16776000, 16776005)",
        "IF(id < 2, shiftleft(1L, 63) ^ -id, xxhash64(id))",
        "string(id)",
    ],
)
def test_grouped_join_preserves_ids_and_values(spark, member):
    left = spark.range(60).selectExpr("id % 30 AS key", "id AS a")
    right = spark.range(3000).selectExpr(
        "id div 100 AS key",
        f"{member} AS b",
        "IF(id % 170 = 0, id / 7, array(0.5D, NULL, double('nan'), 4D)[int(id % 4)]) AS rating",
        "nullif(id % 3, 0) = 1 AS flag",
    )
    expected = left.join(right, "key")
    assert_dataframes_equal(
        skew.grouped_join(left, right, "key", ["a", "b"]).select(expected.columns),
        expected,
    )


def test_ratings_self_join_scans_input_once(fixed_plans, tmp_path):
    columns = ["id % 50 AS user_id", "id div 50 AS movie_id", "1D + id % 3 AS rating"]
    fixed_plans.range(500).selectExpr(columns).write.parquet(str(tmp_path / "matrix"))
    pairs = similarity.compute_matrix_similarity(
        fixed_plans.read.parquet(str(tmp_path / "matrix"))
    )
    assert get_physical_plan(pairs).count("FileScan") == 1
