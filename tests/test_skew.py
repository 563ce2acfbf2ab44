"""Test that splitting heavy keys balances work across tasks without changing results."""

from statistics import median

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators import ranking, skew
from tests.support import assert_dataframes_equal, get_physical_plan


def make_skewed_df(session, n_rows: int, value_col: str):
    """Build a DataFrame where 50% of keys are 0 and 10% are null. Most rows have exact duplicates."""
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN 1 + id % 37 END AS key"
    )
    return session.range(0, n_rows, 1, 4).selectExpr(
        key_expr, f"id % 250 AS {value_col}"
    )


def test_heavy_keys_are_sorted_by_descending_row_count(cramped):
    assert list(
        skew.find_heavy_keys(make_skewed_df(cramped, 1000, "a"), "key").items()
    ) == [
        ((0,), 500),
        ((None,), 100),
    ]


def test_heavy_key_count_estimates_are_within_tolerance(spark):
    key_counts = skew.find_heavy_keys(
        make_skewed_df(spark, 1_000_000, "a"), "key", more_than=200_000
    )
    assert key_counts == {(0,): pytest.approx(500_000, rel=0.25)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(cramped, how):
    df = make_skewed_df(cramped, 1000, "a")
    lookup = cramped.range(30).selectExpr("id div 2 AS key", "id AS b")
    assert_dataframes_equal(
        skew.salted_lookup_join(df, lookup, "key", how), df.join(lookup, "key", how)
    )


def test_salted_join_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        skew.salted_lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("n_left, n_right", [(300, 300), (1000, 3), (3, 1000)])
def test_tiled_join_matches_regular_join(any_layout, n_left, n_right):
    left = make_skewed_df(any_layout, n_left, "a")
    right = make_skewed_df(any_layout, n_right, "b")
    assert_dataframes_equal(
        skew.many_to_many_join(left, right, "key", grouped_by="a"),
        left.join(right, "key"),
    )


@pytest.mark.parametrize("n_left, n_right", [(300, 300), (1000, 3), (3, 1000)])
def test_grouped_join_matches_regular_join(any_layout, n_left, n_right):
    left = make_skewed_df(any_layout, n_left, "a")
    right = make_skewed_df(any_layout, n_right, "b").withColumn(
        "c", F.expr("nullif(b % 3, 0)")
    )
    extra_rows = any_layout.range(5).selectExpr("id AS a", "-id AS b")
    joined = skew.grouped_join(
        left,
        right,
        "key",
        ["a", "b"],
        where=lambda match: match["b"] != F.col("a"),
        beside=extra_rows,
    )
    expected = (
        left.join(right, "key")
        .where("a <> b")
        .unionByName(extra_rows, allowMissingColumns=True)
    )
    assert_dataframes_equal(joined.select(expected.columns), expected)


def test_grouped_join_partitions_large_groups_by_member(cramped):
    left = make_skewed_df(cramped, 200, "a").withColumn(
        "a", F.expr("IF(a < 150, 0, a)")
    )
    joined = skew.grouped_join(
        left, make_skewed_df(cramped, 500, "b"), "key", ["a", "b"]
    )
    rows = joined.withColumn("partition", F.spark_partition_id()).toPandas()
    assert rows.groupby("partition").size().max() < 0.15 * len(rows)
    assert rows.groupby(["a", "b"]).partition.nunique().max() == 1


def test_join_with_links_matches_two_joins_without_shuffling_output(any_layout):
    left = make_skewed_df(any_layout, 300, "a")
    right = make_skewed_df(any_layout, 300, "b")
    links = any_layout.range(0, 60_000, 7).selectExpr(
        "id div 250 AS a", "id % 250 AS b", "nullif(id % 3, 0) AS weight"
    )
    joined = skew.join_with_links(left, right, "key", links, ["a", "b"])
    expected = left.join(right, "key").join(links, ["a", "b"])
    assert "Exchange" not in get_physical_plan(joined).partition("Generate")[0]
    assert_dataframes_equal(joined.select(expected.columns), expected)


def test_tiled_join_distributes_heavy_key_output_across_partitions(cramped):
    left = make_skewed_df(cramped, 600, "a")
    right = make_skewed_df(cramped, 600, "b")
    joined = skew.many_to_many_join(left, right, "key", grouped_by="a")
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 3 and max(partition_sizes) < 0.55 * sum(
        partition_sizes
    )


@pytest.mark.parametrize("bulk_role", ["user", "partner"])
@pytest.mark.parametrize(
    "limit, join",
    [(10**8, "BuildRight"), (3 * 10**6, "BuildLeft"), (0, "SortMergeJoin")],
)
def test_high_volume_user_does_not_skew_partitions_for_any_join_strategy(
    spark, limit, join, bulk_role
):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_CONF, str(limit))
    session.conf.set("spark.sql.shuffle.partitions", "50")
    user_expr, partner_expr, rater_expr = {
        "user": ("IF(id % 3 = 0, 0, id)", "1 + id % 5000", "1 + id % 5000"),
        "partner": ("id", "IF(id < 3, 0, 1 + id)", "IF(id < 50000, 0, 1 + id % 5000)"),
    }[bulk_role]
    links = session.range(0, 15_000, 1, 1).selectExpr(
        f"{user_expr} AS user", f"{partner_expr} AS partner"
    )
    ratings = session.range(0, 150_000, 1, 1).selectExpr(
        f"{rater_expr} AS partner", "id AS movie"
    )
    joined = skew.many_to_many_join(links, ratings, "partner", grouped_by="user")
    assert join in next(
        line for line in get_physical_plan(joined).splitlines() if "Join" in line
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == links.join(ratings, "partner").count()
    assert len(partition_sizes) == 50 and max(partition_sizes) < 3 * median(
        partition_sizes
    )


@pytest.mark.parametrize(
    "note, broadcast", [("", True), ("wide" * 100, False), ([1] * 50, False)]
)
@pytest.mark.parametrize("sizes", [(100, 5000), (5000, 100)])
def test_broadcast_join_respects_byte_threshold(spark, sizes, note, broadcast):
    session = spark.newSession()
    session.conf.set(settings.BROADCAST_BYTES_CONF, "20000")
    left, right = (
        session.range(size).withColumn(f"note_{size}", F.lit(note)) for size in sizes
    )
    joined = skew.many_to_many_join(left, right, "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == broadcast
    assert joined.count() == 100


@pytest.mark.parametrize("n", [0, 3, 50])
@pytest.mark.parametrize(
    "order", [["a", "key"], ["key"]], ids=["spread-out", "mostly-copies"]
)
def test_take_ordered_matches_order_by_limit(cramped, order, n):
    df = make_skewed_df(cramped, 60_000, "a").select(order)
    assert_dataframes_equal(
        ranking.take_ordered(df, order, n), df.orderBy(order).limit(n)
    )


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = make_skewed_df(session, 5000, "a")
    order = [F.desc("key"), "a"]
    expected = df.withColumn(
        "n", F.row_number().over(Window.orderBy(*order)).cast("long") - 1
    )
    assert_dataframes_equal(
        ranking.with_global_row_number(df, order, "n", first=0), expected
    )


def test_row_numbers_in_skewed_groups_match_window_function(spark, cramped):
    sort_based, window_based = (
        ranking.with_group_row_number(
            make_skewed_df(session, 1000, "a"), "key", [F.desc("a")]
        )
        for session in (cramped, spark)
    )
    assert_dataframes_equal(sort_based, window_based)


def test_top_k_applies_limit_before_shuffle(spark):
    plan = get_physical_plan(
        ranking.top_k(make_skewed_df(spark, 1000, "a"), ["key"], ["a"], 3)
    )
    pre_shuffle_plan = plan[plan.index("Exchange") :]
    assert "WindowGroupLimit" in pre_shuffle_plan and "3, Partial" in pre_shuffle_plan
