"""Association rule mining: "users who liked these movies also liked that one"."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.operators.matrix import RATING_KEY, transposed
from likeminded.operators.pairing import (
    PAIR,
    join_shared_ratings,
    sum_over_shared_movies,
)
from likeminded.operators.skew import many_to_many_join, salted_lookup_join
from likeminded.workspace import materialize

MIN_LIKED_RATING = 4.0


def mine_association_rules(
    matrix: DataFrame, min_users: int = 5, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with one or two antecedent movies and the consequent ``movie_id``.

    The antecedent is ``if_movie_id`` and, optionally, the larger ``and_movie_id``. ``n_users`` is
    the support count: the number of users who like all of a rule's movies. ``confidence`` divides
    it by the antecedent's support count. ``lift`` divides the confidence by the fraction of users
    who like ``movie_id``, among those who like any movie.

    All users are counted, but a bulk account's movies are never self-joined: the account is only
    matched against candidate pairs from other users, and triples are built from frequent pairs.
    """
    likes = matrix.where(f"rating >= {MIN_LIKED_RATING}").select(RATING_KEY)
    total_users = likes.select("user_id").distinct().count()
    frequent_items = likes.groupBy("movie_id").agg(F.count("*").alias("n_fans"))
    frequent_items = materialize(frequent_items.where(f"n_fans >= {min_users}"))
    transposed_likes = transposed(
        materialize(salted_lookup_join(likes, frequent_items, "movie_id", "left_semi"))
    )
    frequent_pairs = materialize(
        _find_frequent_pairs(transposed_likes, frequent_items, min_users)
    )

    pair_rules = frequent_pairs.selectExpr(
        "stack(2, a, b, n_a, b, a, n_b) AS (if_movie_id, movie_id, n_premise)",
        "n_users",
    )
    rule_splits = ("a, b", "c"), ("a, c", "b"), ("b, c", "a")
    stack_args = ", ".join(
        f"least({antecedent}), greatest({antecedent}), {consequent}"
        for antecedent, consequent in rule_splits
    )
    triple_rules = materialize(
        _find_frequent_triples(transposed_likes, frequent_pairs, min_users)
    ).selectExpr(
        f"stack(3, {stack_args}) AS (if_movie_id, and_movie_id, movie_id)", "n_users"
    )
    antecedent_counts = frequent_pairs.selectExpr(
        "least(a, b) AS if_movie_id",
        "greatest(a, b) AS and_movie_id",
        "n_users AS n_premise",
    )
    rules = materialize(
        salted_lookup_join(
            triple_rules, antecedent_counts, ["if_movie_id", "and_movie_id"]
        )
        .unionByName(pair_rules, allowMissingColumns=True)
        .withColumn("confidence", F.expr("n_users / n_premise"))
        .where(f"confidence >= {min_confidence}")
    )
    return salted_lookup_join(rules, frequent_items, "movie_id").selectExpr(
        "if_movie_id",
        "and_movie_id",
        "movie_id",
        "n_users",
        "confidence",
        f"confidence * {total_users} / n_fans AS lift",
    )


def _find_frequent_pairs(
    transposed_likes: DataFrame, frequent_items: DataFrame, min_users: int
) -> DataFrame:
    """Return frequent movie pairs ``(a, b)`` with their support counts, less frequent movie first."""
    flagged = transposed_likes.withColumn("liked", F.lit(True))
    pair_counts = sum_over_shared_movies(
        flagged,
        lambda left_prefix, right_prefix: {"n_users": "1L"},
        min_shared=min_users,
    )
    pairs = materialize(
        pair_counts.where(f"n_users >= {min_users}").toDF("x", "y", "n_users")
    )
    for side in ("x", "y"):
        pairs = salted_lookup_join(pairs, frequent_items.toDF(side, f"n_{side}"), side)
    item_structs = "named_struct('n', n_x, 'id', x), named_struct('n', n_y, 'id', y)"
    return pairs.selectExpr(
        f"least({item_structs}) AS a", f"greatest({item_structs}) AS b", "n_users"
    ).selectExpr("a.id AS a", "b.id AS b", "a.n AS n_a", "b.n AS n_b", "n_users")


def _find_frequent_triples(
    transposed_likes: DataFrame, frequent_pairs: DataFrame, min_users: int
) -> DataFrame:
    """Return frequent triples, joining pairs on the least frequent movie ``a`` to limit fan-out."""
    pair_users = join_shared_ratings(
        frequent_pairs.select("a", "b").toDF(*PAIR), transposed_likes
    )
    pair_users = materialize(pair_users.select(*PAIR, "movie_id").toDF("a", "b", "fan"))
    return (
        many_to_many_join(
            pair_users,
            pair_users.toDF("a", "c", "fan"),
            ["a", "fan"],
            grouped_by=["a", "b"],
        )
        .where("b < c")
        .groupBy("a", "b", "c")
        .agg(F.count("*").alias("n_users"))
        .where(f"n_users >= {min_users}")
    )
