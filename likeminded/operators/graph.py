"""Iterative graph algorithms over ratings and user similarities.

Every loop checkpoints to shared storage, so losing an executor doesn't restart the whole run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.pairing import PAIR, symmetrize_pairs, canonicalize_pairs
from likeminded.operators.similarity import compute_positive_similarity
from likeminded.operators.skew import find_heavy_keys, salted_lookup_join
from likeminded.operators.statistics import user_ids
from likeminded.workspace import materialize

_STEPS_PER_CHECKPOINT = 5
_REWRITE_FRACTION = 0.2


def connected_components(users: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each user a ``community_id``, the smallest user id in their connected component.

    Alternates the large-star and small-star steps of Kiveris et al. (SoCC 2014) until each
    component is a star around its smallest id. A path of n edges takes about log n steps, no step
    adds edges, and a user's neighbours are only aggregated to their minimum, never collected.
    """
    edges = materialize(
        canonicalize_pairs(edges.select(PAIR)).where("user_id <> other_user_id")
    )
    while True:
        symmetric_edges = symmetrize_pairs(edges)
        hubs = symmetric_edges.groupBy("user_id").agg(
            F.expr("least(user_id, min(other_user_id)) AS hub"),
            F.expr("count(*) AS degree"),
        )
        n_unconverged, max_degree = hubs.selectExpr(
            "count_if(hub < user_id AND degree > 1)", "max(degree)"
        ).first()
        if not n_unconverged:
            break
        heavy_keys = (
            None
            if max_degree > settings.get_max_rows_per_key(edges.sparkSession)
            else {}
        )
        larger_neighbours = salted_lookup_join(
            symmetric_edges.where("other_user_id > user_id"),
            hubs,
            "user_id",
            heavy=heavy_keys,
        )
        large_star = larger_neighbours.selectExpr(
            "other_user_id AS user_id", "hub AS other_user_id"
        ).distinct()
        edges = materialize(_small_star(materialize(large_star)))
    return users.join(edges, "user_id", "left").selectExpr(
        "user_id", "coalesce(other_user_id, user_id) AS community_id"
    )


def find_user_communities(
    matrix: DataFrame, min_shared: int = 8, min_similarity: float = 0.8
) -> DataFrame:
    """Return ``community_id`` and ``community_size`` per user in the thresholded similarity graph."""
    edges = compute_positive_similarity(matrix, min_shared).where(
        f"similarity >= {min_similarity}"
    )
    members = materialize(connected_components(user_ids(matrix), edges))
    sizes = members.groupBy("community_id").agg(F.expr("count(*) AS community_size"))
    members_with_size = salted_lookup_join(members, sizes, "community_id")
    return members_with_size.select("user_id", "community_id", "community_size")


def compute_user_influence(
    users: DataFrame, neighbours: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute ``influence`` (weighted PageRank over neighbour lists) and ``n_followers`` per user.

    Dangling nodes (users without neighbours) all distribute their rank uniformly, so until the last
    iteration they are lumped into one node with an edge to every user (Ipsen and Selee, 2007). Each
    iteration is then one join and one aggregation, with no total to collect in between.
    """
    out_weights = neighbours.groupBy("user_id").agg(F.sum("similarity").alias("total"))
    nodes = materialize(users.join(out_weights, "user_id", "left"))
    n_users, dangling_id = nodes.selectExpr(
        "count(*)", "min(IF(total IS NULL, user_id, NULL))"
    ).first()
    uniform_weight = 1 / max(n_users, 1)
    nodes = nodes.withColumn(
        "node",
        F.when(F.isnull("total"), F.lit(dangling_id)).otherwise(F.col("user_id")),
    )

    follow_edges = neighbours.join(nodes, "user_id").selectExpr(
        "user_id AS source", "neighbour_id AS user_id", "similarity / total AS share"
    )
    heavy_keys = find_heavy_keys(neighbours, "neighbour_id")
    follow_edges = salted_lookup_join(
        follow_edges, nodes.drop("total"), "user_id", heavy=heavy_keys
    )
    teleport_edges = nodes.select(
        "user_id",
        F.coalesce(F.lit(dangling_id), "user_id").alias("source"),
        F.lit(0.0 if dangling_id is None else uniform_weight).alias("share"),
        "node",
    )
    transitions = materialize(
        follow_edges.withColumn("follows", F.lit(True)).unionByName(
            teleport_edges.withColumn("follows", F.lit(False))
        )
    )
    heavy_keys = find_heavy_keys(transitions, "source")
    # Spark would infer this filter for only some iterations, which would prevent shuffle reuse.
    transitions = transitions.where("node IS NOT NULL")
    restart = F.when(F.col("follows"), 0.0).otherwise((1 - damping) * uniform_weight)
    updated_rank = F.sum(restart + damping * F.col("value") * F.col("share"))

    def join_source_ranks(ranks: DataFrame) -> DataFrame:
        source_ranks = ranks.withColumnRenamed("node", "source").hint("shuffle_hash")
        return salted_lookup_join(transitions, source_ranks, "source", heavy=heavy_keys)

    ranks = nodes.groupBy("node").agg((F.count("*") * uniform_weight).alias("value"))
    for step in range(1, iterations):
        ranks = (
            join_source_ranks(ranks).groupBy("node").agg(updated_rank.alias("value"))
        )
        if step % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize(ranks)
    return (
        join_source_ranks(ranks)
        .groupBy("user_id")
        .agg(
            updated_rank.alias("influence"), F.expr("count_if(follows) AS n_followers")
        )
    )


def extract_dense_core(
    matrix: DataFrame, min_per_user: int = 20, min_per_movie: int = 5
) -> DataFrame:
    """Return the largest submatrix in which every user and movie meets its minimum rating count.

    Alternately prunes users and movies until none is below its minimum. Counts are updated
    incrementally: each step subtracts only the newly pruned ratings from the other side's counts.
    Once enough rows have been pruned, the rest are materialized again so later steps scan less.
    """
    min_counts = {"user_id": min_per_user, "movie_id": min_per_movie}
    heavy_keys = {key: find_heavy_keys(matrix, key) for key in RATING_KEY}
    counts = {key: materialize(matrix.groupBy(key).count()) for key in RATING_KEY}

    def drop_pruned(df: DataFrame) -> DataFrame:
        for key in RATING_KEY:
            df = salted_lookup_join(
                df, counts[key], key, "left_semi", heavy=heavy_keys[key]
            )
        return df.select(matrix.columns)

    key, other_key = RATING_KEY
    checkpoint, n_stale, stable_steps = matrix, 0, 0
    while stable_steps < len(RATING_KEY):
        below_min = f"count < {min_counts[key]}"
        n_pruned, n_remaining = (
            counts[key]
            .selectExpr(
                f"sum(IF({below_min}, count, 0))", f"sum(IF({below_min}, 0, count))"
            )
            .first()
        )
        stable_steps = 1 if n_pruned else stable_steps + 1
        if n_pruned:
            pruned_ids = counts[key].where(below_min)
            pruned_ratings = salted_lookup_join(
                checkpoint.select(RATING_KEY),
                pruned_ids,
                key,
                "left_semi",
                heavy=heavy_keys[key],
            )
            counts_with_deltas = counts[other_key].union(
                pruned_ratings.selectExpr(other_key, "-1L")
            )
            counts[other_key] = materialize(
                counts_with_deltas.groupBy(other_key)
                .agg(F.expr("sum(count) AS count"))
                .where("count > 0")
            )
            counts[key] = counts[key].where(f"NOT {below_min}")
            n_stale += n_pruned
            if n_stale > _REWRITE_FRACTION * (n_stale + n_remaining):
                checkpoint = materialize(drop_pruned(checkpoint))
                n_stale = 0
        key, other_key = other_key, key
    return drop_pruned(checkpoint) if n_stale else checkpoint


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each user and their lower-id neighbours to the neighbour with the smallest id."""
    hubs = edges.groupBy("user_id").agg(F.min("other_user_id").alias("hub"))
    return (
        salted_lookup_join(edges, hubs, "user_id")
        .selectExpr(
            "IF(other_user_id = hub, user_id, other_user_id) AS user_id",
            "hub AS other_user_id",
        )
        .distinct()
    )
