"""Jobs that compute user and movie similarity and analyse the user similarity graph."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators import graph, neighbours, overlap, pairing, similarity
from likeminded.operators.matrix import transposed
from likeminded.operators.statistics import user_ids
from likeminded.plans.inputs import read_matrix
from likeminded.sources.store import overwrite_table
from likeminded.sources.tables import read_table
from likeminded.workspace import materialize, output_folder


def user_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson similarity for every user pair where it is defined."""
    return similarity.compute_user_similarity(read_table(spark, data_dir, "ratings"))


def co_rating_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the additive Pearson terms, with one row per movie and pair of its raters."""
    return similarity.co_rating_terms(read_table(spark, data_dir, "ratings"))


def pair_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and nullable similarity for user pairs with at least two co-rated movies."""
    return similarity.compute_pair_statistics(read_matrix(spark, data_dir))


def closest_co_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each user's ratings with their nearest neighbour's ratings of the same movies."""
    matrix = read_matrix(spark, data_dir).drop("rated_at")
    nearest = neighbours.top_neighbours(matrix, k=1)
    pairs = materialize(nearest.selectExpr("user_id", "neighbour_id AS other_user_id"))
    return pairing.join_shared_ratings(pairs, matrix)


def pearson_between(
    spark: SparkSession, data_dir: str, user_id: int = 1, other_user_id: int = 2
) -> DataFrame:
    """Compute the Pearson similarity between the two given users."""
    ratings = read_table(spark, data_dir, "ratings")
    return similarity.compute_user_pair_pearson(ratings, user_id, other_user_id)


def compare_new_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treat each user's feed ratings as a new profile and compare it with the existing users."""
    events = read_table(spark, data_dir, "rating_feed").where("kind = 'rate'")
    profiles = events.selectExpr(
        "event_id", "user_id AS profile_id", "movie_id", "rating"
    )
    return similarity.compare_profiles(
        profiles.distinct(), read_table(spark, data_dir, "ratings")
    )


def similarity_by_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize similarity by number of co-rated movies, to help choose a minimum overlap."""
    return similarity.summarize_similarity_by_overlap(read_matrix(spark, data_dir))


def approx_similarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of all similarities, to help choose a threshold for neighbours."""
    similarities = similarity.compute_matrix_similarity(read_matrix(spark, data_dir))
    return similarity.estimate_similarity_quantiles(similarities)


def top_neighbours(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's 20 nearest neighbours to the ``neighbours`` table."""
    nearest = neighbours.top_neighbours(read_matrix(spark, data_dir))
    return overwrite_table(nearest, f"{output_folder(spark, output_dir)}/neighbours")


def approx_top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate nearest neighbours, for data where popular movies yield too many pairs."""
    return neighbours.approx_top_neighbours(read_matrix(spark, data_dir)).drop("rank")


def similar_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similarly rated movies for each movie."""
    nearest = neighbours.top_neighbours(transposed(read_matrix(spark, data_dir)), k=10)
    return transposed(nearest).withColumnRenamed("neighbour_id", "other_movie_id")


def overlapping_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs whose sets of rated movies have a high Jaccard similarity."""
    return overlap.find_overlapping_users(read_matrix(spark, data_dir))


def taste_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph of highly similar users."""
    return graph.find_user_communities(read_matrix(spark, data_dir))


def user_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each user's influence on other users through the nearest-neighbour graph."""
    matrix = read_matrix(spark, data_dir)
    return graph.compute_user_influence(
        user_ids(matrix), materialize(neighbours.top_neighbours(matrix))
    )


def dense_rating_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the rating submatrix that is dense enough for reliable similarities."""
    return graph.extract_dense_core(read_matrix(spark, data_dir).drop("rated_at"))
