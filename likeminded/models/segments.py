"""Audience segmentation: cluster users by the genres they rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likeminded.functions.text import genre_list
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.ranking import with_global_row_number
from likeminded.operators.skew import salted_lookup_join
from likeminded.workspace import materialize, new_scratch_path


def cluster_users_by_genre(
    matrix: DataFrame, movies: DataFrame, n_segments: int = 8
) -> DataFrame:
    """Assign each user a ``segment`` by k-means on the genre distribution of their ratings.

    Users who have not rated any movie with a genre are omitted.
    """
    genres = materialize(
        movies.select("movie_id", F.explode(genre_list()).alias("genre"))
    )
    genre_index = with_global_row_number(
        genres.select("genre").distinct(), ["genre"], "axis", first=0
    )
    movie_genres = salted_lookup_join(genres, genre_index, "genre").selectExpr(
        "movie_id", "int(axis)"
    )
    grouped = salted_lookup_join(
        matrix.select(RATING_KEY), movie_genres, "movie_id"
    ).groupBy("user_id", "axis")
    profiles = _materialize_genre_vectors(grouped.count(), genre_index.count())

    distinct_profiles = profiles.groupBy("features").agg(
        F.min("user_id").alias("first_user")
    )
    distinct_profiles = materialize(distinct_profiles.limit(n_segments + 1))
    if distinct_profiles.count() <= n_segments:
        segment_lookup = F.broadcast(
            with_global_row_number(
                distinct_profiles, ["first_user"], "segment", first=0
            )
        )
        return profiles.join(segment_lookup, "features").selectExpr(
            "user_id", "int(segment)"
        )
    kmeans = KMeans(
        k=n_segments, maxIter=40, tol=1e-3, predictionCol="segment", seed=17
    )
    return kmeans.fit(profiles).transform(profiles).select("user_id", "segment")


def _materialize_genre_vectors(genre_counts: DataFrame, n_genres: int) -> DataFrame:
    """Return each user's genre distribution as the sparse vector column ``features``.

    The data is written in MLlib's Parquet vector layout and read back as vectors, which avoids
    both a Python UDF and collecting the full list of genres.
    """
    entries = F.sort_array(F.collect_list(F.struct("axis", "count"))).alias("entries")
    vector = f"""named_struct('type', 0Y, 'size', {n_genres}, 'indices', entries.axis,
                              'values', transform(entries.count, n -> n / total)) AS features"""
    user_counts = genre_counts.groupBy("user_id").agg(
        entries, F.sum("count").alias("total")
    )
    spark = genre_counts.sparkSession
    path = new_scratch_path(genre_counts.sparkSession)
    user_counts.selectExpr("user_id", vector).write.parquet(path)
    schema = StructType([genre_counts.schema["user_id"]]).add("features", VectorUDT())
    return spark.read.schema(schema).parquet(path)
