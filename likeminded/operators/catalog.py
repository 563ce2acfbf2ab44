"""Transformations for the movie catalogue and user tags."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.text import (
    folded,
    genre_list,
    extract_movie_name,
    release_year,
)
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.ranking import top_k
from likeminded.operators.skew import KeySizes, salted_lookup_join

UNKNOWN_GENRE = "unknown"


def build_typed_catalog(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Parse each movie's ``name``, ``release_year`` and ``genre_list``, and join external ids."""
    parsed = movies.select(
        "movie_id",
        extract_movie_name().alias("name"),
        release_year().alias("release_year"),
        genre_list().alias("genre_list"),
    )
    return parsed.join(links, "movie_id", "left")


def upsert_catalog(movies: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the catalogue, returning one row per movie in either input.

    ``outcome`` marks each movie as ``inserted``, ``updated`` or ``unchanged``.
    """
    existing = movies.selectExpr("movie_id", "struct(title, genres) AS old")
    incoming = updates.selectExpr("movie_id", "struct(title, genres) AS new")
    return existing.join(incoming, "movie_id", "full").selectExpr(
        "movie_id",
        "coalesce(new, old).title AS title",
        "coalesce(new, old).genres AS genres",
        """CASE WHEN old IS NULL THEN 'inserted'
                WHEN new <> old THEN 'updated'
                ELSE 'unchanged' END AS outcome""",
    )


def explode_by_genre(
    df: DataFrame, movies: DataFrame, heavy: KeySizes | None = None
) -> DataFrame:
    """Explode each row into one per ``genre`` of its movie, using ``unknown`` if there is none."""
    genres = movies.select("movie_id", genre_list().alias("genre_list"))
    return (
        salted_lookup_join(df, genres, "movie_id", "left", heavy=heavy)
        .select(*df.columns, F.explode_outer("genre_list").alias("genre"))
        .fillna({"genre": UNKNOWN_GENRE})
    )


def distinct_tags(tags: DataFrame) -> DataFrame:
    """Return normalized, non-empty tags, deduplicated per user and movie."""
    return (
        tags.select(*RATING_KEY, folded("tag").alias("tag"))
        .where("tag <> ''")
        .distinct()
    )


def top_tags(tags: DataFrame, matrix: DataFrame, k: int = 5) -> DataFrame:
    """Return each movie's top ``k`` tags by user count, with those users' mean rating of it."""
    tag_stats = (
        distinct_tags(tags)
        .join(matrix, RATING_KEY, "left")
        .groupBy("movie_id", "tag")
        .agg(F.expr("count(*) AS n_users"), F.expr("avg(rating) AS rating_avg"))
    )
    ranked_tags = top_k(tag_stats, ["movie_id"], [F.desc("n_users"), "tag"], k)
    return ranked_tags.select("movie_id", "tag", "rank", "n_users", "rating_avg")
