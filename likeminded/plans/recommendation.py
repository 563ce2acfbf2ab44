"""Jobs that generate movie recommendations."""

from pyspark.sql import DataFrame, SparkSession

from likeminded.operators import prediction, recommendation, rules
from likeminded.operators.matrix import RATING_KEY
from likeminded.operators.neighbours import top_neighbours
from likeminded.operators.statistics import user_ids
from likeminded.plans.inputs import read_matrix
from likeminded.sources.store import overwrite_table
from likeminded.sources.tables import read_table
from likeminded.workspace import materialize, output_folder


def recommend_top_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each user's top ten unrated movies, with titles, to the ``recommendations`` table."""
    matrix = read_matrix(spark, data_dir)
    top_movies = materialize(
        recommendation.recommend(matrix, materialize(top_neighbours(matrix)))
    )
    with_titles = recommendation.with_titles(
        top_movies, read_table(spark, data_dir, "movies")
    )
    return overwrite_table(
        with_titles.select(
            *RATING_KEY, "rank", "title", "prediction", "confidence", "support"
        ),
        f"{output_folder(spark, output_dir)}/recommendations",
    )


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbours and ratings that contribute to each user's top recommendation."""
    matrix = read_matrix(spark, data_dir)
    neighbours = materialize(top_neighbours(matrix))
    top_movies = recommendation.recommend(matrix, neighbours, k=1)
    return recommendation.explain(top_movies, matrix, neighbours)


def predict_for_user(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """Predict the given user's ratings for the movies they haven't rated."""
    return prediction.predict_for_user(read_matrix(spark, data_dir), user_id)


def popular_unseen_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the ten top-rated movies each user hasn't rated, without using neighbours."""
    users = user_ids(read_table(spark, data_dir, "ratings"))
    return recommendation.popular_unseen(users, read_matrix(spark, data_dir))


def genre_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 top-rated movies per genre, for cold-start users."""
    movies = read_table(spark, data_dir, "movies")
    return recommendation.genre_charts(read_matrix(spark, data_dir), movies)


def liked_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from one or two liked movies to another, for users with few ratings."""
    return rules.mine_association_rules(read_matrix(spark, data_dir))
