"""The recommender's batch job, its CSV ingestion and its individual stages.

The stages use one pair of raters per movie: the user with the lowest ID, and the user with the
next-lowest ID as their neighbour.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.operators import accuracy, pairing, prediction, selection, similarity
from likeminded.operators.matrix import cells_from_value_counts, count_rating_values
from likeminded.operators.skew import find_heavy_keys, salted_lookup_join
from likeminded.recommender import ALL_PAIRS, FIRST_PAIR, REPORT_TOP_N, Recommender
from likeminded.sources import csv_files
from likeminded.sources.store import overwrite_table
from likeminded.sources.tables import read_table
from likeminded.workspace import materialize, output_folder, new_scratch_path


def evaluate_recommender(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the data as CSV, run the recommender on one rater pair per movie, and rank the users.

    The top 20 users by prediction accuracy are written to the ``report`` table.
    """
    return _run_evaluation(spark, data_dir, output_dir, FIRST_PAIR)


def evaluate_recommender_all_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the data as CSV, run the recommender on all pairs of raters, and rank the users.

    The top 20 users by prediction accuracy are written to the ``report`` table.
    """
    return _run_evaluation(spark, data_dir, output_dir, ALL_PAIRS)


def load_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip ratings and movies through CSV and join each rating to its movie's title and genres."""
    ratings_df, movies_df = csv_files.load_dataset(
        spark, _export_as_csv(spark, data_dir)
    )
    heavy_keys = find_heavy_keys(read_table(spark, data_dir, "ratings"), "movie_id")
    enriched_df = salted_lookup_join(
        ratings_df, movies_df, "movie_id", "left", heavy=heavy_keys
    )
    return enriched_df.select(*ratings_df.columns, "title", "genres")


def read_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the tags as CSV and read them back with schema inference."""
    tags_df = read_table(spark, data_dir, "movie_tags")
    path = new_scratch_path(spark)
    csv_files.write_csv(tags_df, path)
    inferred_types = csv_files.infer_types(spark, path)
    # Keep tags as strings even if they all look numeric. Empty columns fall back to the source type.
    column_types = {
        name: inferred_types[name] or dtype
        for name, dtype in tags_df.dtypes
        if name != "tag"
    }
    return csv_files.read_csv_with_types(spark, path, column_types)


def load_ratings_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ratings and the feed's new ratings in two CSV layouts, and load both by header."""
    ratings_df, feed_df = (
        read_table(spark, data_dir, name) for name in ("ratings", "rating_feed")
    )
    source_dfs = {
        "export": ratings_df.selectExpr(
            "rating", "movie_id AS movieId", "user_id AS userId"
        ),
        "feed": feed_df.where("kind = 'rate'").selectExpr(
            "event_id AS eventId",
            "movie_id AS movieId",
            "rated_at AS timestamp",
            "user_id AS userId",
            "logged_at AS loggedAt",
            "rating",
        ),
    }

    def round_trip(source: str) -> DataFrame:
        path = new_scratch_path(spark)
        csv_files.write_csv(source_dfs[source], path)
        return csv_files.load_ratings(spark, path).select(
            F.lit(source).alias("source"), "*"
        )

    return round_trip("export").union(round_trip("feed"))


def first_pair_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first pair of raters for each movie."""
    return pairing.first_pair_per_item(read_table(spark, data_dir, "ratings"))


def first_pair_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's first pair of raters with its moment terms."""
    return similarity.with_moment_terms(first_pair_per_item(spark, data_dir))


def first_pair_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the moments for each user-neighbour pair."""
    return similarity.aggregate_pair_moments(first_pair_terms(spark, data_dir))


def similarity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregated moments and Pearson similarity of each user-neighbour pair."""
    return similarity.with_pearson(first_pair_moments(spark, data_dir))


def defined_similarities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user-neighbour pairs whose similarity is defined and therefore usable for prediction."""
    return selection.drop_undefined(similarity_model(spark, data_dir), "similarity")


def neighbour_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings by each user's neighbours, with the pair's similarity."""
    return _build_first_pair_recommender(spark, data_dir).neighbour_ratings


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's rating, with a confidence score, for every movie a neighbour rated."""
    return _build_first_pair_recommender(spark, data_dir).predictions


def with_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the predictions to the users' actual ratings."""
    return _build_first_pair_recommender(spark, data_dir).matched


def user_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accuracy of each user with matched predictions, even where it is undefined."""
    return _build_first_pair_recommender(spark, data_dir).accuracies


def accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by prediction accuracy without computing a full ranking."""
    return accuracy.rank_users_by_accuracy(user_accuracy(spark, data_dir), REPORT_TOP_N)


def predict_own_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each user's own ratings by their similarities, which reproduces those ratings."""
    ratings_df = read_table(spark, data_dir, "ratings")
    similarities_df = similarity.compute_user_similarity(ratings_df, all_zeros=False)
    return prediction.predict_own_ratings(similarities_df, ratings_df)


def global_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall accuracy percentage on the distinct known ratings, using all similarities."""
    return accuracy.compute_global_accuracy(
        *_predict_distinct_ratings(spark, data_dir), heavy={}
    )


def strict_accuracy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by accuracy, excluding undefined predictions so they can't inflate it."""
    matched_df = accuracy.with_actuals(
        *_predict_distinct_ratings(spark, data_dir), heavy={}
    )
    ranking_df = accuracy.rank_users_by_accuracy(
        accuracy.compute_strict_accuracy(matched_df), REPORT_TOP_N
    )
    return ranking_df.select("user_id", "rank", "accuracy", "n")


def _export_as_csv(spark: SparkSession, data_dir: str) -> str:
    export_dir = new_scratch_path(spark)
    tables = (read_table(spark, data_dir, name) for name in ("ratings", "movies"))
    csv_files.export_dataset(csv_files.Dataset(*tables), export_dir)
    return export_dir


def _run_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None, pairs: str
) -> DataFrame:
    recommender = Recommender.from_csv(spark, _export_as_csv(spark, data_dir), pairs)
    overwrite_table(recommender.report(), f"{output_folder(spark, output_dir)}/report")
    return recommender.ranking


def _build_first_pair_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    return Recommender(read_table(spark, data_dir, "ratings"), FIRST_PAIR)


def _predict_distinct_ratings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    distinct_df = count_rating_values(
        read_table(spark, data_dir, "ratings"), count_repeats=False
    )
    distinct_df = materialize(distinct_df)
    return prediction.predict_rated(cells_from_value_counts(distinct_df)), distinct_df
