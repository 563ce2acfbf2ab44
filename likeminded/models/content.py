"""Cold-start prediction of a movie's mean rating from its title, genres and tags."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.scale import MAX_RATING, MIN_RATING, clamp_rating
from likeminded.functions.text import (
    folded,
    genre_list,
    extract_movie_name,
    release_year,
)
from likeminded.workspace import materialize

# Ridge penalty, equivalent to this many extra movies for which each feature has no effect.
_PRIOR_MOVIES = 30


def extract_movie_features(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per ``movie_id`` and ``trait``: a genre, title word, release decade or tag."""
    title_words = F.regexp_extract_all(
        F.lower(extract_movie_name()), F.lit(r"\p{L}+"), 0
    )
    decade = (F.floor(release_year() / 10) * 10).cast("string")
    raw_features = (
        movies.select("movie_id", F.lit("genre"), F.explode(genre_list()))
        .union(movies.select("movie_id", F.lit("word"), F.explode(title_words)))
        .union(movies.select("movie_id", F.lit("decade"), decade))
        .union(tags.select("movie_id", F.lit("tag"), folded("tag")))
        .toDF("movie_id", "kind", "text")
    )
    features = raw_features.where("text <> ''").selectExpr(
        "movie_id", "kind || ':' || text AS trait"
    )
    return features.distinct()


def predict_from_features(
    unrated: DataFrame,
    rated: DataFrame,
    movie_features: DataFrame,
    n_features: int = 1 << 17,
) -> DataFrame:
    """Add a ``prediction`` to ``unrated`` by ridge regression on :func:`extract_movie_features`.

    ``rated`` holds each training movie's ``rating_avg`` and rating count ``n``. Means of few
    ratings are noisy, so they are down-weighted. Rare features are not filtered out. Features are
    hashed into ``n_features`` buckets, which avoids collecting a vocabulary.
    """
    # Hash before collect_set to bound the array size, however many distinct tags a movie has.
    hashes = F.collect_set(F.pmod(F.hash("trait"), F.lit(16 * n_features))).alias(
        "traits"
    )
    hashed_features = materialize(movie_features.groupBy("movie_id").agg(hashes))
    encoder = HashingTF(numFeatures=n_features, inputCol="traits", outputCol="features")

    def with_features(movies: DataFrame) -> DataFrame:
        joined = movies.join(hashed_features, "movie_id", "left")
        return encoder.transform(
            joined.withColumn("traits", F.expr("coalesce(traits, array())"))
        )

    examples = materialize(with_features(rated).drop("traits"))
    n_movies = examples.count()
    if not n_movies:
        return unrated.withColumn("prediction", F.lit((MIN_RATING + MAX_RATING) / 2))
    model = LinearRegression(
        labelCol="rating_avg",
        weightCol="weight",
        regParam=_PRIOR_MOVIES / n_movies,
        standardization=False,
        solver="l-bfgs",
    ).fit(examples.withColumn("weight", F.expr("n / (n + 1)")))
    predictions = model.transform(with_features(unrated))
    return predictions.select(
        *unrated.columns, clamp_rating("prediction").alias("prediction")
    )
