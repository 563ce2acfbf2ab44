"""Rating prediction from a learned blend of neighbour predictions and baseline averages."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.scale import clamp_rating
from likeminded.models.biases import Biases, fit_baselines
from likeminded.operators.matrix import RATING_KEY, Split, hold_out_latest
from likeminded.operators.prediction import fit_and_generate_votes
from likeminded.operators.similarity import positive_part
from likeminded.operators.skew import find_heavy_keys, salted_lookup_join
from likeminded.operators.votes import in_stages
from likeminded.workspace import materialize

# Regression terms added to the neighbour prediction, each with a learned weight.
TERMS = [
    "1D",
    "baseline - overall_mean",
    "user_id_mean - overall_mean",
    "movie_id_mean - overall_mean",
    "neighbour_prediction - baseline",
    "confidence",
    "confidence * (neighbour_prediction - baseline)",
]

# A similarity based on this many co-rated movies is shrunk by half.
_OVERLAP_SHRINKAGE = 10
# Ridge penalty, equivalent to this many pseudo-examples in which each term has no effect.
_PRIOR_EXAMPLES = 10


def predict_blended(targets: DataFrame, training: DataFrame) -> DataFrame:
    """Add a ``prediction``, clamped to the rating scale, to distinct (user, movie) rows.

    The blend is fitted by holding out the latest training ratings and predicting them from the
    earlier ones, so it is trained on out-of-sample features. It is a ridge regression on the
    neighbour prediction's residuals: with fewer examples, it stays closer to that prediction.
    """
    split = hold_out_latest(training)
    early_biases, biases = fit_baselines(in_stages(split), ["stage = 0", "true"])
    early_votes, votes = _aggregate_neighbour_votes(
        split, targets, [early_biases, biases]
    )
    examples = _with_features(split.test, early_biases, early_votes)
    residual = "rating - neighbour_prediction"
    product_exprs = [
        f"coalesce(sum(({a}) * ({b})), 0)" for a in TERMS for b in [*TERMS, residual]
    ]
    normal_eqs = np.reshape(
        examples.selectExpr(product_exprs).first(), (len(TERMS), -1)
    )
    weights = np.linalg.solve(
        normal_eqs[:, :-1] + _PRIOR_EXAMPLES * np.eye(len(TERMS)), normal_eqs[:, -1]
    )
    weighted_terms = (
        weight * F.expr(term) for weight, term in zip(weights.tolist(), TERMS)
    )
    blended = clamp_rating(sum(weighted_terms, F.col("neighbour_prediction")))
    features = _with_features(targets, biases, votes)
    return features.select(*targets.columns, blended.alias("prediction"))


def _aggregate_neighbour_votes(
    split: Split, targets: DataFrame, biases: list[Biases]
) -> list[DataFrame]:
    """Sum the votes per stage: earlier ratings for the holdout, then all ratings for the targets.

    A vote is a rating minus its user's bias. The rest of the baseline is constant for a given
    movie, so it can be subtracted after aggregation.
    """

    def shrink_similarities(pairs: DataFrame) -> DataFrame:
        weight = F.expr(f"similarity * n / (n + {_OVERLAP_SHRINKAGE})")
        return positive_part(pairs).withColumn("similarity", weight)

    user_biases = [
        stage_biases.users.selectExpr("user_id", "bias AS level")
        for stage_biases in biases
    ]
    vote_sums = materialize(
        fit_and_generate_votes(
            split, targets, min_shared=3, weigh=shrink_similarities, levels=user_biases
        )
        .groupBy("stage", *RATING_KEY)
        .agg(
            F.expr("sum(similarity * other_rating) AS weighted"),
            F.expr("sum(similarity) AS weight"),
            F.expr("count(*) AS n_votes"),
        )
    )
    return [
        vote_sums.where(f"stage = {stage}").drop("stage") for stage in range(len(split))
    ]


def _with_features(
    targets: DataFrame, biases: Biases, vote_sums: DataFrame
) -> DataFrame:
    """Add the non-null columns used by :data:`TERMS`, from statistics fitted on other ratings."""
    enriched = targets
    for key, bias_df in zip(RATING_KEY, (biases.users, biases.movies)):
        lookup = bias_df.selectExpr(
            key, f"bias AS {key}_bias", f"average AS {key}_mean"
        )
        enriched = salted_lookup_join(
            enriched, lookup, key, "left", heavy=find_heavy_keys(targets, key)
        )
    defaults = {f"{key}_bias": 0 for key in RATING_KEY} | {
        f"{key}_mean": biases.mean for key in RATING_KEY
    }
    adjustment = (
        "(_weighted - _weight * (overall_mean + movie_id_bias)) / (_weight + 0.5)"
    )
    return (
        enriched.join(
            vote_sums.toDF(*RATING_KEY, "_weighted", "_weight", "_n_votes"),
            RATING_KEY,
            "left",
        )
        .fillna(defaults)
        .withColumn("overall_mean", F.lit(biases.mean))
        .selectExpr("*", "overall_mean + user_id_bias + movie_id_bias AS baseline")
        .selectExpr(
            "*",
            f"baseline + coalesce({adjustment}, 0) AS neighbour_prediction",
            "coalesce(_weight / _n_votes, 0) AS confidence",
        )
    )
