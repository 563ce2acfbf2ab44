"""End-to-end recommender pipeline: similarities, predictions and a ranking of users by accuracy."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.functions.scale import MAX_RATING
from likeminded.operators import accuracy, prediction, similarity
from likeminded.operators.matrix import (
    RATING_KEY,
    cells_from_value_counts,
    select_finite_ratings,
    count_rating_values,
)
from likeminded.operators.selection import limit_ratings
from likeminded.operators.skew import find_heavy_keys_from_sizes
from likeminded.sources.csv_files import load_dataset
from likeminded.workspace import materialize

ALL_PAIRS = "all"
FIRST_PAIR = "first_per_item"
PAIRING_STRATEGIES = (ALL_PAIRS, FIRST_PAIR)

REPORT_TOP_N = 20


class Recommender:
    """Computes user similarities from raw ratings and evaluates its predictions in-sample.

    With ``pairing="all"``, any two raters of a movie are neighbours. With ``"first_per_item"``,
    each movie contributes only one pair, which is much cheaper but uses much less of the data.
    Each stage is a DataFrame that is built lazily on first access.

    With all pairs, the first three stages grow quadratically with the number of raters per movie,
    so inspect them through :meth:`for_users`. The accuracies and the ranking don't depend on them.
    """

    def __init__(
        self,
        ratings: DataFrame,
        pairing: str = ALL_PAIRS,
        max_rating: float = MAX_RATING,
    ):
        if pairing not in PAIRING_STRATEGIES:
            raise ValueError(
                f"pairing must be one of {PAIRING_STRATEGIES}, not {pairing!r}"
            )
        self.ratings = select_finite_ratings(ratings)
        self.pairing = pairing
        self.max_rating = max_rating
        self._users = None

    @classmethod
    def from_csv(
        cls,
        spark: SparkSession,
        base_path: str,
        pairing: str = ALL_PAIRS,
        cap: int | None = None,
    ) -> "Recommender":
        """Load the CSV files under ``base_path``, using only the first ``cap`` ratings if set."""
        ratings = load_dataset(spark, base_path).ratings
        return cls(ratings if cap is None else limit_ratings(ratings, cap), pairing)

    def for_users(self, user_ids: Collection) -> "Recommender":
        """Return a view with every stage filtered to ``user_ids``.

        Any user can still be a neighbour, so the selected users' rows match the unfiltered run.
        """
        view = Recommender(self.ratings, self.pairing, self.max_rating)
        view._users, view._tallies = list(user_ids), self._tallies
        return view

    @cached_property
    def similarities(self) -> DataFrame:
        """Summed moments and similarity (null if undefined) for each user-neighbour pair."""
        if self.pairing == FIRST_PAIR:
            return materialize(
                self._of_users(similarity.first_pair_similarity(self._cells))
            )
        user_cells = self._of_users(self._cells)
        return materialize(
            similarity.compute_all_pair_similarities(user_cells, self._cells)
        )

    @cached_property
    def neighbour_ratings(self) -> DataFrame:
        """All ratings by each user's neighbours, with the pair's similarity."""
        return prediction.neighbour_ratings(self.similarities, self.ratings)

    @cached_property
    def predictions(self) -> DataFrame:
        """Predicted rating and confidence for each user and each movie rated by a neighbour."""
        return prediction.predict_from_neighbours(self._cells, self.similarities)

    @cached_property
    def matched(self) -> DataFrame:
        """Actual ratings joined to their matching rows in :attr:`predictions`.

        Only this small subset of the predictions is computed.
        """
        if self.pairing == ALL_PAIRS and self._users is None:
            predictions = cells_from_value_counts(self._predicted).drop("lowest")
        else:
            predictions = self._from_partners
        heavy_keys = find_heavy_keys_from_sizes(self._cells, RATING_KEY, "n_ratings")
        return accuracy.with_actuals(
            predictions, self._of_users(self.ratings), heavy_keys
        )

    @cached_property
    def accuracies(self) -> DataFrame:
        """Each matched user's accuracy, which is null if none of their predictions is defined."""
        return accuracy.compute_user_accuracy(self._predicted, self.max_rating)

    @cached_property
    def ranking(self) -> DataFrame:
        """All users with a non-null accuracy, ranked from highest to lowest."""
        return accuracy.rank_users_by_accuracy(self.accuracies)

    def report(self, top_n: int = REPORT_TOP_N) -> DataFrame:
        """Return the first ``top_n`` rows of :attr:`ranking`, ordered by rank."""
        return self.ranking.orderBy("rank").limit(top_n)

    @cached_property
    def _tallies(self) -> DataFrame:
        """Rating value counts, the only materialized copy of the ratings."""
        return materialize(count_rating_values(self.ratings))

    @property
    def _cells(self) -> DataFrame:
        return cells_from_value_counts(self._tallies)

    @cached_property
    def _predicted(self) -> DataFrame:
        """Like :attr:`matched`, but with duplicate ratings aggregated into counts."""
        if self.pairing == ALL_PAIRS and self._users is None:
            return prediction.predict_rated_from_all_raters(self._tallies)
        return self._tallies.join(self._from_partners, RATING_KEY)

    @cached_property
    def _from_partners(self) -> DataFrame:
        return prediction.predict_rated_from_neighbours(self._cells, self.similarities)

    def _of_users(self, df: DataFrame) -> DataFrame:
        return (
            df if self._users is None else df.where(F.col("user_id").isin(self._users))
        )
