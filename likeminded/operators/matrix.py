"""Build the user-by-movie rating matrix from raw ratings, and derive views of it."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from likeminded.functions.dates import is_valid_timestamp
from likeminded.functions.scale import is_finite, is_in_rating_range
from likeminded.operators.ranking import (
    latest,
    with_global_row_number,
    with_group_row_number,
)
from likeminded.operators.skew import KeySizes, find_heavy_keys, salted_lookup_join
from likeminded.workspace import materialize

RATING_KEY = ["user_id", "movie_id"]


class Split(NamedTuple):
    """A train/test split of a rating matrix."""

    training: DataFrame
    test: DataFrame


class IndexedMatrix(NamedTuple):
    """A matrix with contiguous row and column indices, and the index-to-id lookup tables."""

    entries: DataFrame
    users: DataFrame
    movies: DataFrame


def select_finite_ratings(ratings: DataFrame) -> DataFrame:
    """Select user, movie and rating from rows with a finite rating, even if out of range."""
    return ratings.where(is_finite("rating")).selectExpr(
        *RATING_KEY, "double(rating) AS rating"
    )


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate finite ratings per user and movie, so that duplicates can't fan out in a join.

    Columns: ``user_id``, ``movie_id``, ``n_ratings``, ``total``, ``squares``, the ``lowest`` rating
    and ``varies``, which is true if the ratings aren't all the same.
    """
    return (
        select_finite_ratings(ratings)
        .groupBy(RATING_KEY)
        .agg(
            F.expr("count(*) AS n_ratings"),
            _stable_sum("rating").alias("total"),
            _stable_sum("rating * rating").alias("squares"),
            F.expr("min(rating) AS lowest"),
            F.expr("min(rating) < max(rating) AS varies"),
        )
    )


def count_rating_values(ratings: DataFrame, *, count_repeats: bool = True) -> DataFrame:
    """Count the occurrences (``copies``) of each distinct finite rating per user and movie.

    Every row also has its cell's :func:`aggregate_rating_cells` columns, so one table supports both
    prediction, via :func:`cells_from_value_counts`, and evaluation against every rating.

    The counts and cell aggregates share a shuffle, unless a cell has so many rows that its
    duplicates must be pre-aggregated before they reach a single task.
    """
    finite_ratings = select_finite_ratings(ratings)
    if not find_heavy_keys(finite_ratings, RATING_KEY):
        finite_ratings = finite_ratings.repartition(*RATING_KEY)
    copies = F.expr("count(*) AS copies" if count_repeats else "max(1L) AS copies")
    cell_aggs = {
        "n_ratings": "sum(copies)",
        "total": "sum(copies * rating)",
        "squares": "sum(copies * (rating * rating))",
        "lowest": "min(rating)",
    }
    cell_window = Window.partitionBy(RATING_KEY)
    return (
        finite_ratings.groupBy(*RATING_KEY, "rating")
        .agg(copies)
        .withColumns(
            {name: F.expr(expr).over(cell_window) for name, expr in cell_aggs.items()}
        )
        .withColumn("varies", F.expr("copies < n_ratings"))
    )


def cells_from_value_counts(value_counts: DataFrame) -> DataFrame:
    """Extract the :func:`aggregate_rating_cells` rows from :func:`count_rating_values` output."""
    return value_counts.where("rating = lowest").drop("rating", "copies")


def latest_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest in-range rating for each user and movie.

    Null timestamps sort as oldest, and the higher rating breaks ties within the same second.
    """
    return latest(
        ratings.where(is_in_rating_range()), RATING_KEY, ["rated_at", "rating"]
    )


def build_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Build the rating matrix by materializing :func:`latest_valid_ratings` for reuse."""
    return materialize(latest_valid_ratings(ratings))


def build_dated_rating_matrix(ratings: DataFrame) -> DataFrame:
    """Apply :func:`build_rating_matrix` to only the rows with a valid timestamp."""
    return build_rating_matrix(ratings.where(is_valid_timestamp()))


def latest_ratings_with_version_count(ratings: DataFrame) -> DataFrame:
    """Return :func:`latest_valid_ratings` with ``n_versions``, the count of distinct valid rows."""
    versions = (
        ratings.where(is_in_rating_range())
        .select(*RATING_KEY, "rated_at", "rating")
        .distinct()
    )
    return (
        versions.groupBy(RATING_KEY)
        .agg(
            F.expr("max(struct(rated_at, rating)) AS last"),
            F.expr("count(*) AS n_versions"),
        )
        .select(*RATING_KEY, "last.rating", "last.rated_at", "n_versions")
    )


def find_invalid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the rows with an invalid rating, with a ``reason``: ``missing`` or ``off_scale``."""
    reason = F.when(F.expr("rating IS NULL OR isnan(rating)"), "missing")
    reason = reason.when(~is_in_rating_range(), "off_scale")
    return ratings.withColumn("reason", reason).where("reason IS NOT NULL")


def transposed(rows: DataFrame) -> DataFrame:
    """Swap users and movies, which turns any user-based method into an item-based one."""
    renames = {"user_id": "movie_id", "movie_id": "user_id"}
    return rows.toDF(*(renames.get(name, name) for name in rows.columns))


def hold_out_latest(
    matrix: DataFrame,
    test_divisor: int = 5,
    heavy: KeySizes | None = None,
    keep: Callable[[DataFrame], DataFrame] | None = None,
    *,
    times: bool = True,
) -> Split:
    """Hold out the latest ``1 / test_divisor`` of each user's ratings for testing, rounded down.

    Pass :func:`latest_valid_ratings` as ``keep`` to deduplicate and split raw ratings in one
    shuffle. If ``times`` is false, ``rated_at`` orders the split but is dropped from the output.
    """
    numbered = with_group_row_number(
        matrix, "user_id", ["rated_at", "movie_id"], heavy, keep
    )
    held_out = f"position > group_size - group_size div {test_divisor} AS held_out"
    columns = [name for name in matrix.columns if times or name != "rated_at"]
    flagged = materialize(numbered.selectExpr(*columns, held_out))
    return Split(
        *(
            flagged.where(condition).drop("held_out")
            for condition in ("NOT held_out", "held_out")
        )
    )


def index_matrix(matrix: DataFrame) -> IndexedMatrix:
    """Add zero-based ``user_index`` and ``movie_index`` columns, assigned in id order."""
    entries, lookups = matrix, []
    for key, index_col in (("user_id", "user_index"), ("movie_id", "movie_index")):
        lookups.append(
            with_global_row_number(
                matrix.select(key).distinct(), [key], index_col, first=0
            )
        )
        entries = salted_lookup_join(
            entries, lookups[-1], key, heavy=find_heavy_keys(matrix, key)
        )
    return IndexedMatrix(
        entries.select(*RATING_KEY, "user_index", "movie_index", "rating"), *lookups
    )


def _stable_sum(expr: str):
    """Sum ``expr``, multiplying if all ratings are equal so rounding error adds no false variance."""
    return F.expr(f"IF(min(rating) = max(rating), count(*) * min({expr}), sum({expr}))")
