"""Data quality checks that validate the input files against their documented rules."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.functions.dates import is_valid_timestamp
from likeminded.functions.scale import is_in_rating_range
from likeminded.operators.matrix import RATING_KEY
from likeminded.workspace import materialize

MIN_MOVIES_PER_USER = 20

# Rule name -> SQL expressions for the per-movie (checked, failed) record counts.
_RULES = {
    "rating_missing": ("n_ratings", "n_missing"),
    "rating_off_scale": ("n_ratings", "n_ratings - n_missing - n_half_stars"),
    "rating_time": ("n_ratings", "n_ratings - n_dated"),
    "rating_repeat": ("n_ratings", "n_ratings - n_raters"),
    "rating_unlisted": ("n_ratings", "IF(n_listed = 0, n_ratings, 0)"),
    "movie_untitled": ("n_listed", "n_untitled"),
    "movie_unused": ("n_listed", "IF(n_ratings + n_tags = 0, n_listed, 0)"),
    "movie_unlinked": ("n_listed", "IF(n_links = 0, n_listed, 0)"),
    "tag_blank": ("n_tags", "n_blank_tags"),
    "tag_unlisted": ("n_tags", "IF(n_listed = 0, n_tags, 0)"),
}


def build_quality_report(
    ratings: DataFrame, movies: DataFrame, tags: DataFrame, links: DataFrame
) -> DataFrame:
    """Return one row per ``rule`` with its ``n_checked`` and ``n_failed`` counts.

    Each table is scanned once and aggregated to per-movie counts, so cross-table rules need no
    join.
    """
    cells = materialize(
        ratings.groupBy(RATING_KEY).agg(
            F.expr("count(*) AS n_ratings"),
            F.expr("count_if(rating IS NULL OR isnan(rating)) AS n_missing"),
            F.count_if(is_in_rating_range() & F.expr("rating % 0.5 = 0")).alias(
                "n_half_stars"
            ),
            F.count_if(is_valid_timestamp()).alias("n_dated"),
        )
    )
    source_counts = [
        cells.drop("user_id").withColumn("n_raters", F.lit(1)),
        movies.selectExpr(
            "movie_id", "1 AS n_listed", f"{_blank_flag_sql('title')} AS n_untitled"
        ),
        tags.selectExpr(
            "movie_id", "1 AS n_tags", f"{_blank_flag_sql('tag')} AS n_blank_tags"
        ),
        links.selectExpr("movie_id", "1 AS n_links"),
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_counts
    )
    movie_counts = unioned.groupBy("movie_id").agg(
        *(
            F.expr(f"{_sum_or_zero_sql(name)} AS {name}")
            for name in unioned.columns
            if name != "movie_id"
        )
    )
    rule_structs_sql = ", ".join(
        f"struct('{rule}' AS rule, {_sum_or_zero_sql(checked)} AS n_checked, {_sum_or_zero_sql(failed)} AS n_failed)"
        for rule, (checked, failed) in _RULES.items()
    )
    movie_results = movie_counts.selectExpr(
        f"array({rule_structs_sql}) AS rules"
    ).selectExpr("inline(rules)")
    user_result = (
        cells.groupBy("user_id")
        .count()
        .selectExpr(
            f"'user_under_{MIN_MOVIES_PER_USER}'",
            "count(*)",
            f"count_if(count < {MIN_MOVIES_PER_USER})",
        )
    )
    return movie_results.union(user_result)


def _blank_flag_sql(column: str) -> str:
    return f"int({column} IS NULL OR trim({column}) = '')"


def _sum_or_zero_sql(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)"
