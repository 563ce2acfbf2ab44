"""Self-joins that pair the ratings two users gave the same movie.

A pair is keyed by ``user_id`` and ``other_user_id``. The second user's columns start with ``other_``.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators.matrix import (
    RATING_KEY,
    select_finite_ratings,
    aggregate_rating_cells,
)
from likeminded.operators.ranking import top_k
from likeminded.operators.skew import (
    TASK_COLUMN,
    find_skewed_ids,
    skew_rank,
    is_skew_significant,
    many_to_many_join,
    grouped_join,
    salted_lookup_join,
    with_group_aggregates,
)
from likeminded.workspace import materialize

PAIR = ["user_id", "other_user_id"]

# Window over one pair's rows from find_shared_movies. Tasks sort fastest with other_user_id first.
PER_PAIR = f"PARTITION BY other_user_id, user_id, {TASK_COLUMN}"

# Capped because each hot movie excluded from the self-join adds columns to every row.
MAX_HELD_MOVIES = 7

_SIGNATURE_WORDS = ("signature_0", "signature_1")

# Maps two users' column prefixes to the SQL terms that one shared movie contributes.
Terms = Callable[[str, str], dict[str, str]]


def with_other_prefix(df: DataFrame, *keep: str) -> DataFrame:
    """Prefix all columns except those in ``keep`` with ``other_``, for a pair's second user."""
    return df.toDF(*(name if name in keep else f"other_{name}" for name in df.columns))


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions. Non-key columns must be symmetric."""
    value_cols = [name for name in pairs.columns if name not in PAIR]
    return pairs.selectExpr(
        "stack(2, user_id, other_user_id, other_user_id, user_id) AS (user_id, other_user_id)",
        *value_cols,
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Order each pair so that ``user_id`` is the larger id. Non-key columns must be symmetric."""
    return pairs.withColumns(
        {"user_id": F.greatest(*PAIR), "other_user_id": F.least(*PAIR)}
    )


def co_ratings(ratings: DataFrame, *, ordered: bool = True) -> DataFrame:
    """Return one row per pair of finite ratings of the same movie by different users.

    Each pair appears in both directions if ``ordered``, otherwise with the larger id first. The row
    count is quadratic in a movie's raters; to aggregate, use :func:`sum_over_shared_movies`, which
    avoids generating every row.
    """
    finite_ratings = select_finite_ratings(ratings)
    pairs = many_to_many_join(
        finite_ratings, with_other_prefix(finite_ratings, "movie_id"), "movie_id"
    )
    filtered_pairs = pairs.where(f"user_id {'<>' if ordered else '>'} other_user_id")
    return filtered_pairs.select("movie_id", *PAIR, "rating", "other_rating")


def first_pair_per_item(ratings: DataFrame) -> DataFrame:
    """Return each movie's smallest :func:`co_ratings` row without generating the others.

    The row holds the two raters with the lowest ids, each with their lowest rating of the movie.
    """
    return first_pair_from_cells(aggregate_rating_cells(ratings))


def first_pair_from_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`first_pair_per_item` from pre-aggregated cells.

    ``cells`` is the output of :func:`~likeminded.operators.matrix.aggregate_rating_cells`.
    """
    return (
        top_k(
            cells.selectExpr(*RATING_KEY, "lowest AS rating"),
            ["movie_id"],
            ["user_id"],
            2,
        )
        .groupBy("movie_id")
        .agg(
            F.expr("min(user_id) AS user_id"),
            F.expr("max(user_id) AS other_user_id"),
            F.expr("min_by(rating, rank) AS rating"),
            F.expr("max_by(rating, rank) AS other_rating"),
        )
        .where("user_id <> other_user_id")
    )


def join_shared_ratings(pairs: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return one row per given pair and shared movie, with both users' matrix columns.

    Expands each pair by one user's movies, then looks them up for the other user. A skewed user is
    always on the lookup side, so their ratings aren't replicated for every pair they belong to.
    """
    value_cols = [name for name in matrix.columns if name not in RATING_KEY]
    skewed_users = find_skewed_ids(matrix, "user_id")
    should_swap = skew_rank(skewed_users, "user_id") > skew_rank(
        skewed_users, "other_user_id"
    )
    oriented_pairs = pairs.withColumn("turned", should_swap).selectExpr(
        "*",
        "IF(turned, other_user_id, user_id) AS listed_id",
        "IF(turned, user_id, other_user_id) AS sought_id",
    )

    def alias_matrix(prefix: str) -> DataFrame:
        renamed = (f"{name} AS {prefix}_{name}" for name in value_cols)
        return matrix.selectExpr(f"user_id AS {prefix}_id", "movie_id", *renamed)

    expanded = many_to_many_join(
        oriented_pairs, alias_matrix("listed"), "listed_id", grouped_by=PAIR
    )
    return expanded.join(alias_matrix("sought"), ["sought_id", "movie_id"]).selectExpr(
        *pairs.columns,
        "movie_id",
        *(f"IF(turned, sought_{name}, listed_{name}) AS {name}" for name in value_cols),
        *(
            f"IF(turned, listed_{name}, sought_{name}) AS other_{name}"
            for name in value_cols
        ),
    )


def sum_over_shared_movies(
    matrix: DataFrame,
    terms: Terms,
    *,
    min_shared: int,
    enough_alone: str | None = None,
    focus: str | None = None,
    side: str | None = None,
    crowded: dict | None = None,
) -> DataFrame:
    """Sum ``terms`` over the movies that two users share, returning one row per pair.

    The result includes every pair that shares at least ``min_shared`` movies, and may include
    others; the sums are always exact. A qualifying pair still matches if each user's
    ``min_shared - 1`` hottest (most rated) movies are excluded from the join. Ratings of the few
    hottest movies are therefore attached as columns, and their terms are added once per matched
    pair. A movie that everyone rated then costs one value per rating instead of one row per pair.

    ``enough_alone``, ``focus`` and ``side`` name boolean columns. Two matching ratings flagged
    ``enough_alone`` qualify a pair regardless of ``min_shared``. ``focus`` flags all ratings of some
    users and limits the result to pairs with one of them, who comes first. ``side`` splits the rows
    into two populations with separate id spaces, and pairs flagged users with unflagged ones.
    Otherwise the larger id comes first. The remaining columns are the inputs to ``terms`` and must
    not be null. Pass the matrix's precomputed hot movies as ``crowded`` to avoid a scan.
    """
    value_cols = [
        name
        for name in matrix.columns
        if name not in (*RATING_KEY, enough_alone, focus, side)
    ]
    hot_movies = _select_hot_movies(matrix, min_shared - 1, crowded)
    matrix, hot_prefixes = _attach_hot_movie_ratings(
        matrix, hot_movies, value_cols, min_shared - 1, enough_alone, side
    )
    is_hot = F.col("movie_id").isin(hot_movies) if hot_movies else F.lit(False)

    totals = {
        name: f"sum(IF(is_held, 0, {term}))"
        for name, term in terms("", "other_").items()
    }
    for prefix in hot_prefixes:
        is_shared = f"{prefix}{value_cols[0]} IS NOT NULL AND other_{prefix}{value_cols[0]} IS NOT NULL"
        for name, term in terms(prefix, f"other_{prefix}").items():
            totals[name] += f" + IF({is_shared}, {term}, 0)"
    hot_cols = [
        user_prefix + prefix + name
        for user_prefix in ("", "other_")
        for prefix in hot_prefixes
        for name in value_cols
    ]
    return (
        _self_join_on_movie(matrix, focus, side)
        .withColumn("is_held", is_hot)
        .groupBy(*PAIR, TASK_COLUMN, *hot_cols)
        .agg(
            F.expr("count(*) AS n_meetings"),
            *(F.expr(f"{total} AS {name}") for name, total in totals.items()),
        )
        .where(f"n_meetings >= {1 if enough_alone else min_shared - len(hot_movies)}")
        .select(*PAIR, *totals)
    )


def find_shared_movies(
    matrix: DataFrame,
    *,
    min_shared: int,
    crowded: dict | None = None,
    ordered: bool = True,
    sieve: str | None = None,
) -> DataFrame:
    """Return one row per pair and shared movie, with both users' matrix columns.

    Each pair appears in both directions if ``ordered``, otherwise with the larger id first. Pair
    selection and hot movie handling match :func:`sum_over_shared_movies`. A pair's rows are
    co-located in one task, so a :data:`PER_PAIR` window can add the pair's sums to each row without
    a shuffle or a join back to an aggregate table. The first non-key column must not be null.

    ``sieve`` is a SQL predicate for the rows that count towards ``min_shared``. If given, each user
    gets a bitmap signature of those movies, and pairs whose signatures prove that they share too few
    are pruned before the shuffle. This helps when users have few movies and movies have many users.
    """
    value_cols = [name for name in matrix.columns if name not in RATING_KEY]
    hot_movies = _select_hot_movies(matrix, min_shared - 1, crowded)
    signature = _signature_aggregates(sieve) if sieve else {}
    matrix, hot_prefixes = _attach_hot_movie_ratings(
        matrix, hot_movies, value_cols, min_shared - 1, signature=signature
    )
    matrix = _drop_null_keys(_with_collision_count(matrix) if sieve else matrix)

    def is_candidate_pair(other: Column) -> Column:
        user_id = F.col("user_id")
        other_user_id = other["other_user_id"]
        is_valid_pair = other_user_id != user_id if ordered else other_user_id < user_id
        return (
            is_valid_pair & (_shared_count_upper_bound(other) >= min_shared)
            if sieve
            else is_valid_pair
        )

    other_ratings = with_other_prefix(matrix, "movie_id")
    transient_cols = [*signature, *map("other_{}".format, signature)]
    matches = (
        grouped_join(
            matrix,
            other_ratings,
            "movie_id",
            PAIR,
            where=is_candidate_pair,
            unsent=transient_cols,
        )
        .withColumn("n_meetings", F.expr(f"count(*) OVER ({PER_PAIR})"))
        .withColumn(
            "is_first",
            F.expr(f"count(*) OVER ({PER_PAIR} ROWS UNBOUNDED PRECEDING) = 1"),
        )
        .where(f"n_meetings >= {min_shared - len(hot_movies)}")
    )
    pair_fields = [
        (user_prefix, name) for user_prefix in ("", "other_") for name in value_cols
    ]
    if not hot_movies:
        return matches.select(
            *PAIR,
            TASK_COLUMN,
            "movie_id",
            *(user_prefix + name for user_prefix, name in pair_fields),
        )

    def build_entry(movie_id: Column, prefix: str = "") -> Column:
        columns = (
            F.col(user_prefix + prefix + name).alias(user_prefix + name)
            for user_prefix, name in pair_fields
        )
        return F.struct(movie_id.alias("movie_id"), *columns)

    entries = [
        F.when(~F.col("movie_id").isin(hot_movies), build_entry(F.col("movie_id")))
    ]
    for prefix, movie_id in hot_prefixes.items():
        is_shared = F.isnotnull(prefix + value_cols[0]) & F.isnotnull(
            f"other_{prefix}{value_cols[0]}"
        )
        entries.append(
            F.when(F.col("is_first") & is_shared, build_entry(F.lit(movie_id), prefix))
        )
    exploded = F.inline(F.array_compact(F.array(*entries)))
    return matches.select(*PAIR, TASK_COLUMN, exploded)


def _signature_aggregates(predicate: str) -> dict[str, Column]:
    """Build aggregates for a hash bitmap and a count of a user's movies that match ``predicate``."""
    bit_index = f"int(pmod(xxhash64(movie_id), {64 * len(_SIGNATURE_WORDS)}))"
    bit_mask = f"shiftleft(1L, {bit_index} % 64)"
    words = {
        name: F.expr(
            f"bit_or(IF(({predicate}) AND {bit_index} div 64 = {word_index}, {bit_mask}, 0L))"
        )
        for word_index, name in enumerate(_SIGNATURE_WORDS)
    }
    return words | {"n_hidden": F.count_if(F.expr(predicate))}


def _with_collision_count(df: DataFrame) -> DataFrame:
    """Subtract the signature's set bits from ``n_hidden``, leaving the number of hash collisions."""
    n_bits = sum(map(F.bit_count, _SIGNATURE_WORDS))
    return df.withColumn("n_hidden", F.col("n_hidden") - n_bits)


def _shared_count_upper_bound(other: Column) -> Column:
    """Return an upper bound on two users' shared movies from their :func:`_signature_aggregates`.

    Each shared movie accounts for either a common bit or a hash collision in both signatures.
    """
    common_bits = (
        F.col(name).bitwiseAND(other[f"other_{name}"]) for name in _SIGNATURE_WORDS
    )
    return sum(
        map(F.bit_count, common_bits), F.least("n_hidden", other["other_n_hidden"])
    )


def _attach_hot_movie_ratings(
    matrix: DataFrame,
    hot_movies: list,
    value_cols: list[str],
    max_excluded: int,
    enough_alone: str | None = None,
    side: str | None = None,
    signature: dict[str, Column] | None = None,
) -> tuple[DataFrame, dict]:
    """Attach each user's ratings of ``hot_movies`` to their rows as columns.

    Returns the rows to join and a mapping from column prefix to movie id. The user's ``signature``
    is added in the same shuffle.
    """
    hot_prefixes = {
        f"held_{index}_": movie_id for index, movie_id in enumerate(hot_movies)
    }
    if not hot_movies and not signature:
        return matrix, hot_prefixes
    pivot_aggs = {
        prefix + name: F.max(F.when(F.col("movie_id") == movie_id, F.col(name)))
        for prefix, movie_id in hot_prefixes.items()
        for name in value_cols
    }
    if signature:
        enriched = with_group_aggregates(matrix, "user_id", pivot_aggs | signature)
    else:
        user_key = ["user_id", side] if side else ["user_id"]
        raters = matrix.where(F.col("movie_id").isin(hot_movies)).groupBy(user_key)
        hot_ratings = raters.agg(
            *(expr.alias(name) for name, expr in pivot_aggs.items())
        )
        enriched = salted_lookup_join(matrix, hot_ratings, user_key, "left")
    must_join = ~_is_excluded_from_join(
        hot_prefixes, value_cols[0], max_excluded
    ) | F.expr(enough_alone or "false")
    return materialize(enriched.where(must_join)), hot_prefixes


def _select_hot_movies(
    matrix: DataFrame, max_excluded: int, crowded: dict | None
) -> list:
    """Select the ``max_excluded`` hottest movies, then more while each dominates the pairs left."""
    if max_excluded < 1:
        return []
    spark = matrix.sparkSession
    crowded = find_skewed_ids(matrix, "movie_id") if crowded is None else crowded
    if not is_skew_significant(crowded, matrix):
        return []
    pair_counts = [size * size / 2 for size in crowded.values()]
    rows_per_wave = settings.tile_rows(spark) * settings.get_shuffle_partitions(spark)
    n_hot = max_excluded
    while (
        n_hot < len(pair_counts)
        and pair_counts[n_hot] > (sum(pair_counts[n_hot:]) + rows_per_wave) / 5
    ):
        n_hot += 1
    return list(crowded)[: min(n_hot, MAX_HELD_MOVIES)]


def _is_excluded_from_join(
    hot_prefixes: dict, value_col: str, max_excluded: int
) -> Column:
    """Return true for ratings of a user's ``max_excluded`` hottest movies in ``hot_prefixes``."""
    is_excluded, n_hotter = F.lit(False), "0"
    for prefix, movie_id in hot_prefixes.items():
        is_excluded |= (F.col("movie_id") == movie_id) & F.expr(
            f"{n_hotter} < {max_excluded}"
        )
        n_hotter += f" + int({prefix}{value_col} IS NOT NULL)"
    return is_excluded


def _self_join_on_movie(
    matrix: DataFrame, focus: str | None, side: str | None
) -> DataFrame:
    def is_canonical_pair(other: Column) -> Column:
        is_smaller = other["other_user_id"] < F.col("user_id")
        return is_smaller | ~other[f"other_{focus}"] if focus else is_smaller

    left = right = _drop_null_keys(matrix)
    if focus:
        left, right = matrix.where(focus), matrix
    if side:
        left = matrix.where(side)
        right = matrix.where(f"NOT {side}")
    other_ratings = with_other_prefix(right, "movie_id")
    return grouped_join(
        left, other_ratings, "movie_id", PAIR, where=None if side else is_canonical_pair
    )


def _drop_null_keys(matrix: DataFrame) -> DataFrame:
    """Drop rows with a null user or movie id.

    Spark may infer this filter for only one side of a self-join, which would add a second shuffle.
    """
    return matrix.where("user_id IS NOT NULL AND movie_id IS NOT NULL")
