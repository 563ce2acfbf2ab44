"""Expressions for parsing and normalizing movie titles, genres and tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"

_YEAR_SUFFIX = r"\(([0-9]{4})\)\z"


def folded(text: Column | str) -> Column:
    """Trim and lowercase a tag or genre."""
    return F.lower(F.trim(text))


def genre_list(genres: str = "genres") -> Column:
    """Parse ``|``-separated genres into a normalized, distinct, sorted array; empty if none."""
    normalized_genres = F.transform(
        F.split(F.coalesce(genres, F.lit("")), r"\|"), folded
    )
    return F.sort_array(F.array_except(normalized_genres, F.lit(["", NO_GENRES])))


def release_year(title: str = "title") -> Column:
    """Extract the parenthesized year at the end of a title, or null if there is none."""
    return F.regexp_extract(F.trim(title), _YEAR_SUFFIX, 1).try_cast("int")


def extract_movie_name(title: str = "title") -> Column:
    """Strip the release year and surrounding spaces from a title; null if the result is empty."""
    return F.nullif(
        F.trim(F.regexp_replace(F.trim(title), _YEAR_SUFFIX, "")), F.lit("")
    )
