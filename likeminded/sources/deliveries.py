"""Parse and validate CSV deliveries ingested as one row per physical line.

Each parser preserves the input columns and adds a ``status`` and the typed fields, which are null
unless the status is ``ok``. Malformed lines never fail the job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_ACCEPTED = "status = 'ok'"
IS_SKIPPED = "status = 'skipped'"
IS_REJECTED = "status NOT IN ('ok', 'skipped')"

ACCEPTED_RATINGS_SCHEMA = (
    "line_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT"
)
QUARANTINE_SCHEMA = (
    "line_id BIGINT, file_name STRING, line_no BIGINT, raw_line STRING, status STRING"
)

RATINGS_HEADER = "userId,movieId,rating,timestamp"
MOVIES_HEADER = "movieId,title,genres"

_ID_PATTERN = r"\A[0-9]{1,18}\z"
_EPOCH_SECONDS_PATTERN = r"\A[0-9]{1,10}\z"
# Validated as a string, because a double can't distinguish 3.5 from 3.50000000000000000001.
_RATING_PATTERN = r"\A0*(?:0\.50*|[1-4](?:\.[05]0*)?|5(?:\.0+)?)\z"
# Possessive quantifiers prevent a regex stack overflow on very long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^",]*+)'
_THREE_FIELDS_PATTERN = rf"\A{_FIELD_PATTERN},{_FIELD_PATTERN},{_FIELD_PATTERN}\z"


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, adding ``status``, ``user_id``, ``movie_id``, ``rating`` and ``rated_at``.

    Headers and blank lines are ``skipped``. A rejected line's status is its first failed check:
    ``field_count``, ``bad_id``, ``bad_rating`` or ``bad_time``. Fields may be padded or quoted.
    """
    types = {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "double",
        "rated_at": "bigint",
    }
    fields = {
        name: _unquote(F.trim(F.get("fields", i))) for i, name in enumerate(types)
    }
    status = (
        F.when(_is_blank_or_header(RATINGS_HEADER), "skipped")
        .when(F.size("fields") != len(types), "field_count")
        .when(
            ~(
                F.col("user_id").rlike(_ID_PATTERN)
                & F.col("movie_id").rlike(_ID_PATTERN)
            ),
            "bad_id",
        )
        .when(~F.col("rating").rlike(_RATING_PATTERN), "bad_rating")
        .when(~F.col("rated_at").rlike(_EPOCH_SECONDS_PATTERN), "bad_time")
        .otherwise("ok")
    )
    return (
        _with_clean_text(lines)
        .withColumn("fields", F.split("text", ","))
        .withColumns(fields)
        .withColumn("status", status)
        .selectExpr(*lines.columns, "status", *_cast_if_accepted(types))
    )


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse lines, adding ``status``, ``movie_id``, ``title`` and ``genres``.

    Headers and blank lines are ``skipped``. A rejected line's status is ``bad_layout`` (a wrong
    field count or an unescaped quote), ``bad_id`` or ``no_title``. Fields are not trimmed.
    """
    types = {"movie_id": "bigint", "title": "string", "genres": "string"}
    fields = {
        name: F.regexp_replace(
            _unquote(F.regexp_extract("text", _THREE_FIELDS_PATTERN, group)), '""', '"'
        )
        for group, name in enumerate(types, start=1)
    }
    status = (
        F.when(_is_blank_or_header(MOVIES_HEADER), "skipped")
        .when(~F.col("text").rlike(_THREE_FIELDS_PATTERN), "bad_layout")
        .when(~F.col("movie_id").rlike(_ID_PATTERN), "bad_id")
        .when(F.col("title") == "", "no_title")
        .otherwise("ok")
    )
    return (
        _with_clean_text(lines)
        .withColumns(fields)
        .withColumn("status", status)
        .selectExpr(*lines.columns, "status", *_cast_if_accepted(types))
    )


def select_accepted_ratings(parsed: DataFrame) -> DataFrame:
    """Return the typed records for rating lines that passed validation."""
    return parsed.where(IS_ACCEPTED).select(
        "line_id", "user_id", "movie_id", "rating", "rated_at"
    )


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their source location and rejection reason."""
    return parsed.where(IS_REJECTED).select(
        "line_id", "file_name", "line_no", "raw_line", "status"
    )


def _with_clean_text(lines: DataFrame) -> DataFrame:
    return lines.withColumn(
        "text", F.regexp_replace("raw_line", r"\A\x{FEFF}|\r\z", "")
    )


def _is_blank_or_header(header: str) -> Column:
    return F.expr(f"text IS NULL OR trim(text) = '' OR text = '{header}'")


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'(?s)\A"(.*)"\z', "$1")


def _cast_if_accepted(types: dict[str, str]) -> list[str]:
    return [
        f"IF({IS_ACCEPTED}, try_cast(nullif({name}, '') AS {dtype}), NULL) AS {name}"
        for name, dtype in types.items()
    ]
