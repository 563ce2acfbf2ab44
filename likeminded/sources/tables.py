"""The rating service's input tables, stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

_RAW_LINES_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, raw_line STRING"

# Timestamps are Unix epoch seconds.
SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_at BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "movie_links": "movie_id BIGINT, imdb_id STRING, tmdb_id BIGINT",
    "movie_tags": "user_id BIGINT, movie_id BIGINT, tag STRING, tagged_at BIGINT",
    "rating_feed": (
        "event_id BIGINT, user_id BIGINT, movie_id BIGINT, kind STRING, rating DOUBLE, "
        "rated_at BIGINT, logged_at BIGINT"
    ),
    "rating_lines": _RAW_LINES_SCHEMA,
    "movie_lines": _RAW_LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
