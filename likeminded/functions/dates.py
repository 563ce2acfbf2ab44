"""Date expressions for epoch seconds, evaluated in UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR

_MIN_TIMESTAMP = int(datetime(1995, 1, 1, tzinfo=UTC).timestamp())
_MAX_TIMESTAMP_EXCLUSIVE = int(datetime(2100, 1, 1, tzinfo=UTC).timestamp())


def is_valid_timestamp(column: str = "rated_at") -> Column:
    """Check that a timestamp is in the years 1995 to 2099, ruling out zeros and milliseconds."""
    return F.expr(
        f"{column} >= {_MIN_TIMESTAMP} AND {column} < {_MAX_TIMESTAMP_EXCLUSIVE}"
    )


def to_utc_date(column: str = "rated_at") -> Column:
    """Convert epoch seconds to a UTC date, or null if the timestamp is invalid."""
    utc_date = F.expr(f"date_from_unix_date(try_cast({column} div {DAY} AS INT))")
    return F.when(is_valid_timestamp(column), utc_date)
