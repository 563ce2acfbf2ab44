"""Rating scale bounds and expressions for validating, clamping and rounding values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.5
MAX_RATING = 5.0

# Compare scores at this precision so that floating-point summation order can't break a tie.
SCORE_DECIMAL_PLACES = 9


def is_finite(column: str) -> Column:
    """Check that a value is not null, NaN or infinite."""
    return F.expr(f"`{column}` > double('-inf') AND `{column}` < double('inf')")


def is_in_rating_range(column: str = "rating") -> Column:
    """Check that a value is between ``MIN_RATING`` and ``MAX_RATING``, inclusive."""
    return F.expr(f"`{column}` >= {MIN_RATING}D AND `{column}` <= {MAX_RATING}D")


def clamp_rating(value: Column | str) -> Column:
    """Clamp a value to the rating range. ``value`` must not be null."""
    return F.least(F.greatest(value, F.lit(MIN_RATING)), F.lit(MAX_RATING))


def round_score(score: str) -> Column:
    """Round a SQL expression to ``SCORE_DECIMAL_PLACES``, rounding halves away from zero.

    Uses floating-point arithmetic because ``round`` would allocate a decimal for every row.
    """
    scaled = f"abs({score}) * 1e{SCORE_DECIMAL_PLACES}"
    rounded = f"signum({score}) * floor({scaled} + 0.5D) / 1e{SCORE_DECIMAL_PLACES}"
    return F.expr(f"IF({scaled} < {2**52}, {rounded}, {score})")
