"""SQL expressions that compute Pearson correlation from six additive moments.

The sums support partial aggregation and, unlike ``corr``, don't fail on a constant series.
The term builders take the column prefixes of the two users, such as ``""`` and ``"other_"``.
"""

MOMENTS = ("x", "y", "xx", "yy", "xy", "n")

# A sum of squared deviations this small relative to the sum of squares is floating-point error,
# so the series is treated as constant.
CONSTANT_TOLERANCE = 1e-12


def rating_terms(a: str, b: str) -> dict[str, str]:
    """Return a user pair's per-movie moment terms when each user has a single ``rating``."""
    x, y = f"{a}rating", f"{b}rating"
    return {
        "x": x,
        "y": y,
        "xx": f"{x} * {x}",
        "yy": f"{y} * {y}",
        "xy": f"{x} * {y}",
        "n": "1L",
    }


def cell_terms(a: str, b: str) -> dict[str, str]:
    """Return per-movie moment terms over the Cartesian product of the two users' ratings.

    Each side is pre-aggregated into ``n_ratings``, ``total`` and ``squares``, so the product is
    never materialized. ``squares`` isn't read when there is only one rating.
    """
    xx, yy = (
        f"IF({prefix}n_ratings = 1, {prefix}total * {prefix}total, {prefix}squares)"
        for prefix in (a, b)
    )
    return {
        "x": f"{a}total * {b}n_ratings",
        "y": f"{b}total * {a}n_ratings",
        "xx": f"{xx} * {b}n_ratings",
        "yy": f"{yy} * {a}n_ratings",
        "xy": f"{a}total * {b}total",
        "n": f"{a}n_ratings * {b}n_ratings",
    }


def pearson(suffix: str = "") -> str:
    """Return SQL for the correlation from moment columns; null for a constant or empty series."""
    x, y, xx, yy, xy, n = (f"double({moment}{suffix})" for moment in MOMENTS)
    sum_sq_dev_x = f"({xx} - {x} * {x} / {n})"
    sum_sq_dev_y = f"({yy} - {y} * {y} / {n})"
    return f"""
        CASE WHEN {n} = 0 THEN NULL
             WHEN {sum_sq_dev_x} > {CONSTANT_TOLERANCE} * {xx}
              AND {sum_sq_dev_y} > {CONSTANT_TOLERANCE} * {yy}
             THEN nanvl(try_divide({xy} - {x} * {y} / {n}, sqrt({sum_sq_dev_x} * {sum_sq_dev_y})), NULL)
        END"""
