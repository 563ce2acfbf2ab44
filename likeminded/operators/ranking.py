"""Ranking and row numbering without sorting a whole table or a skewed group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators.skew import KeySizes, find_heavy_keys
from likeminded.workspace import materialize

Order = Sequence[Column | str]

# Each pruning pass of take_ordered reduces the row count by roughly this factor.
_REDUCTION_FACTOR = 100


def top_k(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: Order,
    k: int,
    output_column: str = "rank",
) -> DataFrame:
    """Return the top ``k`` rows per group, with their 1-based rank in ``output_column``.

    Spark applies the limit to every input partition before it shuffles (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a group's task receives at most ``k``
    rows per partition regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order_by))
    top_rows = df.withColumn(output_column, rank).where(f"{output_column} <= {k}")
    return top_rows.withColumn(output_column, F.expr(f"bigint({output_column})"))


def latest(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version_columns``, treating null as the oldest version."""
    return top_k(
        df, key_columns, [F.desc(name) for name in version_columns], 1, "_place"
    ).drop("_place")


def take_ordered(df: DataFrame, order_by: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ascending ``order_by``, for arbitrarily large ``n``.

    A plain limit merges ``n`` rows from every partition in a single task, so a large table is first
    pruned with a sampled cutoff: no row after a sample's ``n``-th can be in the overall first ``n``.
    """
    sort_key = F.struct(*order_by)
    n_remaining = df.count()
    while n_remaining > 2 * _REDUCTION_FACTOR * n > 0:
        sample = df.select(*order_by).sample(
            _REDUCTION_FACTOR * n / n_remaining, seed=1
        )
        cutoff = materialize(
            sample.orderBy(*order_by).limit(n).agg(F.max(sort_key).alias("last"))
        )
        candidates = df.where(sort_key <= cutoff.scalar())
        n_candidates = candidates.count()
        if not n <= n_candidates <= n_remaining / 2:
            break
        df = materialize(candidates)
        n_remaining = n_candidates
    if n <= settings.get_max_rows_per_key(df.sparkSession):
        return df.orderBy(*order_by).limit(n)
    return (
        with_global_row_number(df, order_by, "_place")
        .where(f"_place <= {n}")
        .drop("_place")
    )


def with_global_row_number(
    df: DataFrame, order_by: Order, output_column: str, first: int = 1
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, starting from ``first``.

    Rows are range-partitioned and sorted, then each partition's numbers are offset by the total
    size of the preceding partitions. Only one summary row per partition is collected to the driver.
    """
    sorted_rows = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    stats_rows = (
        sorted_rows.groupBy("_part").agg(F.count("*"), F.min("_serial")).collect()
    )
    partition_stats = {
        partition: (size, min_id) for partition, size, min_id in stats_rows
    }
    sizes, min_ids = zip(
        *(
            partition_stats.get(partition, (0, 0))
            for partition in range(max(partition_stats, default=0) + 1)
        )
    )
    start_positions = accumulate(sizes, initial=first)
    offsets_sql = ", ".join(
        f"{position - min_id}L" for position, min_id in zip(start_positions, min_ids)
    )
    numbered = sorted_rows.withColumn(
        output_column, F.expr(f"_serial + array({offsets_sql})[_part]")
    )
    return numbered.drop("_part", "_serial")


def with_group_row_number(
    df: DataFrame,
    group_column: str,
    order_by: Order,
    heavy: KeySizes | None = None,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Groups that fit in one task are numbered with a window function. The skewed groups in
    ``heavy``, which are bounded in number, use a distributed sort.

    ``prefilter`` selects the rows to number and always receives complete groups. It reuses the
    window's shuffle.
    """

    def number_with_window(subset: DataFrame) -> DataFrame:
        return _with_window_row_number(
            prefilter(subset.repartition(group_column)) if prefilter else subset,
            group_column,
            order_by,
        )

    heavy = find_heavy_keys(df, group_column) if heavy is None else heavy
    if not heavy:
        return number_with_window(df)
    heavy_ids = [value for (value,) in heavy if value is not None]
    is_heavy = F.coalesce(F.col(group_column).isin(heavy_ids), F.lit(False))
    heavy_rows = df.where(is_heavy)
    globally_numbered = with_global_row_number(
        prefilter(heavy_rows) if prefilter else heavy_rows,
        [group_column, *order_by],
        "_overall",
    )
    group_stats = globally_numbered.groupBy(group_column).agg(
        F.min("_overall").alias("_first"), F.count("*").alias("_n")
    )
    numbered = globally_numbered.join(
        F.broadcast(group_stats), group_column
    ).selectExpr(*df.columns, "_overall - _first + 1 AS position", "_n AS group_size")
    return number_with_window(df.where(~is_heavy)).unionByName(numbered)


def _with_window_row_number(
    df: DataFrame, group_column: str, order_by: Order
) -> DataFrame:
    ordered_window = Window.partitionBy(group_column).orderBy(*order_by)
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        F.row_number().over(ordered_window).cast("long").alias("position"),
        F.count("*").over(unbounded_window).alias("group_size"),
    )
