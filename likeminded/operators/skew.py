"""Skew-aware joins that keep tasks balanced when one key dominates a table.

The rows of a skewed key are split into a grid of tiles (pairs of left and right salt buckets) that
are joined in separate tasks. Each row pair falls in exactly one tile, so the result matches a
regular join.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.operators.packs import PackFormat
from likeminded.workspace import create_small_dataframe

# Track only the heaviest keys to bound the data that is collected and broadcast.
# Any key beyond this limit accounts for less than 1/4096 of the work.
MAX_HEAVY_KEYS = 4096
MAX_TILES_PER_PARTITION = 16

# Column added by grouped_join that holds the ID of each row's task.
TASK_COLUMN = "_task"

Columns = str | Sequence[str]
KeySizes = dict[tuple, float]
Grid = dict[tuple, tuple[int, int]]

# Tiles are hash-partitioned, so each task needs several to balance the load.
_TILES_PER_TASK = 8
_MIN_TILE_SIZE = 500
# Per-row overhead in a broadcast hash table, excluding the values.
_ROW_OVERHEAD_BYTES = 40
_ARRAY_OVERHEAD_BYTES = 16
# Expected number of sampled rows for a key at the size threshold.
_TARGET_SAMPLES_PER_KEY = 100
_RANGE_CHUNK_SIZE = 1000
# Shuffling rows as arrays needs far less memory per task than aggregating them.
_REDUCERS_PER_MAPPER = 8
# With more than one reducer per this many tile rows, shuffle blocks are too small to fetch efficiently.
_TILE_ROWS_PER_REDUCER = 100
_TILE_COLUMNS = ["_left_tile", "_right_tile"]


class _JoinSizes(NamedTuple):
    """Left and right row counts for the keys with the most output, plus overall join statistics."""

    largest: dict[tuple, tuple[int, int]]
    n_output: int
    left_bytes: int
    right_bytes: int
    largest_group_share: float


class _GroupLayout(NamedTuple):
    """The tile grid for heavy keys, the groups to split across tasks, and the task count."""

    grid: Grid
    spread: list
    tasks: int


def find_heavy_keys(
    df: DataFrame, key: Columns, more_than: int | None = None
) -> KeySizes:
    """Return estimated row counts for keys with more than ``more_than`` rows, largest first.

    The default threshold selects keys that are too large for one task. The counts affect only
    partitioning, never results, so they come from a sample, which is much cheaper than a full count.
    """
    threshold = (
        settings.get_max_rows_per_key(df.sparkSession)
        if more_than is None
        else more_than
    )
    return find_heavy_keys_from_sizes(
        _estimate_key_sizes(df, _to_column_list(key), threshold), key, "size", threshold
    )


def find_heavy_keys_from_sizes(
    sizes_df: DataFrame, key: Columns, size_col: str, more_than: int | None = None
) -> KeySizes:
    """Like :func:`find_heavy_keys`, but read precomputed row counts from ``size_col``."""
    threshold = (
        settings.get_max_rows_per_key(sizes_df.sparkSession)
        if more_than is None
        else more_than
    )
    heavy_df = sizes_df.select(*_to_column_list(key), size_col).where(
        f"{size_col} > {threshold}"
    )
    top_keys_df = heavy_df.orderBy(F.desc(size_col), *_to_column_list(key)).limit(
        MAX_HEAVY_KEYS
    )
    return {tuple(values): count for *values, count in top_keys_df.collect()}


def find_skewed_ids(df: DataFrame, column: str) -> dict:
    """Return estimated row counts for IDs that yield too many pairs for one task, largest first."""
    threshold = math.isqrt(settings.tile_rows(df.sparkSession))
    return {
        value: count
        for (value,), count in find_heavy_keys(df, column, threshold).items()
    }


def estimate_self_join_fanout(df: DataFrame, key: Columns) -> float:
    """Estimate the mean number of other rows that share a row's key. Used only for planning."""
    sample_interval = 10
    sizes_df = _estimate_key_sizes(
        df, _to_column_list(key), sample_interval * _TARGET_SAMPLES_PER_KEY
    )
    return (
        sizes_df.selectExpr(
            f"sum(size * (size - {sample_interval})) / sum(size)"
        ).first()[0]
        or 0.0
    )


def is_skew_significant(skewed_ids: dict, df: DataFrame) -> bool:
    """Return whether the IDs from :func:`find_skewed_ids` yield more pairs than ``df`` has rows.

    If not, pairing them normally is cheaper than the extra table scan needed to handle the skew.
    """
    return (
        bool(skewed_ids)
        and sum(size * size / 2 for size in skewed_ids.values()) > df.count()
    )


def skew_rank(skewed_ids: dict, column: str) -> Column:
    """Rank the IDs from :func:`find_skewed_ids` by ascending size from 1. Other IDs get 0."""
    if not skewed_ids:
        return F.lit(0)
    ids = list(reversed(skewed_ids))
    return F.when(
        F.col(column).isin(ids), F.array_position(F.lit(ids), F.col(column))
    ).otherwise(0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame of numeric columns fits within the broadcast size limit."""
    row_bytes = _ROW_OVERHEAD_BYTES + 8 * len(df.columns)
    return df.count() * row_bytes <= settings.get_max_broadcast_bytes(df.sparkSession)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Columns,
    how: str = "inner",
    *,
    heavy: KeySizes | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has one or a few rows per key, salting the heavy keys.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. To avoid an extra scan, set
    ``heavy`` to the result of :func:`find_heavy_keys` for ``df`` or a table with the same keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join can't be {how!r}")
    keys = _to_column_list(on)
    heavy = find_heavy_keys(df, keys) if heavy is None else heavy
    if not heavy:
        return df.join(lookup_df, keys, how)
    spark = df.sparkSession
    grid = {
        key: (n, 1)
        for key, n in _compute_tile_counts(
            spark, heavy, settings.get_max_rows_per_key(spark)
        ).items()
    }
    salted_df, replicated_df = _replicate_to_tiles(df, lookup_df, keys, grid)
    return salted_df.join(replicated_df, keys + _TILE_COLUMNS, how).drop(*_TILE_COLUMNS)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    aggregates: dict[str, Column],
    *,
    heavy: KeySizes | None = None,
) -> DataFrame:
    """Add per-key ``aggregates`` to each row, dropping rows with a null ``key``.

    Uses a window, which needs a single shuffle, or falls back to a salted join if a key is too large.
    """
    heavy = find_heavy_keys(df, key) if heavy is None else heavy
    if heavy:
        aggregated_df = df.groupBy(key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        return salted_lookup_join(df, aggregated_df, key, heavy=heavy).select(
            *df.columns, *aggregates
        )
    window_exprs = {
        name: expr.over(Window.partitionBy(key)) for name, expr in aggregates.items()
    }
    return df.where(F.isnotnull(key)).withColumns(window_exprs)


def many_to_many_join(
    left: DataFrame, right: DataFrame, on: Columns, *, grouped_by: Columns = ()
) -> DataFrame:
    """Inner join two DataFrames that may both have many rows per key.

    Adaptive query execution sizes tasks by their input, so it can't balance this kind of join. This
    function measures both sides in one pass and tiles every key with too much output for one task.
    A side is broadcast if it fits the size limit. Columns must be scalars or numeric arrays.

    ``grouped_by`` names columns of ``left`` that the result will be grouped on. If tasks would stay
    balanced, the join is partitioned by those columns so that the aggregation needs no shuffle.
    """
    spark, keys, group_cols = (
        left.sparkSession,
        _to_column_list(on),
        _to_column_list(grouped_by),
    )
    sizes = _measure_join_sizes(left, right, keys, group_cols)
    max_bytes = settings.get_max_broadcast_bytes(spark)
    n_partitions = settings.get_shuffle_partitions(spark)
    rows_per_task = settings.tile_rows(spark)
    rows_per_tile = min(
        rows_per_task,
        max(_MIN_TILE_SIZE, sizes.n_output // (_TILES_PER_TASK * n_partitions)),
    )
    broadcast_side = (
        "right"
        if sizes.right_bytes <= max_bytes
        else "left" if sizes.left_bytes <= max_bytes else None
    )
    if grid := _build_output_grid(spark, sizes.largest, rows_per_tile, broadcast_side):
        left, right = _replicate_to_tiles(left, right, keys, grid)
        keys = keys + _TILE_COLUMNS

    n_tasks = n_partitions * min(
        1 + sizes.n_output // (n_partitions * rows_per_task), MAX_TILES_PER_PARTITION
    )
    if broadcast_side == "right":
        can_partition_by_group = (
            group_cols and not grid and sizes.largest_group_share * n_partitions <= 1
        )
        partition_cols = group_cols if can_partition_by_group else [_salt(left)]
        left, right = left.repartition(n_tasks, *partition_cols), F.broadcast(right)
    elif broadcast_side == "left":
        left, right = F.broadcast(left), right.repartition(n_tasks, _salt(right))
    else:
        left, right = (
            df.repartition(n_partitions, *keys).hint("merge") for df in (left, right)
        )
    return left.join(right, keys).drop(*_TILE_COLUMNS)


def grouped_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    by: Sequence[str],
    *,
    where: Callable[[Column], Column] | None = None,
    unsent: Sequence[str] = (),
    beside: DataFrame | None = None,
) -> DataFrame:
    """Like :func:`many_to_many_join`, for output that is too large to shuffle row by row.

    ``by`` names a *group* column of ``left`` and a *member* column of ``right``. Each left row is
    shuffled to its group's task with its matches packed into arrays, which are exploded only after
    the shuffle. Grouping the result on ``by`` and :data:`TASK_COLUMN` then needs no further shuffle,
    and there are enough tasks for it to fit in memory. Heavy keys are tiled to bound the array
    sizes, and large groups are split across tasks by member.

    ``where`` is an additional join predicate that receives each match as a struct. The ``unsent``
    columns, from either side, are used only by that predicate and are excluded from the result. The
    rows of ``beside`` are unioned into the result and assigned to tasks by their ``by`` columns.
    """
    group_col, member_col = by
    value_cols = [
        name for name in right.columns if name not in (on, member_col, *unsent)
    ]
    pack_format = PackFormat(right, member_col, value_cols)
    grid, split_groups, n_tasks = _plan_group_layout(left, right, on, group_col)
    n_mappers = max(
        settings.get_shuffle_partitions(left.sparkSession),
        n_tasks // _REDUCERS_PER_MAPPER,
    )
    is_split_group = (
        F.col(group_col).isin(split_groups) if split_groups else F.lit(False)
    )
    matches = F.filter("_pack", where) if where else F.col("_pack")
    singleton_packs = F.transform(matches, lambda match: F.array(match))

    def assign_task(member: Column) -> Column:
        return F.pmod(
            F.hash(group_col, F.when(is_split_group, member)), F.lit(n_tasks)
        ).alias(TASK_COLUMN)

    left_cols = [name for name in left.columns if name not in unsent]
    shuffle_cols = [
        *left_cols,
        assign_task(F.col("_pack")[0][member_col]),
        *pack_format.packed(),
    ]
    predicate_cols = [name for name in right.columns if name in unsent]

    def join_packed(
        left_df: DataFrame, right_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        packs_df = pack_format.gather(
            _repartition_for_exchange_reuse(right_df, n_mappers, keys),
            keys,
            predicate_cols,
        )
        return (
            _repartition_for_exchange_reuse(left_df, n_mappers, keys)
            .join(packs_df.hint("merge"), keys)
            .withColumn(
                "_pack",
                F.explode(
                    F.when(is_split_group, singleton_packs).otherwise(F.array(matches))
                ),
            )
            .where("size(_pack) > 0")
            .select(shuffle_cols)
        )

    if tiled_keys := [key for (key,) in grid if key is not None]:
        is_tiled = F.col(on).isin(tiled_keys)
        tiled_dfs = _replicate_to_tiles(
            left.where(is_tiled), right.where(is_tiled), [on], grid
        )
        untiled_dfs = left.where(~is_tiled), right.where(~is_tiled)
        union_inputs = [
            join_packed(*untiled_dfs, [on]),
            join_packed(*tiled_dfs, [on, *_TILE_COLUMNS]),
        ]
    else:
        union_inputs = [join_packed(left, right, [on])]
    if beside is not None:
        union_inputs.append(beside.select("*", assign_task(F.col(member_col))))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), union_inputs
    )
    return pack_format.unpack(combined_df.repartitionById(n_tasks, TASK_COLUMN))


def join_with_links(
    left: DataFrame, right: DataFrame, on: str, links_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Join ``left`` to ``right``, then to ``links_df``, which has at most one row per ``by`` key.

    See :func:`grouped_join` for ``by``. The links are co-partitioned with the tasks that produce the
    first join's output rows, so those rows are never shuffled.
    """
    value_cols = [name for name in links_df.columns if name not in by]
    link_struct = F.struct(F.lit(True).alias("_found"), *value_cols).alias("_link")
    links_df = links_df.where(
        " AND ".join(f"{name} IS NOT NULL" for name in by)
    ).select(*by, link_struct)
    # Put the member column first because sorting is fastest on the highest-cardinality column.
    key_window = Window.partitionBy(*reversed(by), TASK_COLUMN)
    return (
        grouped_join(left, right, on, by, beside=links_df)
        .withColumn("_match", F.first("_link", ignorenulls=True).over(key_window))
        .where("_link IS NULL AND _match IS NOT NULL")
        .select("*", *(f"_match.{name}" for name in value_cols))
        .drop("_link", "_match", TASK_COLUMN)
    )


def explode_range(
    df: DataFrame, start_col: str, end_col: str, output_col: str
) -> DataFrame:
    """Explode each row into one row per integer from ``start_col`` to ``end_col``, inclusive.

    ``output_col`` replaces both bounds. Ranges must not be empty. Long ranges are split into chunks
    and distributed across tasks before they are exploded.
    """
    chunk_starts_sql = f"sequence({start_col}, {end_col}, {_RANGE_CHUNK_SIZE})"
    chunks_df = df.withColumn(start_col, F.explode(F.expr(chunk_starts_sql)))
    chunk_values_sql = f"sequence({start_col}, least({start_col} + {_RANGE_CHUNK_SIZE - 1}, {end_col}))"
    return (
        chunks_df.repartition(
            settings.get_shuffle_partitions(df.sparkSession), _salt(chunks_df)
        )
        .withColumn(output_col, F.explode(F.expr(chunk_values_sql)))
        .drop(start_col, end_col)
    )


def _repartition_for_exchange_reuse(
    df: DataFrame, n_partitions: int, keys: list[str]
) -> DataFrame:
    """Repartition under positional column names so both sides of a self-join reuse one shuffle."""
    aliases = {name: f"_column_{index}" for index, name in enumerate(df.columns)}
    renamed_df = df.toDF(*aliases.values())
    return renamed_df.repartition(n_partitions, *(aliases[key] for key in keys)).toDF(
        *aliases
    )


def _estimate_key_sizes(df: DataFrame, keys: list[str], resolution: int) -> DataFrame:
    """Estimate each key's ``size``, to within about 10% for keys with at least ``resolution`` rows."""
    fraction = min(1.0, _TARGET_SAMPLES_PER_KEY / resolution)
    sample_df = df.select(keys).sample(fraction, seed=1)
    return sample_df.groupBy(keys).agg(F.expr(f"count(*) / {fraction!r}D AS size"))


def _measure_join_sizes(
    left: DataFrame, right: DataFrame, keys: list[str], group_cols: list[str]
) -> _JoinSizes:
    def build_row_bytes_sql(df: DataFrame) -> str:
        string_or_binary_cols = [
            name for name, dtype in df.dtypes if dtype in ("string", "binary")
        ]
        array_cols = [name for name, dtype in df.dtypes if dtype.startswith("array")]
        variable_sizes = [f"octet_length(`{name}`)" for name in string_or_binary_cols]
        variable_sizes += [
            f"{_ARRAY_OVERHEAD_BYTES} + 8 * array_size(`{name}`)" for name in array_cols
        ]
        fixed_size = f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"
        return " + ".join(
            [fixed_size, *(f"coalesce({size}, 0)" for size in variable_sizes)]
        )

    left_sizes_df = left.selectExpr(
        *keys, f"{build_row_bytes_sql(left)} AS _left", "bigint(NULL) AS _group"
    )
    right_sizes_df = right.selectExpr(*keys, f"{build_row_bytes_sql(right)} AS _right")
    combined_df = left_sizes_df.unionByName(right_sizes_df, allowMissingColumns=True)
    if group_cols:
        group_hashes_df = left.select(F.xxhash64(*group_cols).alias("_group"))
        combined_df = combined_df.unionByName(group_hashes_df, allowMissingColumns=True)
    agg_exprs = [
        f"count(_{source}) AS n_{source}" for source in ("left", "right", "group")
    ]
    agg_exprs += ["sum(_left) AS _left", "sum(_right) AS _right"]
    metric_exprs = (
        "sum(n_left * n_right) AS n_output",
        "coalesce(sum(_left), 0) AS left_bytes",
        "coalesce(sum(_right), 0) AS right_bytes",
        "max(n_group) / greatest(sum(n_group), 1) AS largest_group_share",
    )
    observation = Observation()
    n_partitions = settings.get_shuffle_partitions(left.sparkSession)
    sizes_df = combined_df.groupBy(*keys, "_group").agg(*map(F.expr, agg_exprs))
    top_keys = (
        sizes_df.observe(observation, *map(F.expr, metric_exprs))
        .orderBy(F.expr("n_left * n_right").desc())
        .select(*keys, "n_left", "n_right")
        .take(min(MAX_HEAVY_KEYS, MAX_TILES_PER_PARTITION * n_partitions))
    )
    if not top_keys:
        return _JoinSizes({}, 0, 0, 0, 0.0)
    return _JoinSizes(
        {tuple(key): (n_left, n_right) for *key, n_left, n_right in top_keys},
        **observation.get,
    )


def _plan_group_layout(
    left: DataFrame, right: DataFrame, key: str, group_col: str
) -> _GroupLayout:
    """Plan tiles and tasks from the join's estimated total, per-key and per-group output sizes."""
    spark = left.sparkSession
    n_partitions = settings.get_shuffle_partitions(spark)
    rows_per_task = settings.tile_rows(spark)
    tile_width = math.isqrt(rows_per_task)
    fraction = min(1.0, _TARGET_SAMPLES_PER_KEY / tile_width)
    sample_df = (
        left.select(key, group_col)
        .sample(fraction, seed=2)
        .withColumn("weight", F.lit(1 / fraction))
    )
    top_estimates = (
        sample_df.join(_estimate_key_sizes(right, [key], tile_width), key, "full")
        .groupingSets([[key], [group_col], []], key, group_col)
        .agg(
            F.expr(f"grouping({key}) = 0 AS is_key"),
            F.expr(f"grouping({group_col}) = 0 AS is_group"),
            F.expr("coalesce(max(size), 1) AS n_right"),
            F.expr("coalesce(sum(weight * coalesce(size, 1)), 1) AS n_output"),
        )
        .where(
            f"n_output > {settings.get_max_rows_per_key(spark)} OR NOT is_group AND n_right > {tile_width}"
        )
        .orderBy(F.expr("n_output + IF(is_group, 0, n_right * n_right)").desc())
        .take(2 * MAX_HEAVY_KEYS)
    )
    n_output = max((row.n_output for row in top_estimates), default=1)
    max_tasks = max(
        MAX_TILES_PER_PARTITION * n_partitions, rows_per_task // _TILE_ROWS_PER_REDUCER
    )
    n_tasks = min(
        max_tasks, n_partitions * math.ceil(n_output / (n_partitions * rows_per_task))
    )
    rows_per_tile = max(rows_per_task, n_output / n_tasks)
    grid = {}
    for row in top_estimates:
        n_packs = math.ceil(row.n_right / math.sqrt(rows_per_tile))
        shape = math.ceil(row.n_output / (n_packs * rows_per_tile)), n_packs
        if row.is_key and shape != (1, 1):
            grid[(row[key],)] = shape
    split_groups = [
        row[group_col]
        for row in top_estimates
        if row.is_group and row.n_output > n_output / n_tasks
    ]
    return _GroupLayout(grid, split_groups, n_tasks)


def _build_output_grid(
    spark: SparkSession, sizes: Grid, rows_per_tile: int, broadcast_side: str | None
) -> Grid:
    """Build a grid that never replicates ``broadcast_side``, or else minimises replication with square tiles."""
    output_sizes = {
        key: math.prod(size)
        for key, size in sizes.items()
        if math.prod(size) > rows_per_tile
    }
    grid = {}
    for key, n_tiles in _compute_tile_counts(
        spark, output_sizes, rows_per_tile
    ).items():
        n_left, n_right = sizes[key]
        n_left_buckets = min(n_tiles, math.ceil(math.sqrt(n_tiles * n_left / n_right)))
        grid[key] = {
            "left": (math.ceil(n_left / rows_per_tile), 1),
            "right": (1, math.ceil(n_right / rows_per_tile)),
            None: (n_left_buckets, math.ceil(n_tiles / n_left_buckets)),
        }[broadcast_side]
    return {key: shape for key, shape in grid.items() if shape != (1, 1)}


def _compute_tile_counts(
    spark: SparkSession, sizes: KeySizes, rows_per_tile: int
) -> dict[tuple, int]:
    max_tiles = MAX_TILES_PER_PARTITION * settings.get_shuffle_partitions(spark)
    return {
        key: min(max_tiles, math.ceil(size / rows_per_tile))
        for key, size in sizes.items()
    }


def _replicate_to_tiles(
    left: DataFrame, right: DataFrame, keys: list[str], grid: Grid
) -> tuple[DataFrame, DataFrame]:
    """Assign each row a salt bucket and replicate it across the other side's buckets for its key."""
    shape_rows = [key + shape for key, shape in grid.items()]
    shapes_df = create_small_dataframe(
        left.sparkSession, shape_rows, [*keys, "_left_tiles", "_right_tiles"]
    )

    def salt_and_replicate(
        df: DataFrame, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        # Include the partition ID so that duplicate rows can get different salts.
        return (
            df.withColumn("_salt", F.xxhash64(F.spark_partition_id(), _salt(df)))
            .join(F.broadcast(shapes_df), keys, "left")
            .withColumn(tile_col, F.expr(f"pmod(_salt, coalesce({tile_col}s, 1))"))
            .withColumn(
                other_tile_col,
                F.expr(f"explode(sequence(0L, coalesce({other_tile_col}s, 1) - 1))"),
            )
            .select(*df.columns, *_TILE_COLUMNS)
        )

    return salt_and_replicate(left, "_left_tile", "_right_tile"), salt_and_replicate(
        right, "_right_tile", "_left_tile"
    )


def _salt(df: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. Omits doubles, which vary with summation order."""
    return F.xxhash64(
        *(name for name, dtype in df.dtypes if dtype in ("int", "bigint", "string"))
    )


def _to_column_list(columns: Columns) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
