"""Sharding that preserves the corpus's source distribution by proportional stratified interleaving.

Uses only DataFrame functions. Both ranks come from range-partitioned sorts, so a source of any size
is distributed across the cluster, and there is no limit on the number of sources.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded import settings
from likeminded.llm.documents import filter_documents_by_id
from likeminded.operators.ranking import with_global_row_number

_RANGES_PER_PARTITION = 4


def assign_shards(
    docs: DataFrame, n_shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its consecutive ``slot`` within that shard, both zero-based.

    Rows in each stratum are ordered by a seeded hash of ``doc_id``, and row i of n gets the
    fractional rank (i + 0.5) / n. Sorting by that rank spreads every stratum evenly, so any
    contiguous range has the same distribution as the corpus. The sorted rows are split into shards
    whose row counts differ by at most one. Ties are broken by the hash, and the result doesn't
    depend on the input partitioning.

    Null is treated as its own stratum. Duplicate rows and rows with a null ``doc_id`` each get a
    slot. If there are fewer rows than shards, some shards are empty. All columns pass through the
    shuffles, so drop wide ones first. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = docs.select(
        docs[stratum_col].alias("stratum"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        "doc_id",
        F.struct(docs.colRegex("`(?!(shard|slot)$).*`")).alias("row"),
    )
    shuffled = with_global_row_number(
        rows, ["stratum", "draw", "doc_id"], "rank", first=0
    )
    n_rows = max(shuffled.count(), 1)
    ranked = _with_fractional_rank(shuffled, n_rows).select(
        "fraction", "draw", "rank", "row"
    )
    interleaved = with_global_row_number(
        ranked, ["fraction", "draw", "rank"], "place", first=0
    )
    return interleaved.withColumn(
        "shard", F.expr(f"place * {n_shards} div {n_rows}")
    ).selectExpr(
        "row.*",
        "int(shard) AS shard",
        f"place - (shard * {n_rows} + {n_shards - 1}) div {n_shards} AS slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    n_shards: int,
    stratum_col: str = "source",
    seed: int = 0,
) -> None:
    """Write full documents to the new directory ``path`` as Parquet, partitioned by ``shard``.

    Only ids pass through the ranking. A large shard is written by several tasks, as files in slot
    order. Rows are deduplicated by ``doc_id``, and rows with a null ``doc_id`` are dropped.
    """
    ids = (
        docs.where(F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.min(stratum_col).alias("stratum"))
    )
    assignments = assign_shards(ids, n_shards, "stratum", seed).drop("stratum")
    sharded = filter_documents_by_id(docs.drop("shard", "slot"), assignments).join(
        assignments, "doc_id"
    )
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def _with_fractional_rank(shuffled: DataFrame, n_rows: int) -> DataFrame:
    """Add the fractional rank. The join key combines stratum and rank range to avoid skew."""
    n_partitions = settings.get_shuffle_partitions(shuffled.sparkSession)
    range_size = 1 + n_rows // (_RANGES_PER_PARTITION * n_partitions)
    stratum_ranges = (
        shuffled.groupBy("stratum")
        .agg(F.min("rank").alias("first"), F.count("*").alias("n"))
        .selectExpr(
            "stratum AS own_stratum",
            "first",
            "n",
            f"explode(sequence(first div {range_size}, (first + n - 1) div {range_size})) AS stretch",
        )
    )
    joined = shuffled.join(
        stratum_ranges,
        F.expr(f"stratum <=> own_stratum AND rank div {range_size} = stretch"),
    )
    return joined.withColumn("fraction", F.expr("(rank - first + 0.5D) / n"))
