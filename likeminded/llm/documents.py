"""Corpus table schemas and the document conventions shared by all operators.

Operators read ``doc_id`` and ``text`` and ignore other columns, regardless of their names. Null
text is treated as empty. Rows with a null ``doc_id`` can't be referenced and produce no output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.operators.ranking import top_k
from likeminded.operators.skew import salted_lookup_join, find_heavy_keys_from_sizes
from likeminded.workspace import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` under ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and filling null text."""
    return docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        *extra_cols,
    )


def filter_documents_by_id(docs: DataFrame, selected_ids_df: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in ``selected_ids_df``, preserving all columns.

    Rows are deduplicated by ``doc_id``, keeping the longest text. Ids are counted first so that
    only duplicates need ranking. The other rows are anti-joined against a materialized list of
    excluded and duplicate ids. If the planner can broadcast that list, their texts aren't shuffled.
    """
    keyed_df = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    keyed_df = keyed_df.where(F.isnotnull("doc_id"))
    ids_df = keyed_df.selectExpr("doc_id", "false AS chosen").union(
        selected_ids_df.selectExpr("doc_id", "true")
    )
    excluded_or_duplicate_df = materialize(
        ids_df.groupBy("doc_id")
        .agg(
            F.count_if(~F.col("chosen")).alias("n_rows"), F.max("chosen").alias("stays")
        )
        .where("n_rows > 1 OR NOT stays")
    )
    heavy_keys = find_heavy_keys_from_sizes(
        excluded_or_duplicate_df, "doc_id", "n_rows"
    )
    result_df = salted_lookup_join(
        keyed_df,
        excluded_or_duplicate_df.select("doc_id"),
        "doc_id",
        "left_anti",
        heavy=heavy_keys,
    )
    duplicate_ids_df = excluded_or_duplicate_df.where("stays").select("doc_id")
    if not duplicate_ids_df.isEmpty():
        duplicates_df = salted_lookup_join(
            keyed_df, duplicate_ids_df, "doc_id", "left_semi", heavy=heavy_keys
        )
        order_by = [F.length("row.text").desc(), F.xxhash64("row.text")]
        result_df = result_df.union(
            top_k(duplicates_df, ["doc_id"], order_by, 1).drop("rank")
        )
    return result_df.select("row.*")


def fold(n_folds: int) -> Column:
    """Return a zero-based fold index: the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
