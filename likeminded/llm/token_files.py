"""ORC storage for a tokenized corpus, supporting parallel scans and lookups by document.

``<path>/tokens`` has one file per ``doc_id`` range, or *segment*, with one row per document in
ascending order. ORC stores the token ids with integer run-length encoding, in stripes that separate
tasks can read. Its row index and a Bloom filter on ``doc_id`` let lookups skip files, stripes and
row groups without decoding them. ``<path>/segments`` has each segment's offset in the token stream.
"""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from likeminded.llm import tokens
from likeminded.llm.batches import Batches, Columns, iter_text_chunks, map_partitions
from likeminded.llm.documents import select_texts

_TOKENS_SCHEMA = (
    "doc_id BIGINT, segment INT, offset BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_SEGMENTS_SCHEMA = (
    "segment INT, first_id BIGINT, last_id BIGINT, n_tokens BIGINT, start BIGINT"
)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to the new directory ``path``.

    A null or empty text is stored as just ``end_id``. Each text is one row, regardless of length.
    Rows that share a ``doc_id`` are all stored, ordered by text. Empty input produces an empty
    corpus. Other columns and rows with a null ``doc_id`` are ignored. ``segments`` is written last,
    and the corpus can't be read until it exists.
    """
    spark = docs.sparkSession
    encode = tokens.make_encoder(spark, tokenizer_path, end_id)

    def encode_segment(batches: Batches) -> Iterator[Columns]:
        tokens_written = 0
        for chunk in iter_text_chunks(batches, tokens.CHUNK_BYTES):
            ids = encode(chunk["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype("int64")
            yield chunk["doc_id"], chunk["segment"], offsets[
                :-1
            ], ids.value_lengths(), ids
            tokens_written = offsets[-1]

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .withColumn("segment", F.spark_partition_id())
    )
    orc_options = {
        "compression": "zstd",
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": row_index_stride,
        "orc.create.index": True,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    map_partitions(sorted_docs, encode_segment, _TOKENS_SCHEMA).write.options(
        **orc_options
    ).orc(f"{path}/tokens")

    segments = (
        _scan(spark, path)
        .groupBy("segment")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per written partition.
    start = F.sum("n_tokens").over(Window.orderBy("segment")) - F.col("n_tokens")
    segments.withColumn("start", start).write.orc(f"{path}/segments")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered to ``doc_ids``.

    ``start`` is the total token count of all earlier documents. Filters on ``doc_id`` are pushed
    down to the ORC indexes.
    """
    tokens_df = _scan(spark, path)
    if doc_ids is not None:
        tokens_df = tokens_df.where(F.col("doc_id").isin(list(doc_ids)))
    segments = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .orc(f"{path}/segments")
        .select("segment", "start")
    )
    return tokens_df.join(F.broadcast(segments), "segment").selectExpr(
        "doc_id", "start + offset AS start", "n_tokens", "ids"
    )


def compute_checksums(tokens_df: DataFrame) -> DataFrame:
    """Replace ``ids`` with its checksum, ``ids_crc32``, in :func:`read_token_files` output."""

    def checksum_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield batch["doc_id"], batch["start"], batch["n_tokens"], tokens.ids_crc32(
                batch["ids"]
            )

    schema = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT"
    return map_partitions(tokens_df, checksum_partition, schema)


def _scan(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
