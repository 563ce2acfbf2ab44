"""Queries that run each operator on a full corpus with its production settings.

Every query takes a SparkSession and the directory containing the tables. Large outputs, such as
texts or token ids, are reported as digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.llm import (
    decontamination,
    exact_dedup,
    language,
    packing,
    personal_data,
    sharding,
    simhash,
    substring_dedup,
    token_files,
    toxicity,
)
from likeminded.llm.documents import fold, read_table
from likeminded.llm.mentions import KINDS
from likeminded.llm.tokens import get_tokenizer_path
from likeminded.workspace import new_scratch_path

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
REPEAT_WORDS = 13
N_SHARDS = 24
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 1
SEQUENCE_TOKENS = 4096


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and its near-duplicate group's smallest id."""
    docs = read_table(spark, data_dir, "documents")
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_HAMMING_DISTANCE)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One third of documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(3) == 1
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the labels are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = fold(5) == 0
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to ORC, read them back, and return each document's offset and checksum."""
    docs = read_table(spark, data_dir, "documents")
    path = new_scratch_path(spark)
    token_files.write_token_files(
        docs, path, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return token_files.compute_checksums(token_files.read_token_files(spark, path))


def mixture_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards with equal row counts and the same source distribution.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` names the balancing criterion.
    ``grown_shard`` is null because adding a shard would move every shard boundary.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    return sharding.assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's well-formed PII, plus all its ``spans``."""
    matches = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return matches.withColumn("seeds", F.expr("filter(spans, s -> s.is_seed)")).select(
        "doc_id",
        *(
            F.expr(f"bigint(size(filter(seeds, s -> s.kind = '{k}'))) AS n_{k}")
            for k in KINDS
        ),
        F.sha2(_format_spans("seeds"), 256).alias("base_sha256"),
        _format_spans("spans").alias("spans"),
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings and return each document's word counts and remaining-text digest."""
    docs = read_table(spark, data_dir, "documents")
    return substring_dedup.remove_duplicate_substrings(docs, REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and report which document each group keeps."""
    return exact_dedup.find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each fragment's position."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER)
    return packing.pack_documents(docs, tokenizer_path, PACKING_END_ID, SEQUENCE_TOKENS)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark text, how much, and from which items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark)


def _format_spans(spans_col: str) -> Column:
    return F.array_join(
        F.transform(spans_col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
