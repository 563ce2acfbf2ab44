"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the output of the previous stage and the input table directory.
All stages except the last filter rows and preserve the input schema, whatever its column names.
Every stage reads texts without truncation, treats null text as empty, drops rows with a null
``doc_id``, and returns an empty DataFrame for empty input.

    spark-submit corpus_pipeline.py path/to/tables path/to/result
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from likeminded.llm import (
    decontamination,
    exact_dedup,
    language,
    packing,
    queries,
    simhash,
)
from likeminded.llm.documents import read_table
from likeminded.llm.tokens import get_tokenizer_path
from likeminded.workspace import materialize, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or in which no single language covers half the text.

    The language model is trained on rows with a ``lang`` label. If there are none, only documents
    without letters are dropped. Duplicate rows are kept or dropped together.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id.

    Duplicate rows are kept once. Null, empty and blank texts count as duplicates of each other.
    """
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Duplicate rows are kept once, and texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into as few sequences as possible.

    A null or empty text yields only the end token, long texts are split, and duplicate rows are
    packed once per occurrence.
    """
    tokenizer_path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    return packing.pack_documents(
        docs, tokenizer_path, queries.PACKING_END_ID, queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage to read."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("result", help="a new Parquet folder for the placed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    with scratch_scope(spark):
        run(spark, args.data_dir).write.parquet(args.result)


if __name__ == "__main__":
    main()
