"""Small test corpora and helpers. All texts defined here are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "fingerprint component_id lang_pred score spans n_words label features rank row key size seed "
    "shard slot start end offset length piece ids segment sequence_id keep_id kept content run "
    "contaminated item_ids id site toxic draw place fraction stratum _part _serial count"
).split()


def generate_text(n_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``n_words`` random words, deterministic for the given arguments."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


EDGE_CASE_DOCS = [
    (7, None),
    (8, ""),
    (9, " \t\r\n\x0b\x0c"),
    (10, "one"),
    (11, "One  TWO\n"),
    (12, "ÉTÉ naïve 東京 😀 nul\x00byte \x1c\x85 it's <|endoftext|> é done."),
    (13, generate_text(40, 1)),
    (13, generate_text(40, 1)),
    (3, generate_text(40, 1).replace(" ", "\n ")),
    (-5, generate_text(30, 2)),
    (2**63 - 1, generate_text(30, 2)),
    (14, generate_text(30_000, 3)),
    (15, "x" * 50_000),
    (16, "la " * 100),
    (17, "1234 ... !!!"),
    (None, generate_text(30, 2)),
]


def clean_doc_rows(rows: list[tuple]) -> list[tuple[int, str]]:
    """Return (doc_id, text) pairs, dropping null IDs and filling null text with an empty string."""
    return [(doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None]


def split_words(text: str) -> list[str]:
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def make_docs_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with doc_id, text, ``extra_schema`` columns and ``CLASHING_COLUMNS``."""
    docs_df = table(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id BIGINT, text STRING", extra_schema])),
    )
    return docs_df.withColumns({name: F.lit("unrelated") for name in CLASHING_COLUMNS})


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample Parquet table into a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame into a sorted list of tuples."""
    return sorted(map(tuple, df.collect()))
