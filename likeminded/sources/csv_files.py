"""Read and write UTF-8 CSV with a header, one record per line and quotes escaped by doubling."""

import csv
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from likeminded.sources import files
from likeminded.workspace import map_concurrently

RATINGS_FILE = "ratings.csv"
MOVIES_FILE = "movies.csv"

# For each file, maps header fields to their output column name and data type.
LAYOUTS = {
    RATINGS_FILE: {
        "userId": ("user_id", "BIGINT"),
        "movieId": ("movie_id", "BIGINT"),
        "rating": ("rating", "DOUBLE"),
        "timestamp": ("rated_at", "BIGINT"),
    },
    MOVIES_FILE: {
        "movieId": ("movie_id", "BIGINT"),
        "title": ("title", "STRING"),
        "genres": ("genres", "STRING"),
    },
}
OPTIONAL_FIELDS = {"timestamp", "title", "genres"}

# Candidate types for schema inference, in order of preference.
_INFERRED_TYPES = ("BIGINT", "DOUBLE", "BOOLEAN", "DATE", "TIMESTAMP")
# Matches decimals without leading zeros that fit in a double without losing precision.
_PLAIN_DECIMAL = r"^-?(?=.{1,15}$)(0|[1-9][0-9]*)(\.[0-9]+)?$"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to NUL, which would strip NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class InputError(Exception):
    """Raised when an input is missing or malformed."""


class Dataset(NamedTuple):
    """The recommender's two input tables."""

    ratings: DataFrame
    movies: DataFrame


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV to a new directory, replacing line breaks in strings with spaces."""
    single_line_columns = {
        name: F.translate(name, "\r\n", "  ")
        for name, dtype in df.dtypes
        if dtype == "string"
    }
    df.withColumns(single_line_columns).write.csv(path, emptyValue="", **_CSV_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV, inferring the schema from the header and all rows unless ``schema`` is given."""
    if schema:
        return spark.read.csv(path, schema, **_CSV_OPTIONS)
    return read_csv_with_types(spark, path, infer_types(spark, path))


def infer_types(spark: SparkSession, path: str) -> dict[str, str | None]:
    """Infer each column's type as the first candidate that holds all of its values losslessly.

    Integers are always 64-bit, so the schema stays stable as ids grow. A column with a value like
    ``007``, ``+1`` or ``1e3`` stays a string, because a numeric cast would lose its formatting.
    An all-null column maps to ``None``.
    """
    raw_df = spark.read.csv(path, **_CSV_OPTIONS)

    def infer_type(col: Column) -> Column:
        type_expr = F.when(F.count(col) == 0, None)
        for dtype in _INFERRED_TYPES:
            round_trips = col.eqNullSafe(col.try_cast(dtype).cast("string"))
            fits_double = (
                col.isNull() | col.rlike(_PLAIN_DECIMAL)
                if dtype == "DOUBLE"
                else F.lit(False)
            )
            type_expr = type_expr.when(F.every(fits_double | round_trips), dtype)
        return type_expr.otherwise("STRING")

    return dict(
        zip(
            raw_df.columns,
            raw_df.select(*map(infer_type, _quoted_columns(raw_df))).first(),
        )
    )


def read_csv_with_types(
    spark: SparkSession, path: str, types: dict[str, str | None]
) -> DataFrame:
    """Read CSV and cast its columns to ``types``. Columns without a type remain strings."""
    raw_df = spark.read.csv(path, **_CSV_OPTIONS)
    dtypes = (types.get(name) or "STRING" for name in raw_df.columns)
    typed_df = raw_df.select(
        [col.cast(dtype) for col, dtype in zip(_quoted_columns(raw_df), dtypes)]
    )
    return typed_df.toDF(*raw_df.columns)


def export_dataset(dataset: Dataset, base_dir: str) -> None:
    """Write ``ratings.csv`` and ``movies.csv`` under ``base_dir``."""
    tables = dict(zip(LAYOUTS, dataset))

    def export_table(name: str) -> None:
        columns = [column for column, _ in LAYOUTS[name].values()]
        write_csv(
            tables[name].select(columns).toDF(*LAYOUTS[name]), f"{base_dir}/{name}"
        )

    map_concurrently(dataset.ratings.sparkSession, export_table, tables)


def load_dataset(spark: SparkSession, base_dir: str) -> Dataset:
    """Read ``ratings.csv`` and ``movies.csv``, validating both as :func:`load_ratings` does."""
    ratings = load_ratings(spark, f"{base_dir}/{RATINGS_FILE}")
    return Dataset(
        ratings,
        _load_with_layout(spark, f"{base_dir}/{MOVIES_FILE}", LAYOUTS[MOVIES_FILE]),
    )


def load_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read a ratings file, or a directory of files with the same header, matching columns by name.

    ``userId``, ``movieId`` and ``rating`` may appear in any order. If ``timestamp`` is absent,
    ``rated_at`` is null. Other columns are ignored. Raises :class:`InputError` eagerly if the input
    or a required column is missing, or the first record is malformed. A later malformed record, or
    a file with a different header, fails the job that reads it with an error that names the input.
    """
    return _load_with_layout(spark, path, LAYOUTS[RATINGS_FILE])


def _load_with_layout(
    spark: SparkSession, path: str, layout: dict[str, tuple[str, str]]
) -> DataFrame:
    if not files.exists(spark, path):
        raise InputError(f"Missing input: {path}")
    try:
        lines = [
            line for (line,) in spark.read.text(path).where("trim(value) <> ''").head(2)
        ]
        header = next(csv.reader(lines[:1]), [])
        schema, columns = _resolve_header(header, layout, path)
        for record in set(lines) - set(lines[:1]):
            parsed = F.from_csv(
                "line", schema, {"mode": "FAILFAST", "escape": '"'}
            ).alias("fields")
            sample_df = spark.sql(
                "VALUES (:record) AS sample(line)", {"record": record}
            )
            sample_df.select(parsed).select("fields.*").select(columns).collect()
    except (PySparkException, Py4JJavaError, csv.Error) as error:
        raise InputError(f"Unreadable input: {path}") from error
    raw_df = spark.read.csv(
        path, schema, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return raw_df.select(columns)


def _resolve_header(
    header: list[str], layout: dict[str, tuple[str, str]], path: str
) -> tuple[str, list[Column]]:
    """Validate ``header`` and return its read schema and the column expressions for ``layout``."""
    for field in layout:
        if header.count(field) > 1 or field not in {*header, *OPTIONAL_FIELDS}:
            raise InputError(
                f"Unreadable input: {path} must have one column named {field}"
            )
    int_fields = {field for field, (_, dtype) in layout.items() if dtype == "BIGINT"}
    names = [
        field if field in layout else f"ignored_{index}"
        for index, field in enumerate(header)
    ]
    schema = ", ".join(
        f"`{name}` {'BIGINT' if name in int_fields else 'STRING'}" for name in names
    )
    columns = []
    for field, (column, dtype) in layout.items():
        value = _cast_to_double(field, path) if dtype == "DOUBLE" else F.col(field)
        columns.append(
            (value if field in header else F.lit(None).cast(dtype)).alias(column)
        )
    return schema, columns


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def _cast_to_double(field: str, path: str) -> Column:
    """Cast to double or fail the job. Unlike the CSV reader, a cast accepts ``nan`` and ``inf``."""
    text = F.col(field)
    number = F.col(field).try_cast("double")
    cast_error = F.raise_error(F.concat(F.lit(f"Not a number in {path}: "), text))
    return F.when(text.isNotNull(), F.coalesce(number, cast_error))
