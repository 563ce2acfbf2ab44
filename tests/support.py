"""Helpers for building small test inputs and comparing results regardless of row order."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from likeminded.sources.store import Table
from likeminded.sources.tables import SCHEMAS

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"

# Users 1 and 3 agree with each other and disagree with user 2.
THREE_USER_RATINGS = [
    (1, 1, 4.0),
    (1, 2, 1.0),
    (1, 4, 4.0),
    (2, 2, 4.0),
    (2, 4, 2.0),
    (2, 5, 3.0),
    (3, 2, 1.0),
    (3, 4, 4.0),
    (3, 5, 4.0),
]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def crash_on_append(table_name: str, at_label: str = "", written: bool = False):
    """Patch ``Table.append`` to crash before the matching append, or after it if ``written``."""
    original_append = Table.append

    def crashing_append(self, df, label=""):
        should_crash = self.path.endswith(f"/{table_name}") and label == at_label
        if written or not should_crash:
            original_append(self, df, label)
        if should_crash:
            raise SimulatedCrash

    return mock.patch.object(Table, "append", crashing_append)


@contextmanager
def parquet_writes() -> Iterator[list[tuple[DataFrame, str]]]:
    """Record the DataFrame and path of every Parquet write within this context."""
    original_write = DataFrameWriter.parquet
    writes = []

    def record_write(self, path, *args, **kwargs):
        writes.append((self._df, path))
        original_write(self, path, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", record_write):
        yield writes


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from row tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Collect ``df`` and return the shuffle bytes written. Adaptive execution must be disabled."""

    def sum_shuffle_bytes(node) -> int:
        metric = node.metrics().get("shuffleBytesWritten")
        children = node.children()
        child_bytes = sum(
            sum_shuffle_bytes(children.apply(i)) for i in range(children.size())
        )
        return child_bytes + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


def fetch_sql_rows(query: str, data_dir: str, **extra_tables: pa.Table) -> list[tuple]:
    """Return the result of :func:`run_sql` as a list of tuples."""
    return list(
        zip(
            *(column.to_pylist() for column in run_sql(query, data_dir, **extra_tables))
        )
    )


def run_sql(query: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query over the input tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            # Use a table rather than a view, because Parquet statistics don't account for NaN.
            connection.sql(
                f"CREATE TABLE {name} AS SELECT * FROM read_parquet('{path}')"
            )
        for name, arrow_table in extra_tables.items():
            connection.register(name, arrow_table)
        return connection.sql(query).to_arrow_table()


def assert_same_table(
    actual: pa.Table, expected: pa.Table, relative: float = 1e-10
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=relative, atol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert (
                actual_col.to_pylist() == expected_col.to_pylist()
            ), f"values differ in {name}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames contain the same rows, in any order."""
    assert_same_table(actual.toArrow(), expected.toArrow())


def assert_rows(actual: DataFrame, expected: list[tuple]) -> None:
    """Assert that a DataFrame contains exactly the given rows, in any order."""
    actual_table = actual.toArrow()
    records = [
        dict(zip(actual_table.column_names, row, strict=True)) for row in expected
    ]
    assert_same_table(
        actual_table, pa.Table.from_pylist(records, actual_table.schema), relative=1e-12
    )


def _sort_table(table: pa.Table) -> pa.Table:
    exact_keys, float_keys = [], []
    for column in table.columns:
        if pa.types.is_floating(column.type):
            float_keys.append(pa.array(np.round(column.to_numpy(), 7) + 0.0))
            float_keys.append(column.is_null())
        elif not pa.types.is_nested(column.type):
            exact_keys.append(column)
    keys = pa.table(
        {str(i): column for i, column in enumerate(exact_keys + float_keys)}
    )
    return table.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )
