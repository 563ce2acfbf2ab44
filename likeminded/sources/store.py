"""Output tables with atomic commits and idempotent labelled writes."""

import posixpath
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from likeminded.operators.ranking import latest
from likeminded.sources import files
from likeminded.workspace import releasing_shuffles

MAX_UNFOLDED_COMMITS = 16


class MergeStrategy(NamedTuple):
    """Defines how rows with the same ``key`` are merged when the table is read."""

    key: Sequence[str]
    reduce: Callable[[DataFrame], DataFrame]


class Table:
    """A single-writer table stored as a directory of versioned Parquet commits.

    A commit becomes visible once Spark writes its success marker and is never modified or deleted,
    so readers never see a partial write. The table consists of its latest snapshot (``whole``
    commit) and all later deltas (``added`` commits). With a merge strategy (``fold``), such as
    keeping the latest row per key, an append is an upsert that writes only the new rows.

    A write is skipped if its ``label`` has already been committed, so an interrupted job can be
    rerun safely.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        fold: MergeStrategy | None = None,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._fold = fold

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the result."""
        snapshot_paths, delta_paths = self._live_commits()
        if not (self._fold and delta_paths):
            return self._scan(snapshot_paths + delta_paths).drop("commit")
        key = list(self._fold.key)
        merge = self._fold.reduce
        delta_df = self._scan(delta_paths)
        if not snapshot_paths:
            return merge(delta_df).drop("commit")
        # Merge only the keys in the deltas, so a small update doesn't shuffle a large table.
        snapshot_df = self._scan(snapshot_paths)
        merged_df = merge(
            snapshot_df.join(delta_df, key, "left_semi").unionByName(delta_df)
        )
        unchanged_df = snapshot_df.join(delta_df, key, "left_anti").select(
            snapshot_df.columns
        )
        return unchanged_df.drop("commit").unionByName(merged_df.drop("commit"))

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        marker_pattern = (
            f"{self.path}/commit={'?' * 10}-{{whole,added}}-{label}/_SUCCESS"
        )
        return any(files.glob(self.spark, marker_pattern))

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Overwrite the table by committing ``df`` as a new snapshot."""
        self._commit(df, "whole", label)

    def append(self, df: DataFrame, label: str = "") -> None:
        """Commit ``df`` as a delta. With a merge strategy, compact once deltas exceed the limit."""
        self._commit(df, "added", label)
        if self._fold and len(self._live_commits()[1]) > MAX_UNFOLDED_COMMITS:
            self.replace(self.read())

    def _commit(self, df: DataFrame, kind: str, label: str) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"A label holds only letters, digits, '_' and '-', not {label!r}"
            )
        if label and self.has(label):
            return
        last_attempt = next(self._newest_first(), "commit=0")
        version = (
            int(re.match(r"commit=(\d+)", posixpath.basename(last_attempt))[1]) + 1
        )
        commit_path = f"{self.path}/commit={version:010d}-{kind}-{label}"
        with releasing_shuffles(self.spark):
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(commit_path)

    def _newest_first(self) -> Iterator[str]:
        return files.glob(self.spark, f"{self.path}/commit=*", reverse=True)

    def _live_commits(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and of the deltas committed after it."""
        delta_paths = []
        for commit_path in self._newest_first():
            if not files.exists(self.spark, f"{commit_path}/_SUCCESS"):
                continue
            if posixpath.basename(commit_path).split("-")[1] == "whole":
                return [commit_path], delta_paths
            delta_paths.append(commit_path)
        return [], delta_paths

    def _scan(self, commit_paths: list[str]) -> DataFrame:
        if commit_paths:
            return self.spark.read.load(
                commit_paths, "parquet", self._schema, basePath=self.path
            )
        if self._schema is None:
            raise FileNotFoundError(f"No table at {self.path}")
        return self.spark.createDataFrame([], self._schema).limit(0)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored copy."""
    table = Table(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def keep_latest_by_key(*key: str) -> MergeStrategy:
    """Return a merge strategy that keeps the most recently committed row per key."""
    return MergeStrategy(key, lambda df: latest(df, key, ["commit"]))


def keep_latest_group_by_key(key: Sequence[str], value_col: str) -> MergeStrategy:
    """Return a merge strategy that keeps the rows from each key's latest commit.

    Rows with a null ``value_col`` are dropped, so they can act as tombstones that delete a key.
    """

    def get_latest_group(df: DataFrame) -> DataFrame:
        latest_commits = df.groupBy(*key).agg(F.max("commit").alias("commit"))
        return df.where(F.isnotnull(value_col)).join(
            latest_commits, [*key, "commit"], "left_semi"
        )

    return MergeStrategy(key, get_latest_group)


def sum_by_key(*key: str) -> MergeStrategy:
    """Return a merge strategy that sums all non-key columns per key."""

    def sum_values(df: DataFrame) -> DataFrame:
        value_cols = [name for name in df.columns if name not in (*key, "commit")]
        return df.groupBy(*key).agg(*(F.sum(name).alias(name) for name in value_cols))

    return MergeStrategy(key, sum_values)
