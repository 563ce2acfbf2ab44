"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They lie in a folder that this process makes for itself there, and removes when it ends.
"""

import atexit
import gc
import re
import shutil
import tempfile
import threading
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from likeminded.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Parquet v2 pages store integers with delta encoding and bit packing.
_COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
_CONCURRENT_STEPS = 4
_RELEASE_SECONDS = 15
_RUN_NAME = f"likeminded-{uuid.uuid4().hex}"
_stage_name = ContextVar("stage_name", default="stages")
_owned_folders: set[str] = set()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temporary_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def output_folder(spark: SparkSession, requested: str | None) -> str:
    """Return the ``requested`` output directory, or a new path under the shared directory."""
    return (
        requested
        or f"{get_shared_folder(spark)}/{_RUN_NAME}-outputs/{uuid.uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory for an intermediate result."""
    return f"{_get_stage_folder(spark)}/{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to Parquet and read the result back, using ``spark`` if given.

    The stored copy survives executor loss and truncates the lineage. Parquet also gives the
    planner accurate size statistics and allows column pruning in later scans.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    with releasing_shuffles(spark):
        rows.write.options(**_COMPACT_PARQUET).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Trigger cleanup of unreferenced shuffles during and after a long-running block.

    Spark only detects them on garbage collection, which it requests every 30 minutes by default.
    In the meantime, shuffle files from every step of a job would accumulate on executor disks.
    """
    start_time = time.monotonic()
    stop_event = threading.Event()

    def run_gc() -> None:
        gc.collect()
        spark.sparkContext._jvm.System.gc()

    def run_gc_periodically() -> None:
        while not stop_event.wait(_RELEASE_SECONDS):
            run_gc()

    threading.Thread(target=run_gc_periodically, daemon=True).start()
    try:
        yield
    finally:
        stop_event.set()
    if time.monotonic() - start_time > _RELEASE_SECONDS:
        run_gc()


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], columns: list[str]
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid Python worker tasks."""
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=columns))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits."""
    token = _stage_name.set(f"stages-{uuid.uuid4().hex}")
    stage_dir = _get_stage_folder(spark)
    try:
        yield
    finally:
        _stage_name.reset(token)
        files.remove_folder(spark, stage_dir)


def map_concurrently(
    spark: SparkSession, step: Callable[[Any], Any], inputs: Iterable
) -> list:
    """Apply ``step`` to each input in a thread pool so that small Spark jobs run concurrently."""
    with ThreadPoolExecutor(_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(step), item
            )
            for item in inputs
        ]
    return [future.result() for future in futures]


def _get_stage_folder(spark: SparkSession) -> str:
    run_dir = f"{get_shared_folder(spark)}/{_RUN_NAME}"
    if run_dir not in _owned_folders:
        _owned_folders.add(run_dir)
        files.make_temporary_folder(spark, run_dir)
    return f"{run_dir}/{_stage_name.get()}"


def _get_temporary_folder(master: str) -> str:
    if not re.fullmatch(r"local(\[.*\])?", master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="likeminded-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
