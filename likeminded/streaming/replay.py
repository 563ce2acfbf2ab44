"""Replay a stored table through a streaming job in arrival order, e.g. for a backfill."""

import posixpath
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.sources import files
from likeminded.streaming.job import StreamJob


def replay(
    job: StreamJob, df: DataFrame, order_by: str, instalments: int = 3
) -> DataFrame:
    """Run ``df`` through ``job`` in ``instalments`` roughly equal batches and return the result.

    The job resumes from its checkpoint for each batch, processing it as one micro-batch with as
    many files as ``df`` has partitions. An interrupted replay resumes where it stopped.
    """
    spark = job.spark
    input_dir = f"{job.folder}/inbox"
    files.make_folder(spark, input_dir)
    stream = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    staged_dirs = files.glob(
        spark, f"{_stage_batches(job, df, order_by, instalments)}/instalment=*"
    )
    pending_dirs = sorted(staged_dirs, key=lambda path: int(path.rpartition("=")[2]))
    for batch_dir in pending_dirs:
        files.move(spark, batch_dir, f"{input_dir}/{posixpath.basename(batch_dir)}")
        job.catch_up(stream)
    if not pending_dirs:
        job.catch_up(stream)
    return job.result()


def _stage_batches(
    job: StreamJob, df: DataFrame, order_by: str, instalments: int
) -> str:
    """Split ``df`` into batches by ``order_by`` quantile and return the staging directory.

    Completed staging output is reused, so rows never move between batches on a rerun.
    """
    if marker := next(files.glob(job.spark, f"{job.folder}/staged-*/_SUCCESS"), None):
        return posixpath.dirname(marker)
    probabilities = [i / instalments for i in range(1, instalments)]
    bounds = df.approxQuantile(order_by, probabilities, 0.01) if probabilities else []
    batch_index = sum(
        ((F.col(order_by) > bound).cast("int") for bound in bounds), F.lit(0)
    )
    staging_dir = f"{job.folder}/staged-{uuid.uuid4().hex}"
    batched_df = df.withColumn("instalment", F.coalesce(batch_index, F.lit(0)))
    batched_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
        staging_dir, partitionBy="instalment"
    )
    return staging_dir
